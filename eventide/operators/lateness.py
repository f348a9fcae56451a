"""Event-time frontier, late rows, allowed lateness and timers, in batch.

Batch forms replay a table in arrival order.  The *frontier* at a row is the
largest event time among rows that arrived before it, minus the watermark
delay -- the watermark a stream would have when the row arrives with one
row per micro-batch.  It is a running maximum over all keys, computed with
:func:`eventide.operators.sequence.running_agg` over position buckets, so
no single task replays the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.sequence import position_bucket, running_agg
from eventide.functions.time import window_bounds


def _micros(seconds: float) -> int:
    return int(round(seconds * 1_000_000))


def with_frontier(df: DataFrame, order: str, ts: str, delay_seconds: float,
                  out: str = "frontier", target_rows: int | None = None) -> DataFrame:
    """Add the frontier: max ``ts`` of rows with smaller ``order``, minus the delay.

    Null before the first row.  ``order`` must be unique.
    """
    bucket = position_bucket(df, order, target_rows)
    d = running_agg(df, [], [F.col(order)], F.unix_micros(F.col(ts)), "max", "_fmax",
                    bucket, inclusive=False)
    return d.withColumn(out, F.timestamp_micros(F.col("_fmax") - _micros(delay_seconds))
                        ).drop("_fmax")


def route_late_rows(df: DataFrame, order: str, ts: str, delay_seconds: float = 0.0,
                    tolerance_ms: int = 1) -> DataFrame:
    """Flag rows whose own time is more than ``tolerance_ms`` below the frontier."""
    d = with_frontier(df, order, ts, delay_seconds)
    late = F.unix_micros(F.col(ts)) < F.unix_micros(F.col("frontier")) - tolerance_ms * 1000
    return d.withColumn("late", F.coalesce(late, F.lit(False))).drop("frontier")


def window_late_split(df: DataFrame, keys: list[str], order: str, ts: str,
                      size_seconds: float, delay_seconds: float = 0.0
                      ) -> tuple[DataFrame, DataFrame]:
    """Tumbling-window counts of on-time rows, and the late rows as a side output.

    A row is late when its window's end is at or before its frontier.
    Returns ``(counts, late)``; together they account for every row once.
    """
    start, end = window_bounds(F.col(ts), size_seconds)
    d = with_frontier(df, order, ts, delay_seconds).withColumn(
        "window_start", start).withColumn("window_end", end)
    d = d.withColumn("_late", F.coalesce(F.col("window_end") <= F.col("frontier"),
                                         F.lit(False)))
    counts = (d.where(~F.col("_late"))
              .groupBy(*keys, "window_start", "window_end")
              .agg(F.count(F.lit(1)).alias("count")))
    late = d.where("_late").drop("_late", "frontier", "window_start", "window_end")
    return counts, late


def allowed_lateness(df: DataFrame, keys: list[str], order: str, ts: str,
                     size_seconds: float, delay_seconds: float,
                     lateness_seconds: float) -> DataFrame:
    """Window emissions with allowed lateness: ``keys, window_end, kind, count``.

    A window fires ``first`` once the frontier reaches its end (or at end of
    input) with the rows counted so far, then ``update`` for each later row
    kept within the lateness, with the running count.  Rows whose frontier
    is at or past ``end + lateness`` are dropped.  The first emission of a
    window is always ``first``, even when a late row triggers it.
    """
    _, end = window_bounds(F.col(ts), size_seconds)
    d = with_frontier(df, order, ts, delay_seconds).withColumn("window_end", end)
    limit = F.unix_micros(F.col("window_end")) + _micros(lateness_seconds)
    d = d.where(F.col("frontier").isNull() |
                (F.unix_micros(F.col("frontier")) < limit))
    late = F.coalesce(F.col("frontier") >= F.col("window_end"), F.lit(False))
    group = [*keys, "window_end"]
    # On-time rows come first, so a late row's number is the count it brings about.
    counted = d.withColumn("_late", late).withColumn("_n", F.row_number().over(
        Window.partitionBy(*group).orderBy("_late", order))).withColumn(
        "_on_time", F.count_if(~F.col("_late")).over(Window.partitionBy(*group)))
    return counted.where((F.col("_n") == 1) | F.col("_late")).select(
        *group, F.when(F.col("_n") == 1, "first").otherwise("update").alias("kind"),
        F.when(F.col("_late"), F.col("_n")).otherwise(F.col("_on_time")).cast("long")
        .alias("count"))


def event_timers(df: DataFrame, keys: list[str], ts: str, offset_seconds: float) -> DataFrame:
    """Timers set ``offset`` after each row's time; equal key and time fire once."""
    fire = F.timestamp_micros(F.unix_micros(F.col(ts)) + _micros(offset_seconds))
    return df.select(*keys, fire.alias("fire_ts")).distinct()
