"""Tumbling and sliding event-time windows.

Windows are epoch-aligned and half-open ``[start, end)``.  Tumbling windows
use ``F.window`` directly (one window per row, no fan-out).  Sliding windows
are computed from *panes*: rows are first counted per key and slide-sized
pane (a map-side partial aggregate, so the raw rows are never multiplied),
and each pane total is then added to the ``size / slide`` windows that
contain it.  The fan-out therefore applies to distinct ``(key, pane)``
pairs, not to raw rows, which matters when one hot key holds a large share
of the input, and it happens where a key's panes already are together, so
it is never shuffled.

A ranking needs only the largest counts of each window.  Given ``top``, panes
of keys that are too rare around that time to be among them are left out
before the fan-out, so most rows are never multiplied at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import whole_steps, window_bounds


def _micros(seconds: float) -> int:
    return int(round(seconds * 1_000_000))


def _duration(seconds: float) -> str:
    return f"{_micros(seconds)} microseconds"


def tumbling_agg(df: DataFrame, keys: list[str], ts: str, size_seconds: float,
                 aggs: list[Column]) -> DataFrame:
    """Aggregate per key and tumbling window; adds ``window_start``/``window_end``."""
    w = F.window(F.col(ts), _duration(size_seconds))
    return (df.groupBy(*keys, w.alias("_w")).agg(*aggs)
            .withColumn("window_start", F.col("_w.start"))
            .withColumn("window_end", F.col("_w.end")).drop("_w"))


def tumbling_count(df: DataFrame, keys: list[str], ts: str, size_seconds: float,
                   name: str = "count") -> DataFrame:
    return tumbling_agg(df, keys, ts, size_seconds, [F.count(F.lit(1)).alias(name)])


def pane_count(df: DataFrame, keys: list[str], ts: str, slide_seconds: float) -> DataFrame:
    """Rows ``n`` per key and ``pane``; pane ``p`` covers ``[p*slide, (p+1)*slide)``."""
    pane = whole_steps(F.unix_micros(F.col(ts)), _micros(slide_seconds))
    return df.groupBy(*keys, pane.alias("pane")).agg(F.count(F.lit(1)).alias("n"))


def _contenders(dealt: DataFrame, keys: list[str], per_window: int, top: int,
                owned: Column) -> DataFrame:
    """Panes whose key may be among the ``top`` largest counts of a window over them.

    A key's count in the window that ends with a pane is exact, so the
    ``top``-th largest of these counts is a floor for that window.  No window
    over a pane counts more of its key than the panes less than a window away
    hold; when that is below the floors of all these windows, the pane can go.
    ``owned`` is true on one copy of each pane, the one with all panes before it.
    """
    near = Window.partitionBy(*keys, "_part").orderBy("pane")
    reach = per_window - 1
    # How many keys have which count: a few rows for each pane.
    counts = (dealt.select("pane", owned.alias("_owned"),
                           F.sum("n").over(near.rangeBetween(-reach, 0)).alias("_count"))
              .where("_owned").groupBy("pane", "_count").agg(F.count(F.lit(1)).alias("_keys")))
    as_many = F.sum("_keys").over(Window.partitionBy("pane").orderBy(F.desc("_count")))
    floors = counts.withColumn("_as_many", as_many).groupBy("pane").agg(
        F.max(F.when(F.col("_as_many") >= top, F.col("_count"))).alias("_floor"))
    # The lowest floor of the windows over a pane; 0 when one of them has none.
    lowest = F.when(F.count("_floor") == per_window, F.min("_floor")).otherwise(0)
    needed = (floors.select("_floor", F.explode(F.sequence(F.col("pane") - reach, F.col("pane")))
                            .alias("pane")).groupBy("pane").agg(lowest.alias("_needed")))
    around = dealt.withColumn("_around", F.sum("n").over(near.rangeBetween(-reach, reach)))
    # One row for each pane, whatever the number of keys.
    return (around.join(F.broadcast(needed), "pane").where("_around >= _needed")
            .drop("_around", "_needed"))


def add_panes(panes: DataFrame, keys: list[str], per_window: int, name: str = "count",
              top: int | None = None) -> DataFrame:
    """Totals per key and sliding window of ``per_window`` panes: ``keys, end, <name>``.

    ``end`` is the pane behind the window's last one.  ``panes`` holds ``keys,
    pane, n``.  They are dealt by key and stretch of time, so a key with a long
    history is spread over tasks; a pane near a border goes to both stretches.
    With ``top``, each window's ``top`` largest totals (and all equal to them)
    are there and right; smaller ones may be missing or too small.
    """
    stretch = 16 * per_window
    first, last, part = F.col("pane") + 1, F.col("pane") + per_window, F.col("_part")
    dealt = panes.withColumn("_part", F.explode(F.sequence(
        whole_steps(first, stretch), whole_steps(last, stretch)))).repartition(*keys, "_part")
    if top is not None:
        dealt = _contenders(dealt, keys, per_window, top, whole_steps(first, stretch) == part)
    ends = F.sequence(F.greatest(first, part * stretch), F.least(last, (part + 1) * stretch - 1))
    return (dealt.withColumn("end", F.explode(ends)).groupBy(*keys, "_part", "end")
            .agg(F.sum("n").alias(name)).drop("_part"))


def sliding_count(df: DataFrame, keys: list[str], ts: str, size_seconds: float,
                  slide_seconds: float, name: str = "count", top: int | None = None) -> DataFrame:
    """Rows per key and sliding window; returns ``keys, window_end, <name>``.

    Requires ``size`` to be a whole multiple of ``slide``.  With ``top``, only
    each window's ``top`` largest counts are sure to be there (see :func:`add_panes`).
    """
    size_us, slide_us = _micros(size_seconds), _micros(slide_seconds)
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    counts = add_panes(pane_count(df, keys, ts, slide_seconds), keys, size_us // slide_us, name, top)
    return counts.select(*keys, F.timestamp_micros(F.col("end") * slide_us).alias("window_end"), name)


def window_fold(df: DataFrame, keys: list[str], ts: str, size_seconds: float,
                aggs: list[Column], finish: list[Column] | None = None) -> DataFrame:
    """Incremental window aggregate with an optional finisher.

    ``aggs`` are mergeable aggregate columns (Spark plans them as partial
    plus final, so no window's rows meet in one task); ``finish`` columns
    may read the aggregates, the keys and ``window_start``/``window_end``.
    """
    out = tumbling_agg(df, keys, ts, size_seconds, aggs)
    return out.select(*finish) if finish else out


def window_apply(df: DataFrame, keys: list[str], ts: str, size_seconds: float,
                 fn, schema: str) -> DataFrame:
    """Hand all rows of one key and tumbling window to ``fn(pandas.DataFrame)``.

    The group is one key's rows within one window, so its size is bounded
    by the window length times the key's rate.  Prefer :func:`window_fold`
    whenever the result is an aggregate.
    """
    start, end = window_bounds(F.col(ts), size_seconds)
    return (df.withColumn("window_start", start).withColumn("window_end", end)
            .groupBy(*keys, "window_start").applyInPandas(fn, schema))
