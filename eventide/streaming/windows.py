"""Windowed aggregates over streams, emitted once per window in append mode.

A watermark bounds state: a window is emitted once the watermark passes
its end and its state is dropped.  Rankings cannot run on a stream, so they
are made per micro-batch inside ``foreachBatch``, from stored pane counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ranking import top_n
from eventide.operators.windows import add_panes, pane_count
from eventide.streaming.runner import (
    frontier, move_frontier, read_batches, run_available, work_dir,
)


def _dur(seconds: float) -> str:
    return f"{int(round(seconds * 1_000_000))} microseconds"


def window_aggregate(stream: DataFrame, keys: list[str], ts: str, size: float,
                     delay: float, aggs: list, slide: float | None = None) -> DataFrame:
    """Per key and (tumbling or sliding) window; columns ``window_start/end``."""
    w = F.window(F.col(ts), _dur(size), _dur(slide) if slide else None)
    return (stream.withWatermark(ts, _dur(delay))
            .groupBy(*keys, w.alias("_w")).agg(*aggs)
            .withColumn("window_start", F.col("_w.start"))
            .withColumn("window_end", F.col("_w.end")).drop("_w"))


def run_windowed(spark: SparkSession, agg: DataFrame, name: str, columns: list[str],
                 out_dir: str | None = None) -> DataFrame:
    """Run an append-mode aggregate to the end of input; return what it emitted."""
    out = work_dir(spark, name, out_dir)
    run_available(agg.select(*columns), out)
    return spark.read.parquet(f"{out}/data")


def run_ranked(spark: SparkSession, rows: DataFrame, name: str, key: str, n: int, size: float,
               slide: float, delay: float = 0.0, out_dir: str | None = None) -> DataFrame:
    """The ``n`` most frequent keys of each sliding window: ``window_end, key, count, rank``.

    A window is emitted once, when the latest time less ``delay`` has reached its
    end; rows that come later no longer count in it.  What is kept between
    micro-batches is a count for each key and slide-sized pane.
    """
    out, key_type = work_dir(spark, name, out_dir), dict(rows.dtypes)[key]
    slide_us, delay_us, per_window = (int(round(x)) for x in (slide * 1e6, delay * 1e6, size / slide))

    def write(batch: DataFrame, number: int) -> None:
        session, used = batch.sparkSession, batch.persist()
        pane_count(used, [key], "ts", slide).write.mode("overwrite").parquet(f"{out}/panes/batch={number}")
        before = frontier(session, f"{out}/clock", number)
        now = move_frontier(session, f"{out}/clock", number, used.agg(F.max(F.unix_micros("ts"))).first()[0])
        used.unpersist()
        if now is None:
            return
        last = (now - delay_us) // slide_us
        panes = read_batches(session, f"{out}/panes", f"{key} {key_type}, pane long, n long").where(
            (F.col("batch") <= number) & (F.col("pane") < last))
        closed = F.col("end") <= last
        if before is not None:
            emitted = (before - delay_us) // slide_us
            panes, closed = panes.where(F.col("pane") > emitted - per_window), closed & (F.col("end") > emitted)
        counts = add_panes(panes.groupBy(key, "pane").agg(F.sum("n").alias("n")), [key], per_window,
                           top=n)
        top_n(counts.where(closed), ["end"], [F.desc("count"), F.asc(key)], n).select(
            F.timestamp_micros(F.col("end") * slide_us).alias("window_end"), key, "count", "rank").write.mode(
            "overwrite").parquet(f"{out}/ranked/batch={number}")
    run_available(rows.select(key, "ts"), out, foreach_batch=write)
    return read_batches(spark, f"{out}/ranked", f"window_end timestamp, {key} {key_type}, count long, "
                                                "rank long").drop("batch")
