"""Run a streaming query over the available input, with a checkpoint.

Queries use ``Trigger.AvailableNow``: every file or offset present at start
is processed in bounded micro-batches, the watermark's trailing no-data
batch runs, and the query stops.  Running again with the same ``out_dir``
resumes from the checkpoint, which is how a stopped job restarts.  Sinks
are exactly-once: the Parquet file sink commits through its metadata log,
and ``foreachBatch`` writers overwrite a folder named by the batch id, so a
retried batch replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import shared_dir

# Progress reports of the latest run per output folder (this process only).
_PROGRESS: dict[str, list] = {}


def progress_of(out_dir: str) -> list:
    """Micro-batch progress reports of the latest run into ``out_dir``."""
    return _PROGRESS.get(out_dir, [])


def summarize_progress(reports: list) -> dict:
    """Rows, rows per second of processing, batches and peak state memory."""
    rows = sum(p.get("numInputRows", 0) for p in reports)
    millis = sum(p.get("durationMs", {}).get("triggerExecution", 0) for p in reports)
    state = max((sum(op.get("memoryUsedBytes", 0) for op in p.get("stateOperators", []))
                 for p in reports), default=0)
    return {"rows": rows, "batches": len(reports),
            "rows_per_sec": round(rows / (millis / 1000), 1) if millis else None,
            "state_bytes": state}


def run_available(df: DataFrame, out_dir: str, output_mode: str = "append",
                  foreach_batch: Callable[[DataFrame, int], None] | None = None,
                  timeout_seconds: float | None = None, query_name: str | None = None) -> str:
    """Process all available input into ``out_dir/data`` (or ``foreach_batch``).

    The checkpoint lives in ``out_dir/_checkpoint``.  Raises if the query
    fails, or does not finish within ``timeout_seconds`` if that is given (it is
    then stopped).
    """
    writer = (df.writeStream.outputMode(output_mode)
              .option("checkpointLocation", f"{out_dir}/_checkpoint"))
    if query_name:
        writer = writer.queryName(query_name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format("parquet").option("path", f"{out_dir}/data")
    query = writer.trigger(availableNow=True).start()
    try:
        finished = query.awaitTermination(timeout_seconds) if timeout_seconds else True
        if not timeout_seconds:
            query.awaitTermination()
    finally:
        _PROGRESS[out_dir] = list(query.recentProgress)
        if query.isActive:
            query.stop()
    if not finished:
        raise TimeoutError(f"streaming query did not finish in {timeout_seconds} s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return out_dir


def batch_folder_writer(out_dir: str, transform: Callable[[DataFrame], DataFrame]
                        | None = None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink: each micro-batch to ``out_dir/batch=<id>``.

    Overwriting the batch's own folder makes a retried batch idempotent.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
    return write


def read_batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """Everything written by :func:`batch_folder_writer` (with a ``batch`` column)."""
    try:
        return spark.read.schema(f"{schema}, batch long").parquet(out_dir)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], f"{schema}, batch long")
        raise


def frontier(spark: SparkSession, path: str, number: int) -> int | None:
    """Latest time, in microseconds, that micro-batches before ``number`` have seen."""
    return read_batches(spark, path, "latest long").where(F.col("batch") < number).agg(
        F.max("latest")).first()[0]


def move_frontier(spark: SparkSession, path: str, number: int, seen: int | None) -> int | None:
    """Store and return the latest time up to micro-batch ``number``, which has ``seen`` its own."""
    now = max((t for t in (frontier(spark, path, number), seen) if t is not None), default=None)
    spark.createDataFrame([(now,)], "latest long").write.mode("overwrite").parquet(f"{path}/batch={number}")
    return now


def work_dir(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or shared_dir(spark, name)
