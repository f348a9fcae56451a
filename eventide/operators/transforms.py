"""Row-level transforms: flat maps, side outputs, per-task context, clocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def replicate_rows(df: DataFrame, copies: Column, copy_col: str = "copy") -> DataFrame:
    """Emit each row ``copies`` times (0 drops it), numbering copies from 1."""
    n = F.coalesce(copies, F.lit(0)).cast("int")
    return df.withColumn(copy_col, F.explode(F.sequence(F.lit(1), n))).where(n > 0)


def replicate_by_tag(df: DataFrame, tag: str, counts: dict[str, int]) -> DataFrame:
    """Flat map by exact tag value: ``counts[tag]`` copies, other tags none."""
    n = F.lit(0)
    for value, k in counts.items():
        n = F.when(F.col(tag) == value, F.lit(k)).otherwise(n)
    return replicate_rows(df, n)


def co_flat_map(left: DataFrame, right: DataFrame, left_copies: int,
                right_copies: int, left_suffix: str, right_suffix: str,
                text: str = "text") -> DataFrame:
    """Two inputs, one output: each side replicated and suffixed its own way.

    Both inputs must have ``source``, ``source_id`` and ``value`` columns.
    """
    def side(df: DataFrame, copies: int, suffix: str) -> DataFrame:
        return replicate_rows(df, F.lit(copies)).select(
            "source", "source_id", "copy",
            F.concat(F.col("value"), F.lit(suffix)).alias(text))
    return side(left, left_copies, left_suffix).unionByName(
        side(right, right_copies, right_suffix))


def side_outputs(df: DataFrame, tags: dict[str, Column]) -> tuple[DataFrame, dict]:
    """Main output (every row unchanged) and one filtered output per tag."""
    return df, {tag: df.where(F.coalesce(pred, F.lit(False))) for tag, pred in tags.items()}


def map_with_task_context(df: DataFrame, schema: str,
                          fn: Callable[[pd.DataFrame, str], pd.DataFrame],
                          open_fn: Callable[[str], object] | None = None,
                          close_fn: Callable[[object], None] | None = None) -> DataFrame:
    """Map batches with per-task setup and teardown and the task's name.

    ``open_fn(task_name)`` runs once per task before the first batch,
    ``close_fn(resource)`` once after the last (also on failure), and
    ``fn(batch, task_name)`` maps each Arrow batch.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        ctx = TaskContext.get()
        name = (f"stage-{ctx.stageId()}-partition-{ctx.partitionId()}"
                f"-attempt-{ctx.attemptNumber()}") if ctx else "local"
        resource = open_fn(name) if open_fn else None
        try:
            for batch in batches:
                yield fn(batch, name)
        finally:
            if close_fn:
                close_fn(resource)
    return df.mapInPandas(run, schema)


def with_processing_time(df: DataFrame, out: str = "pt") -> DataFrame:
    """Add the machine clock at processing time (one value per query or micro-batch)."""
    return df.withColumn(out, F.current_timestamp())
