"""Written tables, and places of rows in an order that no single task sees whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import shared_dir


def saved(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new table in the shared folder, and read from it."""
    folder = shared_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def with_rank(rows: DataFrame, order: list[Column], groups: list[str] = [],
              name: str = "rank") -> DataFrame:
    """Add each row's place, from 0, in ``order`` among the rows of its group.

    Tasks take ranges of the whole order, so a group that holds most rows is
    spread over many.  What a task needs to know of the others is one number a
    group for each range, a table as long as there are ranges and groups.
    ``groups`` columns are not null.  Equal rows get different places.  ``rows``
    should be cheap to read: they are read twice.
    """
    by = [*map(F.col, groups), *order, F.col("_tie")]
    placed = saved(rows.withColumn("_tie", F.monotonically_increasing_id())
                   .repartitionByRange(*by).sortWithinPartitions(*by).drop("_tie")
                   .withColumn("_at", F.monotonically_increasing_id()), "ordered")
    placed = placed.withColumn("_range", F.shiftright("_at", 33))
    earlier = (Window.partitionBy(*groups).orderBy("_range")
               .rowsBetween(Window.unboundedPreceding, -1))
    runs = (placed.groupBy(*groups, "_range")
            .agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
            .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))))
    return (placed.join(saved(runs, "ranges"), [*groups, "_range"])
            .withColumn(name, F.col("_at") - F.col("_first") + F.col("_before"))
            .drop("_at", "_range", "_first", "_rows", "_before"))
