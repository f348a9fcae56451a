"""How late rows arrive, to choose the watermark delay of a stream."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.lateness import with_frontier
from eventide.sources.tables import TABLE_SCHEMAS, read_table

EVENT_TABLES = ["user_behavior", "sensor_readings", "login_events", "order_events",
                "payment_events", "marketing_events"]
DELAYS = [0, 5, 30, 60, 600, 3600]


def late_rows_by_delay(rows: DataFrame, order: str, ts: str, delays: list[int]) -> DataFrame:
    """Rows more than 1 ms behind the frontier under each delay (in seconds).

    One pass finds the frontier and counts for all delays.  A table without
    rows gives none.
    """
    seen = with_frontier(rows.select(order, ts), order, ts, 0.0)
    behind = F.unix_micros("frontier") - F.unix_micros(ts) - 1000
    counts = seen.agg(F.count(F.lit(1)).alias("total_rows"), *[
        F.count_if(behind > delay * 1_000_000).alias(f"late_{delay}") for delay in delays])
    lines = F.array(*[F.struct(F.lit(delay).cast("long").alias("delay_seconds"), "total_rows",
                               F.col(f"late_{delay}").alias("late_rows")) for delay in delays])
    return counts.where("total_rows > 0").select(F.inline(lines))


def watermark_delay_report(spark: SparkSession, root: str) -> DataFrame:
    """Late rows of each event table under several watermark delays."""
    reports = [late_rows_by_delay(read_table(spark, root, table), TABLE_SCHEMAS[table][0].name,
                                  "ts", DELAYS).select(F.lit(table).alias("source"), "*")
               for table in EVENT_TABLES]
    return reduce(DataFrame.unionByName, reports)


WATERMARK_DELAY_REPORT_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS source, delay AS delay_seconds, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE epoch_us(ts) < frontier - delay * 1000000 - 1000) AS late_rows
FROM (SELECT ts, MAX(epoch_us(ts)) OVER (ORDER BY {TABLE_SCHEMAS[table][0].name}
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier FROM {table}) f,
     (SELECT UNNEST({DELAYS})::BIGINT AS delay) d
GROUP BY delay""" for table in EVENT_TABLES)
