"""App-marketing jobs: actions per channel and behavior, totals per window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.windows import tumbling_count
from eventide.sources.tables import read_table

UNINSTALL = "UNINSTALL"


def counted_actions(events: DataFrame) -> DataFrame:
    """Marketing actions other than uninstalls (compared exactly)."""
    return events.where(F.col("behavior") != UNINSTALL)


def channel_counts_of(events: DataFrame, size: float = 5.0) -> DataFrame:
    rows = counted_actions(events).select("channel", "behavior", "ts")
    return tumbling_count(rows, ["channel", "behavior"], "ts", size).select(
        "channel", "behavior", "count", "window_end")


def channel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Actions per channel and behavior per five-second window, uninstalls excluded."""
    return channel_counts_of(read_table(spark, root, "marketing_events"))


def marketing_totals(spark: SparkSession, root: str) -> DataFrame:
    """Actions per five-second window, uninstalls excluded."""
    rows = counted_actions(read_table(spark, root, "marketing_events")).select("ts")
    return tumbling_count(rows, [], "ts", 5.0).select("count", "window_end")


CHANNEL_COUNTS_SQL = """
SELECT channel, behavior, COUNT(*) AS count,
       make_timestamp((epoch_us(ts) // 5000000 + 1) * 5000000) AS window_end
FROM marketing_events WHERE behavior <> 'UNINSTALL' GROUP BY channel, behavior, window_end
"""
MARKETING_TOTALS_SQL = """
SELECT COUNT(*) AS count, make_timestamp((epoch_us(ts) // 5000000 + 1) * 5000000) AS window_end
FROM marketing_events WHERE behavior <> 'UNINSTALL' GROUP BY window_end
"""
