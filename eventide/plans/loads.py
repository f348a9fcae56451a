"""Loads of raw lines into clean tables that can be repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.clickstream import SCAN_BEHAVIOR_SQL
from eventide.session import shared_dir
from eventide.sources.lines import parse_behavior_lines
from eventide.sources.tables import read_table

_EVENT = ["user_id", "item_id", "category_id", "behavior", "ts"]
_LOADED = ("line_no long, user_id long, item_id long, category_id long, behavior string, "
           "ts timestamp, day date")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


def load_behavior_days(lines: DataFrame, target: str) -> DataFrame:
    """Add clickstream lines to the table ``target/events``, split by day; return that table.

    An event is stored once, with the smallest ``line_no`` of its copies, whether
    they come in one load or in several.  Only days with events that are not
    stored yet, or not under so small a number, are written again.  Lines that
    do not parse go to ``target/quarantine``, once each.  A load that broke off
    is completed by running it again.
    """
    spark, events, rejected = lines.sparkSession, f"{target}/events", f"{target}/quarantine"
    parsed = parse_behavior_lines(lines)
    staged = shared_dir(spark, "behavior-load")
    (parsed.rows.groupBy(*_EVENT).agg(F.min("line_no").alias("line_no"))
     .withColumn("day", F.to_date(F.date_trunc("day", F.to_utc_timestamp("ts", F.current_timezone()))))
     .write.parquet(f"{staged}/new"))
    new = spark.read.parquet(f"{staged}/new")
    if _exists(spark, events):
        stored = spark.read.schema(_LOADED).parquet(events)
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in ("day", *_EVENT)]
        fresh = new.alias("new").join(stored.alias("old").where(F.col("old.day").isin(
            [r["day"] for r in new.select("day").distinct().collect()])), [
            *same, F.col("old.line_no") <= F.col("new.line_no")], "left_anti")
        days = [r["day"] for r in fresh.select("day").distinct().collect()]
        new = new.where(F.col("day").isin(days)).unionByName(stored.where(F.col("day").isin(days)))
    # Written aside first: the days to replace are also read.
    (new.groupBy("day", *_EVENT).agg(F.min("line_no").alias("line_no")).write.parquet(f"{staged}/days"))
    (spark.read.parquet(f"{staged}/days").repartition("day", F.pmod(F.hash("line_no"), F.lit(8)))
     .write.partitionBy("day").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(events))
    bad = parsed.rejects
    if _exists(spark, rejected):
        bad = bad.join(spark.read.schema(bad.schema).parquet(rejected), "line_no", "left_anti")
    bad.write.mode("append").parquet(rejected)
    return spark.read.schema(_LOADED).parquet(events)


def behavior_daily_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The raw clickstream as a clean table split by day, every event once."""
    table = load_behavior_days(read_table(spark, root, "behavior_lines"),
                               target or shared_dir(spark, "behavior-days"))
    return table.select("line_no", "day", *_EVENT)


BEHAVIOR_DAILY_LOAD_SQL = f"""
SELECT MIN(line_no) AS line_no, CAST(ts AS DATE) AS day, user_id, item_id, category_id, behavior, ts
FROM ({SCAN_BEHAVIOR_SQL}) s GROUP BY ALL
"""
