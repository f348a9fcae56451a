"""Message topics: publish text values and read them back, batch or stream.

A topic is named by settings.  ``{"format": "kafka", "servers": ..., "topic":
...}`` uses Spark's Kafka source and sink (the connector must be on the
classpath).  ``{"format": "folder", "path": ...}`` keeps messages as Parquet
files in a shared folder: a stand-in for development clusters without a
broker, with the same one row per message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _kafka_options(settings: dict) -> dict:
    opts = {"kafka.bootstrap.servers": settings["servers"]}
    opts.update({k: v for k, v in settings.items()
                 if k.startswith("kafka.") and k != "kafka.bootstrap.servers"})
    return opts


def publish(values: DataFrame, settings: dict, value: str = "value") -> None:
    """Publish each row's ``value`` as one message with no key."""
    msgs = values.select(F.col(value).cast("string").alias("value"))
    if settings["format"] == "kafka":
        (msgs.write.format("kafka").options(**_kafka_options(settings))
         .option("topic", settings["topic"]).save())
    else:
        msgs.write.mode("append").parquet(settings["path"])


def publish_once(values: DataFrame, settings: dict, spark: SparkSession,
                 value: str = "value") -> None:
    """Publish only values not already in the topic, so a retried run adds nothing.

    Meant for topics of distinct messages (one report per window).
    """
    msgs = values.select(F.col(value).cast("string").alias("value")).distinct()
    existing = read_messages(spark, settings)
    publish(msgs.join(existing, "value", "left_anti"), settings)


def read_messages(spark: SparkSession, settings: dict) -> DataFrame:
    """All messages currently in the topic as ``value`` strings."""
    if settings["format"] == "kafka":
        return (spark.read.format("kafka").options(**_kafka_options(settings))
                .option("subscribe", settings["topic"])
                .option("startingOffsets", "earliest").load()
                .select(F.col("value").cast("string").alias("value")))
    try:
        return spark.read.schema("value string").parquet(settings["path"])
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], "value string")
        raise


def subscribe(spark: SparkSession, settings: dict, starting: str = "earliest") -> DataFrame:
    """The topic as a stream of ``position, value`` rows.

    Kafka positions are offsets within a partition; offsets are tracked in
    the consuming query's checkpoint.
    """
    if settings["format"] == "kafka":
        raw = (spark.readStream.format("kafka").options(**_kafka_options(settings))
               .option("subscribe", settings["topic"])
               .option("startingOffsets", starting).load())
        return raw.select(F.col("offset").alias("position"),
                          F.col("value").cast("string").alias("value"))
    return spark.readStream.schema("value string").parquet(settings["path"]).select(
        F.lit(None).cast("long").alias("position"), "value")
