"""Sensor monitoring jobs: window statistics, alerts, gating, user functions."""

from __future__ import annotations

import logging
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import register_string_hash
from eventide.functions.time import window_bounds
from eventide.operators.joins import gate_by_control
from eventide.operators.ranking import top_n
from eventide.operators.rising import rising_alert
from eventide.operators.sequence import (
    position_bucket, previous_row, running_agg, running_count, time_bucket, time_bucket_seconds,
)
from eventide.operators.stateful import retract_changelog
from eventide.operators.thinning import thin
from eventide.operators.transforms import (
    map_with_task_context, side_outputs, with_processing_time,
)
from eventide.operators.udfs import register_mean_udaf, udaf_mean
from eventide.operators.windows import tumbling_agg, tumbling_count
from eventide.sources.tables import read_table

FREEZING = 32.0


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_readings")


def sensor_window_min(spark: SparkSession, root: str) -> DataFrame:
    """Lowest temperature per sensor per ten-second window."""
    r = readings(spark, root).select("sensor_id", "ts", "temperature")
    return tumbling_agg(r, ["sensor_id"], "ts", 10.0,
                        [F.min("temperature").alias("min_temperature")]).select(
        "sensor_id", "window_start", "window_end", "min_temperature")


def sensor_window_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature per sensor per five-second window, with its bounds."""
    r = readings(spark, root).select("sensor_id", "ts", "temperature")
    return tumbling_agg(r, ["sensor_id"], "ts", 5.0, [F.avg("temperature").alias("avg")]
                        ).select(F.col("sensor_id").alias("id"), "avg", "window_start",
                                 "window_end")


def sensor_window_min_max(spark: SparkSession, root: str) -> DataFrame:
    """Low and high temperature per sensor per five-second window."""
    r = readings(spark, root).select("sensor_id", "ts", "temperature")
    return tumbling_agg(r, ["sensor_id"], "ts", 5.0,
                        [F.min("temperature").alias("min"),
                         F.max("temperature").alias("max")]).select(
        F.col("sensor_id").alias("id"), "min", "max", "window_end")


def sensor_running_max(spark: SparkSession, root: str) -> DataFrame:
    """Per reading, the sensor's highest temperature so far in arrival order."""
    r = readings(spark, root)
    out = running_agg(r, ["sensor_id"], [F.col("seq")], F.col("temperature"), "max",
                      "max_so_far", position_bucket(r, "seq"))
    return out.select("seq", "sensor_id", "ts", "temperature", "max_so_far")


def low_temperature_outputs(r: DataFrame, threshold: float = FREEZING
                            ) -> tuple[DataFrame, DataFrame]:
    """Main output (every reading) and the alert side output (below threshold)."""
    main, sides = side_outputs(r, {"alert": F.col("temperature") < threshold})
    alerts = sides["alert"].withColumn(
        "alert", F.concat(F.lit("low temperature: "), F.col("sensor_id")))
    return main, alerts


def sensor_low_temp_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alert side output: readings strictly below freezing."""
    _, alerts = low_temperature_outputs(readings(spark, root))
    return alerts.select("seq", "sensor_id", "ts", "temperature", "alert")


def sensor_rising_alert(spark: SparkSession, root: str) -> DataFrame:
    """Alert when a sensor's temperature keeps rising for one second."""
    return rising_alert(readings(spark, root), "sensor_id", "ts", "seq", "temperature", 1.0)


def sensor_rising_alert_report(spark: SparkSession, root: str) -> DataFrame:
    """Alerts and the longest rising run of each sensor and hour, to tune the alert.

    A run goes from the first rise after a fall to the last reading before the
    next fall, and counts whole in the hour in which it starts.
    """
    r = readings(spark, root).where(F.col("temperature").isNotNull())
    order = [F.col("ts"), F.col("seq")]
    bucket = time_bucket("ts", time_bucket_seconds(r, "ts"))
    before = F.col("prev_temperature")
    steps = running_agg(previous_row(r, ["sensor_id"], order, ["temperature"], bucket),
                        ["sensor_id"], order, (F.col("temperature") < before).cast("long"),
                        "sum", "falls", bucket)
    runs = steps.groupBy("sensor_id", F.coalesce("falls", F.lit(0)).alias("falls")).agg(
        F.min(F.when(F.col("temperature") > before, F.col("ts"))).alias("start"),
        F.max("ts").alias("end")).where(F.col("start").isNotNull())

    def part(rows: DataFrame, ts: str, alerts: int, seconds: Column) -> DataFrame:
        return rows.select("sensor_id", window_bounds(F.col(ts), 3600.0)[0].alias("hour_start"),
                           F.lit(alerts).cast("long").alias("alerts"), seconds.alias("run"))
    length = (F.unix_micros("end") - F.unix_micros("start")) / 1_000_000
    parts = (part(r, "ts", 0, F.lit(0.0)).union(part(runs, "start", 0, length))
             .union(part(sensor_rising_alert(spark, root), "alert_ts", 1, F.lit(0.0))))
    return parts.groupBy("sensor_id", "hour_start").agg(
        F.sum("alerts").alias("alerts"), F.max("run").alias("longest_run_seconds"))


def sensor_gate(spark: SparkSession, root: str) -> DataFrame:
    """Readings that arrive while a control command holds their gate open."""
    commands = read_table(spark, root, "gate_commands")
    out = gate_by_control(readings(spark, root), commands, "sensor_id", "ts", "seq",
                          "ts", "duration_ms")
    return out.select("seq", "sensor_id", "ts", "temperature")


def sensor_top2(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's two highest temperatures, equal values kept as two rows."""
    r = readings(spark, root).where(F.col("temperature").isNotNull())
    out = top_n(r, ["sensor_id"], [F.desc("temperature"), F.asc("seq")], 2)
    return out.select("sensor_id", "temperature", "rank")


def sensor_thinning(spark: SparkSession, root: str, degrees: float = 1.0) -> DataFrame:
    """Readings worth storing: those at least ``degrees`` away from the sensor's last stored one."""
    r = readings(spark, root).select("seq", "sensor_id", "ts", "temperature")
    return thin(r, ["sensor_id"], ["ts", "seq"], "temperature", degrees,
                time_bucket("ts", time_bucket_seconds(r, "ts")))


def sensor_id_hash(spark: SparkSession, root: str, factor: int = 10,
                   view: str = "sensor_readings_view") -> DataFrame:
    """Registered SQL function: JVM string hash of each sensor id times ``factor``."""
    fn = register_string_hash(spark, "sensor_hash", factor)
    readings(spark, root).createOrReplaceTempView(view)
    return spark.sql(f"SELECT sensor_id, {fn}(sensor_id) AS hash_code "
                     f"FROM (SELECT DISTINCT sensor_id FROM {view})")


def sensor_count_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Retract/add changelog of each sensor's running reading count."""
    r = readings(spark, root).select("seq", "sensor_id")
    counted = running_count(r, ["sensor_id"], [F.col("seq")], "_n",
                            position_bucket(r, "seq"))
    return retract_changelog(counted, "_n", ["seq", "sensor_id"])


CONTINUOUS_COUNT_SQL = """
SELECT sensor_id AS id, COUNT(*) AS count FROM {view}
WHERE sensor_id = 'sensor_1' GROUP BY sensor_id
"""


def continuous_count_frame(r: DataFrame, sensor: str = "sensor_1") -> DataFrame:
    return (r.where(F.col("sensor_id") == sensor).groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("sensor_id").alias("id"), "count"))


def sensor_continuous_count(spark: SparkSession, root: str,
                            view: str = "sensor_readings_view") -> DataFrame:
    """Readings of sensor_1, counted in SQL (the column-expression form agrees)."""
    readings(spark, root).createOrReplaceTempView(view)
    return spark.sql(CONTINUOUS_COUNT_SQL.format(view=view))


def sensor_continuous_count_frame(spark: SparkSession, root: str) -> DataFrame:
    return continuous_count_frame(readings(spark, root))


VIEW_QUERY_SQL = """
SELECT sensor_id AS id, temperature, seq FROM {view} WHERE sensor_id = 'sensor_1'
"""


def view_query_frame(r: DataFrame) -> DataFrame:
    return r.select(F.col("sensor_id").alias("id"), "temperature", "seq").where(
        F.col("id") == "sensor_1")


def sensor_view_query(spark: SparkSession, root: str,
                      view: str = "sensor_readings_view") -> DataFrame:
    """Field pick and filter in SQL over a registered view."""
    readings(spark, root).createOrReplaceTempView(view)
    return spark.sql(VIEW_QUERY_SQL.format(view=view))


def sensor_view_query_frame(spark: SparkSession, root: str) -> DataFrame:
    return view_query_frame(readings(spark, root))


TUMBLE_COUNT_SQL = """
SELECT sensor_id AS id, COUNT(*) AS count, window.start AS window_start,
       window.end AS window_end
FROM {view} GROUP BY sensor_id, window(ts, '10 seconds')
"""


def sensor_tumble_count_sql(spark: SparkSession, root: str,
                            view: str = "sensor_readings_view") -> DataFrame:
    """Readings per sensor per ten-second window, as a SQL group window."""
    readings(spark, root).createOrReplaceTempView(view)
    return spark.sql(TUMBLE_COUNT_SQL.format(view=view))


def sensor_tumble_count_frame(spark: SparkSession, root: str) -> DataFrame:
    r = readings(spark, root)
    return tumbling_count(r, ["sensor_id"], "ts", 10.0).select(
        F.col("sensor_id").alias("id"), "count", "window_start", "window_end")


AVG_UDAF_SQL = """
SELECT sensor_id, {finish}(st) AS avg FROM (
  SELECT sensor_id, {state}(temperature) AS st FROM {view}
  GROUP BY sensor_id, part
) partial GROUP BY sensor_id
"""


def sensor_avg_udaf(spark: SparkSession, root: str,
                    view: str = "sensor_readings_view") -> DataFrame:
    """Mean temperature per sensor through the registered two-phase aggregate.

    The view carries ``part``, a bounded range of arrival positions, so the
    partial phase never gathers a whole sensor in one call.
    """
    state, finish = register_mean_udaf(spark)
    r = readings(spark, root)
    r.withColumn("part", position_bucket(r, "seq")).createOrReplaceTempView(view)
    return spark.sql(AVG_UDAF_SQL.format(state=state, finish=finish, view=view))


def sensor_avg_udaf_frame(spark: SparkSession, root: str) -> DataFrame:
    r = readings(spark, root)
    return udaf_mean(r, ["sensor_id"], "temperature", position_bucket(r, "seq"))


def _tag_task(batch: pd.DataFrame, task: str) -> pd.DataFrame:
    return batch.assign(task=task)


def _log_start(task: str) -> str:
    logging.getLogger(__name__).info("%s starts", task)
    return task


def _log_end(task: str) -> None:
    logging.getLogger(__name__).info("%s ends", task)


def sensor_task_map(spark: SparkSession, root: str, setup: Callable[[str], object] = _log_start,
                    teardown: Callable[[object], None] = _log_end) -> DataFrame:
    """Each reading tagged with the name of the task that processed it.

    ``setup(task)`` runs once before a task's first row and ``teardown`` with
    its result after the last one; by default they log the task.
    """
    r = readings(spark, root)
    return map_with_task_context(
        r, "seq long, sensor_id string, ts timestamp, temperature double, task string",
        _tag_task, setup, teardown)


def processing_time_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with the machine clock at processing time as ``pt``."""
    return with_processing_time(readings(spark, root))


_TS = "make_timestamp(epoch_us(ts))"
SENSOR_WINDOW_MIN_SQL = """
SELECT sensor_id, make_timestamp(epoch_us(ts) // 10000000 * 10000000) AS window_start,
       make_timestamp((epoch_us(ts) // 10000000 + 1) * 10000000) AS window_end,
       MIN(temperature) AS min_temperature
FROM sensor_readings GROUP BY ALL
"""
SENSOR_WINDOW_AVG_SQL = """
SELECT sensor_id AS id, AVG(temperature) AS avg,
       make_timestamp(epoch_us(ts) // 5000000 * 5000000) AS window_start,
       make_timestamp((epoch_us(ts) // 5000000 + 1) * 5000000) AS window_end
FROM sensor_readings GROUP BY sensor_id, window_start, window_end
"""
SENSOR_WINDOW_MIN_MAX_SQL = """
SELECT sensor_id AS id, MIN(temperature) AS min, MAX(temperature) AS max,
       make_timestamp((epoch_us(ts) // 5000000 + 1) * 5000000) AS window_end
FROM sensor_readings GROUP BY sensor_id, window_end
"""
SENSOR_RUNNING_MAX_SQL = f"""
SELECT seq, sensor_id, {_TS} AS ts, temperature,
       MAX(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS max_so_far
FROM sensor_readings
"""
SENSOR_LOW_TEMP_ALERTS_SQL = f"""
SELECT seq, sensor_id, {_TS} AS ts, temperature, 'low temperature: ' || sensor_id AS alert
FROM sensor_readings WHERE temperature < 32.0
"""
SENSOR_TOP2_SQL = """
SELECT sensor_id, temperature, rank FROM (
  SELECT sensor_id, temperature,
         ROW_NUMBER() OVER (PARTITION BY sensor_id ORDER BY temperature DESC, seq) AS rank
  FROM sensor_readings WHERE temperature IS NOT NULL
) r WHERE rank <= 2
"""
SENSOR_COUNT_CHANGELOG_SQL = """
WITH c AS (
  SELECT seq, sensor_id, ROW_NUMBER() OVER (PARTITION BY sensor_id ORDER BY seq) AS n
  FROM sensor_readings
)
SELECT seq, sensor_id, true AS is_add, n AS count FROM c
UNION ALL
SELECT seq, sensor_id, false, n - 1 FROM c WHERE n > 1
"""
SENSOR_CONTINUOUS_COUNT_SQL = CONTINUOUS_COUNT_SQL.format(view="sensor_readings")
SENSOR_VIEW_QUERY_SQL = VIEW_QUERY_SQL.format(view="sensor_readings")
SENSOR_TUMBLE_COUNT_SQL = """
SELECT sensor_id AS id, COUNT(*) AS count,
       make_timestamp(epoch_us(ts) // 10000000 * 10000000) AS window_start,
       make_timestamp((epoch_us(ts) // 10000000 + 1) * 10000000) AS window_end
FROM sensor_readings GROUP BY sensor_id, window_start, window_end
"""
SENSOR_AVG_SQL = """
SELECT sensor_id, AVG(temperature) AS avg FROM sensor_readings GROUP BY sensor_id
"""
SENSOR_GATE_SQL = f"""
WITH c AS (
  SELECT sensor_id, epoch_us(ts) AS open_us, epoch_us(ts) + duration_ms * 1000 AS close_us
  FROM gate_commands WHERE duration_ms > 0
), r AS (
  SELECT r.seq, r.sensor_id, r.ts, r.temperature,
         (SELECT MAX(open_us) FROM c WHERE c.sensor_id = r.sensor_id
                                       AND c.open_us <= epoch_us(r.ts)) AS last_open,
         (SELECT MAX(close_us) FROM c WHERE c.sensor_id = r.sensor_id
                                        AND c.close_us < epoch_us(r.ts)) AS last_close
  FROM sensor_readings r
)
SELECT seq, sensor_id, {_TS} AS ts, temperature FROM r
WHERE last_open IS NOT NULL AND (last_close IS NULL OR last_close < last_open)
"""
SENSOR_ID_HASH_SQL = """
WITH RECURSIVE ids AS (SELECT DISTINCT sensor_id FROM sensor_readings),
units AS (
  SELECT sensor_id, 0 AS i, CAST(0 AS HUGEINT) AS h FROM ids
  UNION ALL
  SELECT sensor_id, i + 1, (h * 31 + unicode(substr(sensor_id, i + 1, 1))) % 4294967296
  FROM units WHERE i < length(sensor_id)
), done AS (
  SELECT sensor_id, (h * 10) % 4294967296 AS h FROM units WHERE i = length(sensor_id)
)
SELECT sensor_id, CAST(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS INTEGER)
       AS hash_code
FROM done
"""
