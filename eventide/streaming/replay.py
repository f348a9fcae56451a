"""Patterns, deadlines and matches on streams: each is its batch job, run in event-time order.

See :mod:`eventide.streaming.ordered`.  What a job carries from one piece to the
next is a few rows a key: the last logins, the orders still waiting, the latest
gate commands.  Each function takes an ``out_dir`` to go on from, and with
``finish`` off stops after the data at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.joins import gate_by_control
from eventide.operators.ranking import top_n
from eventide.operators.rising import rising_alert
from eventide.operators.stateful import reconcile
from eventide.plans.logins import failed_login_runs
from eventide.plans.orders import order_timeouts, payment_deadline
from eventide.sources.tables import stream_table
from eventide.streaming.ordered import OrderedJob, at, run_ordered

SECOND = 1_000_000


def _earlier(ts: str, seconds: float):
    return F.timestamp_micros(F.unix_micros(ts) - int(seconds * SECOND))


def login_fail_job(within: float = 5.0, steps: int = 3) -> OrderedJob:
    """Runs of failed logins; each user's last rows are carried as long as a run can go on."""
    def carry(rows: DataFrame, _, until: int) -> DataFrame:
        recent = rows.where(F.col("ts") > at(until - int(within * SECOND)))
        return top_n(recent, ["user_id"], [F.desc("ts"), F.desc("seq")], steps - 1)
    return OrderedJob(lambda rows, _: failed_login_runs(rows, within, steps), "last_ts", carry)


def order_timeout_job(within: float = 5.0) -> OrderedJob:
    """Orders paid in time or not; creates whose time has not run out are carried."""
    def carry(_, still_open: DataFrame, until: int) -> DataFrame:
        return still_open.select("order_id", F.col("create_seq").alias("seq"), F.lit("create").alias("event_type"),
                                 _earlier("ts", within).alias("ts"), F.lit(0).alias("_input"))
    return OrderedJob(lambda rows, _: order_timeouts(rows, within), "ts", carry)


def payment_deadline_job(deadline: float = 15.0, retention: float | None = None) -> OrderedJob:
    """Paid and unpaid orders; each order's first create and first payment are carried.

    They are forgotten ``retention`` seconds after the later one if that is
    given.  A payment after that counts as the order's first again.
    """
    def carry(rows: DataFrame, _, until: int) -> DataFrame:
        events = rows.where(F.col("event_type").isin("create", "pay"))
        first = top_n(events, ["order_id", "event_type"], [F.asc("ts"), F.asc("seq")], 1)
        if retention is None:
            return first
        last = F.max("ts").over(Window.partitionBy("order_id"))  # two rows at most
        return first.withColumn("_last", last).where(F.col("_last") > at(until - int(retention * SECOND)))
    return OrderedJob(lambda rows, _: payment_deadline(rows, deadline), "ts", carry)


def reconcile_job(tolerance: float = 5.0) -> OrderedJob:
    """Pay events (input 0) matched with payments (input 1); rows still waiting are carried."""
    def find(rows: DataFrame, until: int) -> DataFrame:
        return reconcile(rows.where("_input = 0"), rows.where("_input = 1"), "order_id", "ts", "seq", tolerance)

    def carry(_, still_open: DataFrame, until: int) -> DataFrame:
        return still_open.select("order_id", F.coalesce("order_seq", "payment_seq").alias("seq"),
                                 _earlier("ts", tolerance).alias("ts"),
                                 F.col("order_seq").isNull().cast("int").alias("_input"))
    return OrderedJob(find, "ts", carry)


def rising_alert_job(duration: float = 1.0) -> OrderedJob:
    """Alerts on rising temperatures; each sensor's last reading and its armed timer are carried.

    A timer is carried as two made-up readings that arm it again: one far below
    the last temperature and one equal to it, at the time it was armed.
    """
    def carry(rows: DataFrame, still_open: DataFrame, until: int) -> DataFrame:
        used = rows.where(F.col("temperature").isNotNull())
        last = used.groupBy("sensor_id").agg(F.max(F.struct("ts", "seq", "temperature")).alias("last"))
        steps = F.array(F.struct(F.lit(-2**63).alias("seq"), F.lit(float("-inf")).alias("temperature")),
                        F.struct(F.lit(-2**63 + 1).alias("seq"), F.col("last_temperature").alias("temperature")))
        armed = still_open.select("sensor_id", _earlier("alert_ts", duration).alias("ts"),
                                  F.explode(steps).alias("step"))
        return (last.select("sensor_id", "last.*").unionByName(armed.select("sensor_id", "ts", "step.*"))
                .withColumn("_input", F.lit(0)))
    return OrderedJob(lambda rows, _: rising_alert(rows, "sensor_id", "ts", "seq", "temperature", duration),
                      "alert_ts", carry)


def gate_job() -> OrderedJob:
    """Readings (input 0) that pass while a command (input 1) holds their gate open.

    Commands are carried until their gate closes, and of the others each
    sensor's latest one and the one that closed last.
    """
    def find(rows: DataFrame, until: int) -> DataFrame:
        return gate_by_control(rows.where("_input = 0").select("seq", "sensor_id", "ts", "temperature"),
                               rows.where("_input = 1"), "sensor_id", "ts", "seq", "ts", "duration_ms")

    def carry(rows: DataFrame, _, until: int) -> DataFrame:
        commands = rows.where("_input = 1 AND duration_ms > 0").withColumn(
            "_close", F.timestamp_micros(F.unix_micros("ts") + F.col("duration_ms") * 1000))
        closed = commands.where(F.col("_close") <= at(until))
        latest = [top_n(closed, ["sensor_id"], [F.desc(c), F.desc("seq")], 1).drop("rank")
                  for c in ("ts", "_close")]
        return commands.where(F.col("_close") > at(until)).union(latest[0]).union(latest[1])
    return OrderedJob(find, "ts", carry)


def login_fail_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                      finish: bool = True) -> DataFrame:
    """Three failed logins of a user in a row within five seconds."""
    return run_ordered(spark, [stream_table(spark, root, "login_events")], login_fail_job(),
                       "login_fail_stream", 30.0, out_dir=out_dir, finish=finish)


def login_fail_repeated_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                               finish: bool = True) -> DataFrame:
    """Three failed logins of a user within five seconds, other events between them or not."""
    fails = stream_table(spark, root, "login_events").where(F.col("event_type") == "fail")
    return run_ordered(spark, [fails], login_fail_job(), "login_fail_repeated_stream", 30.0,
                       out_dir=out_dir, finish=finish)


def order_timeout_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                         finish: bool = True) -> DataFrame:
    """Orders paid in time, and orders whose time ran out."""
    return run_ordered(spark, [stream_table(spark, root, "order_events")], order_timeout_job(),
                       "order_timeout_stream", 60.0, out_dir=out_dir, finish=finish)


def order_payment_deadline_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                                  finish: bool = True, retention: float | None = None) -> DataFrame:
    """Orders with their first payment or missed deadline; see :func:`payment_deadline_job`."""
    return run_ordered(spark, [stream_table(spark, root, "order_events")],
                       payment_deadline_job(retention=retention), "order_payment_deadline_stream",
                       60.0, out_dir=out_dir, finish=finish)


def sensor_rising_alert_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                               finish: bool = True) -> DataFrame:
    """Sensors whose temperature keeps rising."""
    return run_ordered(spark, [stream_table(spark, root, "sensor_readings")], rising_alert_job(),
                       "sensor_rising_alert_stream", 60.0, out_dir=out_dir, finish=finish)


def order_payment_reconcile_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                                   finish: bool = True) -> DataFrame:
    """Payments of orders matched with what the payment provider reports."""
    pays = stream_table(spark, root, "order_events").where(F.col("event_type") == "pay")
    inputs = [s.select("order_id", "seq", "ts") for s in (pays, stream_table(spark, root, "payment_events"))]
    return run_ordered(spark, inputs, reconcile_job(), "order_payment_reconcile_stream", 60.0,
                       out_dir=out_dir, finish=finish)


def sensor_gate_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                       finish: bool = True) -> DataFrame:
    """Readings that pass while a command holds their sensor's gate open."""
    return run_ordered(spark, [stream_table(spark, root, "sensor_readings"),
                               stream_table(spark, root, "gate_commands")], gate_job(),
                       "sensor_gate_stream", 60.0, out_dir=out_dir, finish=finish)
