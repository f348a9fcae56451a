"""Keyed stream jobs over several micro-batches, with a stop in between."""

import os

import pytest
from pyspark.sql import functions as F

from eventide.operators.machines import Machine
from eventide.operators.sequence import position_bucket, time_bucket_seconds
from eventide.plans import clickstream, logins, orders, sensors
from eventide.sources.tables import TABLE_SCHEMAS
from eventide.streaming import jobs, replay
from eventide.streaming.ordered import run_machine


ORDERED = {
    "login_fail": (replay.login_fail_stream, logins.login_fail_sequence, ["login_events"]),
    "login_fail_repeated": (replay.login_fail_repeated_stream, logins.login_fail_repeated, ["login_events"]),
    "order_timeout": (replay.order_timeout_stream, orders.order_timeout_pattern, ["order_events"]),
    "deadline": (replay.order_payment_deadline_stream, orders.order_payment_deadline, ["order_events"]),
    "reconcile": (replay.order_payment_reconcile_stream, orders.order_payment_reconcile,
                  ["order_events", "payment_events"]),
    "rising_alert": (replay.sensor_rising_alert_stream, sensors.sensor_rising_alert, ["sensor_readings"]),
    "gate": (replay.sensor_gate_stream, sensors.sensor_gate, ["sensor_readings", "gate_commands"]),
}


@pytest.mark.parametrize("name", list(ORDERED))
def test_replay_in_parts_equals_batch(spark, sf001, tmp_path, name):
    """Several micro-batches with a stop between them, and a third of all rows on one key."""
    stream, batch, tables = ORDERED[name]
    for table in tables:
        rows = spark.read.parquet(os.path.join(sf001, f"{table}.parquet")).withColumn("hot", F.col("seq") % 3 == 0)
        key = next(c for c in ("user_id", "order_id", "sensor_id") if c in rows.columns)
        hot = F.lit("sensor_1" if key == "sensor_id" else 13).cast(rows.schema[key].dataType)
        (rows.withColumn(key, F.when(F.col("hot"), hot).otherwise(F.col(key))).drop("hot")
         .orderBy("ts", "seq").coalesce(1).write.option("maxRecordsPerFile", rows.count() // 3 + 1)
         .parquet(str(tmp_path / f"{table}.parquet")))
    spark.conf.set("eventide.stream.maxFilesPerTrigger", "1")
    spark.conf.set("eventide.bucket.targetRows", "500")
    try:
        out = str(tmp_path / "out")
        stream(spark, str(tmp_path), out, finish=False)
        got = stream(spark, str(tmp_path), out)
        want = batch(spark, str(tmp_path)).select(got.columns)
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).count() == 0
    finally:
        spark.conf.unset("eventide.stream.maxFilesPerTrigger")
        spark.conf.unset("eventide.bucket.targetRows")


class GapCounter(Machine):
    """Made up for the test: numbers a key's rows, and tells when ten seconds passed without one."""

    def step(self, row):
        self.state = {"n": self.state.get("n", 0) + 1, "last": row["t"]}
        return [("row", self.state["n"])]

    def flush(self, watermark_us):
        if self.state and self.state["last"] + 10_000_000 <= watermark_us:
            n, self.state = self.state["n"], {}
            return [("gap", n)]
        return []


def test_user_machine_keeps_its_state_between_micro_batches(spark, tmp_path):
    path = str(tmp_path / "in")
    steps = [[("a", 1), ("b", 2)], [("a", 4), ("a", 3)], [("a", 30)], [("a", 31), ("b", 32)]]
    for part in steps:
        frame = spark.createDataFrame(part, "key string, t long").select("key", F.timestamp_seconds("t").alias("ts"))
        frame.coalesce(1).write.mode("append").parquet(path)
        got = run_machine(spark, [spark.readStream.schema(frame.schema).parquet(path)], GapCounter, "key", [], [],
                          "key string, kind string, n long", "gaps", 0.0, out_dir=str(tmp_path / "out"),
                          finish=part is steps[-1])
    assert sorted(map(tuple, got.collect())) == sorted(
        [("a", "row", n) for n in range(1, 6)] + [("a", "gap", 5)] + [("b", "row", 1), ("b", "gap", 1)] * 2)


def test_stream_over_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], TABLE_SCHEMAS["login_events"]).write.parquet(str(tmp_path / "login_events.parquet"))
    assert replay.login_fail_stream(spark, str(tmp_path), str(tmp_path / "out")).count() == 0


@pytest.mark.parametrize("stream, batch", [
    (jobs.sensor_low_temp_alerts_stream, sensors.sensor_low_temp_alerts),
    (jobs.sensor_top2_stream, sensors.sensor_top2),
])
def test_reading_streams_equal_batch_across_batches_and_runs(spark, sf001, tmp_path, stream,
                                                             batch):
    rows = spark.read.parquet(os.path.join(sf001, "sensor_readings.parquet")).limit(3000)
    table, out = str(tmp_path / "sensor_readings.parquet"), str(tmp_path / "out")
    spark.conf.set("eventide.stream.maxFilesPerTrigger", "1")
    try:
        for part in rows.randomSplit([1.0, 1.0], seed=3):
            part.repartition(2).write.mode("append").parquet(table)
            got = stream(spark, str(tmp_path), out)
    finally:
        spark.conf.unset("eventide.stream.maxFilesPerTrigger")
    want = batch(spark, str(tmp_path)).select(got.columns)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_ranking_from_a_text_file_equals_the_table(spark, sf001, tmp_path):
    lines = spark.read.parquet(os.path.join(sf001, "behavior_lines.parquet"))
    text = str(tmp_path / "lines")
    # A line that holds a line break is no valid event, and would be two lines of text.
    lines.where(~F.col("value").rlike("[\\r\\n]")).select("value").write.text(text)
    got = clickstream.hot_items_job(spark, sf001, text=text)
    want = clickstream.hot_items_job(spark, sf001)
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0


def test_one_wrong_clock_leaves_bucket_width(spark):
    times = spark.range(10_000).selectExpr("timestamp_seconds(1700000000 + id) AS ts")
    wrong = times.union(spark.sql("SELECT timestamp_seconds(0) AS ts"))
    width = time_bucket_seconds(times, "ts", target_rows=100)
    assert abs(time_bucket_seconds(wrong, "ts", target_rows=100) - width) < 0.05 * width


def test_one_far_position_leaves_the_buckets(spark):
    near = spark.range(10_000)
    far = near.union(spark.createDataFrame([(2**62,), (-2**62,)], "id long"))
    for rows in (near, far):
        sizes = [r["count"] for r in rows.groupBy(position_bucket(rows, "id", target_rows=100)).count().collect()]
        assert max(sizes) <= 110 and len(sizes) <= 110
