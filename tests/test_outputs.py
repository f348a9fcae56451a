"""Side outputs, plain number text, whole-number windows and state that ends."""

import os
import tempfile

from pyspark.sql import functions as F

from eventide.functions.text import double_text
from eventide.functions.time import whole_steps
from eventide.plans import sensors, ticks
from eventide.streaming import jobs


def tick_table(spark, parts):
    """A ``tick_lines`` table made up for a test, one file for each part."""
    root, number = tempfile.mkdtemp(prefix="ticks-"), 0
    for part in parts:
        rows = [(number + i, line) for i, line in enumerate(part)]
        number += len(part)
        spark.createDataFrame(rows, "line_no long, value string").coalesce(1).write.mode(
            "append").parquet(f"{root}/tick_lines.parquet")
    return root


def test_double_text_expands_exponents(spark):
    cases = {1.5e-20: "0.000000000000000000015", 1.5e25: "15000000000000000000000000.0",
             -1.25e-4: "-0.000125", 1e7: "10000000.0", 12345678.5: "12345678.5",
             52.0: "52.0", 5e-324: "0." + "0" * 323 + "5", 2e23: "2" + "0" * 23 + ".0",
             0.1 + 0.2: "0.30000000000000004", 2.0**-1074 * 3: "0." + "0" * 322 + "15", 1e23: "1" + "0" * 23 + ".0"}
    rows = spark.createDataFrame([(x,) for x in cases], "x double").select(
        "x", double_text(F.col("x")).alias("text")).collect()
    assert {r.x: r.text for r in rows} == cases
    assert all(float(r.text) == r.x for r in rows)


def test_steps_are_exact_for_large_and_negative_numbers(spark):
    numbers = [0, -1, -10, 10**18 - 1, 10**18, 9 * 10**18 - 1, -(9 * 10**18) + 1]
    rows = spark.createDataFrame([(n,) for n in numbers], "n long").select(
        "n", whole_steps(F.col("n"), 10_000_000).alias("step")).collect()
    assert all(r.step == r.n // 10_000_000 for r in rows)


def test_late_ticks_reach_their_output(spark):
    root = tick_table(spark, [["a 100", "a 130", "b 101", "bad"]])
    sink = os.path.join(tempfile.mkdtemp(prefix="late-"), "late")
    counts = ticks.tick_window_late_output(spark, root, sink)
    assert sorted((r.key, r["count"]) for r in counts.collect()) == [("a", 1), ("a", 1)]
    assert [(r.line_no, r.key) for r in spark.read.parquet(sink).collect()] == [(2, "b")]


def test_timer_stream_keeps_late_and_early_times(spark):
    root = tick_table(spark, [["a 100", "a 100"], ["b 9000"], ["a 7", "a 100", "c -50"]])
    spark.conf.set("eventide.stream.maxFilesPerTrigger", "1")
    try:
        got = jobs.tick_event_timer_stream(spark, root)
    finally:
        spark.conf.unset("eventide.stream.maxFilesPerTrigger")
    expected = ticks.tick_event_timer(spark, root)
    assert got.count() == 4 and got.exceptAll(expected).count() == 0


def test_stream_keeps_lines_that_do_not_parse(spark):
    root = tick_table(spark, [["a 100", "bad", "b x"]])
    out = tempfile.mkdtemp(prefix="counts-")
    jobs.tick_window_counts_stream(spark, root, out)
    rejects = spark.read.parquet(f"{out}/rejects/data").collect()
    assert sorted((r.line_no, r.value) for r in rejects) == [(1, "bad"), (2, "b x")]


def test_task_map_sets_up_and_tears_down_once_per_task(spark, sf001):
    folder = tempfile.mkdtemp(prefix="tasks-")

    def note(event):
        def write(task):
            with open(os.path.join(folder, f"{event} {task}"), "x"):
                return task
        return write
    tagged = sensors.sensor_task_map(spark, sf001, note("start"), note("end"))
    tasks = {r.task for r in tagged.select("task").distinct().collect()}
    assert tasks and {f"{e} {t}" for t in tasks for e in ("start", "end")} <= set(
        os.listdir(folder))


def test_rising_report_equals_a_walk_over_all_readings(spark, sf001):
    readings = spark.read.parquet(f"{sf001}/sensor_readings.parquet").where(
        "temperature IS NOT NULL").selectExpr(
        "sensor_id", "unix_micros(ts) AS t", "temperature AS v").orderBy(
        "sensor_id", "ts", "seq").collect()
    longest, previous, start = {}, None, None
    for r in readings:
        if previous is None or previous.sensor_id != r.sensor_id or r.v < previous.v:
            start = None
        elif r.v > previous.v and start is None:
            start = r.t
        longest.setdefault((r.sensor_id, r.t // 3_600_000_000), 0.0)
        if start is not None:
            hour = (r.sensor_id, start // 3_600_000_000)
            longest[hour] = max(longest[hour], (r.t - start) / 1_000_000)
        previous = r
    report = sensors.sensor_rising_alert_report(spark, sf001).selectExpr(
        "sensor_id", "unix_micros(hour_start) div 3600000000 AS hour", "alerts",
        "longest_run_seconds AS run").collect()
    got = {(r.sensor_id, r.hour): r.run for r in report}
    assert {hour: got.pop(hour) for hour in longest} == longest
    assert not any(got.values())  # hours that hold only an alert
    assert sum(r.alerts for r in report) == sensors.sensor_rising_alert(spark, sf001).count()
