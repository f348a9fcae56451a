"""Properties: agreement with plain-Python rules, brute force, partition independence."""

import os

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.functions.text import java_string_hash, split_tokens
from eventide.plans import orders, sensors, ticks
from eventide.plans.text import running_word_count_of
from eventide.sources.lines import parse_access_log, parse_behavior_lines, parse_key_time
from tests import brute
from tests.conftest import data_root

FAST = settings(max_examples=40, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def java_split(s: str, sep: str) -> list[str]:
    """Java String.split on a single literal character."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def jvm_hash(s: str, factor: int) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) % 2 ** 32
    h = (h * factor) % 2 ** 32
    return h - 2 ** 32 if h >= 2 ** 31 else h


TEXT = st.text(alphabet=st.sampled_from(list("ab#  é😀\t")), max_size=12)


@FAST
@given(st.lists(TEXT, min_size=1, max_size=8))
def test_split_matches_java(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.t for r in df.select(split_tokens(F.col("s"), "#").alias("t")).collect()]
    assert got == [java_split(v, "#") for v in values]


@FAST
@given(st.lists(st.text(max_size=10), min_size=1, max_size=8),
       st.integers(min_value=-(2 ** 40), max_value=2 ** 40))
def test_string_hash_matches_jvm(spark, values, factor):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.h for r in df.select(java_string_hash(F.col("s"), factor).alias("h")).collect()]
    assert got == [jvm_hash(v, factor) for v in values]


def _us(ts) -> int:
    return int((pd.Timestamp(ts) - pd.Timestamp("1970-01-01")).value // 1000)


def test_rising_alert_equals_sequential(spark, sf001):
    want = brute.rising_alerts(pd.read_parquet(os.path.join(sf001, "sensor_readings.parquet")))
    got = {(r.sensor_id, _us(r.alert_ts), r.last_temperature)
           for r in sensors.sensor_rising_alert(spark, sf001).collect()}
    assert got == want and got


def test_reconcile_equals_sequential(spark, sf001):
    oe = pd.read_parquet(os.path.join(sf001, "order_events.parquet"))
    pe = pd.read_parquet(os.path.join(sf001, "payment_events.parquet"))
    want = brute.reconcile(oe[oe.event_type == "pay"], pe)
    got = {(r.order_id, r.status, r.order_seq, r.payment_seq, _us(r.ts))
           for r in orders.order_payment_reconcile(spark, sf001).collect()}
    assert got == want and got


def test_reconcile_reports_every_row_once(spark, sf001):
    out = orders.order_payment_reconcile(spark, sf001)
    pays = spark.read.parquet(os.path.join(sf001, "order_events.parquet")).where(
        F.col("event_type") == "pay").count()
    payments = spark.read.parquet(os.path.join(sf001, "payment_events.parquet")).count()
    assert out.where(F.col("order_seq").isNotNull()).count() == pays
    assert out.where(F.col("payment_seq").isNotNull()).count() == payments


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((
                sorted(map(tuple, sensors.sensor_running_max(spark, sf001).collect())),
                sorted(map(tuple, ticks.tick_allowed_lateness(spark, sf001).collect())),
                sorted(map(tuple, sensors.sensor_rising_alert(spark, sf001).collect()))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_running_word_count_last_equals_total(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "text_lines.parquet"))
    counted = running_word_count_of(lines)
    last = counted.groupBy("word").agg(F.max("count").alias("c"))
    totals = counted.groupBy("word").agg(F.count(F.lit(1)).alias("c"))
    assert last.exceptAll(totals).count() == 0


def test_parsers_partition_their_input(spark):
    base = data_root("sf0.01")
    for table, parser in [("behavior_lines", parse_behavior_lines),
                          ("access_log_lines", parse_access_log),
                          ("tick_lines", parse_key_time)]:
        lines = spark.read.parquet(os.path.join(base, f"{table}.parquet"))
        parsed = parser(lines)
        rows, rejects = parsed.rows.count(), parsed.rejects.count()
        assert rows > 0 and rejects > 0
        assert rows + rejects == lines.count()
        assert parsed.rows.select("line_no").union(parsed.rejects.select("line_no")) \
            .distinct().count() == lines.count()


def test_strict_mode_fails_on_first_invalid_line(spark):
    # Made-up lines for the test: one valid, one with a fractional time.
    lines = spark.createDataFrame([(1, "1,2,3,pv,1700000000"), (2, "1,2,3,pv,1.5")],
                                  "line_no long, value string")
    try:
        parse_behavior_lines(lines, strict=True).rows.collect()
    except Exception as exc:
        assert "invalid clickstream line at position 2" in str(exc)
    else:
        raise AssertionError("strict parsing accepted an invalid line")


def test_approx_visitors_within_error_and_mergeable(spark, sf001):
    from eventide.plans import clickstream
    from eventide.sources.tables import read_table

    exact = {r.window_end: r.uv for r in clickstream.unique_visitors_hourly(spark, sf001).collect()}
    approx = {r.window_end: r.uv for r in clickstream.unique_visitors_approx(spark, sf001).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[w] - exact[w]) <= 0.05 * exact[w] and approx[w] >= 1 for w in exact)
    pv = clickstream.page_view_rows(read_table(spark, sf001, "user_behavior"))
    daily = clickstream.merge_sketches(
        clickstream.visitor_sketches(pv).withColumn("day", F.to_date("window_start")), ["day"])
    true_daily = pv.groupBy(F.to_date("ts").alias("day")).agg(
        F.countDistinct("user_id").alias("n"))
    joined = daily.join(true_daily, "day").collect()
    assert joined and all(abs(r.estimate - r.n) <= 0.05 * r.n for r in joined)


def test_late_side_output_and_counts_partition_the_input(spark, sf001):
    from eventide.operators.lateness import window_late_split

    ticks_rows = ticks.scan_key_time(spark, sf001)
    counts, late = window_late_split(ticks_rows, ["key"], "line_no", "ts", 10.0, 0.0)
    counted = counts.agg(F.sum("count")).first()[0]
    assert late.count() > 0
    assert counted + late.count() == ticks_rows.count()


def test_folded_changelog_equals_final_counts(spark, sf001):
    changes = sensors.sensor_count_changelog(spark, sf001)
    signed = changes.groupBy("sensor_id", "count").agg(
        F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).alias("n"))
    remaining = signed.where(F.col("n") != 0)
    assert remaining.where(F.col("n") != 1).count() == 0
    final = spark.read.parquet(os.path.join(sf001, "sensor_readings.parquet")).groupBy(
        "sensor_id").agg(F.count(F.lit(1)).alias("count"))
    assert sorted(map(tuple, remaining.select("sensor_id", "count").collect())) == \
        sorted(map(tuple, final.collect()))


def test_scan_queries_write_rejects_and_honour_strict(spark, sf001):
    import tempfile

    from eventide.plans import clickstream, weblog

    for name, fn, table in [("behavior", clickstream.scan_behavior, "behavior_lines"),
                            ("log", weblog.scan_access_log, "access_log_lines"),
                            ("ticks", ticks.scan_key_time, "tick_lines")]:
        out = tempfile.mkdtemp(prefix=f"scan-{name}-")
        rows = fn(spark, sf001, out_dir=out).count()
        stored = spark.read.parquet(os.path.join(out, "lines"))
        rejects = stored.where(~F.col("valid").cast("boolean")).count()
        assert rows > 0 and rejects > 0
        assert rows + rejects == spark.read.parquet(os.path.join(sf001, f"{table}.parquet")).count()
        try:
            fn(spark, sf001, out_dir=tempfile.mkdtemp(prefix=f"strict-{name}-"), strict=True)
        except Exception as exc:
            assert "line at position" in str(exc)
        else:
            raise AssertionError(f"strict {name} scan accepted invalid lines")
