"""Results kept up to date on streams, repeatable loads, step patterns and side outputs."""

import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators.joins import count_within
from eventide.operators.patterns import follow_steps
from eventide.plans import loads, orders, text, ticks


def in_files(spark, root, table, order, to, files=4):
    rows = spark.read.parquet(os.path.join(root, f"{table}.parquet"))
    if order == "ts":  # numbered anew, so that no row is late
        rows = rows.withColumn("log_offset", F.row_number().over(Window.orderBy("ts", "log_offset")).cast("long"))
        order = "log_offset"
    path = f"{to}/{table}.parquet"
    rows.orderBy(order).coalesce(1).write.option("maxRecordsPerFile", rows.count() // files + 1).parquet(path)
    return path


def test_loading_twice_or_in_parts_leaves_the_same_table(spark, sf001, tmp_path):
    lines = spark.read.parquet(os.path.join(sf001, "behavior_lines.parquet"))
    rows = lambda folder, kind: {tuple(r) for r in spark.read.parquet(f"{tmp_path}/{folder}/{kind}").collect()}
    counts = []
    loads.load_behavior_days(lines, f"{tmp_path}/once")
    middle = lines.agg(F.percentile_approx("line_no", 0.5)).first()[0]
    for part in (lines.where(F.col("line_no") <= middle), lines.where(F.col("line_no") > middle), lines, lines):
        counts.append(loads.load_behavior_days(part, f"{tmp_path}/parts").count())
    for kind in ("events", "quarantine"):
        assert rows("once", kind) == rows("parts", kind)
    bad = spark.read.parquet(f"{tmp_path}/parts/quarantine")
    assert counts[0] < counts[1] == counts[3] and bad.count() == bad.select("line_no").distinct().count() > 0


@pytest.mark.parametrize("bucket", [1.0, 7.0, 1e6, None])
def test_steps_equal_a_walk(spark, bucket):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", None]), rng.randrange(60), rng.choice("xyzw")) for _ in range(150)]
    rows += rows[:20]  # delivered twice
    got = follow_steps(spark.createDataFrame(rows, "k string, t long, e string").withColumn(
        "ts", F.timestamp_seconds("t")), ["k"], "ts", [F.col("e") == e for e in "xyz"], 6.0, bucket)
    want = []
    for k, t, e in rows:
        if e == "x":
            ys = [u for j, u, f in rows if (j, f) == (k, "y") and t <= u < t + 6]
            zs = [u for j, u, f in rows if (j, f) == (k, "z") and ys and min(ys) <= u < t + 6]
            want.append((k, t, 1 + bool(ys) + bool(zs)))
    assert sorted(((r.k, r.t, r.reached) for r in got.collect()), key=str) == sorted(want, key=str)


def test_counts_within_overlapping_intervals(spark):
    rng = random.Random(5)
    points = [(rng.choice(["a", "b", None]), rng.randrange(50), rng.random() < 0.3) for _ in range(200)]
    spans = [(i, rng.choice(["a", "b", "c"]), s, s + rng.randrange(9)) for i in range(80) for s in [rng.randrange(50)]]
    ts = lambda df, *names: df.withColumns({n: F.timestamp_seconds(n) for n in names})
    got = count_within(ts(spark.createDataFrame(spans, "id long, k string, s long, e long"), "s", "e"),
                       ts(spark.createDataFrame(points, "k string, t long, hit boolean"), "t"),
                       ["k"], "id", "s", "e", "t", {"all": F.lit(True), "hits": F.col("hit")})
    for r in got.collect():
        _, k, s, e = spans[r.id]
        inside = [h for j, t, h in points if j == k and s <= t <= e]
        assert (r.all, r.hits) == (len(inside), sum(inside))
    assert got.count() == len(spans)


@pytest.mark.parametrize("job, column, main", [
    (ticks.tick_late_rows, "late", "false"), (orders.order_timeout_pattern, "status", "paid"),
    (orders.order_payment_reconcile, "status", "matched")])
def test_side_outputs_can_be_read_alone(spark, sf001, tmp_path, job, column, main):
    rows = job(spark, sf001, f"{tmp_path}/out")
    counts = {str(r[column]).lower(): r["count"] for r in rows.groupBy(column).count().collect()}
    assert main in counts and len(counts) > 1
    for value, n in counts.items():
        assert spark.read.parquet(f"{tmp_path}/out/{column}={value}").count() == n


def test_times_beyond_the_limit_are_rejected(spark):
    from eventide.sources.lines import parse_behavior_lines

    lines = [(i, f"1,2,3,pv,{t}") for i, t in enumerate([9_200_000_000_000, 9_200_000_000_001, 9_210_000_000_000])]
    parsed = parse_behavior_lines(spark.createDataFrame(lines, "line_no long, value string"))
    assert [r.line_no for r in parsed.rows.select("line_no").collect()] == [0] and parsed.rejects.count() == 2
