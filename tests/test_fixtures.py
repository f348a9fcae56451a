"""Small hand-built inputs with known answers, including edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from eventide.functions.text import WHITESPACE, java_string_hash, split_tokens
from eventide.operators.joins import gate_by_control, interval_join, window_join
from eventide.operators.lateness import (
    allowed_lateness, route_late_rows, window_late_split,
)
from eventide.operators.patterns import match_runs
from eventide.operators.ranking import top_n
from eventide.operators.sequence import running_count
from eventide.operators.rising import rising_alert
from eventide.operators.stateful import reconcile, retract_changelog
from eventide.operators.transforms import co_flat_map, replicate_by_tag
from eventide.plans.logins import failed_login_runs
from eventide.plans.orders import order_timeouts, payment_deadline
from eventide.plans.sensors import low_temperature_outputs
from eventide.plans.text import lateral_split_of, running_word_count_of

BASE = dt.datetime(2024, 1, 1)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def secs(ts: dt.datetime) -> float:
    return (ts - BASE).total_seconds()


def test_running_word_count(spark):
    lines = spark.createDataFrame(
        [(1, "hello world"), (2, "hello world"), (3, "hello world"), (4, "hello")],
        "line_id long, value string")
    rows = running_word_count_of(lines).orderBy("line_id", "position").collect()
    assert len(rows) == 7
    assert [(r.word, r["count"]) for r in rows][-1] == ("hello", 4)
    assert max(r["count"] for r in rows if r.word == "world") == 3


def test_replicate_by_tag(spark):
    df = spark.createDataFrame([(1, "white"), (2, "black"), (3, "grey"), (4, None),
                                (5, "White")], "line_id long, tag string")
    out = replicate_by_tag(df, "tag", {"white": 1, "black": 2}).orderBy("line_id", "copy")
    assert [(r.line_id, r.copy) for r in out.collect()] == [(1, 1), (2, 1), (2, 2)]


def test_co_flat_map(spark):
    left = spark.createDataFrame([("first", 1, "aaaaa"), ("first", 2, "bbbbb")],
                                 "source string, source_id long, value string")
    right = spark.createDataFrame([("second", 1, "ccccc"), ("second", 2, "ddddd")],
                                  "source string, source_id long, value string")
    out = co_flat_map(left, right, 2, 1, " x2", " x1").collect()
    assert len(out) == 6
    assert sorted(r.text for r in out if r.source == "second") == ["ccccc x1", "ddddd x1"]


def test_interval_join_inclusive_bounds(spark):
    clicks = spark.createDataFrame([("u", at(3600)), ("u", at(2400))], "user string, c_ts timestamp")
    views = spark.createDataFrame([("u", at(t)) for t in (2000, 3100, 3200, 7200)],
                                  "user string, v_ts timestamp")
    out = interval_join(clicks, views, ["user"], "c_ts", "v_ts", -500, 0, bucket_seconds=600)
    got = sorted((secs(r.c_ts), secs(r.v_ts)) for r in out.collect())
    assert got == [(2400, 2000), (3600, 3100), (3600, 3200)]


def test_window_join(spark):
    left = spark.createDataFrame([("a1", 10, at(1)), ("a1", 20, at(2)), ("b1", 10, at(1)),
                                  ("b2", 20, at(2))], "k string, lv int, l_ts timestamp")
    right = spark.createDataFrame([("a1", 30, at(1)), ("a1", 40, at(2)), ("b1", 30, at(1)),
                                   ("b2", 40, at(2))], "k string, rv int, r_ts timestamp")
    out = window_join(left, right, ["k"], "l_ts", "r_ts", 10).collect()
    assert len(out) == 6
    assert sum(1 for r in out if r.k == "a1") == 4


def _orders(spark, rows):
    return spark.createDataFrame([(s, o, at(t)) for o, t, s in rows],
                                 "seq long, order_id long, ts timestamp")


def test_reconcile_fixture(spark):
    left = _orders(spark, [(1, 1, 1), (2, 2, 2)])
    right = _orders(spark, [(1, 3, 11), (3, 4, 12)])
    out = {(r.order_id, r.status, secs(r.ts)) for r in reconcile(left, right, "order_id", "ts", "seq").collect()}
    assert out == {(1, "matched", 3), (2, "unmatched_order", 7), (3, "unmatched_payment", 9)}


def test_reconcile_repeated_key_oldest_first(spark):
    left = _orders(spark, [(1, 1, 1), (1, 2, 2)])
    right = _orders(spark, [(1, 3, 11)])
    out = {(r.status, r.order_seq, r.payment_seq) for r in
           reconcile(left, right, "order_id", "ts", "seq").collect()}
    assert out == {("matched", 1, 11), ("unmatched_order", 2, None)}


def _gate(spark, commands, readings):
    cmds = spark.createDataFrame([(i, s, at(t), d) for i, (s, t, d) in enumerate(commands)],
                                 "seq long, sensor_id string, ts timestamp, duration_ms long")
    data = spark.createDataFrame([(i, s, at(t), 1.0) for i, (s, t) in enumerate(readings)],
                                 "seq long, sensor_id string, ts timestamp, temperature double")
    return gate_by_control(data, cmds, "sensor_id", "ts", "seq", "ts", "duration_ms",
                           bucket_seconds=2)


def test_gate_fixture(spark):
    readings = [(f"sensor_{k}", t + 0.5) for t in range(12) for k in range(1, 11)]
    out = _gate(spark, [("sensor_2", 0, 10_000), ("sensor_1", 0, 5_000)], readings).collect()
    per = {}
    for r in out:
        per[r.sensor_id] = per.get(r.sensor_id, 0) + 1
    assert per == {"sensor_1": 5, "sensor_2": 10}


def test_gate_overlap_does_not_extend(spark):
    out = _gate(spark, [("s", 0, 5_000), ("s", 3, 10_000)], [("s", 4), ("s", 6)]).collect()
    assert [secs(r.ts) for r in out] == [4]


def test_gate_equal_times_open_data_close(spark):
    out = _gate(spark, [("s", 1, 1_000), ("s", 0, -5), ("s", 5, None)],
                [("s", 1), ("s", 2), ("s", 0.5)]).collect()
    assert sorted(secs(r.ts) for r in out) == [1, 2]


def _logins(spark, rows):
    return spark.createDataFrame(
        [(i, u, f"10.0.0.{i}", e, at(t)) for i, (u, e, t) in enumerate(rows)],
        "seq long, user_id long, ip string, event_type string, ts timestamp")


def test_login_sequence_fixture(spark):
    ev = _logins(spark, [(1, "fail", 2), (1, "fail", 3), (1, "fail", 4), (2, "success", 5)])
    out = failed_login_runs(ev).collect()
    assert [(r.user_id, r.ip1, r.ip2, r.ip3) for r in out] == [
        (1, "10.0.0.0", "10.0.0.1", "10.0.0.2")]


def test_login_adjacent_versus_repeated(spark):
    ev = _logins(spark, [(1, "fail", 1), (1, "fail", 2), (1, "success", 3), (1, "fail", 4)])
    assert failed_login_runs(ev).count() == 0
    assert failed_login_runs(ev.where(F.col("event_type") == "fail")).count() == 1


def test_login_overlaps_and_span(spark):
    four = _logins(spark, [(1, "fail", t) for t in (1, 2, 3, 4)])
    assert failed_login_runs(four).count() == 2
    spread = _logins(spark, [(1, "fail", t) for t in (1, 2, 6)])
    assert failed_login_runs(spread).count() == 0


def test_login_match_across_time_buckets(spark):
    ev = _logins(spark, [(7, "fail", t) for t in (3598, 3599.5, 3601)])
    assert failed_login_runs(ev, bucket_seconds=3600).count() == 1
    assert failed_login_runs(ev, bucket_seconds=10).count() == 1


def _order_events(spark, rows):
    return spark.createDataFrame([(i, o, e, at(t)) for i, (o, e, t) in enumerate(rows)],
                                 "seq long, order_id long, event_type string, ts timestamp")


def test_order_timeout_fixture(spark):
    ev = _order_events(spark, [(1, "create", 2), (1, "pay", 4), (2, "create", 3),
                               (2, "pay", 10), (3, "create", 1), (3, "modify", 2),
                               (3, "pay", 3)])
    out = {(r.order_id, r.status, secs(r.ts)) for r in order_timeouts(ev).collect()}
    assert out == {(1, "paid", 4), (2, "timeout", 8), (3, "broken", 2)}


def test_payment_deadline_fixture(spark):
    ev = _order_events(spark, [(1, "create", 2), (1, "pay", 4), (2, "create", 3),
                               (3, "pay", 1), (3, "create", 5), (4, "create", 0),
                               (4, "pay", 30), (5, "modify", 1)])
    out = {(r.order_id, r.status, secs(r.ts)) for r in payment_deadline(ev).collect()}
    assert out == {(1, "paid", 4), (2, "unpaid", 18), (3, "paid", 1), (4, "paid", 30),
                   (4, "unpaid", 15)}


def _ticks(spark, times):
    return spark.createDataFrame([(i, "a", at(t)) for i, t in enumerate(times)],
                                 "line_no long, key string, ts timestamp")


def test_window_late_split_fixture(spark):
    counts, late = window_late_split(_ticks(spark, [1, 8, 3, 12, 4]), ["key"], "line_no",
                                     "ts", 10, 0)
    assert {(secs(r.window_start), r["count"]) for r in counts.collect()} == {(0, 3), (10, 1)}
    assert [secs(r.ts) for r in late.collect()] == [4]


def test_route_late_rows_fixture(spark):
    out = route_late_rows(_ticks(spark, [1, 8, 3, 12, 4, 12]), "line_no", "ts").orderBy("line_no")
    assert [r.late for r in out.collect()] == [False, False, True, False, True, False]


def test_allowed_lateness_fixture(spark):
    times = [1, 2, 3, 10, 1, 1, 1, 15, 1, 1, 1]
    out = allowed_lateness(_ticks(spark, times), ["key"], "line_no", "ts", 5, 5, 5)
    first_window = sorted((r["count"], r.kind) for r in out.collect() if secs(r.window_end) == 5)
    assert first_window == [(3, "first"), (4, "update"), (5, "update"), (6, "update")]
    ends = {secs(r.window_end) for r in out.collect()}
    assert ends == {5, 15, 20}


def _readings(spark, rows):
    return spark.createDataFrame([(i, s, at(t), v) for i, (s, t, v) in enumerate(rows)],
                                 "seq long, sensor_id string, ts timestamp, temperature double")


def test_rising_alert_fixture(spark):
    falls = _readings(spark, [("x", 0, 1.0), ("x", 0.2, 2.0), ("x", 0.5, 1.0)])
    assert rising_alert(falls, "sensor_id", "ts", "seq", "temperature").count() == 0
    holds = _readings(spark, [("y", 0, 1.0), ("y", 0.2, 2.0), ("y", 0.5, 2.0)])
    out = rising_alert(holds, "sensor_id", "ts", "seq", "temperature").collect()
    assert [(secs(r.alert_ts), r.last_temperature) for r in out] == [(1.2, 2.0)]


def test_rising_alert_fires_before_later_reading(spark):
    rows = [("z", 0, 1.0), ("z", 0.5, 2.0), ("z", 1.5, 3.0), ("z", 1.6, 4.0), ("z", 1.7, None)]
    out = rising_alert(_readings(spark, rows), "sensor_id", "ts", "seq", "temperature")
    assert sorted(secs(r.alert_ts) for r in out.collect()) == [1.5, 2.6]


def test_changelog_fixture(spark):
    r = spark.createDataFrame([(1, "s"), (2, "s"), (3, "s")], "seq long, sensor_id string")
    counted = running_count(r, ["sensor_id"], [F.col("seq")], "_n", F.floor(F.col("seq") / 2))
    out = retract_changelog(counted, "_n", ["seq", "sensor_id"]).orderBy("seq", "is_add")
    assert [(r.is_add, r["count"]) for r in out.collect()] == [
        (True, 1), (False, 1), (True, 2), (False, 2), (True, 3)]


def test_side_output_keeps_every_row(spark):
    r = _readings(spark, [("s", 0, 31.9), ("s", 1, 32.0), ("s", 2, None)])
    main, alerts = low_temperature_outputs(r)
    assert main.count() == 3
    assert [(x.temperature, x.alert) for x in alerts.collect()] == [(31.9, "low temperature: s")]


def test_split_tokens_java_rules(spark):
    df = spark.createDataFrame([("a##b##",), ("#",), ("",), ("#a",), ("x  y\t",)], "s string")
    out = df.select(split_tokens(F.col("s"), "#").alias("h"),
                    split_tokens(F.col("s"), WHITESPACE).alias("w")).collect()
    assert [r.h for r in out] == [["a", "", "b"], [], [""], ["", "a"], ["x  y\t"]]
    assert out[4].w == ["x", "", "y"]


def test_lateral_split_inner_and_outer(spark):
    lines = spark.createDataFrame([(1, "hello#world"), (2, "#"), (3, "a##b##")],
                                  "line_id long, value string")
    inner = lateral_split_of(spark, lines, outer=False).orderBy("line_id", "position")
    assert [(r.word, r.length) for r in inner.collect()] == [
        ("hello", 5), ("world", 5), ("a", 1), ("", 0), ("b", 1)]
    outer = lateral_split_of(spark, lines, outer=True)
    nulls = [r for r in outer.collect() if r.word is None]
    assert [(r.line_id, r.position) for r in nulls] == [(2, None)]


def test_top_n_keeps_duplicates_without_placeholders(spark):
    df = spark.createDataFrame([("a", 5.0, 1), ("a", 5.0, 2), ("a", 3.0, 3), ("b", 5.0, 4)],
                               "k string, v double, seq long")
    out = top_n(df, ["k"], [F.desc("v"), F.asc("seq")], 2).orderBy("k", "rank")
    assert [(r.k, r.v, r["rank"]) for r in out.collect()] == [
        ("a", 5.0, 1), ("a", 5.0, 2), ("b", 5.0, 1)]


def test_java_string_hash_examples(spark):
    df = spark.createDataFrame([("sensor_1",), ("sensor_2",)], "s string")
    out = df.select(java_string_hash(F.col("s"), 10).alias("h")).collect()
    assert [r.h for r in out] == [-263751368, -263751358]


def test_match_runs_generic_steps(spark):
    ev = _logins(spark, [(1, "fail", t) for t in (0, 1, 2, 3)])
    runs = match_runs(ev, ["user_id"], "ts", "seq", ["ip"], F.col("event_type") == "fail", 4, 5)
    assert runs.count() == 1


def test_window_fold_and_apply(spark):
    import pandas as pd

    from eventide.operators.windows import window_apply, window_fold

    r = _readings(spark, [("s", 0.5, 1.0), ("s", 3.0, 5.0), ("s", 6.0, 2.0), ("t", 1.0, 4.0)])
    folded = window_fold(r, ["sensor_id"], "ts", 5, [F.min("temperature").alias("lo"),
                                                     F.max("temperature").alias("hi")],
                         [F.col("sensor_id"), (F.col("hi") - F.col("lo")).alias("spread")])
    assert sorted(tuple(x) for x in folded.collect()) == [("s", 0.0), ("s", 4.0), ("t", 0.0)]

    def span(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"sensor_id": [pdf.sensor_id.iloc[0]], "n": [len(pdf)]})
    applied = window_apply(r, ["sensor_id"], "ts", 5, span, "sensor_id string, n long")
    assert sorted(tuple(x) for x in applied.collect()) == [("s", 1), ("s", 2), ("t", 1)]


def test_keyed_process_with_user_machine(spark):
    from eventide.operators.machines import Machine
    from eventide.operators.stateful import co_process, keyed_process

    class RunningTotal(Machine):
        def step(self, row):
            self.state["n"] = self.state.get("n", 0) + 1
            return [(row["seq"], self.state["n"])]

    r = _readings(spark, [("s", 2, 1.0), ("s", 1, 1.0), ("t", 1, 1.0)])
    out = keyed_process(r, "sensor_id", "ts", ["seq"], ["seq"], RunningTotal,
                        "sensor_id string, seq long, n long")
    assert sorted(tuple(x) for x in out.collect()) == [("s", 0, 2), ("s", 1, 1), ("t", 2, 1)]

    class Sides(Machine):
        def step(self, row):
            return [(int(row["_side"]), row["seq"])]

    both = co_process(r.where("sensor_id = 's'"), r.where("sensor_id = 't'"), "sensor_id",
                      "ts", ["seq"], ["seq"], Sides, "sensor_id string, side long, seq long")
    assert sorted(tuple(x) for x in both.collect()) == [("s", 0, 0), ("s", 0, 1), ("t", 1, 2)]


def test_allowed_lateness_null_key(spark):
    rows = spark.createDataFrame([(i, None, at(t)) for i, t in enumerate([1, 10, 2])],
                                 "line_no long, key string, ts timestamp")
    out = allowed_lateness(rows, ["key"], "line_no", "ts", 5, 5, 5).collect()
    first = sorted((r.kind, r["count"]) for r in out if secs(r.window_end) == 5)
    assert first == [("first", 1), ("update", 2)]


def test_time_text_is_utc_in_any_session_zone(spark):
    from eventide.functions.time import format_utc, parse_log_time

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Shanghai", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = spark.createDataFrame([("25/11/2024:10:00:05",)], "s string").select(
                F.unix_seconds(parse_log_time(F.col("s"))).alias("t"),
                format_utc(parse_log_time(F.col("s"))).alias("text")).first()
            assert row.t == 1732528805
            assert row.text == "2024-11-25 10:00:05"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
