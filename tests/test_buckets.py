"""Order-dependent jobs give the same answers when split into many buckets.

Forcing a few hundred rows per bucket makes every carry, halo and segment
boundary of the bucketed scans run on the real tables.
"""

import os

import pandas as pd
import pytest

from eventide.plans import clickstream, logins, orders, sensors, shop, text, ticks
from tests import brute
from tests.oracle import rows_of_duckdb, rows_of_spark, same_rows

SCANNED = {
    "sensor_running_max": (sensors.sensor_running_max, sensors.SENSOR_RUNNING_MAX_SQL),
    "sensor_count_changelog": (sensors.sensor_count_changelog,
                               sensors.SENSOR_COUNT_CHANGELOG_SQL),
    "running_word_count": (text.running_word_count, text.RUNNING_WORD_COUNT_SQL),
    "tick_window_late_output": (ticks.tick_window_late_output,
                                ticks.TICK_WINDOW_LATE_OUTPUT_SQL),
    "tick_late_rows": (ticks.tick_late_rows, ticks.TICK_LATE_ROWS_SQL),
    "tick_allowed_lateness": (ticks.tick_allowed_lateness, ticks.TICK_ALLOWED_LATENESS_SQL),
    "sensor_gate": (sensors.sensor_gate, sensors.SENSOR_GATE_SQL),
    "login_fail_sequence": (logins.login_fail_sequence, logins.LOGIN_FAIL_SEQUENCE_SQL),
    "login_fail_repeated": (logins.login_fail_repeated, logins.LOGIN_FAIL_REPEATED_SQL),
    "order_timeout_pattern": (orders.order_timeout_pattern, orders.ORDER_TIMEOUT_PATTERN_SQL),
    "browse_before_buy": (clickstream.browse_before_buy, clickstream.BROWSE_BEFORE_BUY_SQL),
    "user_sessions": (clickstream.user_sessions, clickstream.USER_SESSIONS_SQL),
    "purchase_funnel": (shop.purchase_funnel, shop.PURCHASE_FUNNEL_SQL),
}


@pytest.fixture()
def small_buckets(spark):
    spark.conf.set("eventide.bucket.targetRows", "300")
    yield
    spark.conf.unset("eventide.bucket.targetRows")


@pytest.mark.parametrize("name", sorted(SCANNED))
def test_many_buckets_match_duckdb(spark, sf001, small_buckets, name):
    fn, sql = SCANNED[name]
    got = rows_of_spark(fn(spark, sf001))
    assert same_rows(got, rows_of_duckdb(sf001, sql))


def test_sessions_of_odd_rows(spark, tmp_path):
    """Null and repeated values, with users scanned whole and split into buckets."""
    rows = [(0, 1, 7, "pv", 0), (1, 1, 7, "pv", 30), (2, 1, 8, "PV", 45), (2, 1, 8, "PV", 45),
            (3, 1, 7, "pv", 76), (4, 1, None, "pv", 77), (5, 1, 9, None, 78),
            (6, None, 7, "buy", 5), (7, None, 7, "pv", 6),
            (8, 2, 7, "pv", None), (9, 2, 7, "buy", None), (10, 2, 7, "buy ", 0)]
    spark.createDataFrame(rows, "log_offset long, user_id long, item_id long, behavior string, minute long").selectExpr(
        "*", "1L AS category_id", "timestamp_seconds(minute * 60) AS ts").write.parquet(f"{tmp_path}/user_behavior.parquet")
    want = sorted([(1, 0, 45, 4, 2, 1, 0), (1, 76, 78, 3, 2, 1, 0), (None, 5, 6, 2, 1, 1, 1),
                   (2, None, None, 1, 1, 1, 0), (2, None, None, 1, 0, 0, 1), (2, 0, 0, 1, 0, 0, 0)], key=str)
    try:
        for target in (1_000_000, 24, 4):  # no large user, one, all
            spark.conf.set("eventide.bucket.targetRows", str(target))
            got = clickstream.user_sessions(spark, str(tmp_path)).selectExpr(
                "user_id", "unix_seconds(session_start) div 60", "unix_seconds(session_end) div 60",
                "actions", "views", "items_viewed", "purchases").collect()
            assert sorted([tuple(r) for r in got], key=str) == want
    finally:
        spark.conf.unset("eventide.bucket.targetRows")


def _us(ts) -> int:
    return int((pd.Timestamp(ts) - pd.Timestamp("1970-01-01")).value // 1000)


def test_many_buckets_state_machines(spark, sf001, small_buckets):
    readings = pd.read_parquet(os.path.join(sf001, "sensor_readings.parquet"))
    got = {(r.sensor_id, _us(r.alert_ts), r.last_temperature)
           for r in sensors.sensor_rising_alert(spark, sf001).collect()}
    assert got == brute.rising_alerts(readings)
    oe = pd.read_parquet(os.path.join(sf001, "order_events.parquet"))
    pe = pd.read_parquet(os.path.join(sf001, "payment_events.parquet"))
    got = {(r.order_id, r.status, r.order_seq, r.payment_seq, _us(r.ts))
           for r in orders.order_payment_reconcile(spark, sf001).collect()}
    assert got == brute.reconcile(oe[oe.event_type == "pay"], pe)


def test_many_parts_user_aggregate(spark, sf001, small_buckets):
    got = rows_of_spark(sensors.sensor_avg_udaf(spark, sf001))
    assert same_rows(got, rows_of_duckdb(sf001, sensors.SENSOR_AVG_SQL))
