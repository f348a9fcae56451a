"""Login monitoring: bursts of failed logins per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.joins import count_within
from eventide.operators.patterns import match_runs
from eventide.operators.sequence import previous_row, time_bucket, time_bucket_seconds
from eventide.sources.tables import read_table

FAIL = "fail"


def failed_login_runs(events: DataFrame, within: float = 5.0, steps: int = 3,
                      bucket_seconds: float | None = None) -> DataFrame:
    """Runs of ``steps`` adjacent events of a user, all failures, spanning < ``within``.

    Returns ``user_id, first_seq, ip1 .. ip<steps>, first_ts, last_ts``.
    """
    runs = match_runs(events, ["user_id"], "ts", "seq", ["ip"],
                      F.col("event_type") == FAIL, steps, within, bucket_seconds)
    ips = [F.col("ip").alias("ip1")] + [
        F.col(f"_next{i}")["ip"].alias(f"ip{i + 1}") for i in range(1, steps)]
    return runs.select("user_id", F.col("seq").alias("first_seq"), *ips,
                       F.col("ts").alias("first_ts"),
                       F.col(f"_next{steps - 1}")["ts"].alias("last_ts"))


def login_fail_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Three adjacent failed logins of one user within five seconds."""
    return failed_login_runs(read_table(spark, root, "login_events"))


def login_fail_repeated(spark: SparkSession, root: str) -> DataFrame:
    """Three failed logins of one user within five seconds, others allowed between."""
    fails = read_table(spark, root, "login_events").where(F.col("event_type") == FAIL)
    return failed_login_runs(fails)


def suspicious_logins(events: DataFrame, within: float = 5.0, steps: int = 3) -> DataFrame:
    """Successes whose ``steps`` preceding events of the user are one run of quick failures."""
    runs = match_runs(events, ["user_id"], "ts", "seq", ["ip"], F.col("event_type") == FAIL, steps, within)
    bucket = time_bucket("ts", time_bucket_seconds(events, "ts"))
    after = previous_row(events, ["user_id"], [F.col("ts"), F.col("seq")], ["seq"], bucket)
    return after.where(F.col("event_type") == "success").join(
        runs.select("user_id", F.col(f"_next{steps - 1}.seq").alias("prev_seq")), ["user_id", "prev_seq"])


def suspicious_login_activity(spark: SparkSession, root: str, hours: float = 1.0) -> DataFrame:
    """What accounts did in the shop after a login that followed three quick failures."""
    logins = suspicious_logins(read_table(spark, root, "login_events")).select(
        F.col("seq").alias("success_seq"), "user_id", "ip", "ts",
        F.timestamp_micros(F.unix_micros("ts") + int(hours * 3_600_000_000)).alias("until"))
    behavior = read_table(spark, root, "user_behavior").join(
        logins.select("user_id").distinct(), "user_id", "left_semi")
    return count_within(logins, behavior, ["user_id"], "success_seq", "ts", "until", "ts", {
        "actions": F.lit(True), "purchases": F.col("behavior") == "buy"}).drop("until")


SUSPICIOUS_LOGIN_ACTIVITY_SQL = """
WITH e AS (
  SELECT *, LAG(event_type, 1) OVER w = 'fail' AND LAG(event_type, 2) OVER w = 'fail'
            AND LAG(event_type, 3) OVER w = 'fail'
            AND epoch_us(LAG(ts, 1) OVER w) - epoch_us(LAG(ts, 3) OVER w) < 5000000 AS attacked
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
)
SELECT e.seq AS success_seq, e.user_id, e.ip, make_timestamp(epoch_us(e.ts)) AS ts,
       COUNT(b.user_id) AS actions, COUNT(*) FILTER (WHERE b.behavior = 'buy') AS purchases
FROM e LEFT JOIN user_behavior b ON b.user_id = e.user_id
  AND epoch_us(b.ts) BETWEEN epoch_us(e.ts) AND epoch_us(e.ts) + 3600000000
WHERE e.attacked AND e.event_type = 'success'
GROUP BY ALL
"""
_RUNS_SQL = """
WITH e AS (
  SELECT user_id, seq, ip, ts, event_type = 'fail' AS f,
         LEAD(ip, 1) OVER w AS ip2, LEAD(ip, 2) OVER w AS ip3,
         LEAD(event_type = 'fail', 1) OVER w AS f2, LEAD(event_type = 'fail', 2) OVER w AS f3,
         LEAD(ts, 2) OVER w AS ts3
  FROM login_events {where}
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
)
SELECT user_id, seq AS first_seq, ip AS ip1, ip2, ip3, make_timestamp(epoch_us(ts)) AS first_ts,
       make_timestamp(epoch_us(ts3)) AS last_ts
FROM e WHERE f AND f2 AND f3 AND epoch_us(ts3) - epoch_us(ts) < 5000000
"""
LOGIN_FAIL_SEQUENCE_SQL = _RUNS_SQL.format(where="")
LOGIN_FAIL_REPEATED_SQL = _RUNS_SQL.format(where="WHERE event_type = 'fail'")
