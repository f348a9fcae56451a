"""Reports on the shop's users: conversion, retention, and how long they take to pay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import whole_steps
from eventide.operators.patterns import follow_steps
from eventide.operators.sequence import position_bucket, running_agg
from eventide.sources.tables import read_table

DAY_US = 86_400_000_000


def utc_day(ts: str) -> Column:
    """The UTC date of a timestamp, whatever the session's zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), whole_steps(F.unix_micros(ts), DAY_US).cast("int"))


def purchase_funnel(spark: SparkSession, root: str, within: float = 86_400.0) -> DataFrame:
    """Users of each item who viewed it, then put it in the cart, then bought it within a day."""
    rows = read_table(spark, root, "user_behavior").select("item_id", "user_id", "ts", "behavior")
    steps = [F.col("behavior") == b for b in ("pv", "cart", "buy")]
    users = (follow_steps(rows, ["item_id", "user_id"], "ts", steps, within)
             .groupBy("item_id", "user_id").agg(F.max("reached").alias("reached")))
    return users.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("reached") > 1).alias("carters"),
        F.count_if(F.col("reached") > 2).alias("buyers"))


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the users first seen on a day, how many came back one, two or more days later."""
    active = read_table(spark, root, "user_behavior").select("user_id", utc_day("ts").alias("day")).distinct()
    first = active.groupBy("user_id").agg(F.min("day").alias("cohort_day"))
    later = (active.join(first, "user_id")
             .groupBy("cohort_day", F.date_diff("day", "cohort_day").cast("long").alias("days_later"))
             .agg(F.count(F.lit(1)).alias("active_users")))
    users = F.max(F.when(F.col("days_later") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort_day"))  # one row a day
    return later.select("cohort_day", "days_later", users.alias("cohort_users"), "active_users",
                        (F.col("active_users") / users).alias("share"))


def payment_delay_report(spark: SparkSession, root: str) -> DataFrame:
    """How long customers take to pay, by the day of the order: median, 95th and 99th percentile.

    Delays are counted first and the counts added up in order, over buckets, so
    the percentiles are exact and no task sorts a whole day.
    """
    event = F.col("event_type")
    order = read_table(spark, root, "order_events").groupBy("order_id").agg(
        F.min(F.when(event == "create", F.col("ts"))).alias("created"),
        F.min(F.when(event == "pay", F.col("ts"))).alias("paid")).where("created IS NOT NULL")
    delays = (order.select(utc_day("created").alias("day"),
                           (F.unix_micros("paid") - F.unix_micros("created")).alias("delay"))
              .groupBy("day", "delay").agg(F.count(F.lit(1)).alias("n")))
    totals = delays.groupBy("day").agg(F.sum("n").alias("orders"), F.coalesce(
        F.sum(F.when(F.col("delay").isNotNull(), F.col("n"))), F.lit(0)).alias("paid"))
    known = delays.where("delay IS NOT NULL")
    placed = running_agg(known, ["day"], [F.col("delay")], F.col("n"), "sum", "so_far",
                         position_bucket(known, "delay")).join(totals, "day")
    found = placed.groupBy("day").agg(*(
        (F.min(F.when(F.col("so_far") * 100 >= F.col("paid") * p, F.col("delay"))) / 1_000_000).alias(name)
        for p, name in ((50, "median_seconds"), (95, "p95_seconds"), (99, "p99_seconds"))))
    return totals.join(found, "day", "left")


PURCHASE_FUNNEL_SQL = """
WITH r AS (SELECT DISTINCT item_id, user_id, behavior, epoch_us(ts) AS t FROM user_behavior
           WHERE behavior IN ('pv', 'cart', 'buy')),
v AS (SELECT v.item_id, v.user_id, c.t IS NOT NULL AS carted, b.t IS NOT NULL AS bought
      FROM r v LEFT JOIN r c ON c.item_id = v.item_id AND c.user_id = v.user_id
        AND c.behavior = 'cart' AND c.t >= v.t AND c.t < v.t + 86400000000
      LEFT JOIN r b ON b.item_id = v.item_id AND b.user_id = v.user_id
        AND b.behavior = 'buy' AND b.t >= c.t AND b.t < v.t + 86400000000
      WHERE v.behavior = 'pv')
SELECT item_id, COUNT(DISTINCT user_id) AS viewers,
       COUNT(DISTINCT user_id) FILTER (WHERE carted) AS carters,
       COUNT(DISTINCT user_id) FILTER (WHERE bought) AS buyers
FROM v GROUP BY item_id
"""
USER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM user_behavior),
f AS (SELECT user_id, MIN(day) AS cohort_day FROM a GROUP BY user_id),
s AS (SELECT cohort_day, COUNT(*) AS cohort_users FROM f GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS BIGINT) AS days_later, cohort_users,
       COUNT(*) AS active_users, COUNT(*) / cohort_users AS share
FROM a JOIN f USING (user_id) JOIN s USING (cohort_day) GROUP BY cohort_day, day, cohort_users
"""
PAYMENT_DELAY_REPORT_SQL = """
WITH o AS (
  SELECT order_id, MIN(ts) FILTER (WHERE event_type = 'create') AS c,
         MIN(ts) FILTER (WHERE event_type = 'pay') AS p FROM order_events GROUP BY order_id
), d AS (SELECT CAST(c AS DATE) AS day, (epoch_us(p) - epoch_us(c)) / 1000000 AS s FROM o WHERE c IS NOT NULL)
SELECT day, COUNT(*) AS orders, COUNT(s) AS paid, QUANTILE_DISC(s, 0.5) AS median_seconds,
       QUANTILE_DISC(s, 0.95) AS p95_seconds, QUANTILE_DISC(s, 0.99) AS p99_seconds
FROM d GROUP BY day
"""
