"""Order and payment jobs: timeouts, deadlines, reconciliation, window join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.joins import window_join
from eventide.operators.patterns import follow_within
from eventide.operators.stateful import reconcile
from eventide.session import delivered, shared_dir
from eventide.sources.tables import read_table


def order_timeouts(orders: DataFrame, within: float = 5.0) -> DataFrame:
    """Per create event: paid, broken or timeout by the order's next event."""
    out = follow_within(orders, ["order_id"], "ts", "seq", ["event_type"],
                        F.col("event_type") == "create", F.col("event_type") == "pay",
                        within)
    return out.select("order_id", F.col("seq").alias("create_seq"), "status",
                      F.col("status_ts").alias("ts"))


def order_timeout_pattern(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Create directly followed by pay within five seconds, else timeout or broken.

    Paid orders are the main output, ``status=paid`` in ``out_dir``; timeouts and
    broken ones are side outputs beside it.  ``out_dir`` is a new folder, by
    default one in the session's shared folder.
    """
    return delivered(order_timeouts(read_table(spark, root, "order_events")), "status",
                     out_dir or shared_dir(spark, "order-timeouts"))


def payment_deadline(orders: DataFrame, deadline: float = 15.0) -> DataFrame:
    """Per order: ``paid`` at the first payment; ``unpaid`` at first create +
    ``deadline`` when no payment came by then.  One grouped pass with
    partial aggregation, so a hot order id costs no more than any other."""
    per_order = orders.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "pay", F.col("ts"))).alias("_pay"),
        F.min(F.when(F.col("event_type") == "create", F.col("ts"))).alias("_create"))
    due = F.timestamp_micros(F.unix_micros("_create") + int(deadline * 1_000_000))
    rows = F.array(
        F.when(F.col("_pay").isNotNull(), F.struct(F.lit("paid").alias("status"),
                                                   F.col("_pay").alias("ts"))),
        F.when(F.col("_create").isNotNull() &
               (F.col("_pay").isNull() | (F.col("_pay") > due)),
               F.struct(F.lit("unpaid").alias("status"), due.alias("ts"))))
    return (per_order.select("order_id", F.explode(F.filter(rows, lambda r: r.isNotNull()))
                             .alias("_r"))
            .select("order_id", "_r.status", "_r.ts"))


def order_payment_deadline(spark: SparkSession, root: str) -> DataFrame:
    """Paid at the first payment; unpaid fifteen seconds after an unpaid create."""
    return payment_deadline(read_table(spark, root, "order_events"))


def order_payment_reconcile(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Pair each order's pay event with the provider's payment within five seconds.

    Unmatched orders and unmatched payments are side outputs: the folders
    ``status=unmatched_order`` and ``status=unmatched_payment`` in ``out_dir``,
    a new folder; by default one in the session's shared folder.
    """
    pays = read_table(spark, root, "order_events").where(F.col("event_type") == "pay")
    payments = read_table(spark, root, "payment_events")
    return delivered(reconcile(pays, payments, "order_id", "ts", "seq", 5.0), "status",
                     out_dir or shared_dir(spark, "order-reconcile"))


def order_payment_window_join(spark: SparkSession, root: str) -> DataFrame:
    """Create events and payments of one order that share a ten-second window."""
    creates = read_table(spark, root, "order_events").where(
        F.col("event_type") == "create").select(
        "order_id", F.col("seq").alias("order_seq"), F.col("ts").alias("order_ts"))
    pays = read_table(spark, root, "payment_events").select(
        "order_id", F.col("seq").alias("payment_seq"), F.col("ts").alias("payment_ts"))
    pairs = window_join(creates, pays, ["order_id"], "order_ts", "payment_ts", 10.0)
    return pairs.select("order_id", "window_start", "order_seq", "payment_seq",
                        "order_ts", "payment_ts")


def order_settlement(spark: SparkSession, root: str,
                     exceptions_dir: str | None = None) -> DataFrame:
    """Whether each order's pay event and the provider's payment both exist.

    Rows that differ only in ``seq`` are copies and count once.  Orders that are
    neither settled nor unpaid are also written to ``exceptions_dir``, a new
    folder; by default one in the session's shared folder.
    """
    once = lambda table: read_table(spark, root, table).drop("seq").distinct()
    paid = (F.col("event_type") == "pay").cast("long")
    lines = (once("order_events").select("order_id", F.lit(1).alias("events"),
                                         F.coalesce(paid, F.lit(0)).alias("pay_events"),
                                         F.lit(0).alias("payments"))
             .unionByName(once("payment_events").select(
                 "order_id", F.lit(0).alias("events"), F.lit(0).alias("pay_events"),
                 F.lit(1).alias("payments"))))
    totals = lines.groupBy("order_id").agg(*[F.sum(c).alias(c) for c in (
        "events", "pay_events", "payments")])
    pay, payment = F.col("pay_events") > 0, F.col("payments") > 0
    status = (F.when(F.col("events") == 0, "unknown_order").when(pay & payment, "settled")
              .when(pay, "missing_payment").when(payment, "missing_pay_event")
              .otherwise("unpaid"))
    result = totals.select("order_id", status.alias("status"), "pay_events", "payments")
    result.where(~F.col("status").isin("settled", "unpaid")).write.parquet(
        exceptions_dir or shared_dir(spark, "order-exceptions"))
    return result


ORDER_SETTLEMENT_SQL = """
WITH e AS (
  SELECT order_id, COUNT(*) FILTER (WHERE event_type = 'pay') AS p
  FROM (SELECT DISTINCT * EXCLUDE (seq) FROM order_events) x GROUP BY order_id
), m AS (
  SELECT order_id, COUNT(*) AS n
  FROM (SELECT DISTINCT * EXCLUDE (seq) FROM payment_events) y GROUP BY order_id
)
SELECT order_id, CASE WHEN p IS NULL THEN 'unknown_order' WHEN p > 0 AND n > 0 THEN 'settled'
                      WHEN p > 0 THEN 'missing_payment' WHEN n > 0 THEN 'missing_pay_event'
                      ELSE 'unpaid' END AS status,
       COALESCE(p, 0) AS pay_events, COALESCE(n, 0) AS payments
FROM e FULL JOIN m USING (order_id)
"""
ORDER_TIMEOUT_PATTERN_SQL = """
WITH e AS (
  SELECT order_id, seq, event_type, ts,
         LEAD(event_type) OVER w AS next_type, LEAD(ts) OVER w AS next_ts
  FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY ts, seq)
)
SELECT order_id, seq AS create_seq,
       CASE WHEN next_ts IS NOT NULL AND epoch_us(next_ts) - epoch_us(ts) < 5000000
            THEN (CASE WHEN next_type = 'pay' THEN 'paid' ELSE 'broken' END)
            ELSE 'timeout' END AS status,
       CASE WHEN next_ts IS NOT NULL AND epoch_us(next_ts) - epoch_us(ts) < 5000000
            THEN make_timestamp(epoch_us(next_ts))
            ELSE make_timestamp(epoch_us(ts) + 5000000) END AS ts
FROM e WHERE event_type = 'create'
"""
ORDER_PAYMENT_DEADLINE_SQL = """
WITH o AS (
  SELECT order_id, MIN(epoch_us(ts)) FILTER (WHERE event_type = 'pay') AS pay,
         MIN(epoch_us(ts)) FILTER (WHERE event_type = 'create') AS created
  FROM order_events GROUP BY order_id
)
SELECT order_id, 'paid' AS status, make_timestamp(pay) AS ts FROM o WHERE pay IS NOT NULL
UNION ALL
SELECT order_id, 'unpaid', make_timestamp(created + 15000000) FROM o
WHERE created IS NOT NULL AND (pay IS NULL OR pay > created + 15000000)
"""
ORDER_PAYMENT_WINDOW_JOIN_SQL = """
SELECT o.order_id, make_timestamp(epoch_us(o.ts) // 10000000 * 10000000) AS window_start,
       o.seq AS order_seq, p.seq AS payment_seq, make_timestamp(epoch_us(o.ts)) AS order_ts,
       make_timestamp(epoch_us(p.ts)) AS payment_ts
FROM order_events o JOIN payment_events p
  ON o.order_id = p.order_id
 AND epoch_us(o.ts) // 10000000 = epoch_us(p.ts) // 10000000
WHERE o.event_type = 'create'
"""
