"""Time-bounded joins.

``interval_join`` pairs rows of equal key whose times differ by a bounded
amount.  Joining on the key alone would send a hot key's whole history to
one task and test the time bound on every pair of that key; instead both
sides also join on a time bucket.  Right rows sit in the bucket of their
own time; each left row is copied into every bucket its time range touches
(one or two for a bucket at least as wide as the range), so each matching
pair meets in exactly one bucket and a hot key is spread over its buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import whole_steps, window_bounds


def _micros(seconds: float) -> int:
    return int(round(seconds * 1_000_000))


def interval_join(left: DataFrame, right: DataFrame, keys: list[str],
                  left_ts: str, right_ts: str, lower_seconds: float,
                  upper_seconds: float, bucket_seconds: float | None = None) -> DataFrame:
    """Inner join where ``left.ts + lower <= right.ts <= left.ts + upper``.

    Both bounds are inclusive.  Column names of the two sides must differ
    except for ``keys``, which appear once.  ``bucket_seconds`` trades
    duplication of left rows (about ``(upper-lower)/bucket``) against the
    size of the largest key-and-bucket group; by default it is sized from
    the right side (about a million rows per bucket, at least the range).
    """
    if bucket_seconds is None:
        from eventide.operators.sequence import time_bucket_seconds
        bucket_seconds = time_bucket_seconds(right, right_ts,
                                             minimum_seconds=upper_seconds - lower_seconds)
    lo, hi, b = _micros(lower_seconds), _micros(upper_seconds), _micros(bucket_seconds)
    lt = F.unix_micros(F.col(left_ts))
    l2 = left.withColumn("_bucket", F.explode(F.sequence(
        whole_steps(lt + lo, b), whole_steps(lt + hi, b))))
    r2 = right.withColumn("_bucket", whole_steps(F.unix_micros(F.col(right_ts)), b))
    rt = F.unix_micros(r2[right_ts])
    lt2 = F.unix_micros(l2[left_ts])
    cond = [(l2[k] == r2[k]) for k in keys] + [l2["_bucket"] == r2["_bucket"]]
    cond += [rt >= lt2 + lo, rt <= lt2 + hi]
    joined = l2.join(r2, cond, "inner")
    keep = [l2[k] for k in keys]
    keep += [l2[c] for c in left.columns if c not in keys]
    keep += [r2[c] for c in right.columns if c not in keys]
    return joined.select(*keep)


def window_join(left: DataFrame, right: DataFrame, keys: list[str], left_ts: str,
                right_ts: str, size_seconds: float) -> DataFrame:
    """All pairs with equal keys whose times share a tumbling window.

    An equi-join on ``keys`` plus the window start, which is returned as
    ``window_start``.
    """
    l2 = left.withColumn("window_start", window_bounds(F.col(left_ts), size_seconds)[0])
    r2 = right.withColumn("window_start", window_bounds(F.col(right_ts), size_seconds)[0])
    cond = [(l2[k] == r2[k]) for k in keys] + [
        l2["window_start"] == r2["window_start"]]
    keep = [l2[k] for k in keys] + [l2["window_start"]]
    keep += [l2[c] for c in left.columns if c not in keys]
    keep += [r2[c] for c in right.columns if c not in keys]
    return l2.join(r2, cond, "inner").select(*keep)


def gate_by_control(data: DataFrame, commands: DataFrame, key: str, ts: str, seq: str,
                    command_ts: str, duration_ms: str,
                    bucket_seconds: float | None = None) -> DataFrame:
    """Keep data rows while a command holds their key's gate open.

    A command opens the gate at its time; a close follows ``duration_ms``
    later and any close shuts the gate, so overlapping commands do not
    extend it.  At equal times: open, then data, then close.  Commands with
    a non-positive or null duration are ignored.

    Data and command events are merged per key in time order and two
    running maxima (latest open, latest close) are carried over time
    buckets; a row passes when an open exists and no close falls between
    the latest open and the row.
    """
    from eventide.operators.sequence import running_aggs, time_bucket, time_bucket_seconds

    if bucket_seconds is None:
        bucket_seconds = time_bucket_seconds(data, ts)

    cmds = commands.where(F.col(duration_ms) > 0)
    opens = cmds.select(F.col(key), F.col(command_ts).alias("_at"),
                        F.lit(0).alias("_kind"), F.col(seq).alias("_seq"),
                        F.unix_micros(F.col(command_ts)).alias("_open"),
                        F.lit(None).cast("long").alias("_close"))
    close_us = F.unix_micros(F.col(command_ts)) + F.col(duration_ms) * 1000
    closes = cmds.select(F.col(key), F.timestamp_micros(close_us).alias("_at"),
                         F.lit(2).alias("_kind"), F.col(seq).alias("_seq"),
                         F.lit(None).cast("long").alias("_open"),
                         close_us.alias("_close"))
    rows = data.select(F.col(key), F.col(ts).alias("_at"), F.lit(1).alias("_kind"),
                       F.col(seq).alias("_seq"), F.lit(None).cast("long").alias("_open"),
                       F.lit(None).cast("long").alias("_close"),
                       F.struct(*[F.col(c) for c in data.columns]).alias("_row"))
    events = rows.unionByName(opens, allowMissingColumns=True).unionByName(
        closes, allowMissingColumns=True)
    order = [F.col("_at"), F.col("_kind"), F.col("_seq")]
    scanned = running_aggs(events, [key], order,
                           {"_last_open": (F.col("_open"), "max"),
                            "_last_close": (F.col("_close"), "max")},
                           time_bucket("_at", bucket_seconds))
    passing = scanned.where(
        (F.col("_kind") == 1) & F.col("_last_open").isNotNull() &
        (F.col("_last_close").isNull() | (F.col("_last_close") < F.col("_last_open"))))
    return passing.select("_row.*")


def count_within(intervals: DataFrame, rows: DataFrame, keys: list[str], id_col: str, start: str,
                 end: str, ts: str, counts: dict[str, Column]) -> DataFrame:
    """Add to each interval how many ``rows`` of its keys lie in it, both ends included.

    ``counts`` names conditions on ``rows``; each becomes a column.  No pairs are
    built: an interval's count is the difference of two running counts, so many
    overlapping intervals cost no more than their own two probes.  ``id_col`` is
    unique; names of its columns do not matter to ``rows``.
    """
    from eventide.operators.sequence import running_aggs, time_bucket, time_bucket_seconds

    hits = {f"_n{i}": F.coalesce(c, F.lit(False)).cast("long") for i, c in enumerate(counts.values())}
    probes = intervals.select(*keys, F.struct("*").alias("_row"), F.explode(F.array(
        F.struct(F.col(start).alias("at"), F.lit(0).alias("order"), F.lit(-1).alias("sign")),
        F.struct(F.col(end).alias("at"), F.lit(2).alias("order"), F.lit(1).alias("sign")))).alias("_p"))
    events = (rows.select(*keys, F.col(ts).alias("_at"), F.lit(1).alias("_order"),
                          *(c.alias(n) for n, c in hits.items()))
              .unionByName(probes.select(*keys, F.col("_p.at").alias("_at"), F.col("_p.order").alias("_order"),
                                         "_row", F.col("_p.sign").alias("_sign")), allowMissingColumns=True))
    scanned = running_aggs(events, keys, [F.col("_at"), F.col("_order")],
                           {f"{n}_sum": (F.col(n), "sum") for n in hits},
                           time_bucket("_at", time_bucket_seconds(rows, ts)))
    return (scanned.where("_order != 1").groupBy(f"_row.{id_col}")
            .agg(F.first("_row").alias("_row"), *(F.sum(F.col("_sign") * F.coalesce(f"{n}_sum", F.lit(0))).alias(name)
                                                  for n, name in zip(hits, counts)))
            .select("_row.*", *counts))
