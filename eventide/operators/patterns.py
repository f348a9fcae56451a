"""Event-sequence detection over keyed, time-ordered rows.

Matches look at a row and the next few rows of its key.  ``lead`` over a
window partitioned by the key alone would put a hot key in one task, so
rows are partitioned by key *and* time bucket, and every bucket also
receives a *halo*: copies of the key's rows from the first ``within`` of
the following bucket.  A match starting in a bucket spans less than
``within``, so every row it needs is in the bucket or its halo; a next row
beyond the halo is at least ``within`` away, where no match is possible.
Only rows that are not halo copies start matches, so each match is found
once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import whole_steps
from eventide.operators.sequence import (
    running_aggs, scan_by_key_size, time_bucket, time_bucket_seconds,
)


def _micros(seconds: float) -> int:
    return int(round(seconds * 1_000_000))


def with_halo(df: DataFrame, ts: str, within_seconds: float,
              bucket_seconds: float | None = None) -> DataFrame:
    """Rows with ``_bk`` (time bucket) plus halo copies flagged ``_halo``.

    Without ``bucket_seconds`` the width is sized from the data (about a
    million rows per bucket) and is at least ten times ``within``, so halo
    copies stay under a tenth of the rows.
    """
    if bucket_seconds is None:
        bucket_seconds = time_bucket_seconds(df, ts, minimum_seconds=10 * within_seconds)
    if bucket_seconds < within_seconds:
        raise ValueError("bucket must be at least as long as the match span")
    b, w = _micros(bucket_seconds), _micros(within_seconds)
    us = F.unix_micros(F.col(ts))
    own = df.withColumn("_bk", whole_steps(us, b)).withColumn("_halo", F.lit(False))
    halo = (df.where(F.col(ts).isNotNull() & (F.pmod(us, F.lit(b)) < w))
            .withColumn("_bk", whole_steps(us, b) - 1).withColumn("_halo", F.lit(True)))
    return own.unionByName(halo)


def with_next(df: DataFrame, keys: list[str], ts: str, seq: str, fields: list[str],
              count: int, within_seconds: float, bucket_seconds: float | None = None
              ) -> DataFrame:
    """Each row with ``_next1 .. _next<count>``: structs of ``fields`` of the key's
    following rows in ``(ts, seq)`` order.

    A following row is exact whenever it lies less than ``within`` after
    this row; otherwise it may be missing (null).  Halo copies are removed.
    """
    d = with_halo(df, ts, within_seconds, bucket_seconds)
    w = Window.partitionBy(*keys, "_bk").orderBy(ts, seq)
    rec = F.struct(*[F.col(f) for f in fields])
    for i in range(1, count + 1):
        d = d.withColumn(f"_next{i}", F.lead(rec, i).over(w))
    return d.where(~F.col("_halo")).drop("_bk", "_halo")


def match_runs(df: DataFrame, keys: list[str], ts: str, seq: str, fields: list[str],
               is_step: Column, steps: int, within_seconds: float,
               bucket_seconds: float | None = None) -> DataFrame:
    """Runs of ``steps`` adjacent rows of a key that all satisfy ``is_step`` and
    span less than ``within`` (last time minus first time).

    Overlapping runs are all reported.  Returns the first row's columns plus
    ``_next1 .. _next<steps-1>`` structs (with ``fields``, ``ts`` and ``seq``).
    """
    d = df.withColumn("_step", F.coalesce(is_step, F.lit(False)))
    rec_fields = list(dict.fromkeys([*fields, ts, seq, "_step"]))
    d = with_next(d, keys, ts, seq, rec_fields, steps - 1, within_seconds, bucket_seconds)
    last = F.col(f"_next{steps - 1}")
    cond = F.col("_step") & last.isNotNull() & (
        F.unix_micros(last[ts]) - F.unix_micros(F.col(ts)) < _micros(within_seconds))
    for i in range(1, steps):
        cond = cond & F.col(f"_next{i}").isNotNull() & F.col(f"_next{i}")["_step"]
    return d.where(cond).drop("_step")


def follow_within(df: DataFrame, keys: list[str], ts: str, seq: str, fields: list[str],
                  is_first: Column, is_second: Column, within_seconds: float,
                  bucket_seconds: float | None = None) -> DataFrame:
    """For each row satisfying ``is_first``: the status of the key's next row.

    ``paid``   -- the next row comes less than ``within`` later and satisfies
                  ``is_second``; ``ts`` is its time.
    ``broken`` -- the next row comes less than ``within`` later but does not;
                  ``ts`` is its time.
    ``timeout``-- no row follows within ``within``; ``ts`` is the first row's
                  time plus ``within``.
    """
    d = df.withColumn("_second", F.coalesce(is_second, F.lit(False)))
    d = d.withColumn("_first", F.coalesce(is_first, F.lit(False)))
    rec_fields = list(dict.fromkeys([*fields, ts, seq, "_second"]))
    d = with_next(d, keys, ts, seq, rec_fields, 1, within_seconds, bucket_seconds)
    d = d.where("_first")
    nxt = F.col("_next1")
    close = nxt.isNotNull() & (
        F.unix_micros(nxt[ts]) - F.unix_micros(F.col(ts)) < _micros(within_seconds))
    status = (F.when(close & nxt["_second"], "paid").when(close, "broken")
              .otherwise("timeout"))
    when_ts = F.when(close, nxt[ts]).otherwise(
        F.timestamp_micros(F.unix_micros(F.col(ts)) + _micros(within_seconds)))
    return d.withColumn("status", status).withColumn("status_ts", when_ts).drop(
        "_first", "_second", "_next1")


def follow_steps(df: DataFrame, keys: list[str], ts: str, steps: list[Column], within_seconds: float,
                 bucket_seconds: float | None = None) -> DataFrame:
    """First-step rows with ``reached``: how many of the ``steps`` follow each other from there.

    Every step is a condition on rows.  A later step's row has the time of the
    step before it or a later one, and comes less than ``within`` after the
    first step; any other rows may lie between.  Rows without a time are left out.

    Rows are read backwards: each row of a step learns when the next steps come
    soonest after it.  These are running minima.  Keys with very many rows carry them
    over time buckets, as all keys do when ``bucket_seconds`` is given; the rows of
    any other key are together in one task, which finds all steps after one shuffle.
    """
    step = F.coalesce(*[F.when(c, F.lit(i)) for i, c in enumerate(steps)])
    d = df.where(F.col(ts).isNotNull()).withColumn("_step", step).where("_step IS NOT NULL")
    d = d.withColumn("_t", F.unix_micros(ts))
    last = len(steps) - 1

    def scan(d: DataFrame, bucket: Column | None) -> DataFrame:
        back = None if bucket is None else -bucket
        for i in range(last, 0, -1):
            own = F.col("_step") == i
            soonest = {f"_at{i}": (F.when(own, F.col("_t")), "min")}
            soonest |= {f"_at{j}": (F.when(own, F.col(f"_from{j}")), "min") for j in range(i + 1, last + 1)}
            d = running_aggs(d, keys, [F.desc("_t"), F.desc("_step")], soonest, back)
            # Earlier steps take these times over; a later pass works them out for them.
            d = d.drop(*[f"_from{j}" for j in range(i + 1, last + 1)]).withColumnsRenamed(
                {f"_at{j}": f"_from{j}" for j in range(i, last + 1)})
        return d

    d = scan(d, time_bucket(ts, bucket_seconds)) if bucket_seconds else scan_by_key_size(d, keys, ts, scan)
    # A later step is never sooner than the one before it, so the near ones come first.
    reached = F.lit(1)
    for i in range(1, last + 1):
        reached += F.coalesce(F.col(f"_from{i}") - F.col("_t") < _micros(within_seconds), F.lit(False)).cast("int")
    return d.where("_step = 0").withColumn("reached", reached).drop(
        "_step", "_t", *[f"_from{i}" for i in range(1, last + 1)])
