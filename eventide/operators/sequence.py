"""Order-dependent scans over keyed rows, split so that no key meets in one task.

A running aggregate or a ``lag`` over ``Window.partitionBy(key).orderBy(...)``
puts all rows of a key in one task; with one key holding a third of the
input that task never finishes.  These helpers add a *bucket*: a coarse,
order-preserving column (a range of arrival positions or of time).  Work is
done in two levels:

1. per ``(key, bucket)``: the bucket's aggregate (or its last row);
2. per key over the small bucket table: the carry from all earlier buckets;
3. the carry enters its bucket as one extra row ahead of all others, and each
   ``(key, bucket)`` finishes its own scan; the rows are shuffled once.

Each task then holds one bucket of one key.  With no keys (a global running
maximum such as the event-time frontier) the bucket table has a bounded
number of rows, chosen by the caller, and is broadcast instead.

Where most keys have few rows, the bucket table is nearly as long as the input.
:func:`scan_by_key_size` then gives only the large keys buckets; all others are
scanned whole, and scans that follow each other share one shuffle and one sort.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventide.functions.time import whole_steps

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


DEFAULT_TARGET_ROWS = 1_000_000


def bucket_target_rows(df: DataFrame) -> int:
    """Rows per bucket: the session setting ``eventide.bucket.targetRows`` or 10^6."""
    value = df.sparkSession.conf.get("eventide.bucket.targetRows", None)
    return int(value) if value else DEFAULT_TARGET_ROWS


def position_bucket(df: DataFrame, order: str, target_rows: int | None = None,
                    max_buckets: int = 1 << 16) -> Column:
    """Bucket of an increasing position column holding about ``target_rows`` rows.

    Reads the span of the middle 98% of positions and the count once (one small
    aggregate), so positions need not be dense, and a few that lie far off do
    not widen the buckets.  There are at most three times ``max_buckets``.
    """
    target_rows = target_rows or bucket_target_rows(df)
    stats = df.agg(F.percentile_approx(F.col(order).cast("long"), [0.01, 0.99]).alias("span"),
                   F.count(order).alias("n")).first()
    if stats is None or stats["n"] == 0:
        return F.lit(0).cast("long")
    (lo, hi), n = stats["span"], stats["n"]
    buckets = max(1, min(max_buckets, math.ceil(n / target_rows)))
    width = max(1, math.ceil((hi - lo + 1) / buckets))
    first, last = max(lo - buckets * width, -2**63), min(hi + buckets * width, 2**63 - 1)
    near = F.greatest(F.least(F.col(order).cast("long"), F.lit(last)), F.lit(first))
    return whole_steps(near - F.lit(first), width)


def time_bucket_seconds(df: DataFrame, ts: str, target_rows: int | None = None,
                        minimum_seconds: float = 1.0, max_buckets: int = 1 << 16) -> float:
    """A time-bucket width holding about ``target_rows`` rows, at least ``minimum_seconds``.

    Reads the span of the middle 98% of times and the count once (one small
    aggregate), so the width follows the data, and a few rows with a wrong
    clock do not widen it.
    """
    target_rows = target_rows or bucket_target_rows(df)
    stats = df.agg(F.percentile_approx(F.unix_micros(F.col(ts)), [0.01, 0.99]).alias("span"),
                   F.count(ts).alias("n")).first()
    if stats is None or not stats["n"]:
        return float(minimum_seconds)
    buckets = max(1, min(max_buckets, math.ceil(stats["n"] / target_rows)))
    width = (stats["span"][1] - stats["span"][0] + 1) / buckets / 1_000_000
    return max(float(minimum_seconds), width)


def time_bucket(ts: str, width_seconds: float) -> Column:
    """Bucket of a timestamp column: whole ``width_seconds`` since the epoch."""
    width = int(round(width_seconds * 1_000_000))
    return whole_steps(F.unix_micros(F.col(ts)), width)


def large_keys(df: DataFrame, keys: list[str], most_rows: int) -> Column | None:
    """True on the rows of every key with more than ``most_rows`` rows; None if there is none.

    Rows are counted by a hash of their key, in a bounded number of cells, so the
    counts stay few however many keys there are.  Small keys in a full cell count
    as large.
    """
    n = df.count()
    if n <= most_rows:
        return None
    cell = F.pmod(F.xxhash64(*keys), F.lit(min(1 << 16, 16 * math.ceil(n / most_rows))))
    full = (df.groupBy(cell.alias("cell")).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > most_rows).collect())
    return cell.isin([row["cell"] for row in full]) if full else None


def scan_by_key_size(df: DataFrame, keys: list[str], ts: str,
                     scan: Callable[[DataFrame, Column | None], DataFrame]) -> DataFrame:
    """``scan(rows, bucket)`` over all rows: with time buckets for large keys, else with None.

    A key is large when it has more than a quarter of a bucket's rows, as a task
    may run several scans of a whole key at once.
    """
    large = large_keys(df, keys, max(1, bucket_target_rows(df) // 4))
    if large is None:
        return scan(df, None)
    # Sized by all rows, so that a large key's own buckets stay well below the target.
    bucket = time_bucket(ts, time_bucket_seconds(df, ts))
    return scan(df.where(~large), None).unionByName(scan(df.where(large), bucket))


def _scan(d: DataFrame, carried: DataFrame, keys: list[str], order: list[Column],
          names: list[str]) -> tuple[DataFrame, WindowSpec]:
    """Rows with each bucket's carry ahead of them, and the window to scan them in.

    ``carried`` holds ``keys, _bk`` and the carry in ``names``.  Its rows have
    ``_own`` false; the caller removes them after the scan.
    """
    first = carried.where(reduce(or_, [F.col(c).isNotNull() for c in names]))
    rows = d.withColumn("_own", F.lit(True)).unionByName(
        first.withColumn("_own", F.lit(False)), allowMissingColumns=True)
    return rows, Window.partitionBy(*keys, "_bk").orderBy("_own", *order)


def running_aggs(df: DataFrame, keys: list[str], order: list[Column],
                 specs: dict[str, tuple[Column, str]], bucket: Column | None,
                 inclusive: bool = True) -> DataFrame:
    """Add one column per ``out: (value, op)``: ``op`` (sum, max or min) of
    ``value`` over the key's rows up to this row in ``order``
    (``inclusive=False``: strictly before it).

    ``bucket`` must not decrease along ``order`` within a key.  Null values
    are skipped; a result is null while no non-null value was seen.  All
    outputs share one bucket table and one window.  Without a ``bucket`` each
    key is scanned whole, in one task.
    """
    last = 0 if inclusive else -1
    if bucket is None:
        whole = Window.partitionBy(*keys).orderBy(*order).rowsBetween(
            Window.unboundedPreceding, last)
        return df.withColumns({out: _AGGS[op](value).over(whole)
                               for out, (value, op) in specs.items()})
    d = df.withColumn("_bk", bucket)
    values = {f"_v{i}": spec for i, spec in enumerate(specs.values())}
    d = d.withColumns({v: value for v, (value, _) in values.items()})
    per_bucket = d.groupBy(*keys, "_bk").agg(*[_AGGS[op](v).alias(v)
                                               for v, (_, op) in values.items()])
    before = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = per_bucket.select(*keys, "_bk", *[_AGGS[op](v).over(before).alias(v)
                                                for v, (_, op) in values.items()])
    if keys:
        rows, scan = _scan(d, carried, keys, order, list(values))
        scan = scan.rowsBetween(Window.unboundedPreceding, last)
        rows = rows.withColumns({out: _AGGS[op](v).over(scan)
                                 for out, (v, (_, op)) in zip(specs, values.items())})
        return rows.where("_own").drop("_bk", "_own", *values)
    right = carried.select(F.col("_bk").alias("_r_bk"),
                           *[F.col(v).alias(f"_c{v}") for v in values])
    d = d.join(F.broadcast(right), F.col("_bk") == F.col("_r_bk"), "left")
    scan = Window.partitionBy("_bk").orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    for out, (v, (_, op)) in zip(specs, values.items()):
        carry, inner = F.col(f"_c{v}"), _AGGS[op](v).over(scan)
        join = {"max": F.greatest, "min": F.least,
                "sum": lambda x, y: F.coalesce(x + y, x, y)}[op]
        d = d.withColumn(out, join(carry, inner))
    return d.drop("_bk", "_r_bk", *values, *[f"_c{v}" for v in values])


def running_agg(df: DataFrame, keys: list[str], order: list[Column], value: Column,
                op: str, out: str, bucket: Column | None, inclusive: bool = True) -> DataFrame:
    """Single-output form of :func:`running_aggs`."""
    return running_aggs(df, keys, order, {out: (value, op)}, bucket, inclusive)


def previous_row(df: DataFrame, keys: list[str], order: list[Column],
                 cols: list[str], bucket: Column | None, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for each column: its value on the key's previous row.

    Without a ``bucket`` each key is scanned whole, in one task.
    """
    if bucket is None:
        whole = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumns({f"{prefix}{c}": F.lag(c).over(whole) for c in cols})
    d = df.withColumn("_bk", bucket).withColumn("_row", F.struct(*[F.col(c) for c in cols]))
    last = d.groupBy(*keys, "_bk").agg(F.max_by("_row", F.struct(*order)).alias("_row"))
    by_bucket = Window.partitionBy(*keys).orderBy("_bk")
    carried = last.select(*keys, "_bk", F.lag("_row").over(by_bucket).alias("_row"))
    rows, scan = _scan(d, carried, keys, order, ["_row"])
    rows = rows.withColumn("_prev", F.lag("_row").over(scan)).where("_own")
    return rows.withColumns({f"{prefix}{c}": F.col("_prev")[c] for c in cols}).drop(
        "_bk", "_row", "_own", "_prev")


def running_count(df: DataFrame, keys: list[str], order: list[Column], out: str,
                  bucket: Column) -> DataFrame:
    """Add ``out``: rows of the key up to and including this one in ``order``."""
    return running_agg(df, keys, order, F.lit(1).cast("long"), "sum", out, bucket)
