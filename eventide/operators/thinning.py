"""Keep a row only when its value has moved a step since the last row that was kept.

Which rows stay depends on all earlier ones, so a plain walk would put a hot
key in one task.  :func:`thin` cuts each key into buckets instead:

1. every bucket works out, for any last kept value that it may start from, the
   value that it ends with.  Only rows that set a new high or low can be the first
   one kept, and only until two steps lie between them, so this is a short list;
2. the lists of a key are followed from bucket to bucket;
3. every bucket is walked from the value that it really starts with.

The walk is a table function, which SQL can also call on any partitioned table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udtf


def first_moves(x: np.ndarray, kept: np.ndarray, start: np.ndarray, step: float) -> np.ndarray:
    """For each value of ``kept``: the first position in ``x``, from its ``start`` on, with a
    value at least ``step`` away; ``len(x)`` where there is none.

    Runs of 1, 2, 4 .. values are skipped whole by their lowest and highest value.
    """
    runs = [(x, x)]
    while len(runs[-1][0]) > 1:
        low, high = runs[-1]
        pairs = np.arange(0, len(low), 2)
        runs.append((np.minimum.reduceat(low, pairs), np.maximum.reduceat(high, pairs)))
    at, top = start.astype(np.int64), len(runs) - 1
    size = np.full(len(at), -1)

    def moved(k: int, rows: np.ndarray) -> np.ndarray:
        low, high = runs[k]
        run, last = at[rows] >> k, kept[rows]
        return (high[run] - last >= step) | (last - low[run] >= step)

    with np.errstate(invalid="ignore"):  # the difference of two infinite values
        rows = np.flatnonzero(at < len(x))
        for k in range(top + 1):
            here = rows[(at[rows] >> k & 1 == 1) | (k == top)]
            hit = moved(k, here)
            size[here[hit]] = k
            at[here[~hit]] += 1 << k
            rows = rows[(size[rows] < 0) & (at[rows] < len(x))]
        for k in range(top, 0, -1):
            here = np.flatnonzero(size == k)
            size[here] = k - 1
            at[here[~moved(k - 1, here)]] += 1 << (k - 1)
    return np.minimum(at, len(x))


def kept_positions(x: np.ndarray, last: float | None, step: float) -> list[int]:
    """Positions of ``x`` that stay when ``last`` was the last value kept before them."""
    if not len(x):
        return []
    following = first_moves(x, x, np.arange(1, len(x) + 1), step).tolist()
    i = 0 if last is None else int(first_moves(x, np.array([last]), np.array([0]), step)[0])
    kept = []
    while i < len(x):
        kept.append(i)
        i = following[i]
    return kept


def outcomes(x: np.ndarray, step: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lows, highs and last kept values of a bucket.

    A walk that starts from ``v`` ends with the value at the first place where the
    high or the low is a step away from ``v``.
    """
    if not len(x):
        return x, x, x
    following = first_moves(x, x, np.arange(1, len(x) + 1), step)
    end = np.where(following < len(x), following, np.arange(len(x)))
    while (end != end[end]).any():
        end = end[end]
    low, high = np.minimum.accumulate(x), np.maximum.accumulate(x)
    with np.errstate(invalid="ignore"):
        wide = high - low > 2 * step
    stop = int(wide.argmax()) + 1 if wide.any() else len(x)
    new = np.r_[True, (high[1:stop] > high[:stop - 1]) | (low[1:stop] < low[:stop - 1])]
    places = np.flatnonzero(new)
    places = places[np.r_[end[places][1:] != end[places][:-1], True]]
    return low[places], high[places], x[end[places]]


def thinning_function(schema: T.StructType, value: str) -> type:
    """Table function ``(TABLE(rows), step)`` that returns the rows to keep.

    ``schema`` is that of the table.  Call it on a table partitioned by key and
    ordered; rows whose ``value`` is null or not a number are left out.  A row with
    a false ``_own``, if there is such a column, only tells the last value kept.
    """
    names = [c for c in schema.names if c != "_own"]

    class Thin:
        def __init__(self):
            self.last = None

        def eval(self, rows: pa.RecordBatch, step: pa.Array) -> Iterator[pa.Table]:
            table = pa.Table.from_batches([rows])
            if "_own" in table.column_names:
                for carried in table.filter(pa.compute.invert(table["_own"]))[value].to_pylist():
                    self.last = carried
                table = table.filter(table["_own"])
            table = table.filter(pa.compute.is_valid(table[value]))
            table = table.filter(pa.compute.invert(pa.compute.is_nan(table[value])))
            x = table[value].to_numpy()
            kept = kept_positions(x, self.last, step[0].as_py())
            if kept:
                self.last = x[kept[-1]]
                yield table.select(names).take(pa.array(kept))

    return arrow_udtf(Thin, returnType=T.StructType([schema[c] for c in names]))


def register_thinning(spark: SparkSession, table: DataFrame, value: str,
                      name: str = "thin_rows") -> str:
    """Register the walk over tables like ``table`` for SQL::

        SELECT * FROM thin_rows(TABLE(readings) PARTITION BY sensor_id ORDER BY (ts, seq), 1.0D)
    """
    spark.udtf.register(name, thinning_function(table.schema, value))
    return name


def last_kept_before(df: DataFrame, keys: list[str], order: list[str], value: str,
                     step: float) -> DataFrame:
    """``keys, _bk, value``: the last value kept before each bucket ``_bk`` of a key.

    A key's first bucket has no row.
    """
    fields = df.select(*keys, "_bk", value).schema
    several = T.ArrayType(fields[value].dataType)
    listed = T.StructType([*fields[:-1], *[T.StructField(c, several)
                                           for c in ("_low", "_high", "_end")]])

    def listing(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        x = rows.sort_values(order)[value].to_numpy()
        return pd.DataFrame([[*key, *outcomes(x, step)]], columns=listed.names)

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, last = None, None
        for lists in batches:
            out = []
            for *key, bucket, low, high, end in lists.itertuples(index=False):
                key = [None if pd.isna(k) else k for k in key]
                if key != current:
                    current, last = key, end[0]
                    continue
                out.append((*key, bucket, last))
                with np.errstate(invalid="ignore"):
                    moved = (high - last >= step) | (last - low >= step)
                if moved.any():
                    last = end[moved.argmax()]
            yield pd.DataFrame(out, columns=fields.names)

    columns = list(dict.fromkeys([*keys, "_bk", *order, value]))
    lists = df.select(*columns).groupBy(*keys, "_bk").applyInPandas(listing, listed)
    return (lists.repartition(*keys).sortWithinPartitions(*keys, "_bk")
            .mapInPandas(follow, fields))


def thin(df: DataFrame, keys: list[str], order: list[str], value: str, step: float,
         bucket: Column) -> DataFrame:
    """Rows of ``df`` whose ``value`` differs by ``step`` or more from the key's last kept row.

    A key's first row is kept.  Rows whose value is null or not a number are left
    out.  ``bucket`` must not decrease along ``order``; a task holds one bucket of a
    key, so a key with very many rows is spread out.
    """
    d = df.where(F.col(value).isNotNull() & ~F.isnan(value)).withColumn("_bk", bucket)
    carried = last_kept_before(d, keys, order, value, step)
    rows = d.withColumn("_own", F.lit(True)).unionByName(
        carried.withColumn("_own", F.lit(False)), allowMissingColumns=True)
    walk = thinning_function(rows.schema, value)
    table = rows.asTable().partitionBy(*keys, "_bk").orderBy("_own", *order)
    return walk(table, F.lit(float(step))).select(df.columns)
