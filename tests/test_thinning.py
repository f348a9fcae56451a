"""Thinned rows against a walk over all rows, one after another."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.operators.thinning import first_moves, register_thinning, thin
from eventide.plans import sensors


def walk(rows, step=1.0):
    """Sequence numbers kept from ``(key, ts, seq, value)`` rows."""
    last, kept = {}, set()
    for key, _, seq, v in sorted((r for r in rows if r[3] is not None and r[3] == r[3]),
                                 key=lambda r: r[1:3]):
        if key not in last or abs(v - last[key]) >= step:
            last[key] = v
            kept.add(seq)
    return kept


def test_first_moves_equal_a_plain_search():
    rng = np.random.default_rng(5)
    for n in (1, 2, 3, 7, 64, 201):
        x = rng.normal(0, 1, n).cumsum().round(1)
        got = first_moves(x, x, np.arange(1, n + 1), 1.5)
        assert got.tolist() == [next((j for j in range(i + 1, n) if abs(x[j] - x[i]) >= 1.5), n)
                                for i in range(n)]


@pytest.mark.parametrize("shape", ["noise", "wander", "climb", "flat"])
def test_buckets_equal_one_walk(spark, shape):
    rng = np.random.default_rng(7)
    rows = []
    for key, n in (("hot", 900), ("cool", 40), (None, 30)):
        v = {"noise": rng.normal(20, 1, n), "wander": rng.normal(0, .3, n).cumsum(),
             "climb": np.arange(n) * 0.07, "flat": np.full(n, 3.0)}[shape]
        rows += [(key, int(t), len(rows) + i, float(x))
                 for i, (t, x) in enumerate(zip(rng.integers(0, 300, n), v))]
    rows += [("hot", 5, 5000, None), ("hot", 6, 5001, float("nan")), ("odd", 1, 5002, float("nan")),
             ("cool", 299, 5003, float("inf")), ("cool", 299, 5004, float("inf"))]
    df = spark.createDataFrame(rows, "k string, t long, seq long, v double")
    got = thin(df, ["k"], ["t", "seq"], "v", 1.0, F.expr("t div 20"))
    assert got.columns == df.columns
    assert sorted(r.seq for r in got.collect()) == sorted(walk(rows))


def test_thinning_from_sql(spark):
    rows = [("a", i, i, v) for i, v in enumerate([20.0, 20.6, 21.5, 20.9, 20.2, None])]
    df = spark.createDataFrame(rows, "k string, t long, seq long, v double")
    df.createOrReplaceTempView("thinning_rows")
    name = register_thinning(spark, df, "v")
    kept = spark.sql(f"SELECT v FROM {name}(TABLE(thinning_rows) PARTITION BY k ORDER BY (t, seq), 1.0D)")
    assert sorted(r.v for r in kept.collect()) == [20.0, 20.2, 21.5]


@pytest.mark.parametrize("target", [None, "300"])
def test_thinned_readings(spark, sf001, target):
    if target:
        spark.conf.set("eventide.bucket.targetRows", target)
    try:
        got = sensors.sensor_thinning(spark, sf001)
        kept = [r.seq for r in got.collect()]
    finally:
        spark.conf.unset("eventide.bucket.targetRows")
    readings = spark.read.parquet(f"{sf001}/sensor_readings.parquet")
    rows = [(r.sensor_id, r.ts, r.seq, r.temperature) for r in readings.collect()]
    assert sorted(kept) == sorted(walk(rows))
    assert got.columns == ["seq", "sensor_id", "ts", "temperature"]
