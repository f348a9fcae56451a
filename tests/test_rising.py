"""Rising alerts of keys that span many buckets, against a walk over all rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.operators.rising import rising_alert
from tests import brute


@pytest.mark.parametrize("bucket_seconds", [0.4, 3.0])
def test_steady_and_wandering_keys(spark, bucket_seconds):
    rng = np.random.default_rng(3)
    values = {"steady": np.arange(600) * 0.1, "plateaus": np.arange(600) // 7 * 1.0,
              "wandering": rng.normal(0.6, 1, 600).cumsum().round(), "flat": np.zeros(50),
              "single": np.ones(1)}
    rows = []
    for sensor, v in values.items():
        at = np.sort(rng.integers(0, 60 * len(v), len(v)) // 20 * 20)
        rows += [(sensor, int(t) * 1000, len(rows) + i, float(x)) for i, (t, x) in enumerate(zip(at, v))]
    rows += [("steady", 7_000_000, 9000, None), ("single", 9_000_000, 9001, None)]
    df = spark.createDataFrame(rows, "sensor_id string, t long, seq long, temperature double")
    df = df.withColumn("ts", F.timestamp_micros("t"))
    got = rising_alert(df, "sensor_id", "ts", "seq", "temperature", 1.0, bucket_seconds)
    got = got.select("sensor_id", F.unix_micros("alert_ts"), "last_temperature").collect()
    table = pd.DataFrame(rows, columns=["sensor_id", "t", "seq", "temperature"])
    table["ts"] = pd.to_datetime(table["t"], unit="us")
    want = brute.rising_alerts(table)
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_no_readings(spark):
    none = spark.createDataFrame([], "sensor_id string, ts timestamp, seq long, temperature double")
    assert rising_alert(none, "sensor_id", "ts", "seq", "temperature").count() == 0
