"""The command-line runner lists every job and writes a job's result."""

import os
import tempfile

from eventide.__main__ import main


def test_run_writes_parquet(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top2")
    main(["run", "sensor_top2", sf001, out])
    rows = spark.read.parquet(out)
    assert rows.columns == ["sensor_id", "temperature", "rank"]
    assert rows.count() > 0
