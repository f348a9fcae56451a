"""Streaming forms: recorded transcripts, multi-batch replays, restarts."""

import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventide.plans import clickstream, text
from eventide.streaming import jobs

EPOCH_2024 = 1704067200


def write_parts(folder: str, table: str, frame: pd.DataFrame, parts: int, first: int = 0):
    """Write ``frame`` as ``parts`` files in arrival order with rising mtimes."""
    path = os.path.join(folder, f"{table}.parquet")
    os.makedirs(path, exist_ok=True)
    chunks = [frame.iloc[k * len(frame) // parts:(k + 1) * len(frame) // parts]
              for k in range(parts)]
    for k, chunk in enumerate(chunks):
        name = os.path.join(path, f"part-{first + k:05d}.parquet")
        pq.write_table(pa.Table.from_pandas(chunk, preserve_index=False), name)
        stamp = 1_700_000_000 + first + k
        os.utime(name, (stamp, stamp))


@pytest.fixture()
def one_file_per_batch(spark):
    spark.conf.set("eventide.stream.maxFilesPerTrigger", "1")
    yield
    spark.conf.unset("eventide.stream.maxFilesPerTrigger")


def _tick_frame(rows):
    return pd.DataFrame({"line_no": list(range(len(rows))),
                         "value": [f"{k} {EPOCH_2024 + t}" for k, t in rows]})


def _emitted(df):
    return sorted((r.key, int(r.window_start.timestamp()) - EPOCH_2024, r["count"])
                  for r in df.collect())


@pytest.mark.parametrize("rows, expected", [
    ([("hello", 1), ("hello", 5)] + [("a", t) for t in (6, 9, 10, 14, 15, 20, 21, 25, 35, 45)],
     [("a", 0, 2), ("a", 10, 3), ("a", 20, 3), ("a", 30, 1), ("hello", 0, 2)]),
    ([("a", t) for t in (1, 8, 15, 1000, 1010, 1011, 1020, 1025, 1030, 1035, 2000)],
     [("a", 0, 2), ("a", 10, 1), ("a", 1000, 1), ("a", 1010, 2), ("a", 1020, 2),
      ("a", 1030, 2)]),
])
def test_recorded_transcripts(spark, one_file_per_batch, rows, expected):
    root = tempfile.mkdtemp(prefix="transcript-")
    frame = _tick_frame(rows)
    for i in range(len(frame)):
        write_parts(root, "tick_lines", frame.iloc[i:i + 1], 1, first=i)
    out = jobs.tick_window_counts_stream(spark, root, out_dir=os.path.join(root, "out"))
    assert _emitted(out) == expected


def test_page_views_stream_restart_within_bounds(spark, sf001):
    root = tempfile.mkdtemp(prefix="pv-stream-")
    frame = pd.read_parquet(os.path.join(sf001, "user_behavior.parquet")).sort_values("log_offset")
    half = len(frame) // 2
    write_parts(root, "user_behavior", frame.iloc[:half], 4)
    out_dir = os.path.join(root, "out")
    spark.conf.set("eventide.stream.maxFilesPerTrigger", "1")
    try:
        jobs.page_views_stream(spark, root, out_dir=out_dir)
        write_parts(root, "user_behavior", frame.iloc[half:], 4, first=4)
        got = jobs.page_views_stream(spark, root, out_dir=out_dir)
    finally:
        spark.conf.unset("eventide.stream.maxFilesPerTrigger")
    batch = {r.window_end: r.pv for r in clickstream.page_views_hourly(spark, sf001).collect()}
    emitted = [(r.window_end, r.pv) for r in got.collect()]
    assert len({w for w, _ in emitted}) == len(emitted), "a window was emitted twice"
    assert all(pv <= batch[w] for w, pv in emitted)
    assert sum(1 for w, pv in emitted if pv == batch[w]) >= 0.9 * len(batch)


def test_word_totals_stream_restart_exact(spark, sf001):
    root = tempfile.mkdtemp(prefix="words-stream-")
    frame = pd.read_parquet(os.path.join(sf001, "text_lines.parquet")).sort_values("line_id")
    half = len(frame) // 2
    write_parts(root, "text_lines", frame.iloc[:half], 3)
    out_dir = os.path.join(root, "out")
    jobs.word_totals_stream(spark, root, out_dir=out_dir)
    write_parts(root, "text_lines", frame.iloc[half:], 3, first=3)
    got = jobs.word_totals_stream(spark, root, out_dir=out_dir)
    want = text.word_totals(spark.read.parquet(os.path.join(sf001, "text_lines.parquet")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_ingest_restart_exactly_once(spark, sf001):
    root = tempfile.mkdtemp(prefix="ingest-stream-")
    frame = pd.read_parquet(os.path.join(sf001, "behavior_lines.parquet")).sort_values("line_no")
    half = len(frame) // 2
    write_parts(root, "behavior_lines", frame.iloc[:half], 2)
    out_dir = os.path.join(root, "out")
    jobs.behavior_topic_ingest(spark, root, out_dir=out_dir)
    write_parts(root, "behavior_lines", frame.iloc[half:], 2, first=2)
    got = jobs.behavior_topic_ingest(spark, root, out_dir=out_dir)
    want = clickstream.scan_behavior(spark, sf001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_late_rows_stream_one_row_per_batch(spark, one_file_per_batch):
    root = tempfile.mkdtemp(prefix="late-rows-")
    frame = _tick_frame([("a", t) for t in (1, 8, 3, 12, 4)])
    for i in range(len(frame)):
        write_parts(root, "tick_lines", frame.iloc[i:i + 1], 1, first=i)
    out = jobs.tick_late_rows_stream(spark, root, out_dir=os.path.join(root, "out"))
    late = sorted(int(r.ts.timestamp()) - EPOCH_2024 for r in out.collect() if r.late)
    assert late == [3, 4]
    assert out.count() == 5


def test_allowed_lateness_stream_one_row_per_batch(spark, one_file_per_batch):
    root = tempfile.mkdtemp(prefix="lateness-")
    frame = _tick_frame([("a", t) for t in (1, 2, 3, 10, 1, 1, 1, 15, 1, 1, 1)])
    for i in range(len(frame)):
        write_parts(root, "tick_lines", frame.iloc[i:i + 1], 1, first=i)
    out = jobs.tick_allowed_lateness_stream(spark, root, out_dir=os.path.join(root, "out"))
    first_window = sorted((r["count"], r.kind) for r in out.collect()
                          if int(r.window_end.timestamp()) - EPOCH_2024 == 5)
    assert first_window == [(3, "first"), (4, "update"), (5, "update"), (6, "update")]


def test_changelog_stream_across_batches(spark, sf001):
    from eventide.plans import sensors

    root = tempfile.mkdtemp(prefix="changelog-")
    frame = pd.read_parquet(os.path.join(sf001, "sensor_readings.parquet")).sort_values("seq")
    write_parts(root, "sensor_readings", frame, 5)
    spark.conf.set("eventide.stream.maxFilesPerTrigger", "1")
    try:
        got = jobs.sensor_count_changelog_stream(spark, root, out_dir=os.path.join(root, "out"))
        total = jobs.sensor_continuous_count_stream(spark, root, out_dir=os.path.join(root, "c"))
    finally:
        spark.conf.unset("eventide.stream.maxFilesPerTrigger")
    want = sensors.sensor_count_changelog(spark, sf001)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    assert total.collect() == sensors.sensor_continuous_count(spark, sf001).collect()


def test_hot_items_stream_keeps_panes_and_counts_rows_of_open_windows(spark, one_file_per_batch):
    root = tempfile.mkdtemp(prefix="hot-panes-")
    rows = [(7, 0), (7, 4000), (8, 1000), (8, 1100), (9, 9000)]  # 8 comes late, to open and closed windows
    frame = pd.DataFrame({"line_no": range(len(rows)),
                          "value": [f"1,{item},3,pv,{EPOCH_2024 + t}" for item, t in rows]})
    write_parts(root, "behavior_lines", frame, len(rows))
    got = {(int(r.window_end.timestamp()) - EPOCH_2024, r.item_id): r["count"] for r in
           jobs.hot_items_stream(spark, root, out_dir=os.path.join(root, "out")).collect()}
    assert got[3600, 7] == 1 and (3600, 8) not in got
    assert got[4200, 8] == 2 and got[4500, 8] == 2 and got[4200, 7] == 1
    assert max(end for end, _ in got) <= 9000
    assert spark.read.parquet(os.path.join(root, "out", "panes")).count() == len(rows)


def test_allowed_lateness_stream_keeps_one_row_a_window(spark, one_file_per_batch):
    root = tempfile.mkdtemp(prefix="lateness-state-")
    write_parts(root, "tick_lines", _tick_frame([("a", 1), ("a", 2), ("b", 3), ("a", 11), ("a", 3), ("a", 4)]), 2)
    out = os.path.join(root, "out")
    got = sorted((r.key, r.kind, r["count"]) for r in jobs.tick_allowed_lateness_stream(spark, root, out).collect())
    assert got == [("a", "first", 4), ("b", "first", 1)]
    assert spark.read.parquet(f"{out}/windows/batch=1").count() == 3
