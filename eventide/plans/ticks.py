"""'key seconds' tick jobs: event-time windows, late rows, allowed lateness, timers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.lateness import (
    allowed_lateness, event_timers, route_late_rows, window_late_split,
)
from eventide.operators.windows import tumbling_count
from eventide.session import delivered, shared_dir
from eventide.sources.lines import ingest, lines_of, parse_key_time
from eventide.sources.tables import read_table


def scan_key_time(spark: SparkSession, root: str, out_dir: str | None = None,
                  strict: bool = False, text: str | None = None) -> DataFrame:
    """Keyed timestamped rows from 'key seconds' lines; bad lines to the rejects output.

    The lines come from the table, or from the file or folder ``text``.

    Parsed once into ``out_dir`` (by default a fresh shared folder);
    ``strict`` fails on the first invalid line instead.
    """
    out = out_dir or shared_dir(spark, "scan_key_time")
    parsed = parse_key_time(lines_of(spark, root, "tick_lines", text), strict=strict)
    return ingest(parsed, out).rows


def tick_rows(spark: SparkSession, root: str) -> DataFrame:
    """Valid tick lines as a lazy parse, for jobs that aggregate them."""
    return parse_key_time(read_table(spark, root, "tick_lines")).rows


def tick_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per key per ten-second window; as a batch every window is final."""
    rows = tick_rows(spark, root)
    return tumbling_count(rows.select("key", "ts"), ["key"], "ts", 10.0).select(
        "key", "window_start", "window_end", "count")


def tick_window_late_output(spark: SparkSession, root: str,
                            late_sink: str | None = None) -> DataFrame:
    """Ten-second window counts of on-time lines; late lines to a side output.

    The late lines (line_no, key, ts) are written as Parquet to ``late_sink``,
    a new folder; by default one in the session's shared folder.
    """
    counts, late = window_late_split(tick_rows(spark, root), ["key"], "line_no",
                                     "ts", 10.0, 0.0)
    late.select("line_no", "key", "ts").write.parquet(
        late_sink or shared_dir(spark, "tick-late-lines"))
    return counts.select("key", "window_start", "window_end", "count")


def tick_late_rows(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every valid line with a flag: its own time is already below the watermark.

    On-time and late lines are also two outputs, ``late=false`` and ``late=true``
    in ``out_dir``, a new folder; by default one in the session's shared folder.
    """
    flagged = route_late_rows(tick_rows(spark, root), "line_no", "ts", 0.0)
    return delivered(flagged.select("line_no", "key", "ts", "late"), "late",
                     out_dir or shared_dir(spark, "tick-late-rows"))


def tick_allowed_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Window firings with five seconds of allowed lateness and their updates."""
    return allowed_lateness(tick_rows(spark, root), ["key"], "line_no", "ts",
                            5.0, 5.0, 5.0).select("key", "window_end", "kind", "count")


def tick_event_timer(spark: SparkSession, root: str) -> DataFrame:
    """Event-time timers ten seconds after each line, one per key and time."""
    return event_timers(tick_rows(spark, root), ["key"], "ts", 10.0)


SCAN_KEY_TIME_SQL = """
SELECT line_no, f[1] AS key, make_timestamp(CAST(f[2] AS BIGINT) * 1000000) AS ts
FROM (SELECT line_no, string_split(value, ' ') AS f FROM tick_lines) s
WHERE len(f) >= 2 AND regexp_full_match(f[2], '-?[0-9]{1,18}')
"""
TICK_WINDOW_COUNTS_SQL = f"""
SELECT key, make_timestamp(epoch_us(ts) // 10000000 * 10000000) AS window_start,
       make_timestamp((epoch_us(ts) // 10000000 + 1) * 10000000) AS window_end,
       COUNT(*) AS count
FROM ({SCAN_KEY_TIME_SQL}) t GROUP BY ALL
"""
_FRONTIER = f"""
SELECT *, MAX(ts) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING
                        AND 1 PRECEDING) AS frontier
FROM ({SCAN_KEY_TIME_SQL}) t
"""
TICK_WINDOW_LATE_OUTPUT_SQL = f"""
SELECT key, make_timestamp(epoch_us(ts) // 10000000 * 10000000) AS window_start,
       make_timestamp((epoch_us(ts) // 10000000 + 1) * 10000000) AS window_end,
       COUNT(*) AS count
FROM ({_FRONTIER}) f
WHERE frontier IS NULL OR (epoch_us(ts) // 10000000 + 1) * 10000000 > epoch_us(frontier)
GROUP BY ALL
"""
TICK_LATE_ROWS_SQL = f"""
SELECT line_no, key, ts,
       COALESCE(epoch_us(ts) < epoch_us(frontier) - 1000, false) AS late
FROM ({_FRONTIER}) f
"""
TICK_EVENT_TIMER_SQL = f"""
SELECT DISTINCT key, make_timestamp(epoch_us(ts) + 10000000) AS fire_ts
FROM ({SCAN_KEY_TIME_SQL}) t
"""
TICK_ALLOWED_LATENESS_SQL = f"""
WITH f AS (
  SELECT key, line_no, (epoch_us(ts) // 5000000 + 1) * 5000000 AS end_us,
         epoch_us(frontier) - 5000000 AS fr
  FROM ({_FRONTIER}) x
), kept AS (
  SELECT *, fr IS NULL OR fr < end_us AS on_time FROM f
  WHERE fr IS NULL OR fr < end_us + 5000000
), base AS (
  SELECT key, end_us, COUNT(*) FILTER (WHERE on_time) AS b FROM kept GROUP BY ALL
), late AS (
  SELECT k.key, k.end_us,
         ROW_NUMBER() OVER (PARTITION BY k.key, k.end_us ORDER BY line_no) AS r
  FROM kept k WHERE NOT on_time
)
SELECT key, make_timestamp(end_us) AS window_end, 'first' AS kind, b AS count
FROM base WHERE b > 0
UNION ALL
SELECT l.key, make_timestamp(l.end_us), CASE WHEN b.b = 0 AND r = 1 THEN 'first'
       ELSE 'update' END, b.b + r
FROM late l JOIN base b USING (key, end_us)
"""
