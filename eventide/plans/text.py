"""Free-text jobs: word counts, lateral splits, flat maps and arrival timers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import WHITESPACE, split_tokens
from eventide.operators.lateness import event_timers
from eventide.operators.sequence import position_bucket, running_count
from eventide.operators.transforms import co_flat_map as co_flat_map_op
from eventide.operators.transforms import replicate_by_tag
from eventide.operators.udfs import register_word_split
from eventide.operators.windows import tumbling_count
from eventide.sources.tables import read_table


def tokens(lines: DataFrame, value: str = "value", pattern: str = WHITESPACE,
           keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token: ``keep`` columns, ``position`` (0-based) and ``word``."""
    return lines.select(*keep, F.posexplode(split_tokens(F.col(value), pattern)).alias(
        "position", "word"))


def running_word_count_of(lines: DataFrame) -> DataFrame:
    """Per token, how many tokens equal to it came at or before it.

    Order is ``(line_id, position)``; the running count is carried across
    line-id buckets so a frequent word is not counted in one task.
    """
    toks = tokens(lines)
    counted = running_count(toks, ["word"], [F.col("line_id"), F.col("position")],
                            "count", position_bucket(lines, "line_id"))
    return counted.select("line_id", "position", "word", "count")


def running_word_count(spark: SparkSession, root: str) -> DataFrame:
    """For every token, the running total of its word in (line_id, position) order."""
    return running_word_count_of(read_table(spark, root, "text_lines"))


def word_totals(lines: DataFrame) -> DataFrame:
    return tokens(lines, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def window_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts per five-second window of recorded arrival time."""
    toks = tokens(read_table(spark, root, "text_lines"), keep=("ts",))
    return tumbling_count(toks, ["word"], "ts", 5.0).select("word", "count", "window_end")


LATERAL_SPLIT_SQL = """
SELECT l.line_id, w.position, l.value AS s, w.word, w.length
FROM {view} l, LATERAL {fn}(l.value) w
"""


def lateral_split_of(spark: SparkSession, lines: DataFrame, outer: bool = False,
                     view: str = "text_lines_view") -> DataFrame:
    """Lines (``line_id, value``) joined laterally with their '#'-separated words."""
    fn = register_word_split(spark, "split_words_outer" if outer else "split_words", "#", outer)
    lines.createOrReplaceTempView(view)
    return spark.sql(LATERAL_SPLIT_SQL.format(view=view, fn=fn))


def lateral_split(spark: SparkSession, root: str, view: str = "text_lines_view") -> DataFrame:
    """Each line joined with its '#'-separated words and their lengths."""
    return lateral_split_of(spark, read_table(spark, root, "text_lines"), view=view)


def lateral_split_outer(spark: SparkSession, root: str,
                        view: str = "text_lines_view") -> DataFrame:
    """As :func:`lateral_split`, keeping lines with no words once with nulls."""
    return lateral_split_of(spark, read_table(spark, root, "text_lines"), True, view)


def replicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """White-tagged lines once, black-tagged lines twice, others dropped."""
    lines = read_table(spark, root, "text_lines").select("line_id", "tag")
    return replicate_by_tag(lines, "tag", {"white": 1, "black": 2}).select(
        "line_id", "copy", "tag")


def co_flat_map(spark: SparkSession, root: str) -> DataFrame:
    """Text lines twice and access-log lines once through one two-input operator."""
    first = read_table(spark, root, "text_lines").select(
        F.lit("first").alias("source"), F.col("line_id").alias("source_id"), "value")
    second = read_table(spark, root, "access_log_lines").select(
        F.lit("second").alias("source"), F.col("line_no").alias("source_id"), "value")
    return co_flat_map_op(first, second, 2, 1, " (first input, sent twice)",
                          " (second input, sent once)")


def text_arrival_timer(spark: SparkSession, root: str) -> DataFrame:
    """Processing-time timers ten seconds after each line's arrival, per tag."""
    return event_timers(read_table(spark, root, "text_lines"), ["tag"], "ts", 10.0)


# DuckDB statements.  string_split_regex keeps trailing empty strings, so
# trailing separators are trimmed first, as Java's split does.
_DUCK_TOKENS = """
SELECT line_id, ts, value,
       CASE WHEN value = '' THEN ['']
            WHEN regexp_replace(value, '{sep}+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split_regex(regexp_replace(value, '{sep}+$', ''), '{sep}') END AS toks
FROM text_lines
"""
_WS = "[ \\t\\n\\x0B\\f\\r]"
_DUCK_WS = _DUCK_TOKENS.format(sep="[ \t\n\x0B\f\r]")
_DUCK_HASH = _DUCK_TOKENS.format(sep="#")
RUNNING_WORD_COUNT_SQL = f"""
WITH t AS (
  SELECT line_id, CAST(p - 1 AS INTEGER) AS position, toks[p] AS word
  FROM ({_DUCK_WS}) x, range(1, len(toks) + 1) AS r(p)
)
SELECT line_id, position, word,
       COUNT(*) OVER (PARTITION BY word ORDER BY line_id, position) AS count
FROM t
"""
WINDOW_WORD_COUNT_SQL = f"""
SELECT toks[p] AS word, COUNT(*) AS count,
       make_timestamp((epoch_us(ts) // 5000000 + 1) * 5000000) AS window_end
FROM ({_DUCK_WS}) x, range(1, len(toks) + 1) AS r(p)
GROUP BY word, window_end
"""
LATERAL_SPLIT_DUCK_SQL = f"""
SELECT line_id, CAST(p - 1 AS INTEGER) AS position, value AS s, toks[p] AS word,
       CAST(length(toks[p]) AS INTEGER) AS length
FROM ({_DUCK_HASH}) x, range(1, len(toks) + 1) AS r(p)
"""
LATERAL_SPLIT_OUTER_DUCK_SQL = f"""
{LATERAL_SPLIT_DUCK_SQL}
UNION ALL
SELECT line_id, NULL, value, NULL, NULL FROM ({_DUCK_HASH}) x WHERE len(toks) = 0
"""
REPLICATE_ROWS_SQL = """
SELECT line_id, CAST(c AS INTEGER) AS copy, tag FROM text_lines, range(1, 3) AS r(c)
WHERE (tag = 'white' AND c = 1) OR tag = 'black'
"""
CO_FLAT_MAP_SQL = """
SELECT 'first' AS source, line_id AS source_id, CAST(c AS INTEGER) AS copy,
       value || ' (first input, sent twice)' AS text
FROM text_lines, range(1, 3) AS r(c)
UNION ALL
SELECT 'second', line_no, 1, value || ' (second input, sent once)' FROM access_log_lines
"""
TEXT_ARRIVAL_TIMER_SQL = """
SELECT DISTINCT tag, make_timestamp(epoch_us(ts) + 10000000) AS fire_ts FROM text_lines
"""
WORD_TOTALS_SQL = f"""
SELECT toks[p] AS word, COUNT(*) AS count
FROM ({_DUCK_WS}) x, range(1, len(toks) + 1) AS r(p) GROUP BY word
"""
