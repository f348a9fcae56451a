"""Raw text-line readers and parsers.

Each parser turns a ``(position, value)`` line table into typed rows plus a
rejects table holding every line that does not parse, with its position.
With ``strict=True`` the first invalid line fails the job instead (through
``raise_error`` inside the plan, so no extra pass over the data is made).
Parsing is pure column expressions and works unchanged on streams.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import epoch_seconds_to_ts, parse_log_time
from eventide.sources.tables import read_table

# An optional minus sign and 1 to 18 ASCII digits: always fits a long.
INTEGER_TEXT = "^-?[0-9]{1,18}\\z"
# dd/MM/yyyy:HH:mm:ss with fixed widths; the calendar check is the parser's.
LOG_CLOCK_TEXT = "^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\\z"


class Parsed(NamedTuple):
    rows: DataFrame
    rejects: DataFrame
    flagged: DataFrame
    """Every line: position, raw value, the typed columns and ``valid``."""


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One row per line of a text file or folder: ``line_no, value``.

    Plain text carries no position.  In a batch ``line_no`` is a unique number
    that ascends within a file but has gaps; a stream gives only ``value``.
    Callers that need arrival order over several files read a table instead.
    """
    if streaming:
        return spark.readStream.text(path)
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_no"),
                                        "value")


def lines_of(spark: SparkSession, root: str, table: str, text: str | None) -> DataFrame:
    """Lines of the text file or folder ``text``, or of a table when it is not given."""
    return read_lines(spark, text) if text else read_table(spark, root, table)


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a TCP server as a stream of ``value`` rows.

    Spark's socket reader is for development only: it keeps no offsets, so
    a restarted query cannot replay what it missed.  Production jobs read a
    topic or a folder instead.
    """
    return (spark.readStream.format("socket").option("host", host)
            .option("port", str(port)).load())


def _split(df: DataFrame, value: str, sep: str) -> DataFrame:
    return df.withColumn("_f", F.split(F.col(value), sep, -1))


def _field(i: int) -> Column:
    return F.get(F.col("_f"), i)


def _finish(df: DataFrame, valid: Column, columns: list[Column], pos: str,
            value: str, strict: bool, what: str) -> Parsed:
    """``columns`` start with the position column, then the typed fields."""
    df = df.withColumn("_ok", F.coalesce(valid, F.lit(False)))
    if strict:
        df = df.withColumn("_ok", F.when(
            F.col("_ok"), F.lit(True)).otherwise(F.raise_error(F.concat(
                F.lit(f"invalid {what} line at position "), F.col(pos).cast("string")))))
    rows = df.where("_ok").select(*columns)
    rejects = df.where(~F.col("_ok")).select(pos, value)
    flagged = df.select(pos, value, *columns[1:], F.col("_ok").alias("valid"))
    return Parsed(rows, rejects, flagged)


def parse_behavior_lines(lines: DataFrame, pos: str = "line_no", value: str = "value",
                         strict: bool = False) -> Parsed:
    """Clickstream CSV ``user_id,item_id,category_id,behavior,epoch_seconds``.

    Valid lines have exactly five comma-separated fields; the ids and the
    time are integers written with no spaces; behavior is kept verbatim.
    """
    df = _split(lines, value, ",")
    ints = [_field(i).rlike(INTEGER_TEXT) for i in (0, 1, 2, 4)]
    ts = epoch_seconds_to_ts(_field(4).try_cast("long"))
    valid = (F.size("_f") == 5) & ints[0] & ints[1] & ints[2] & ints[3]
    valid = valid & F.when(valid, ts.isNotNull())
    df = df.withColumn("_ts", F.when(valid, ts))
    cols = [F.col(pos), _field(0).try_cast("long").alias("user_id"),
            _field(1).try_cast("long").alias("item_id"),
            _field(2).try_cast("long").alias("category_id"),
            _field(3).alias("behavior"), F.col("_ts").alias("ts")]
    return _finish(df, valid, cols, pos, value, strict, "clickstream")


def parse_access_log(lines: DataFrame, pos: str = "line_no", value: str = "value",
                     strict: bool = False, pattern: str = "dd/MM/yyyy:HH:mm:ss") -> Parsed:
    """Access-log lines ``ip - user dd/MM/yyyy:HH:mm:ss zone method url ...``.

    Split on single spaces; at least seven fields; field 3 must be a real
    date-time, read as UTC (the zone field is not applied).
    """
    df = _split(lines, value, " ")
    clock = _field(3)
    ts = parse_log_time(clock, pattern)
    valid = (F.size("_f") >= 7) & clock.rlike(LOG_CLOCK_TEXT)
    valid = valid & F.when(valid, ts.isNotNull())
    df = df.withColumn("_ts", F.when(valid, ts))
    cols = [F.col(pos), _field(0).alias("ip"), _field(2).alias("user_id"),
            F.col("_ts").alias("ts"), _field(5).alias("method"), _field(6).alias("url")]
    return _finish(df, valid, cols, pos, value, strict, "access-log")


def parse_key_time(lines: DataFrame, pos: str = "line_no", value: str = "value",
                   strict: bool = False) -> Parsed:
    """``key epoch_seconds`` lines split on single spaces; later fields ignored."""
    df = _split(lines, value, " ")
    ts = epoch_seconds_to_ts(_field(1).try_cast("long"))
    valid = (F.size("_f") >= 2) & _field(1).rlike(INTEGER_TEXT)
    valid = valid & F.when(valid, ts.isNotNull())
    df = df.withColumn("_ts", F.when(valid, ts))
    cols = [F.col(pos), _field(0).alias("key"), F.col("_ts").alias("ts")]
    return _finish(df, valid, cols, pos, value, strict, "key-time")


def ingest(parsed: Parsed, out_dir: str) -> Parsed:
    """Write a parse once and read its two outputs back.

    Every line goes to the new folder ``out_dir/lines`` with its typed columns;
    the raw text is kept for rejects only.  Later steps read the columns they
    need and never parse the text again.
    """
    spark = parsed.flagged.sparkSession
    typed = parsed.rows.columns
    pos, value = parsed.rejects.columns
    parsed.flagged.withColumn(value, F.when(~F.col("valid"), F.col(value))).write.parquet(
        f"{out_dir}/lines")
    lines = spark.read.parquet(f"{out_dir}/lines")
    return Parsed(lines.where(F.col("valid")).select(*typed),
                  lines.where(~F.col("valid")).select(pos, value),
                  lines)


def render_behavior_lines(rows: DataFrame) -> DataFrame:
    """Typed clickstream rows back to CSV text (the inverse of the parser)."""
    return rows.select("line_no", F.concat_ws(
        ",", F.col("user_id").cast("string"), F.col("item_id").cast("string"),
        F.col("category_id").cast("string"), F.col("behavior"),
        F.unix_seconds("ts").cast("string")).alias("value"))
