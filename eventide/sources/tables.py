"""Declared schemas of the event tables and their batch/stream readers.

Schemas are declared, never inferred, so a stream over the same folder gets
the same types as a batch read and Parquet column pruning starts from a
known layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _TS = T.LongType(), T.StringType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "user_behavior": _schema(("log_offset", _L), ("user_id", _L), ("item_id", _L),
                             ("category_id", _L), ("behavior", _S), ("ts", _TS)),
    "behavior_lines": _schema(("line_no", _L), ("value", _S)),
    "access_log_lines": _schema(("line_no", _L), ("value", _S)),
    "sensor_readings": _schema(("seq", _L), ("sensor_id", _S), ("ts", _TS),
                               ("temperature", _D)),
    "gate_commands": _schema(("seq", _L), ("sensor_id", _S), ("ts", _TS),
                             ("duration_ms", _L)),
    "login_events": _schema(("seq", _L), ("user_id", _L), ("ip", _S),
                            ("event_type", _S), ("ts", _TS)),
    "order_events": _schema(("seq", _L), ("order_id", _L), ("event_type", _S),
                            ("ts", _TS)),
    "payment_events": _schema(("seq", _L), ("order_id", _L), ("channel", _S),
                              ("ts", _TS)),
    "marketing_events": _schema(("seq", _L), ("user_id", _S), ("behavior", _S),
                                ("channel", _S), ("ts", _TS)),
    "text_lines": _schema(("line_id", _L), ("ts", _TS), ("tag", _S), ("value", _S)),
    "tick_lines": _schema(("line_no", _L), ("value", _S)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one event table under ``root`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as an unbounded file stream.

    A file stream watches a folder.  When ``<root>/<name>.parquet`` is a
    folder of part files it is watched directly (new part files become new
    rows); when it is a single file, ``root`` is watched with a filter that
    admits only that file name.  Micro-batch size comes from
    ``max_files_per_trigger`` or the session setting
    ``eventide.stream.maxFilesPerTrigger``.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    max_files_per_trigger = max_files_per_trigger or spark.conf.get(
        "eventide.stream.maxFilesPerTrigger", None)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, name)
    if _is_single_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()
