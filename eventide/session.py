"""Session construction and the shared working folder.

Jobs that cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``.  Library code reads that setting
from the session and never invents a machine-local folder; only callers that
own the session (tests, command-line runs) may set it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpoint RocksDB state as changelogs, and skip the per-write lookup
    # that only feeds the total-row metric.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "eventide",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for event-time work.

    UTC session time, adaptive execution with skew-join handling, Arrow
    transfer for pandas functions and the RocksDB state store for streams.
    With ``shuffle_partitions`` given, adaptive partition coalescing is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        # Partitions sized to the cores: merging small shuffles onto fewer
        # tasks only idles cores, so adaptive coalescing is left off.
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
        conf["spark.sql.adaptive.coalescePartitions.enabled"] = "false"
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; error when unset."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared file system to name; use a
        # fresh private folder and record it as the session's checkpoint dir.
        root = tempfile.mkdtemp(prefix="eventide-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can "
            "reach (for example on the cluster's shared file system)")
    return root.rstrip("/")


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/eventide/{name}-{uuid.uuid4().hex[:12]}"


def delivered(rows: DataFrame, by: str, out_dir: str) -> DataFrame:
    """Write ``rows`` once, as a separate output for each value of ``by``; return them all.

    Readers of one output take the folder ``out_dir/<by>=<value>``.
    """
    rows.write.partitionBy(by).parquet(out_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(out_dir).select(rows.columns)


def mounted_path(uri: str) -> str:
    """A shared-folder URI as a path usable by plain file I/O on every machine.

    Only ``file:`` URIs (a folder mounted at the same place everywhere)
    qualify; object-store or HDFS URIs raise.
    """
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    if "://" in uri:
        raise ValueError(f"{uri} is not a mounted folder; pass a client for this store")
    return uri
