"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that write tables or checkpoints keep them under the folder named by the session's
``spark.checkpoint.dir`` setting, which on a cluster points at shared storage.  The library
never picks a machine-local folder on its own.
"""

from __future__ import annotations

import hashlib
import posixpath
import tempfile

from pyspark.sql import SparkSession


# Settings for a large cluster reading the full history.  Adaptive execution picks the
# number of reduce partitions from the measured shuffle size (the setting below is the upper
# bound), splits skewed join partitions (a reseller account, guest orders with a null
# customer) and turns joins into broadcasts only when a side is measured small.  Streaming
# state lives in RocksDB so per-order state can exceed executor memory.
CLUSTER_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.shuffle.partitions": "16000",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def cluster_session(app_name: str, checkpoint_dir: str, **overrides: str) -> SparkSession:
    """Build a session with :data:`CLUSTER_SETTINGS` and a shared ``checkpoint_dir``.

    The master and executor sizes come from the cluster's submit settings.
    """
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**CLUSTER_SETTINGS, "spark.checkpoint.dir": checkpoint_dir, **overrides}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def local_session(app_name: str = "storelens", cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """Build (or reuse) a local session configured like the cluster jobs expect.

    UTC session time zone, adaptive execution with skew-join splitting, and no web UI.
    """
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only a local
    session with neither set gets a fresh folder of its own, which is then registered as
    the session's checkpoint folder; a cluster session without one is an error.
    """
    context_dir = spark.sparkContext.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or context_dir
    if root:
        if not context_dir:
            # DataFrame.checkpoint() uses the context's folder; give it the configured one.
            spark.sparkContext.setCheckpointDir(root)
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write tables or checkpoints need a shared folder"
        )
    root = tempfile.mkdtemp(prefix="storelens-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the session's shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark), *parts)


def job_dir(spark: SparkSession, job: str, source) -> str:
    """Default output folder of ``job`` for one data source, under the checkpoint folder.

    The source is part of the name, so two data sets never share a checkpoint or a table.
    """
    tag = hashlib.sha1(str(getattr(source, "source", source)).encode()).hexdigest()[:12]
    return work_path(spark, "storelens", job, tag)
