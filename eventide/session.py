"""Session-level helpers: where reliable scratch data (checkpoints, staged tables) lives.

On a cluster the shared folder comes from ``spark.checkpoint.dir``.  Only a local-mode
session without that setting gets a private folder under the system temp directory, so a
cluster job never writes machine-local scratch data.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder already set on the context).
    A local-mode session with neither gets one temporary folder per session; any other
    session must name the folder, since task-local disks do not survive executor loss.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if sc.master.startswith("local"):
        key = id(sc)
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="eventide-")
        return _LOCAL_ROOTS[key]
    raise RuntimeError(
        "set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) for this job"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the folder it writes to."""
    sc = spark.sparkContext
    existing = sc.getCheckpointDir()
    if existing:
        return existing
    root = checkpoint_root(spark)
    sc.setCheckpointDir(root + "/rdd")
    return sc.getCheckpointDir() or root + "/rdd"


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one job."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    fs, folder = file_system(spark, path)
    fs.mkdirs(folder)
    return path


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it names it."""
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return name.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), name


def use_utc(spark: SparkSession) -> None:
    """Event times are UTC: window bounds and report times are rendered in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


# Settings for large inputs.  AQE re-plans at run time (coalescing small shuffle
# partitions, splitting skewed join partitions); UTC keeps windows and report times
# independent of the machines' zones; RocksDB keeps large streaming state off the heap;
# Spark deletes checkpointed rows once nothing refers to them, so streams don't pile them up.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def cluster_builder(builder, shuffle_partitions: int | None = None, checkpoint_dir: str | None = None):
    """Apply ``CLUSTER_SETTINGS`` (plus shuffle partitions and the shared checkpoint
    folder, when given) to a ``SparkSession.Builder``."""
    for k, v in CLUSTER_SETTINGS.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder
