"""Session settings and scratch locations shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

UTC = "UTC"

# Settings for large clusters (hundreds of executors, tens of TB per job).
# Shuffle partitions start high and adaptive execution coalesces them to about
# the advisory size, so no task holds more than a few hundred MB; skewed join
# partitions are split; file splits stay near 256 MB; streaming state lives in
# RocksDB, so all-time totals for millions of keys do not live on the JVM heap.
LARGE_CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": UTC,
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def use_utc(spark: SparkSession) -> None:
    """Evaluate every time expression in UTC.

    Visit times are zone-less UTC text on the wire and all day and hour
    buckets are UTC buckets, so the session time zone is pinned to UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_root(spark: SparkSession) -> str:
    """Folder for checkpoints, stream state and intermediate tables.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``
    (or set with ``SparkContext.setCheckpointDir``); every executor and a
    restarted driver can reach it. A local session without one gets a fresh
    temporary folder, which is then registered as its checkpoint folder. A
    cluster session without one is an error: machine-local folders do not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tallystream-")
        sc.setCheckpointDir(root)
        return (sc.getCheckpointDir() or root).rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under :func:`shared_root` for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None):
    """Run a block with ``spark.sql.shuffle.partitions`` set for a new
    streaming query, then restore the session's value.

    A stateful streaming query fixes its number of state partitions when its
    checkpoint is created. For one-off available-now runs the jobs size it to
    the cluster (twice its default parallelism) rather than to whatever the
    session's batch setting is.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions or max(2 * spark.sparkContext.defaultParallelism, 1)))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


@contextmanager
def exact_partitions(spark: SparkSession, partitions: int):
    """Run a block whose shuffles get just this many partitions, then restore the
    session's values.

    Adaptive execution merges shuffle partitions by their bytes. Where small rows
    turn into very many, or compress far better than they fit into memory, a merged
    partition is more than a task can hold. Only what runs inside the block counts,
    so its result must be stored there.
    """
    settings = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    previous = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
