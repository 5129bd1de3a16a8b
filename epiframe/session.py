"""Session helpers: building a session and locating shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SCAN_CONF = "spark.sql.files.maxPartitionBytes"
#: The panels' files take some 7 bytes a row, and a task that sums them up by
#: location and day holds about 150 for each.
SCAN_BYTES = 16 << 20
SHUFFLE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
#: A task behind a shuffle sorts what it reads for joins and windows, which
#: takes many times the size of the compressed rows.
SHUFFLE_BYTES = 8 << 20


# Session settings the jobs are tuned for.  Adaptive execution re-plans
# joins and coalesces shuffle partitions at runtime and splits skewed join
# partitions (one location can hold a large share of the dose reports).
# Streaming state (group aggregates, every report_id seen by the
# deduplication) lives in RocksDB on local disk with changelog checkpoints,
# so large state does not sit on the JVM heap.
SESSION_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "epiframe", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Return a session configured for the panel jobs (see SESSION_CONF).

    On a cluster size ``shuffle_partitions`` so a shuffle partition holds a
    few hundred megabytes; adaptive execution coalesces small ones."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def limit_tasks(spark: SparkSession) -> None:
    """Lets a task read at most SCAN_BYTES of a table's files, and merges
    shuffle partitions up to SHUFFLE_BYTES only, unless the session has limits
    of its own."""
    for name, default, limit in ((SCAN_CONF, 128 << 20, SCAN_BYTES), (SHUFFLE_CONF, 64 << 20, SHUFFLE_BYTES)):
        if spark.conf.get(name) == f"{default}b":       # Spark's default
            spark.conf.set(name, f"{limit}b")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for snapshots, staging tables and stream state.

    The cluster names it in ``spark.checkpoint.dir``.  A session that leaves
    it unset works under its warehouse folder, which executors share too.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
        spark.conf.set(CHECKPOINT_CONF, root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return "/".join([shared_root(spark), "epiframe", *parts, uuid.uuid4().hex])


def stable_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared root that keeps its name across runs."""
    return "/".join([shared_root(spark), "epiframe", *parts])
