"""Session set-up and shared work folders.

Jobs that write intermediate tables (round trips, compaction, stream state) put them
under the folder the cluster names in ``spark.checkpoint.dir``.  That folder must be
shared storage on a cluster; the library never falls back to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


# What streams remember lies on disk, and a micro-batch saves only what it changed.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "clickflow", **conf: str) -> SparkSession:
    """A session with the settings every job here assumes: UTC, AQE, no UI.

    Master and shuffle partitions stay as submitted unless given here.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(map=STATE_SETTINGS)
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a job that must cut lineage or write an
    intermediate table cannot run safely without shared storage.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of one job, under the checkpoint root.

    The folder is not created here; the first writer creates it.  Every call gives a
    new path, so a rerun never reads files of an earlier run.
    """
    return f"{checkpoint_root(spark)}/clickflow-work/{name}-{uuid.uuid4().hex[:12]}"


def ensure_utc(spark: SparkSession) -> None:
    """Days and hours in these jobs are UTC; pin the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give the session setting ``key`` another value for a while."""
    usual = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if usual is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, usual)
