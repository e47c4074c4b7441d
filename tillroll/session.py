"""Session helpers: a local session for development and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "tillroll") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def pin_utc(spark: SparkSession) -> None:
    """Invoice times carry no zone and stored times are UTC; jobs work in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, taken from ``spark.checkpoint.dir``.

    Lineage cuts and job outputs without an explicit destination go there. When the
    setting is missing, a fresh folder is made only for a local master; a cluster
    must name a shared folder, because executors cannot see a machine-local one.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tillroll-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if root.startswith("file:"):
        root = root[len("file:"):]
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "lineage"))
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared scratch folder for one run of a job."""
    return os.path.join(shared_dir(spark), "tillroll", f"{label}-{uuid.uuid4().hex[:12]}")


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that run within drop their shuffle files as soon as they end, not when the session does."""
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return it read back, so that it is computed once."""
    with dropping_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
