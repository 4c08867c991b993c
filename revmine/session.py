"""Session helpers: a local session for development and lineage cutting."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def local_session(app: str = "revmine", cores: int = 8, checkpoint_dir: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Build (or reuse) a local session tuned for development runs.

    The checkpoint folder is set only when the session has none; on a
    cluster ``spark.checkpoint.dir`` names a shared folder and wins.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder for checkpoints and work tables, if the session names one."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return f"{root.rstrip('/')}/revmine-work/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an iterative plan.

    Uses a reliable checkpoint in the shared checkpoint folder, so a lost
    executor does not force recomputation of earlier iterations. Without a
    checkpoint folder the frame is persisted to memory and disk instead.
    """
    if checkpoint_root(df.sparkSession):
        # the checkpoint write runs its own job; reading the rows from a
        # short-lived cache keeps it from computing the plan a second time
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        saved = cached.checkpoint(eager=True)
        cached.unpersist()
        return saved
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def keep(df: DataFrame) -> tuple[DataFrame, int]:
    """Persist a small frame whose lineage is already short (it starts at a
    checkpoint) and return it with its row count, computed in the same pass."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    return kept, kept.count()
