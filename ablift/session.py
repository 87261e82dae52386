"""Session helpers shared by the command line entry point and the tests."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

PRIVATE_FOLDER = "ablift.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "ablift") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    ANSI mode stays on; adaptive execution coalesces the small shuffle
    outputs of per-group statistics and splits skewed join partitions.
    Without ``shuffle_partitions`` a local session takes 8 and a cluster
    keeps its own setting.
    """
    if shuffle_partitions is None and master.startswith("local["):
        shuffle_partitions = 8
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts, intermediate tables and streaming state.

    A cluster names it in ``spark.checkpoint.dir``.  Only a local session,
    whose executors share the machine's folders, may leave it unset; a fresh
    private folder is then recorded in the session under ``ablift.checkpoint.dir``,
    so every job of the run agrees on it.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(PRIVATE_FOLDER, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="ablift-")
        spark.conf.set(PRIVATE_FOLDER, root)
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{root.rstrip('/')}/rdd")
    return root
