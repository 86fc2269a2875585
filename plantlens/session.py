"""Spark session and shared folders for running the jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def local_session(app: str = "plantlens", cores: int = 8, shuffle_partitions: int | None = None,
                  memory: str = "8g", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development and tests: UTC, adaptive execution, no web UI.

    ``checkpoint_dir`` stands in for the cluster's shared checkpoint folder.
    """
    parts = str(shuffle_partitions or cores)
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_SETTING, checkpoint_dir)
    spark = (builder.master(f"local[{cores}]").appName(app)
             .config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false")
             .config("spark.driver.memory", memory)
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.sql.shuffle.partitions", parts)
             .config("spark.default.parallelism", parts)
             .config("spark.sql.adaptive.enabled", "true")
             .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
             .config("spark.sql.adaptive.skewJoin.enabled", "true")
             .config("spark.sql.execution.arrow.pyspark.enabled", "true")
             .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
             .getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession, name: str) -> str:
    """A folder for written tables and streaming progress that every executor can reach.

    It lies under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
    with that setting's scheme, so the files survive the loss of any executor.
    Only a local session may leave the setting out: its single machine then uses
    the table warehouse (``spark.sql.warehouse.dir``).
    """
    root = checkpoint_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/plantlens/{name}"


def checkpoint_root(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder: ``spark.checkpoint.dir``, or the context's checkpoint folder."""
    root = spark.sparkContext.getConf().get(CHECKPOINT_SETTING, None)
    if root:
        return root
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    return current.get() if current.isDefined() else None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; only when none is set, use ``fallback`` (as tests do)."""
    root = checkpoint_root(spark)
    if not root:
        spark.sparkContext.setCheckpointDir(fallback)
        root = fallback
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's shared checkpoint folder and cut its lineage.

    Jobs call this where they read one intermediate result several times
    (model fitting passes, a table and its training slice), so the raw tables
    are scanned once rather than once per pass.  A reliable checkpoint lives in
    the shared folder and survives the loss of executors.  Without a checkpoint
    folder the frame is returned as it is: still correct, only recomputed.
    """
    if checkpoint_root(df.sparkSession) is None:
        return df
    return df.checkpoint(eager=True)
