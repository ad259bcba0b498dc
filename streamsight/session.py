"""Session settings and the shared checkpoint folder.

Jobs that cut lineage or keep streaming state write under the folder that the
cluster names in ``spark.checkpoint.dir``.  Library code only reads that
setting; tests and local runs set it when it is unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC rendering of times, adaptive execution
# (coalescing small shuffle partitions, splitting skewed ones).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  app_name: str = "streamsight") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root_or_none(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root_or_none(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, or None when the session names none."""
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:
        folder = None
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    return folder or None


def checkpoint_root(spark: SparkSession) -> str:
    folder = checkpoint_root_or_none(spark)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by all executors")
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, kind: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark)}/streamsight/{kind}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    """Use ``folder`` for checkpoints unless the session already names one."""
    if not checkpoint_root_or_none(spark):
        spark.sparkContext.setCheckpointDir(folder)
