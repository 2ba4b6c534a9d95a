"""Session settings and the shared working folder.

Jobs write intermediate and output tables below a folder taken from the
session: ``spark.shelfwise.outputDir`` when set, else ``outputs`` inside the
cluster's ``spark.checkpoint.dir``.  Nothing is written to a machine-local
temporary folder.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.shelfwise.outputDir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    ``spark.checkpoint.dir`` when set; else the SparkContext's checkpoint
    folder.  A local session may do without and uses ``_checkpoints`` below
    the SQL warehouse folder; on a cluster that could be one machine's disk,
    so a cluster session without a checkpoint folder is an error.
    """
    path = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not path:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            path = current.rsplit("/", 1)[0]
    if not path:
        if not is_local(spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_DIR_CONF} to a folder that the driver and all executors share")
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return path.rstrip("/")


def is_local(master: str) -> bool:
    """Whether driver and executors are one process on one machine."""
    return master == "local" or master.startswith("local[")


def output_dir(spark: SparkSession, sub: str = "") -> str:
    """Folder under which jobs write their tables."""
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or f"{checkpoint_dir(spark)}/outputs"
    base = base.rstrip("/")
    return f"{base}/{sub}" if sub else base


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext has a checkpoint folder, the session's own when it names one."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir(spark))
    return sc.getCheckpointDir()


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, for steps whose tasks need far more memory than the rows they read."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def recommended_conf(cores: int = 8) -> dict[str, str]:
    """Settings for the workloads of this library on one machine.

    Shuffles start with several partitions a core, so that larger inputs
    still get partitions that fit in memory.  Adaptive execution coalesces small shuffle partitions and splits skewed
    join partitions at run time; the session time zone is UTC so that load
    timestamps map to calendar days the same way on every machine.
    """
    return {
        "spark.sql.shuffle.partitions": str(8 * max(cores, 8)),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def local_session(app: str = "shelfwise", cores: int = 8, work_dir: str | None = None) -> SparkSession:
    """A local session for examples and tests.

    ``work_dir`` becomes the checkpoint folder when the session has none.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in recommended_conf(cores).items():
        builder = builder.config(k, v)
    builder = builder.config("spark.driver.memory", os.environ.get("SHELFWISE_DRIVER_MEMORY", "8g"))
    if work_dir:
        builder = builder.config(CHECKPOINT_DIR_CONF, work_dir)
    spark = builder.getOrCreate()
    if work_dir and not spark.conf.get(OUTPUT_DIR_CONF, None):
        spark.conf.set(OUTPUT_DIR_CONF, f"{work_dir.rstrip('/')}/outputs")
    spark.sparkContext.setLogLevel("ERROR")
    return spark
