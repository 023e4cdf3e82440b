"""Session settings the jobs rely on.

Dates are always UTC calendar dates, so every job pins the session time zone.
Adaptive execution stays on so that skewed joins are split at run time and
small shuffles are coalesced.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Make UTC the session time zone; dates and months are UTC by definition."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "remitflow") -> SparkSession:
    """A session configured the way the jobs expect (UTC, adaptive execution)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    return ensure_utc(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    without that setting gets a private temporary folder, made here.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        configured = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if configured:
        path = configured
    else:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="remitflow-checkpoint-")
        spark.conf.set(CHECKPOINT_DIR_KEY, path)
    spark.sparkContext.setCheckpointDir(path)
    return path
