"""Spark session settings for running the jobs.

On a cluster the session comes from the platform; :func:`local_session` is for
development and tests on one machine.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution (partition coalescing and
# skew-join splitting for the umbrella client), UTC dates and ANSI casts.
# Joins keyed by loan and month may reuse a partitioning by loan alone, so the
# panel, hash-partitioned by loan once, is not shuffled again for them.
# Python call-site capture for error messages costs extra JVM round trips for
# every column expression; the reports build plans of thousands of
# expressions, so it is off (it is read once, when the session starts).
RECOMMENDED = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def job_session(app: str = "rollrate") -> SparkSession:
    """A session on the master that the environment names (``spark-submit``,
    Spark's configuration files), with the recommended settings."""
    builder = SparkSession.builder.appName(app)
    for k, v in RECOMMENDED.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "rollrate") -> SparkSession:
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED.items():
        builder = builder.config(k, v)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.showConsoleProgress", "false")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder. Only a local master, where driver and
    executors share one disk, gets a temporary folder when none is set."""
    d = checkpoint_dir(spark)
    if not d:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        d = tempfile.mkdtemp(prefix="rollrate-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d
