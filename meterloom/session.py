"""Session settings and shared work folders.

The operators rely on adaptive query execution: it coalesces small shuffle
partitions, turns a join into a broadcast only after measuring the smaller
side at run time, and splits skewed join partitions (a single meter can hold
a large share of all readings).  :func:`configure` switches those on for a
session the caller owns.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Adaptive execution settings the repair jobs are designed for.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Enable the adaptive execution features the repair jobs depend on."""
    for key, value in ADAPTIVE_SETTINGS.items():
        spark.conf.set(key, value)
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Durable intermediate tables, stream checkpoints and run logs go below it,
    so that they survive the loss of any executor.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path and not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    if not path and sc.master.startswith("local"):
        # A local session runs on one machine, so a local folder is shared by
        # all of its executors.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterloom-"))
        path = sc.getCheckpointDir()
    if not path:
        raise ValueError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
