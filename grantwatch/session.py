"""Spark session settings and the shared folder for lineage cuts and job output.

Every job that materialises state (history tables, stream checkpoints, cut
lineage) writes below the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be shared storage on a cluster; a machine-local temporary
folder is only chosen when running in local mode with the setting unset.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# The most a join side may measure to be broadcast. Jobs put no broadcast hints
# on their lookup tables: the planner broadcasts a side whose estimated size
# (file statistics) or, under adaptive execution, measured shuffle size is
# below this limit, and uses a shuffle join for anything larger.
BROADCAST_LIMIT = "32MB"

# Settings the jobs rely on: UTC session time, adaptive execution with skew
# handling, the broadcast limit, dynamic partition overwrite, and Arrow when
# results go to pandas.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": BROADCAST_LIMIT,
    "spark.sql.adaptive.autoBroadcastJoinThreshold": BROADCAST_LIMIT,
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "grantwatch",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only in local mode when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder (HDFS, S3, ...) for it")
    local = tempfile.mkdtemp(prefix="grantwatch-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/grantwatch/{name}-{uuid.uuid4().hex[:12]}"
