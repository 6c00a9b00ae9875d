"""Session settings the warehouse relies on.

Trip times are wall-clock ``timestamp_ntz`` values.  Spark evaluates some
timestamp arithmetic through the session time zone, so every job pins the
session to UTC; otherwise a trip across a daylight-saving change would gain or
lose an hour.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs depend on and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Adaptive execution coalesces small shuffle partitions, splits skewed
    # join partitions and turns small joins into broadcasts at run time.
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # A task that writes few partitions keeps their files open instead of sorting its rows.
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "32")
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """Folder for tables that jobs write, on the cluster's shared storage.

    It is the folder named by ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh temporary folder; a cluster must name
    shared storage, since a machine-local folder is not visible to executors.
    """
    root = _checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
    root = tempfile.mkdtemp(prefix="medallion-")
    spark.conf.set("spark.checkpoint.dir", root)
    try:
        spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme from a local folder path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
