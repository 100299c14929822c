"""Session helpers: the shared folder for written tables and stream checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, taken from ``spark.checkpoint.dir``.

    On a cluster the setting names storage every executor can reach. Only a local
    session without the setting gets a fresh private folder, which is then recorded
    in the session so later calls agree.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="georoute-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder unless it already has one."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{base}/checkpoints")
    return base


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared folder for one run's outputs; the writer that
    uses it creates it."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
