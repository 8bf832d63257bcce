"""Spark session helpers shared by jobs, tests and command-line entry points."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "closingbell",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session tuned for the warehouse jobs: AQE on, UI off, UTC clock.

    On a cluster pass the cluster's master and a shuffle partition count sized
    so one partition holds roughly 128-256 MB of shuffled data.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that need scratch space (a new warehouse location, a stream
    checkpoint) take a fresh sub-folder of it. Raises when the session has
    none, rather than falling back to a machine-local folder.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # A local session runs on one machine, so a local folder is shared by all its tasks.
        root = "file://" + tempfile.mkdtemp(prefix="closingbell-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root.rstrip("/")


def fresh_location(spark: SparkSession, prefix: str) -> str:
    """A new, unique folder path under the session's checkpoint root."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
