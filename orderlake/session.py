"""Session settings the jobs rely on, and where jobs may write tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs. GBK is outside Spark's default charset list, and a
# malformed byte must become U+FFFD instead of failing the task.
REQUIRED_CONF = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}

# Settings that suit the jobs at scale; applied only where the caller has not
# chosen otherwise.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A load writes accepted and rejected lines to different folders without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


def configure(spark: SparkSession) -> SparkSession:
    """Set the flags the jobs need on a live session and return it.

    The charset flags are checked again when an action runs, so they stay set.
    """
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "orderlake",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings of :func:`configure`."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**DEFAULT_CONF, **REQUIRED_CONF}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables a job writes and for stream checkpoints.

    This is the cluster's ``spark.checkpoint.dir``. Only a local session may
    fall back to a fresh temporary folder, which is then also set as the
    checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    folder = tempfile.mkdtemp(prefix="orderlake-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the work folder for one written table version."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"
