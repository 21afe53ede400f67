"""Session settings every job relies on, and the shared working folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Event times are stored without a zone and read as UTC; ``date_trunc`` and
    casts between zoned and zone-less timestamps go through the session zone,
    so any other zone would shift every time bucket.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def send_in_small_batches(spark: SparkSession, most: str = "4m") -> SparkSession:
    """Hand rows to Python workers in batches of about ``most`` bytes.

    By default a batch has up to 64 MB.  Of long texts, each task would then hold
    several such buffers, in the JVM and in its worker, which both keep them.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", most)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, published tables and stream state.

    Uses the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without one (a test or a laptop run) gets a fresh temporary folder, which
    is then registered as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="authlytics-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")
