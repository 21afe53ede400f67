"""Streaming ingest: topic records to the raw landing table, exactly once.

Each micro-batch is parsed and validated, valid rows are appended to the raw
table (partitioned by event date) and the rest go to the quarantine table.
The batch's rows are written under their own ``ingest_batch`` label with
dynamic partition overwrite, so a batch re-run after a crash replaces its own
output instead of landing it twice; progress is committed to the checkpoint
only after both writes returned, and a failed write fails the micro-batch.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from authlytics.sources import messages as MS
from authlytics.sources.tables import RAW, land_batch, table_path


def batch_label(stream_id: str, epoch_id: int) -> str:
    return f"stream-{stream_id}-{epoch_id:012d}"


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a query keeps in its checkpoint: the same after a restart, another after a reset."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def ingest_stream(messages: DataFrame, raw_path: str, quarantine_path: str, checkpoint: str,
                  trigger: dict | None = None, topic: str = MS.AUTH_TOPIC, on_error: str = "quarantine"):
    """Start the ingest query; ``trigger`` defaults to ``availableNow``.

    With ``on_error="fail"`` a micro-batch holding any message that cannot
    land fails before writing, which stops the query without committing it.
    """
    MS.check_on_error(on_error)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        parsed = MS.parse(MS.auth_records(batch, topic)).persist()
        try:
            if on_error == "fail":
                MS.fail_on_invalid(parsed)
            label = batch_label(stream_id(batch.sparkSession, checkpoint), epoch_id)
            land_batch(MS.landed_rows(parsed), raw_path, label)
            land_batch(MS.quarantined_rows(parsed), quarantine_path, label)
        finally:
            parsed.unpersist()

    return (messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def landing_paths(root: str) -> dict[str, str]:
    """Table folders under a landing root; the root can then be passed as ``data_dir`` to every query."""
    root = root.rstrip("/")
    return {"raw": table_path(root, RAW), "quarantine": f"{root}/quarantine.parquet",
            "checkpoint": f"{root}/_checkpoint"}
