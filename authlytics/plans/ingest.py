"""Landing topic records in the raw table: validation, quarantine, batch append and routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlytics.operators.routing import route_topics as route
from authlytics.operators.routing import unrouted
from authlytics.plans.common import message_table, route_table
from authlytics.session import work_root
from authlytics.sources import messages as MS
from authlytics.sources.publish import new_version
from authlytics.sources.schemas import RAW_SCHEMA
from authlytics.sources.tables import INGEST_BATCH, land_batch, read_landed
from authlytics.streaming.ingest import landing_paths

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]


def quarantine_bad_messages(spark: SparkSession, data_dir: str, quarantine_to: str | None = None,
                            write: bool = True) -> DataFrame:
    """Every auth-topic message that cannot land, with sorted reasons, written to the quarantine table.

    ``quarantine_to`` defaults to the landing root's quarantine table under
    ``spark.checkpoint.dir``; ``write=False`` only lists them.
    """
    bad = MS.quarantined_rows(MS.parse(MS.auth_records(message_table(spark, data_dir))))
    if not write:
        return bad
    quarantine_to = quarantine_to or landing_paths(f"{work_root(spark)}/landing")["quarantine"]
    label = f"check-{new_version()}"
    if not land_batch(bad, quarantine_to, label):
        return bad.limit(0)
    return read_landed(spark, quarantine_to).filter(F.col(INGEST_BATCH) == label).select(*bad.columns)


def ingest_batch(spark: SparkSession, messages: DataFrame, raw_path: str, quarantine_path: str,
                 label: str | None = None, on_error: str = "quarantine") -> tuple[str, bool]:
    """Append all valid auth messages to the raw table in one write; quarantine the rest.

    Nothing is deduplicated: ingesting the same records twice lands them
    twice.  The parsed batch is persisted so the messages are read and parsed
    once for both outputs.  Returns the batch label and whether any row landed.
    With ``on_error="fail"`` nothing is written if any message cannot land.
    """
    MS.check_on_error(on_error)
    label = label or f"batch-{new_version()}"
    parsed = MS.parse(MS.auth_records(messages)).persist()
    try:
        if on_error == "fail":
            MS.fail_on_invalid(parsed)
        landed = land_batch(MS.landed_rows(parsed), raw_path, label)
        land_batch(MS.quarantined_rows(parsed), quarantine_path, label)
    finally:
        parsed.unpersist()
    return label, landed


def batch_ingest_messages(spark: SparkSession, data_dir: str, raw_path: str | None = None,
                          quarantine_path: str | None = None) -> DataFrame:
    """Backfill: land all auth-topic records of ``auth_messages`` in one batch run.

    Returns the rows this run appended.  By default the raw and quarantine
    tables live under ``<spark.checkpoint.dir>/landing``, a folder every
    other query can read as its ``data_dir``.
    """
    paths = landing_paths(f"{work_root(spark)}/landing")
    raw_path = raw_path or paths["raw"]
    quarantine_path = quarantine_path or paths["quarantine"]
    label, landed = ingest_batch(spark, message_table(spark, data_dir), raw_path, quarantine_path)
    if not landed:
        return spark.createDataFrame([], RAW_SCHEMA)
    return read_landed(spark, raw_path).filter(F.col(INGEST_BATCH) == label).select(*RAW_COLUMNS)


def route_topics(spark: SparkSession, data_dir: str, set_aside_to: str | None = None,
                 write: bool = True) -> DataFrame:
    """Each record with its landing table; records of unrouted topics are also set aside, whole, in their own table.

    ``set_aside_to`` defaults to ``<spark.checkpoint.dir>/landing/unrouted.parquet``.  Each run stores its
    records under its own ``ingest_batch``.
    """
    records, routes = message_table(spark, data_dir), route_table(spark, data_dir)
    if write:
        target = set_aside_to or f"{work_root(spark)}/landing/unrouted.parquet"
        land_batch(unrouted(records, routes), target, f"route-{new_version()}")
    return route(records, routes)


ROUTE_TOPICS_SQL = """
SELECT m.topic, m.partition, m."offset", r.target_table FROM auth_messages m
LEFT JOIN topic_routes r ON m.topic = r.topic"""
