"""Reading and writing the raw, serving and curated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlytics.sources.schemas import MESSAGE_SCHEMA, RAW_SCHEMA, ROUTE_SCHEMA

RAW = "auth_raw"
MESSAGES = "auth_messages"
ROUTES = "topic_routes"
SETTLEMENTS = "settlement_messages"

_SCHEMAS = {RAW: RAW_SCHEMA, MESSAGES: MESSAGE_SCHEMA, ROUTES: ROUTE_SCHEMA, SETTLEMENTS: MESSAGE_SCHEMA}

# Partition column of a raw table written by this package: the event's UTC date.
EVENT_DATE = "event_date"


def table_path(data_dir: str, name: str) -> str:
    """Location of a table under ``data_dir``: ``<name>.parquet``, a file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a table with its declared schema (no inference, pruned and pushed down)."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MESSAGES)


def read_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ROUTES)


def clustered(df: DataFrame, cluster_by: list[str], partitions: int | None = None) -> DataFrame:
    """Range-partition and sort a table by its clustering keys before writing.

    Files then hold narrow ranges of the leading keys, so Parquet min/max
    statistics let later scans skip most row groups for time and key filters.
    """
    parted = df.repartitionByRange(partitions, *cluster_by) if partitions else df.repartitionByRange(*cluster_by)
    return parted.sortWithinPartitions(*cluster_by)


# Sub-partition of the raw table naming the run or micro-batch that landed the rows.
INGEST_BATCH = "ingest_batch"


def land_batch(df: DataFrame, path: str, batch_label: str, cluster_by: list[str] | None = None) -> bool:
    """Write one ingest batch into a table partitioned by event date and batch label.

    Dynamic partition overwrite replaces only this label's partitions, so a
    micro-batch that is retried after a failure rewrites its own rows instead
    of landing them twice, and other batches are untouched.  A backfill over
    many dates is written with ``cluster_by`` its event time, so that each task
    fills few date folders.  Returns False, writing nothing, for an empty batch.
    """
    if df.isEmpty():
        return False
    out = (clustered(df, cluster_by) if cluster_by else df).withColumn(INGEST_BATCH, F.lit(batch_label))
    if "event_ts" in df.columns and EVENT_DATE not in df.columns:
        out = out.withColumn(EVENT_DATE, F.to_date("event_ts"))
    keys = [EVENT_DATE, INGEST_BATCH] if EVENT_DATE in out.columns else [INGEST_BATCH]
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path))
    return True


def read_landed(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a table written by :func:`land_batch`, with its partition columns."""
    return (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)

