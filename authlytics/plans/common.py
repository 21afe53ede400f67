"""Loading helpers shared by the query functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlytics.session import prepare, work_root
from authlytics.sources.landing import LandingTable
from authlytics.sources.messages import SETTLEMENT_TOPIC
from authlytics.sources.tables import SETTLEMENTS, read_messages, read_raw, read_routes, read_table


def raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_raw(spark, data_dir)


def landed_rows(spark: SparkSession, data_dir: str, listed_at: str | None, landed_from=None, landed_to=None) -> DataFrame:
    """Raw rows for a question about landing times: from the listed table at ``listed_at`` if given, opening few files."""
    if listed_at is None:
        return raw_table(spark, data_dir)
    prepare(spark)
    return LandingTable(spark, listed_at).read(landed_from, landed_to)


def message_table(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_messages(spark, data_dir)


def settlement_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records of the settlement topic: its earlier ones, and those that came with the auth records."""
    records = read_table(spark, data_dir, SETTLEMENTS).unionByName(message_table(spark, data_dir))
    return records.filter(F.col("topic") == SETTLEMENT_TOPIC)


def route_table(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_routes(spark, data_dir)


def default_publish_root(spark: SparkSession, table: str) -> str:
    """Where a refresh publishes ``table`` when no folder is given: ``<spark.checkpoint.dir>/published/<table>``."""
    return f"{work_root(spark)}/published/{table}"
