"""Keeping the raw landing table in few files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlytics.functions.time import minus, ntz
from authlytics.plans import sql as Q
from authlytics.plans.common import raw_table
from authlytics.session import work_root
from authlytics.sources.landing import LandingTable
from authlytics.sources.publish import new_version
from authlytics.sources.tables import EVENT_DATE

COMPACT_AS_OF = "2026-03-04 00:00:00"


def compact_raw_days(spark: SparkSession, data_dir: str, as_of=COMPACT_AS_OF, settle_days: float = 2, root: str | None = None,
                     landings: int = 24) -> DataFrame:
    """Rewrite the finished days of the landing table into few files; returns what each day now holds.

    The raw rows first land in a listed table under ``root`` (by default a new
    one under ``spark.checkpoint.dir``), in ``landings`` parts of the landing time
    that each leave a small file for every day they touch.
    """
    rows = raw_table(spark, data_dir)
    table = LandingTable(spark, root or f"{work_root(spark)}/compacted/{new_version()}")
    table.append(rows.repartitionByRange(landings, "ingested_at"))
    table.compact(as_of, settle_days)
    table.remove_replaced()
    return days_held(table, as_of, settle_days)


def days_held(table: LandingTable, as_of, settle_days: float = 2) -> DataFrame:
    """Rows, landing times and files of each event date, from the list of files alone."""
    day = F.col(EVENT_DATE).cast("timestamp_ntz")
    return table.files().groupBy(day.alias("event_date")).agg(
        F.sum("rows").alias("rows"), F.min("first_ingested_at").alias("first_ingested_at"), F.max("last_ingested_at").alias("last_ingested_at"),
        F.count("*").alias("files"),
    ).select("event_date", "rows", "first_ingested_at", "last_ingested_at", (F.col("event_date") <= ntz(minus(as_of, days=settle_days + 1))).alias("finished"), "files")


#: All but the number of files, which depends on how the rows land.
COMPACT_RAW_DAYS_SQL = f"""
SELECT CAST(date_trunc('day', event_ts) AS TIMESTAMP) AS event_date, count(*) AS rows, min(ingested_at) AS first_ingested_at,
  max(ingested_at) AS last_ingested_at, date_trunc('day', event_ts) + INTERVAL 3 DAY <= {Q.ts(COMPACT_AS_OF)} AS finished
FROM auth_raw GROUP BY date_trunc('day', event_ts)"""
