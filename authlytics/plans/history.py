"""Replays, whole-history percentiles and the scheduled refresh of all five tables."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlytics import DEFAULT_AS_OF
from authlytics.operators import curated, replay, serving
from authlytics.plans import dashboard
from authlytics.plans import sql as Q
from authlytics.plans.common import raw_table
from authlytics.session import work_root
from authlytics.sources import publish as P
from authlytics.sources.tables import EVENT_DATE, clustered

REPLAY_START = "2026-03-01 21:00:00"
APPROX_AS_OF = "2026-03-04 00:00:00"


def kpi_summary_replay(spark: SparkSession, data_dir: str, start=REPLAY_START, end=DEFAULT_AS_OF,
                       step_minutes: float = 15, minutes: float = 15, env=None, merchant_id=None, region=None,
                       card_brand=None) -> DataFrame:
    """The headline KPI row at every ``step_minutes`` from ``start`` to ``end``, as shown then."""
    return replay.kpi_summary_replay(raw_table(spark, data_dir), start, end, step_minutes, minutes, env,
                                     merchant_id, region, card_brand)


def _replay_sql() -> str:
    parts = []
    t, end = dt.datetime.fromisoformat(REPLAY_START), dt.datetime.fromisoformat(DEFAULT_AS_OF)
    while t <= end:
        a = t.isoformat(sep=" ")
        body = dashboard.KPI_SUMMARY_SQL.replace(Q.ts(DEFAULT_AS_OF), Q.ts(a))
        parts.append(f"SELECT {Q.ts(a)} AS as_of, * FROM ({body})")
        t += dt.timedelta(minutes=15)
    return "\nUNION ALL\n".join(parts)


KPI_SUMMARY_REPLAY_SQL = _replay_sql()


def approx_latency_percentiles(spark: SparkSession, data_dir: str, as_of=APPROX_AS_OF,
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 latency per day and region over the whole deduplicated history."""
    return replay.approx_latency_percentiles(raw_table(spark, data_dir), as_of, accuracy)


TABLES = ["minute_metrics", "event_search", "enriched", "hourly", "daily"]


def refresh_all(spark: SparkSession, raw: DataFrame, as_of, root: str) -> dict[str, int]:
    """Build the two serving and three curated tables from ``raw`` at ``as_of`` and publish them together.

    All five are written into one version folder and published by a single
    marker, so readers see all old or all new tables, and a failed build
    leaves the previous version published.  The enriched table is written
    first and read back for both rollups, so its horizon is scanned once.
    """
    version = P.new_version()

    def path(table: str) -> str:
        return P.version_path(root, version, table)

    enriched = curated.enrich(raw, as_of, 7).withColumn(EVENT_DATE, F.to_date("event_ts"))
    # Raw is read by event-date partition, so each task already writes one or two day folders.
    enriched.write.mode("overwrite").partitionBy(EVENT_DATE).parquet(path("enriched"))
    stored = spark.read.schema(enriched.schema).parquet(path("enriched")).select(*curated.ENRICHED_COLUMNS)
    curated.hourly_rollup(stored).write.mode("overwrite").parquet(path("hourly"))
    curated.daily_rollup(stored).write.mode("overwrite").parquet(path("daily"))
    recent = serving.horizon_rows(raw, as_of, hours=2).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        mm = serving.minute_metrics(recent, as_of, by_cluster=True)
        es = serving.event_search(recent, as_of)
        mm.write.mode("overwrite").parquet(path("minute_metrics"))
        clustered(es, serving.EVENT_SEARCH_CLUSTER).write.mode("overwrite").parquet(path("event_search"))
    finally:
        recent.unpersist()
    P.mark_published(spark, root, version)
    return {t: spark.read.parquet(path(t)).count() for t in TABLES}


def refresh_serving_and_curated(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                                root: str | None = None) -> DataFrame:
    """The scheduled refresh; returns each published table's row count."""
    root = root or f"{work_root(spark)}/published/all"
    counts = refresh_all(spark, raw_table(spark, data_dir), as_of, root)
    return spark.createDataFrame([(t, counts[t]) for t in TABLES], "table_name string, rows bigint")


REFRESH_SERVING_AND_CURATED_SQL = f"""
SELECT 'minute_metrics' AS table_name, count(*) AS rows FROM ({Q.minute_metrics(DEFAULT_AS_OF)})
UNION ALL SELECT 'event_search', count(*) FROM ({Q.event_search(DEFAULT_AS_OF)})
UNION ALL SELECT 'enriched', count(*) FROM ({Q.enriched(DEFAULT_AS_OF)})
UNION ALL SELECT 'hourly', count(*) FROM ({Q.hourly(DEFAULT_AS_OF)})
UNION ALL SELECT 'daily', count(*) FROM ({Q.daily(DEFAULT_AS_OF)})"""
