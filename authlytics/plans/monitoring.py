"""Pipeline monitoring and data-quality queries over the raw table.

Questions about landing times take ``listed_at``, the folder of a listed landing
table (:mod:`authlytics.sources.landing`), and then open only the files that can
hold an answer.
The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlytics import DEFAULT_AS_OF, DEFAULT_MONITOR_AS_OF
from authlytics.functions.time import minus
from authlytics.operators import curated, monitor, quality, serving
from authlytics.plans import sql as Q
from authlytics.plans.common import landed_rows, raw_table
from authlytics.session import prepare, work_root
from authlytics.sources.landing import LandingTable

A = Q.ts(DEFAULT_AS_OF)
M = Q.ts(DEFAULT_MONITOR_AS_OF)


# ---------------------------------------------------------------- landing monitors

def latest_ingested(spark: SparkSession, data_dir: str, n: int = 5, listed_at: str | None = None) -> DataFrame:
    """The last ``n`` rows to land in raw, newest first, with their lineage."""
    prepare(spark)
    raw = LandingTable(spark, listed_at).newest(n) if listed_at else raw_table(spark, data_dir)
    return monitor.latest_ingested(raw, n)


_LANDED_ORDER = ("ingested_at DESC NULLS LAST, source_partition DESC NULLS LAST, source_offset DESC NULLS LAST, "
                 "event_id ASC, env ASC NULLS LAST, auth_status ASC NULLS LAST, merchant_id ASC NULLS LAST, "
                 "event_ts ASC NULLS LAST")
LATEST_INGESTED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_LANDED_ORDER}) AS INTEGER) AS rank, env, event_id, auth_status,
  merchant_id, event_ts, ingested_at, source_topic, source_partition, source_offset
FROM auth_raw ORDER BY {_LANDED_ORDER} LIMIT 5"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaks in each topic partition's offset sequence in raw, with the number of missing offsets."""
    return monitor.offset_gaps(raw_table(spark, data_dir))


OFFSET_GAPS_SQL = """WITH o AS (
  SELECT source_topic, source_partition, source_offset,
    lag(source_offset) OVER (PARTITION BY source_topic, source_partition ORDER BY source_offset) AS previous_offset
  FROM auth_raw
  WHERE source_topic IS NOT NULL AND source_partition IS NOT NULL AND source_offset IS NOT NULL)
SELECT source_topic, source_partition, source_offset, previous_offset,
  source_offset - previous_offset - 1 AS missing
FROM o WHERE previous_offset IS NOT NULL AND source_offset <> previous_offset + 1"""


def ingest_heartbeat(spark: SparkSession, data_dir: str, as_of=DEFAULT_MONITOR_AS_OF, minutes: float = 5,
                     listed_at: str | None = None) -> DataFrame:
    """Whether rows are still landing: recent count, newest landing time, its lag and a health flag."""
    return monitor.ingest_heartbeat(landed_rows(spark, data_dir, listed_at, minus(as_of, minutes=minutes), as_of), as_of, minutes)


INGEST_HEARTBEAT_SQL = f"""WITH a AS (
  SELECT count(*) AS recent_rows, max(ingested_at) AS latest_ingested_at FROM auth_raw
  WHERE ingested_at <= {M} AND ingested_at >= {M} - INTERVAL 5 MINUTE)
SELECT recent_rows, latest_ingested_at,
  CAST(trunc(epoch_us({M}) / 1e6 - epoch_us(latest_ingested_at) / 1e6) AS BIGINT) AS lag_seconds,
  recent_rows > 0 AND coalesce(trunc(epoch_us({M}) / 1e6 - epoch_us(latest_ingested_at) / 1e6) <= 30, false)
  AS healthy FROM a"""


def ingest_rate(spark: SparkSession, data_dir: str, as_of=DEFAULT_MONITOR_AS_OF, minutes: float = 5,
                listed_at: str | None = None) -> DataFrame:
    """Rows landed per minute of ingest time over the recent span, newest minute first."""
    return monitor.ingest_rate(landed_rows(spark, data_dir, listed_at, minus(as_of, minutes=minutes), as_of), as_of, minutes)


INGEST_RATE_SQL = f"""WITH g AS (
  SELECT date_trunc('minute', ingested_at) AS ingest_minute, count(*) AS rows FROM auth_raw
  WHERE ingested_at <= {M} AND ingested_at >= {M} - INTERVAL 5 MINUTE GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY ingest_minute DESC) AS INTEGER) AS rank, ingest_minute, rows FROM g"""


def _seconds_sql(start: str, end: str) -> str:
    return f"CAST(trunc((epoch_us({end}) - epoch_us({start})) / 1e6) AS BIGINT)"


def freshness(spark: SparkSession, data_dir: str, as_of=DEFAULT_MONITOR_AS_OF) -> DataFrame:
    """Per environment: newest landing time, newest served minute and the serving lag between them."""
    raw = raw_table(spark, data_dir)
    return monitor.freshness(raw, serving.minute_metrics(raw, as_of), as_of)


FRESHNESS_SQL = f"""WITH mm AS ({Q.minute_metrics(DEFAULT_MONITOR_AS_OF)}),
r AS (SELECT env, max(ingested_at) AS raw_latest FROM auth_raw WHERE ingested_at <= {M} GROUP BY 1),
s AS (SELECT env, max(event_minute) AS serving_latest_minute FROM mm GROUP BY 1)
SELECT r.env, raw_latest, serving_latest_minute, {_seconds_sql('serving_latest_minute', 'raw_latest')}
  AS serving_lag_seconds FROM r LEFT JOIN s ON r.env IS NOT DISTINCT FROM s.env"""


def freshness_status(spark: SparkSession, data_dir: str, as_of=DEFAULT_MONITOR_AS_OF) -> DataFrame:
    """Age of raw and serving data at ``as_of``, judged green, yellow or red."""
    raw = raw_table(spark, data_dir)
    return monitor.freshness_status(raw, serving.minute_metrics(raw, as_of), as_of)


FRESHNESS_STATUS_SQL = f"""WITH mm AS ({Q.minute_metrics(DEFAULT_MONITOR_AS_OF)}),
l AS (SELECT 'raw' AS layer, max(ingested_at) AS latest FROM auth_raw WHERE ingested_at <= {M}
      UNION ALL SELECT 'serving', max(event_minute) FROM mm),
g AS (SELECT layer, latest, {_seconds_sql('latest', M)} AS age_seconds FROM l)
SELECT layer, latest, age_seconds, CASE WHEN age_seconds IS NULL THEN NULL WHEN age_seconds < 30 THEN 'green'
  WHEN age_seconds < 120 THEN 'yellow' ELSE 'red' END AS status FROM g"""


# ---------------------------------------------------------------- data quality

def check_not_null(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """NULL counts of the required columns of raw, enriched, hourly and daily tables, with pass flags."""
    raw = raw_table(spark, data_dir)
    return quality.check_not_null(raw, curated.enrich(raw, as_of, 7))


def _null_sql(table: str, source: str, cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows "
        f"FROM {source}" for c in cols)


CHECK_NOT_NULL_SQL = f"""WITH e AS ({Q.enriched(DEFAULT_AS_OF)}), h AS ({Q.hourly(DEFAULT_AS_OF)}),
d AS ({Q.daily(DEFAULT_AS_OF)}),
n AS ({_null_sql('raw', 'auth_raw', quality.RAW_REQUIRED)} UNION ALL
      {_null_sql('enriched', 'e', quality.ENRICHED_REQUIRED)} UNION ALL
      {_null_sql('hourly', 'h', ['event_hour'])} UNION ALL {_null_sql('daily', 'd', ['event_date'])})
SELECT table_name, column_name, null_rows, null_rows = 0 AS passed FROM n"""


def check_unique_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids repeated in raw, on event_id alone and on (env, event_id), with copy counts."""
    return quality.check_unique_event_ids(raw_table(spark, data_dir))


CHECK_UNIQUE_EVENT_IDS_SQL = """
SELECT 'event_id' AS grain, CAST(NULL AS VARCHAR) AS env, event_id, count(*) AS copies FROM auth_raw
GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'env_event_id', env, event_id, count(*) FROM auth_raw GROUP BY env, event_id HAVING count(*) > 1"""


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw environment and status values outside the accepted lists, with counts; no rows means passed."""
    return quality.check_accepted_values(raw_table(spark, data_dir))


CHECK_ACCEPTED_VALUES_SQL = """
SELECT 'env' AS column_name, env AS value, count(*) AS rows FROM auth_raw
WHERE env IS NOT NULL AND env NOT IN ('dev', 'preprod', 'prod') GROUP BY env
UNION ALL
SELECT 'auth_status', auth_status, count(*) FROM auth_raw
WHERE auth_status IS NOT NULL AND auth_status NOT IN ('APPROVED', 'DECLINED', 'ERROR', 'TIMEOUT') GROUP BY auth_status"""


def check_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that landed without topic, partition or offset (backfills); no rows means passed."""
    return quality.check_lineage(raw_table(spark, data_dir))


CHECK_LINEAGE_SQL = """
SELECT env, event_id, event_ts, ingested_at, list_sort(list_distinct([
  CASE WHEN source_topic IS NULL THEN 'source_topic' END,
  CASE WHEN source_partition IS NULL THEN 'source_partition' END,
  CASE WHEN source_offset IS NULL THEN 'source_offset' END])) AS missing
FROM auth_raw WHERE source_topic IS NULL OR source_partition IS NULL OR source_offset IS NULL"""


def data_quality_report(spark: SparkSession, data_dir: str, report_to: str | None = None) -> DataFrame:
    """All raw-table checks in one summary; also written, with the run time, under ``report_to``.

    By default the report goes to ``<spark.checkpoint.dir>/quality_reports``.
    """
    report = quality.data_quality_report(raw_table(spark, data_dir))
    target = report_to or f"{work_root(spark)}/quality_reports"
    checked_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    report.withColumn("checked_at", F.lit(checked_at).cast("timestamp_ntz")).write.mode("append").parquet(target)
    # Read the stored rows back rather than recomputing the checks.
    stored = spark.read.parquet(target).filter(F.col("checked_at") == F.lit(checked_at).cast("timestamp_ntz"))
    return stored.select("check_name", "offending", "passed")


_COLS = ", ".join(quality.COMPARED_COLUMNS)
DATA_QUALITY_REPORT_SQL = f"""WITH g AS ({OFFSET_GAPS_SQL}),
c AS (
  SELECT 'not_null' AS check_name, count(*) FILTER (WHERE env IS NULL OR event_id IS NULL OR event_ts IS NULL
    OR auth_status IS NULL) AS offending FROM auth_raw
  UNION ALL SELECT 'unique_env_event_id', count(*) - (SELECT count(*) FROM (SELECT DISTINCT env, event_id FROM auth_raw))
    FROM auth_raw
  UNION ALL SELECT 'accepted_env', count(*) FILTER (WHERE env IS NOT NULL AND env NOT IN ('dev', 'preprod', 'prod'))
    FROM auth_raw
  UNION ALL SELECT 'accepted_auth_status', count(*) FILTER (WHERE auth_status IS NOT NULL AND auth_status NOT IN
    ('APPROVED', 'DECLINED', 'ERROR', 'TIMEOUT')) FROM auth_raw
  UNION ALL SELECT 'lineage', count(*) FILTER (WHERE source_topic IS NULL OR source_partition IS NULL
    OR source_offset IS NULL) FROM auth_raw
  UNION ALL SELECT 'offset_gaps', count(*) FROM g
  UNION ALL SELECT 'exact_duplicates', count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_COLS} FROM auth_raw))
    FROM auth_raw)
SELECT check_name, CAST(offending AS BIGINT) AS offending, offending = 0 AS passed FROM c"""
