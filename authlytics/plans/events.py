"""Whole-history queries over single events: long-term record, model features and past incidents.

The ``*_SQL`` constants state the same results in DuckDB SQL over the raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlytics.operators import history
from authlytics.plans import sql as Q
from authlytics.plans.common import default_publish_root, raw_table
from authlytics.sources.publish import read_version, write_version
from authlytics.sources.tables import EVENT_DATE, clustered

HISTORY_AS_OF = "2026-03-04 00:00:00"
LANDED = f"FROM auth_raw WHERE ingested_at <= {Q.ts(HISTORY_AS_OF)}"


def _stored_by_date(spark: SparkSession, table: DataFrame, name: str, publish_to: str | None) -> DataFrame:
    """Publish ``table`` as a new version partitioned by event date, in place of the one before."""
    root = publish_to or default_publish_root(spark, name)
    # In order of time each task writes one or two day folders.
    dated = clustered(table, ["event_ts", "env", "event_id"]).withColumn(EVENT_DATE, F.to_date("event_ts"))
    version = write_version(spark, root, {name: dated}, partition_by={name: [EVENT_DATE]})
    return read_version(spark, root, version, name, dated.schema).drop(EVENT_DATE)


def event_history(spark: SparkSession, data_dir: str, as_of=HISTORY_AS_OF, publish_to: str | None = None) -> DataFrame:
    """The long-term record of every event: final state, copies, lateness, and whether its outcome was corrected."""
    return _stored_by_date(spark, history.event_history(raw_table(spark, data_dir), as_of), "event_history", publish_to)


_ORDER = Q.LATEST_COPY.partition("ORDER BY ")[2].rpartition(")")[0]
EVENT_HISTORY_SQL = f"""
SELECT {Q.EVENT_FIELDS}, copies, first_status, first_status IS DISTINCT FROM auth_status AS outcome_changed,
  first_ingested_at, last_ingested_at, datesub('second', event_ts, first_ingested_at) AS landing_delay_seconds
FROM (SELECT *, count(*) OVER k AS copies, min(ingested_at) OVER k AS first_ingested_at,
        max(ingested_at) OVER k AS last_ingested_at, row_number() OVER newest AS place,
        last_value(auth_status) OVER (PARTITION BY env, event_id ORDER BY {_ORDER}
          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_status
      {LANDED}
      WINDOW k AS (PARTITION BY env, event_id), newest AS (PARTITION BY env, event_id ORDER BY {_ORDER}))
WHERE place = 1"""


def decline_features(spark: SparkSession, data_dir: str, as_of=HISTORY_AS_OF, window_minutes: int = 60,
                     publish_to: str | None = None) -> DataFrame:
    """The training table for decline models: every event with its issuer's, merchant's and payment's recent past."""
    table = history.decline_features(raw_table(spark, data_dir), as_of, window_minutes)
    return _stored_by_date(spark, table, "decline_features", publish_to)


def _past_sql(key: str) -> str:
    return (f"(PARTITION BY env, {key} ORDER BY event_ts "
            "RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)")


DECLINE_FEATURES_SQL = f"""
WITH e AS (SELECT *, CAST(auth_status = 'DECLINED' AS INTEGER) AS is_declined {LANDED} {Q.LATEST_COPY})
SELECT env, event_id, event_ts, region, card_brand, payment_method, amount,
  count(*) OVER issuer AS issuer_events, {Q.rate('sum(is_declined) OVER issuer', 'count(*) OVER issuer')} AS issuer_decline_rate,
  count(*) OVER merchant AS merchant_events,
  {Q.rate('sum(is_declined) OVER merchant', 'count(*) OVER merchant')} AS merchant_decline_rate,
  {Q.ratio('sum(amount) OVER merchant', 'count(*) OVER merchant')} AS merchant_avg_amount,
  rank() OVER (PARTITION BY env, payment_id ORDER BY event_ts) - 1 AS prior_attempts, is_declined
FROM e WINDOW issuer AS {_past_sql('issuer_bin')}, merchant AS {_past_sql('merchant_id')}"""


def incident_episodes(spark: SparkSession, data_dir: str, as_of=HISTORY_AS_OF, bucket_minutes: int = 5,
                      min_events: int = 20, rise: float = 20, slow_ms: float = 1000) -> DataFrame:
    """Every past spell of heavy declines or slow authorizations of an issuer, merchant or region."""
    return history.incident_episodes(raw_table(spark, data_dir), as_of, bucket_minutes, min_events, rise, slow_ms)


_SIDES = "\nUNION ALL ".join(
    f"SELECT '{c}' AS dimension, {c} AS dimension_value, time_bucket(INTERVAL 5 MINUTE, event_ts) AS b, * FROM e"
    for c in ("issuer_bin", "merchant_id", "region"))
INCIDENT_EPISODES_SQL = f"""
WITH e AS (SELECT event_ts, auth_status, decline_code, auth_latency_ms, issuer_bin, merchant_id, region {LANDED} {Q.LATEST_COPY}),
s AS ({_SIDES}),
g AS (SELECT dimension, dimension_value, b, count(*) AS n, count(*) FILTER (WHERE auth_status = 'DECLINED') AS d,
        avg(auth_latency_ms) AS ms FROM s GROUP BY ALL),
r AS (SELECT *, sum(n) OVER v AS all_n, sum(d) OVER v AS all_d FROM g WINDOW v AS (PARTITION BY dimension, dimension_value)),
bad AS (SELECT 'DECLINES' AS kind, dimension, dimension_value, b FROM r
          WHERE n >= 20 AND 100 * (d * all_n - all_d * n) > 20 * n * all_n
        UNION ALL SELECT 'LATENCY', dimension, dimension_value, b FROM r WHERE n >= 20 AND ms > 1000),
i AS (SELECT *, b - INTERVAL 5 MINUTE * row_number() OVER (PARTITION BY kind, dimension, dimension_value ORDER BY b) AS island
      FROM bad),
x AS (SELECT i.kind, i.island, s.* FROM i JOIN s USING (dimension, dimension_value, b)),
c AS (SELECT kind, dimension, dimension_value, island, decline_code, count(*) AS n FROM x
      WHERE auth_status = 'DECLINED' AND decline_code IS NOT NULL
      GROUP BY kind, dimension, dimension_value, island, decline_code
      QUALIFY row_number() OVER (PARTITION BY kind, dimension, dimension_value, island ORDER BY n DESC, decline_code) = 1)
SELECT kind, dimension, dimension_value, min(b) AS started_at, max(b) + INTERVAL 5 MINUTE AS ended_at, count(*) AS events,
  count(*) FILTER (WHERE auth_status = 'DECLINED') AS declines,
  {Q.rate("count(*) FILTER (WHERE auth_status = 'DECLINED')", 'count(*)')} AS decline_rate,
  avg(auth_latency_ms) AS avg_latency_ms, any_value(c.decline_code) AS top_decline_code
FROM x LEFT JOIN c USING (kind, dimension, dimension_value, island)
GROUP BY kind, dimension, dimension_value, island"""
