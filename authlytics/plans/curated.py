"""Curated tables and the historical analysis built on them.

``enriched`` keeps every landed row of the last seven days (copies counted),
``hourly`` and ``daily`` roll it up.  Trend queries re-aggregate the rollups;
percentile queries that need exact values go back to the enriched rows.
The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlytics import DEFAULT_AS_OF
from authlytics.operators import curated, trends
from authlytics.plans import sql as Q
from authlytics.plans.common import default_publish_root, raw_table
from authlytics.sources.publish import read_version, write_version
from authlytics.sources.tables import EVENT_DATE

A = Q.ts(DEFAULT_AS_OF)


def _enriched(spark, data_dir, as_of, days=7) -> DataFrame:
    return curated.enrich(raw_table(spark, data_dir), as_of, days)


def _hourly(spark, data_dir, as_of, days=7) -> DataFrame:
    return curated.hourly_rollup(_enriched(spark, data_dir, as_of, days))


def _daily(spark, data_dir, as_of, days=7) -> DataFrame:
    return curated.daily_rollup(_enriched(spark, data_dir, as_of, days))


# ---------------------------------------------------------------- curated tables

def refresh_enriched(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: float = 7,
                     publish: bool = True, publish_to: str | None = None, version: str | None = None) -> DataFrame:
    """The enriched table,written partitioned by event date and published; returns the published table."""
    table = _enriched(spark, data_dir, as_of, days)
    if not publish:
        return table
    publish_to = publish_to or default_publish_root(spark, "enriched")
    dated = table.withColumn(EVENT_DATE, F.to_date("event_ts"))
    version = write_version(spark, publish_to, {"enriched": dated}, version, {"enriched": [EVENT_DATE]})
    return read_version(spark, publish_to, version, "enriched", dated.schema).drop(EVENT_DATE)


REFRESH_ENRICHED_SQL = Q.enriched(DEFAULT_AS_OF)


def refresh_hourly_rollup(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: float = 7,
                          publish: bool = True, publish_to: str | None = None,
                          version: str | None = None) -> DataFrame:
    """The hourly rollup per hour and the eight dimensions, published; returns the published table."""
    table = _hourly(spark, data_dir, as_of, days)
    if not publish:
        return table
    publish_to = publish_to or default_publish_root(spark, "hourly")
    version = write_version(spark, publish_to, {"hourly": table}, version)
    return read_version(spark, publish_to, version, "hourly", table.schema)


REFRESH_HOURLY_ROLLUP_SQL = Q.hourly(DEFAULT_AS_OF)


def refresh_daily_rollup(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: float = 7,
                         publish: bool = True, publish_to: str | None = None, version: str | None = None) -> DataFrame:
    """The daily rollup (exact percentiles and distinct counts), published; returns the published table."""
    table = _daily(spark, data_dir, as_of, days)
    if not publish:
        return table
    publish_to = publish_to or default_publish_root(spark, "daily")
    version = write_version(spark, publish_to, {"daily": table}, version)
    return read_version(spark, publish_to, version, "daily", table.schema)


REFRESH_DAILY_ROLLUP_SQL = Q.daily(DEFAULT_AS_OF)

HOURLY = f"WITH h AS ({Q.hourly(DEFAULT_AS_OF)})"


# ---------------------------------------------------------------- hourly trends

def hourly_trends(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: float = 7) -> DataFrame:
    """Per hour, region and brand over the last ``days``: events, approval and decline rate, latency."""
    return trends.hourly_trends(_hourly(spark, data_dir, as_of), as_of, days)


def _reagg_sql(keys: str) -> str:
    return (f"SELECT {keys}, CAST(sum(event_count) AS BIGINT) AS total_events, "
            f"{Q.rate('sum(approval_count)', 'sum(event_count)')} AS approval_rate, "
            f"{Q.rate('sum(decline_count)', 'sum(event_count)')} AS decline_rate, "
            f"{Q.ratio('sum(latency_sum_ms)', 'sum(latency_count)')} AS avg_latency_ms "
            f"FROM h WHERE event_hour >= {A} - INTERVAL 7 DAY GROUP BY ALL")


HOURLY_TRENDS_SQL = f"{HOURLY} {_reagg_sql('event_hour, region, card_brand')}"
TRENDS = f"{HOURLY}, t AS ({_reagg_sql('event_hour, region, card_brand')})"


def weighted_hourly_totals(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: float = 7) -> DataFrame:
    """Per hour: events with volume-weighted approval and decline rate and mean latency."""
    return trends.weighted_hourly_totals(_hourly(spark, data_dir, as_of), as_of, days)


WEIGHTED_HOURLY_TOTALS_SQL = f"{HOURLY} {_reagg_sql('event_hour')}"


def hourly_totals(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: float = 7) -> DataFrame:
    """Per hour: summed events and the unweighted mean of the region x brand rates and latency."""
    return trends.hourly_totals(hourly_trends(spark, data_dir, as_of, days))


HOURLY_TOTALS_SQL = f"""{TRENDS}
SELECT event_hour, CAST(sum(total_events) AS BIGINT) AS total_events, avg(approval_rate) AS approval_rate,
  avg(decline_rate) AS decline_rate, avg(avg_latency_ms) AS avg_latency_ms FROM t GROUP BY 1 ORDER BY 1"""


def hourly_volume_by_region(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: float = 7) -> DataFrame:
    """Events per hour and region over the last ``days``."""
    return trends.hourly_volume_by_region(hourly_trends(spark, data_dir, as_of, days))


HOURLY_VOLUME_BY_REGION_SQL = f"""{TRENDS}
SELECT event_hour, region, CAST(sum(total_events) AS BIGINT) AS total_events FROM t GROUP BY 1, 2"""


def hourly_latency_by_brand(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: float = 7) -> DataFrame:
    """Per hour and card brand: the unweighted mean of the regions' mean latency."""
    return trends.hourly_latency_by_brand(hourly_trends(spark, data_dir, as_of, days))


HOURLY_LATENCY_BY_BRAND_SQL = f"""{TRENDS}
SELECT event_hour, card_brand, avg(avg_latency_ms) AS avg_latency_ms FROM t GROUP BY 1, 2"""


def approval_target_breaches(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: float = 7,
                             target: float = 95.0) -> DataFrame:
    """Hours whose unweighted approval rate fell below the target (95% by default), with the shortfall."""
    return trends.approval_target_breaches(hourly_totals(spark, data_dir, as_of, days), target)


APPROVAL_TARGET_BREACHES_SQL = f"""WITH x AS ({HOURLY_TOTALS_SQL})
SELECT event_hour, approval_rate, total_events, 95.0 - approval_rate AS shortfall FROM x WHERE approval_rate < 95"""


def latency_target_breaches(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: float = 7,
                            threshold_ms: float = 300.0) -> DataFrame:
    """Hour x brand cells whose mean latency exceeded the threshold (300 ms by default)."""
    return trends.latency_target_breaches(hourly_latency_by_brand(spark, data_dir, as_of, days), threshold_ms)


LATENCY_TARGET_BREACHES_SQL = f"""WITH x AS ({HOURLY_LATENCY_BY_BRAND_SQL})
SELECT event_hour, card_brand, avg_latency_ms, avg_latency_ms - 300.0 AS excess_ms FROM x WHERE avg_latency_ms > 300"""


# ---------------------------------------------------------------- latency patterns

def latency_tier_distribution(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: float = 7) -> DataFrame:
    """Events per latency tier, FAST to CRITICAL, with each tier's share."""
    return trends.latency_tier_distribution(_enriched(spark, data_dir, as_of, days))


LATENCY_TIER_DISTRIBUTION_SQL = f"""WITH e AS ({Q.enriched(DEFAULT_AS_OF)}),
g AS (SELECT latency_tier, count(*) AS events FROM e GROUP BY 1)
SELECT CAST(CASE latency_tier WHEN 'FAST' THEN 1 WHEN 'NORMAL' THEN 2 WHEN 'SLOW' THEN 3 ELSE 4 END AS INTEGER)
  AS tier_order, latency_tier, events, CAST(events AS DOUBLE) * 100 / CAST(sum(events) OVER () AS DOUBLE) AS share
FROM g ORDER BY tier_order"""


def latency_by_region_hour(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: float = 7) -> DataFrame:
    """Mean latency and events per region and UTC hour of day over the last ``days``."""
    return trends.latency_by_region_hour(_enriched(spark, data_dir, as_of, days), as_of, days)


LATENCY_BY_REGION_HOUR_SQL = f"""WITH e AS ({Q.enriched(DEFAULT_AS_OF)})
SELECT region, CAST(hour(event_ts) AS INTEGER) AS hour_of_day, avg(auth_latency_ms) AS avg_latency_ms,
  count(*) AS event_count FROM e WHERE event_ts >= {A} - INTERVAL 7 DAY GROUP BY 1, 2 ORDER BY 1, 2"""


def latency_heatmap(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: float = 7) -> DataFrame:
    """Region by hour-of-day grid of mean latency, always 24 hour columns."""
    return trends.latency_heatmap(latency_by_region_hour(spark, data_dir, as_of, days))


LATENCY_HEATMAP_SQL = f"""WITH x AS ({LATENCY_BY_REGION_HOUR_SQL})
SELECT region, {', '.join(f'max(avg_latency_ms) FILTER (WHERE hour_of_day = {h}) AS h{h:02d}' for h in range(24))}
FROM x GROUP BY region"""


def daily_percentile_trend(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: float = 7) -> DataFrame:
    """Per day: weighted mean latency and the unweighted mean of the groups' p95 and p99."""
    return trends.daily_percentile_trend(_daily(spark, data_dir, as_of), as_of, days)


DAILY_PERCENTILE_TREND_SQL = f"""WITH d AS ({Q.daily(DEFAULT_AS_OF)})
SELECT event_date, {Q.ratio('sum(latency_sum_ms)', 'sum(latency_count)')} AS avg_latency_ms,
  avg(p95_latency_ms) AS p95_latency_ms, avg(p99_latency_ms) AS p99_latency_ms
FROM d WHERE event_date >= date_trunc('day', {A}) - INTERVAL 7 DAY GROUP BY 1 ORDER BY 1"""


def daily_true_percentiles(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: float = 7) -> DataFrame:
    """Per day: exact p95 and p99 latency over all of the day's events."""
    return trends.daily_true_percentiles(_enriched(spark, data_dir, as_of), as_of, days)


DAILY_TRUE_PERCENTILES_SQL = f"""WITH e AS ({Q.enriched(DEFAULT_AS_OF)})
SELECT date_trunc('day', event_ts) AS event_date, count(*) AS events, avg(auth_latency_ms) AS avg_latency_ms,
  quantile_cont(auth_latency_ms, 0.95) AS p95_latency_ms, quantile_cont(auth_latency_ms, 0.99) AS p99_latency_ms
FROM e WHERE event_ts >= date_trunc('day', {A}) - INTERVAL 7 DAY GROUP BY 1 ORDER BY 1"""


def sla_breach_days(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: float = 7,
                    sla_ms: float = 1000.0) -> DataFrame:
    """Days on which mean, p95 or p99 latency crossed the SLA (1 s by default)."""
    return trends.sla_breach_days(daily_percentile_trend(spark, data_dir, as_of, days), sla_ms)


SLA_BREACH_DAYS_SQL = f"""WITH x AS ({DAILY_PERCENTILE_TREND_SQL})
SELECT event_date, avg_latency_ms, p95_latency_ms, p99_latency_ms,
  coalesce(avg_latency_ms > 1000, false) AS avg_breach, coalesce(p95_latency_ms > 1000, false) AS p95_breach,
  coalesce(p99_latency_ms > 1000, false) AS p99_breach
FROM x WHERE avg_latency_ms > 1000 OR p95_latency_ms > 1000 OR p99_latency_ms > 1000"""


# ---------------------------------------------------------------- merchants week over week

def merchant_week_over_week(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, top_n: int = 20) -> DataFrame:
    """Uses a 14-day rollup so that last week is a full week."""
    return trends.merchant_week_over_week(_hourly(spark, data_dir, as_of, 14), as_of, top_n)


MERCHANT_WEEK_OVER_WEEK_SQL = f"""WITH h AS ({Q.hourly(DEFAULT_AS_OF, 14)}),
tw AS (SELECT merchant_id, merchant_name, CAST(sum(event_count) AS BIGINT) AS events_this_week,
  {Q.rate('sum(approval_count)', 'sum(event_count)')} AS approval_rate_this_week,
  {Q.rate('sum(decline_count)', 'sum(event_count)')} AS decline_rate_this_week,
  {Q.ratio('sum(latency_sum_ms)', 'sum(latency_count)')} AS avg_latency_this_week,
  CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_amount_this_week
  FROM h WHERE event_hour >= {A} - INTERVAL 7 DAY GROUP BY 1, 2),
lw AS (SELECT merchant_id, CAST(sum(event_count) AS BIGINT) AS events_last_week,
  {Q.rate('sum(approval_count)', 'sum(event_count)')} AS approval_rate_last_week
  FROM h WHERE event_hour >= {A} - INTERVAL 14 DAY AND event_hour < {A} - INTERVAL 7 DAY GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY events_this_week DESC, merchant_id ASC NULLS FIRST,
  merchant_name ASC NULLS FIRST) AS INTEGER) AS rank, * FROM tw)
SELECT r.rank, r.merchant_id, r.merchant_name, events_this_week, approval_rate_this_week, decline_rate_this_week,
  avg_latency_this_week, total_amount_this_week, events_last_week, approval_rate_last_week,
  approval_rate_this_week - coalesce(approval_rate_last_week, 0) AS approval_rate_delta
FROM r LEFT JOIN lw USING (merchant_id) WHERE r.rank <= 20 ORDER BY r.rank"""


def merchant_scorecard(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, top_n: int = 20,
                       n: int = 20) -> DataFrame:
    """Display-ready week-over-week merchant rows: rounded rates and latency, change in events."""
    return trends.merchant_scorecard(merchant_week_over_week(spark, data_dir, as_of, top_n), n)


MERCHANT_SCORECARD_SQL = f"""WITH w AS ({MERCHANT_WEEK_OVER_WEEK_SQL})
SELECT rank, merchant_id, merchant_name, events_this_week, round_even(approval_rate_this_week, 1) AS approval_rate,
  round_even(decline_rate_this_week, 1) AS decline_rate, round_even(approval_rate_delta, 1) AS approval_rate_delta,
  round_even(avg_latency_this_week, 0) AS avg_latency_ms, events_this_week - events_last_week AS events_change
FROM w WHERE rank <= 20"""
