"""The live dashboard: serving tables and every query the dashboard asks of them.

Each function loads ``auth_raw`` from ``data_dir``, builds the serving table it
reads at ``as_of`` (minute metrics over two hours, event search over one hour)
and returns the query's DataFrame.  The ``*_SQL`` constants state the same
results in DuckDB SQL over the raw table, with the default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from authlytics import DEFAULT_AS_OF
from authlytics.functions.time import minus
from authlytics.operators import live, search, serving
from authlytics.operators.snapshot import panel_values
from authlytics.plans import sql as Q
from authlytics.plans.common import default_publish_root, raw_table
from authlytics.sources.publish import read_version, write_version
from authlytics.sources.tables import clustered

A = Q.ts(DEFAULT_AS_OF)


def _mm(spark, data_dir, as_of, hours=2) -> DataFrame:
    return serving.minute_metrics(raw_table(spark, data_dir), as_of, hours)


def _es(spark, data_dir, as_of, minutes=60) -> DataFrame:
    return serving.event_search(raw_table(spark, data_dir), as_of, minutes)


# ---------------------------------------------------------------- serving tables

def refresh_minute_metrics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hours: float = 2,
                           publish: bool = True, publish_to: str | None = None,
                           version: str | None = None) -> DataFrame:
    """Build the minute metrics table, write it clustered and publish it atomically; return the published table.

    ``publish_to`` defaults to ``<spark.checkpoint.dir>/published``; ``publish=False``
    only computes it.  Minutes older than the horizon are absent from every
    version, so each refresh expires them.
    """
    table = serving.minute_metrics(raw_table(spark, data_dir), as_of, hours, by_cluster=publish)
    if not publish:
        return table
    publish_to = publish_to or default_publish_root(spark, "minute_metrics")
    version = write_version(spark, publish_to, {"minute_metrics": table}, version)
    return read_version(spark, publish_to, version, "minute_metrics", table.schema)


REFRESH_MINUTE_METRICS_SQL = Q.minute_metrics(DEFAULT_AS_OF)


def refresh_event_search(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, minutes: float = 60,
                         publish: bool = True, publish_to: str | None = None, version: str | None = None) -> DataFrame:
    """Build the event search table, write it clustered and publish it atomically; return the published table."""
    table = serving.event_search(raw_table(spark, data_dir), as_of, minutes)
    if not publish:
        return table
    publish_to = publish_to or default_publish_root(spark, "event_search")
    version = write_version(spark, publish_to, {"event_search": clustered(table, serving.EVENT_SEARCH_CLUSTER)},
                            version)
    return read_version(spark, publish_to, version, "event_search", table.schema)


REFRESH_EVENT_SEARCH_SQL = Q.event_search(DEFAULT_AS_OF)

MM = f"WITH mm AS ({Q.minute_metrics(DEFAULT_AS_OF)})"
ES = f"WITH es AS ({Q.event_search(DEFAULT_AS_OF)})"


# ---------------------------------------------------------------- headline KPIs

def kpi_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, minutes: float = 15, env=None,
                merchant_id=None, region=None, card_brand=None) -> DataFrame:
    """Volume, approval and decline rate and mean latency of the last ``minutes`` and the ones before."""
    return live.kpi_summary(_mm(spark, data_dir, as_of), as_of, minutes, env, merchant_id, region, card_brand)


def _kpi_period_sql(cond: str, prefix: str) -> str:
    def s(m):
        return f"sum({m}) FILTER (WHERE {cond})"
    return (f"CAST({s('event_count')} AS BIGINT) AS {prefix}_events, "
            f"{Q.rate(s('approval_count'), s('event_count'))} AS {prefix}_approval_rate, "
            f"{Q.rate(s('decline_count'), s('event_count'))} AS {prefix}_decline_rate, "
            f"{Q.ratio(s('latency_sum_ms'), s('latency_count'))} AS {prefix}_avg_latency_ms")


CUR = f"event_minute >= {A} - INTERVAL 15 MINUTE"
PREV = f"event_minute >= {A} - INTERVAL 30 MINUTE AND event_minute < {A} - INTERVAL 15 MINUTE"
KPI_SUMMARY_SQL = f"""{MM}
SELECT {_kpi_period_sql(CUR, 'current')}, {_kpi_period_sql(PREV, 'prev')}, max(event_minute) AS last_serve_ts
FROM mm"""


def kpi_deltas(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, minutes: float = 15, env=None,
               merchant_id=None, region=None, card_brand=None) -> DataFrame:
    """Change of each headline KPI against the previous window, judged better, worse or flat."""
    return live.kpi_deltas(kpi_summary(spark, data_dir, as_of, minutes, env, merchant_id, region, card_brand))


def _judgement_sql(rising_good: str, flat: str) -> str:
    return (f"CASE WHEN delta IS NULL THEN NULL WHEN {flat} THEN 'flat' "
            f"WHEN (metric IN ({rising_good})) = (delta > 0) THEN 'better' ELSE 'worse' END")


KPI_DELTAS_SQL = f"""WITH k AS ({KPI_SUMMARY_SQL}),
m AS (
  SELECT 'events' AS metric, CAST(current_events AS DOUBLE) AS current, CAST(prev_events AS DOUBLE) AS previous FROM k
  UNION ALL SELECT 'approval_rate', current_approval_rate, prev_approval_rate FROM k
  UNION ALL SELECT 'decline_rate', current_decline_rate, prev_decline_rate FROM k
  UNION ALL SELECT 'avg_latency_ms', current_avg_latency_ms, prev_avg_latency_ms FROM k),
d AS (SELECT *, current - previous AS delta FROM m)
SELECT metric, current, previous, delta,
  {_judgement_sql("'events', 'approval_rate'", "abs(delta) < 0.01")} AS judgement FROM d"""


def latest_minute_volume(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, minutes: float = 15, env=None,
                         merchant_id=None, region=None, card_brand=None) -> DataFrame:
    """Events in the latest minute with rows of the current and of the previous window."""
    return live.latest_minute_volume(_mm(spark, data_dir, as_of), as_of, minutes, env, merchant_id, region,
                                     card_brand)


LATEST_MINUTE_VOLUME_SQL = f"""{MM},
pm AS (SELECT event_minute, sum(event_count) AS events, ({CUR}) AS cur FROM mm
       WHERE ({CUR}) OR ({PREV}) GROUP BY event_minute)
SELECT max(event_minute) FILTER (WHERE cur) AS current_minute,
  CAST(arg_max(events, event_minute) FILTER (WHERE cur) AS BIGINT) AS current_events_per_minute,
  max(event_minute) FILTER (WHERE NOT cur) AS prev_minute,
  CAST(arg_max(events, event_minute) FILTER (WHERE NOT cur) AS BIGINT) AS prev_events_per_minute
FROM pm"""


# ---------------------------------------------------------------- breakdowns

def decline_breakdown(spark: SparkSession, data_dir: str, dimension: str = "merchant_id", as_of=DEFAULT_AS_OF,
                      minutes: float = 15, env=None, top_n: int = 20) -> DataFrame:
    """The busiest values of one dimension now, with decline rate, latency and their change."""
    return live.breakdown(_mm(spark, data_dir, as_of), dimension, as_of, minutes, env, top_n)


def _breakdown_sql(dimension: str = "merchant_id", top_n: int = 20) -> str:
    def s(m, c):
        return f"sum({m}) FILTER (WHERE {c})"
    return f"""{MM},
g AS (SELECT {dimension} AS dimension_value,
  {s('event_count', CUR)} AS ce, {s('decline_count', CUR)} AS cd, {s('latency_sum_ms', CUR)} AS cls,
  {s('latency_count', CUR)} AS clc,
  {s('event_count', PREV)} AS pe, {s('decline_count', PREV)} AS pd, {s('latency_sum_ms', PREV)} AS pls,
  {s('latency_count', PREV)} AS plc
  FROM mm GROUP BY 1),
c AS (SELECT dimension_value, CAST(ce AS BIGINT) AS events, {Q.rate('cd', 'ce')} AS decline_rate,
  {Q.ratio('cls', 'clc')} AS avg_latency_ms, CAST(ce - coalesce(pe, 0) AS BIGINT) AS events_delta,
  {Q.rate('cd', 'ce')} - coalesce({Q.rate('pd', 'pe')}, 0) AS decline_rate_delta,
  {Q.ratio('cls', 'clc')} - coalesce({Q.ratio('pls', 'plc')}, 0) AS latency_delta
  FROM g WHERE ce IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY events DESC, dimension_value ASC) AS INTEGER) AS rank, *
FROM c ORDER BY events DESC, dimension_value ASC LIMIT {top_n}"""


DECLINE_BREAKDOWN_SQL = _breakdown_sql()


def rank_breakdown(spark: SparkSession, data_dir: str, dimension: str = "merchant_id", as_of=DEFAULT_AS_OF,
                   minutes: float = 15, env=None, top_n: int = 20, by: str = "events",
                   ascending: bool = False) -> DataFrame:
    """The breakdown's rows re-sorted by ``by``; the dashboard table sorts by events until a user picks."""
    rows = decline_breakdown(spark, data_dir, dimension, as_of, minutes, env, top_n)
    return live.rank_breakdown(rows, by, ascending)


RANK_BREAKDOWN_SQL = f"""WITH b AS ({DECLINE_BREAKDOWN_SQL})
SELECT CAST(row_number() OVER (ORDER BY coalesce(events, 0) DESC, dimension_value ASC) AS INTEGER) AS rank,
  dimension_value, events, decline_rate, avg_latency_ms, events_delta, decline_rate_delta, latency_delta FROM b"""


def decline_movers(spark: SparkSession, data_dir: str, dimension: str = "merchant_id", as_of=DEFAULT_AS_OF,
                   minutes: float = 15, env=None, top_n: int = 20, n: int = 8) -> DataFrame:
    """The first ``n`` breakdown values flagged worse, better or flat in decline rate."""
    return live.decline_movers(decline_breakdown(spark, data_dir, dimension, as_of, minutes, env, top_n), n)


DECLINE_MOVERS_SQL = f"""WITH b AS ({DECLINE_BREAKDOWN_SQL})
SELECT dimension_value, events, decline_rate, decline_rate_delta,
  CASE WHEN decline_rate_delta > 1 THEN 'worse' WHEN decline_rate_delta < -1 THEN 'better' ELSE 'flat' END
  AS movement FROM b WHERE rank <= 8"""


def merchant_decline_rates(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, minutes: float = 30) -> DataFrame:
    """Every merchant's events and decline rate over the window, ranked busiest first."""
    return live.merchant_decline_rates(_mm(spark, data_dir, as_of), as_of, minutes)


MERCHANT_DECLINE_RATES_SQL = f"""{MM},
g AS (SELECT merchant_id, CAST(sum(event_count) AS BIGINT) AS events, CAST(sum(decline_count) AS BIGINT) AS declines
      FROM mm WHERE event_minute >= {A} - INTERVAL 30 MINUTE GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY events DESC, merchant_id ASC) AS INTEGER) AS rank, merchant_id, events,
  declines, {Q.rate('declines', 'events')} AS decline_rate FROM g"""


# ---------------------------------------------------------------- series, lists, latency

def volume_timeseries(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, minutes: float = 60, env=None,
                      merchant_id=None, region=None, card_brand=None) -> DataFrame:
    """Per-minute events, decline rate and mean latency of the window, for the time series chart."""
    return live.volume_timeseries(_mm(spark, data_dir, as_of), as_of, minutes, env, merchant_id, region, card_brand)


def _timeseries_sql(minutes: int = 60) -> str:
    return f"""{MM}
SELECT event_minute, CAST(sum(event_count) AS BIGINT) AS events,
  {Q.rate('sum(decline_count)', 'sum(event_count)')} AS decline_rate,
  {Q.ratio('sum(latency_sum_ms)', 'sum(latency_count)')} AS avg_latency_ms
FROM mm WHERE event_minute >= {A} - INTERVAL {minutes} MINUTE GROUP BY 1 ORDER BY 1 LIMIT 1000"""


VOLUME_TIMESERIES_SQL = _timeseries_sql()


def filter_options(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    """Sorted distinct values of each dimension seen recently, for the dashboard's filter lists."""
    return live.filter_options(_mm(spark, data_dir, as_of), as_of, hours)


FILTER_OPTIONS_SQL = f"""{MM}
SELECT {', '.join(f"coalesce(list_sort(list(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL)), []) AS {n}"
                  for n, c in live.FILTER_LISTS)}
FROM mm WHERE event_minute >= {A} - INTERVAL 24 HOUR"""


def latency_histogram(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, minutes: float = 15, env=None,
                      merchant_id=None, region=None) -> DataFrame:
    """Six fixed latency buckets of the window, with mean latency and total events."""
    return live.latency_histogram(_mm(spark, data_dir, as_of), as_of, minutes, env, merchant_id, region)


LATENCY_HISTOGRAM_SQL = f"""{MM},
w AS (SELECT * FROM mm WHERE {CUR}),
t AS (SELECT {Q.ratio('sum(latency_sum_ms)', 'sum(latency_count)')} AS avg_latency_ms,
      CAST(coalesce(sum(event_count), 0) AS BIGINT) AS total_events FROM w),
b AS (
  SELECT 1 AS bucket_order, '0-50ms' AS bucket, sum(latency_0_50ms) AS events FROM w
  UNION ALL SELECT 2, '50-100ms', sum(latency_50_100ms) FROM w
  UNION ALL SELECT 3, '100-200ms', sum(latency_100_200ms) FROM w
  UNION ALL SELECT 4, '200-500ms', sum(latency_200_500ms) FROM w
  UNION ALL SELECT 5, '500ms-1s', sum(latency_500_1000ms) FROM w
  UNION ALL SELECT 6, '>1s', sum(latency_1000ms_plus) FROM w)
SELECT CAST(bucket_order AS INTEGER) AS bucket_order, bucket, CAST(coalesce(events, 0) AS BIGINT) AS events,
  avg_latency_ms, total_events FROM b, t"""


def latency_cell_range(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, minutes: float = 15, env=None,
                       merchant_id=None, region=None) -> DataFrame:
    """Lowest and highest mean latency of any minute x dimension row of the window."""
    return live.latency_cell_range(_mm(spark, data_dir, as_of), as_of, minutes, env, merchant_id, region)


LATENCY_CELL_RANGE_SQL = f"""{MM}
SELECT min({Q.ratio('latency_sum_ms', 'latency_count')}) AS min_avg_latency_ms,
  max({Q.ratio('latency_sum_ms', 'latency_count')}) AS max_avg_latency_ms FROM mm WHERE {CUR}"""


def latency_percentiles(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, minutes: float = 15, env=None,
                        merchant_id=None, region=None, max_limit: int | None = 10000) -> DataFrame:
    """Exact p50/p95/p99, min and max latency over the newest ``max_limit`` events of the window."""
    return search.latency_percentiles(_es(spark, data_dir, as_of), as_of, minutes, env, merchant_id, region,
                                      max_limit)


def _percentiles_sql(newest: str = "") -> str:
    return f"""{ES},
s AS (SELECT auth_latency_ms FROM es WHERE event_ts >= {A} - INTERVAL 15 MINUTE {newest})
SELECT quantile_cont(auth_latency_ms, 0.5) AS p50, quantile_cont(auth_latency_ms, 0.95) AS p95,
  quantile_cont(auth_latency_ms, 0.99) AS p99, min(auth_latency_ms) AS min_ms, max(auth_latency_ms) AS max_ms,
  count(*) AS sample_size FROM s"""


LATENCY_PERCENTILES_SQL = _percentiles_sql("ORDER BY event_ts DESC, env ASC, event_id ASC LIMIT 10000")


def serving_totals(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sanity totals of both serving tables: rollup rows, events, mean latency, search rows, newest event."""
    raw = raw_table(spark, data_dir)
    return live.serving_totals(serving.minute_metrics(raw, as_of), serving.event_search(raw, as_of), as_of)


SERVING_TOTALS_SQL = f"""{MM}, {ES[5:]},
a AS (SELECT count(*) AS rollup_rows, CAST(sum(event_count) AS BIGINT) AS events,
      {Q.ratio('sum(latency_sum_ms)', 'sum(latency_count)')} AS avg_latency_ms FROM mm),
b AS (SELECT count(*) AS search_rows, max(event_ts) AS newest_event_ts FROM es
      WHERE event_ts >= {A} - INTERVAL 15 MINUTE)
SELECT * FROM a, b"""


# ---------------------------------------------------------------- event search

def search_events(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, auth_status=None, payment_id=None,
                  env=None, merchant_id=None, limit: int = 100) -> DataFrame:
    """Newest events matching exact filters (status, payment id, env, merchant), ranked."""
    return search.search_events(_es(spark, data_dir, as_of), auth_status, payment_id, env, merchant_id, limit)


NEWEST = "ORDER BY event_ts DESC, env ASC, event_id ASC"
SEARCH_EVENTS_SQL = f"""{ES}
SELECT CAST(row_number() OVER ({NEWEST}) AS INTEGER) AS rank, {Q.EVENT_FIELDS} FROM es {NEWEST} LIMIT 100"""


def event_detail(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, env=None, event_id=None) -> DataFrame:
    """One event's display fields; without a key, the newest event of the table."""
    es = _es(spark, data_dir, as_of)
    if env is None or event_id is None:
        return search.newest_event(es)
    return search.event_detail(es, env, event_id)


EVENT_DETAIL_SQL = f"{ES} SELECT {Q.EVENT_FIELDS} FROM es {NEWEST} LIMIT 1"


def recent_failures(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, statuses=("DECLINED",),
                    limit: int = 100) -> DataFrame:
    """Newest failed authorizations, labelled with the decline code or else the status."""
    return search.recent_failures(_es(spark, data_dir, as_of), statuses, limit)


RECENT_FAILURES_SQL = f"""{ES}
SELECT CAST(row_number() OVER ({NEWEST}) AS INTEGER) AS rank, env, event_id, event_ts, merchant_id, merchant_name,
  card_brand, issuer_bin, amount, auth_status, decline_code, auth_latency_ms,
  coalesce(decline_code, auth_status) AS failure_label
FROM es WHERE auth_status IN ('DECLINED') {NEWEST} LIMIT 100"""


def advanced_event_search(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, time_from=None, time_to=None,
                          envs=None, regions=None, countries=None, card_brands=None, payment_methods=None,
                          auth_statuses=None, decline_codes=None, merchant_ids=None, bin_text=None,
                          payment_id=None, limit: int = 100) -> DataFrame:
    """Search over ``[time_from, time_to)``; by default the 24 hours before ``as_of``."""
    time_from = time_from if time_from is not None else minus(as_of, hours=24)
    time_to = time_to if time_to is not None else as_of
    return search.advanced_search(raw_table(spark, data_dir), as_of, time_from, time_to, envs, regions, countries,
                                  card_brands, payment_methods, auth_statuses, decline_codes, merchant_ids,
                                  bin_text, payment_id, limit)


ADVANCED_EVENT_SEARCH_SQL = f"""WITH l AS (
  SELECT * FROM auth_raw WHERE ingested_at <= {A} AND event_ts >= {A} - INTERVAL 24 HOUR AND event_ts < {A}
  {Q.LATEST_COPY})
SELECT CAST(row_number() OVER ({NEWEST}) AS INTEGER) AS rank, {Q.EVENT_FIELDS} FROM l {NEWEST} LIMIT 100"""


def mask_sensitive_events(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Event search rows with payment ids and BINs masked for display."""
    return search.mask_sensitive(_es(spark, data_dir, as_of))


MASK_SENSITIVE_EVENTS_SQL = f"""{ES}
SELECT env, event_ts, event_id,
  CASE WHEN length(payment_id) > 4 THEN repeat('*', length(payment_id) - 4) || right(payment_id, 4)
       ELSE payment_id END AS payment_id,
  merchant_id, merchant_name, region, country, card_brand,
  CASE WHEN length(issuer_bin) > 4 THEN left(issuer_bin, 4) || repeat('*', length(issuer_bin) - 4)
       ELSE issuer_bin END AS issuer_bin,
  payment_method, amount, currency, auth_status, decline_code, auth_latency_ms FROM es"""


def filter_catalog(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Merchant id and name pairs, statuses and decline codes of the search table, for dropdowns."""
    return search.filter_catalog(_es(spark, data_dir, as_of))


FILTER_CATALOG_SQL = f"""{ES}
SELECT DISTINCT 'merchant' AS kind, merchant_id AS value, merchant_name AS label FROM es
UNION SELECT DISTINCT 'auth_status', auth_status, NULL FROM es
UNION SELECT DISTINCT 'decline_code', decline_code, NULL FROM es WHERE decline_code IS NOT NULL"""


# ---------------------------------------------------------------- event-level latency

def percentile_timeseries(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, minutes: float = 60,
                          bucket_minutes: int = 1, env=None) -> DataFrame:
    """Exact p95 and p99 latency per time bucket of the window, from event rows."""
    return search.percentile_timeseries(_es(spark, data_dir, as_of), as_of, minutes, bucket_minutes, env)


PERCENTILE_TIMESERIES_SQL = f"""{ES}
SELECT date_trunc('minute', event_ts) AS bucket_start, count(*) AS events,
  quantile_cont(auth_latency_ms, 0.95) AS p95_latency_ms, quantile_cont(auth_latency_ms, 0.99) AS p99_latency_ms
FROM es WHERE event_ts >= {A} - INTERVAL 60 MINUTE GROUP BY 1 ORDER BY 1"""


def compare_p95(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, minutes: float = 15, env=None) -> DataFrame:
    """p95 latency of the last ``minutes`` against the ``minutes`` before, from event rows."""
    return search.compare_p95(_es(spark, data_dir, as_of), as_of, minutes, env)


ES_CUR = f"event_ts >= {A} - INTERVAL 15 MINUTE"
ES_PREV = f"event_ts >= {A} - INTERVAL 30 MINUTE AND event_ts < {A} - INTERVAL 15 MINUTE"
COMPARE_P95_SQL = f"""{ES},
p AS (SELECT quantile_cont(auth_latency_ms, 0.95) FILTER (WHERE {ES_CUR}) AS current_p95,
      quantile_cont(auth_latency_ms, 0.95) FILTER (WHERE {ES_PREV}) AS prev_p95 FROM es)
SELECT current_p95, prev_p95, current_p95 - prev_p95 AS delta FROM p"""


def top_decline_codes(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, minutes: float = 15, env=None,
                      top_n: int = 5) -> DataFrame:
    """Most frequent decline codes now, with their change from the previous window."""
    return search.top_decline_codes(_es(spark, data_dir, as_of), as_of, minutes, env, top_n)


TOP_DECLINE_CODES_SQL = f"""{ES},
g AS (SELECT decline_code, count(*) FILTER (WHERE {ES_CUR}) AS current_count,
      count(*) FILTER (WHERE {ES_PREV}) AS prev_count FROM es WHERE decline_code IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY current_count DESC, decline_code ASC) AS INTEGER) AS rank, decline_code,
  current_count, prev_count, current_count - prev_count AS delta
FROM g WHERE current_count > 0 ORDER BY current_count DESC, decline_code ASC LIMIT 5"""


def compare_mode_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, minutes: float = 15,
                        env=None) -> DataFrame:
    """Now against the previous window for approval, decline, latency, volume and p95, judged."""
    raw = raw_table(spark, data_dir)
    return search.compare_mode_report(serving.minute_metrics(raw, as_of), serving.event_search(raw, as_of), as_of,
                                      minutes, env)


COMPARE_MODE_REPORT_SQL = f"""WITH k AS ({KPI_SUMMARY_SQL}), p AS ({COMPARE_P95_SQL}),
m AS (
  SELECT 'approval_rate' AS metric, current_approval_rate AS current, prev_approval_rate AS previous FROM k
  UNION ALL SELECT 'decline_rate', current_decline_rate, prev_decline_rate FROM k
  UNION ALL SELECT 'avg_latency_ms', current_avg_latency_ms, prev_avg_latency_ms FROM k
  UNION ALL SELECT 'events', CAST(current_events AS DOUBLE), CAST(prev_events AS DOUBLE) FROM k
  UNION ALL SELECT 'p95_latency_ms', current_p95, prev_p95 FROM p),
d AS (SELECT *, current - previous AS delta FROM m)
SELECT metric, current, previous, delta,
  {_judgement_sql("'events', 'approval_rate'", "abs(delta) <= 0.01")} AS judgement FROM d"""


# ---------------------------------------------------------------- incident watch

def issuer_outage_watch(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, minutes: float = 15, env=None,
                        min_events: int = 20, rise_points: float = 10.0) -> DataFrame:
    """Issuer BINs whose decline rate jumped against the previous window, with their top decline code."""
    raw = raw_table(spark, data_dir)
    return search.issuer_outage_watch(serving.minute_metrics(raw, as_of), serving.event_search(raw, as_of), as_of,
                                      minutes, env, min_events, rise_points)


ISSUER_OUTAGE_WATCH_SQL = f"""{MM}, {ES[5:]},
g AS (SELECT issuer_bin, sum(event_count) FILTER (WHERE {CUR}) AS ce, sum(decline_count) FILTER (WHERE {CUR}) AS cd,
      sum(event_count) FILTER (WHERE {PREV}) AS pe, sum(decline_count) FILTER (WHERE {PREV}) AS pd FROM mm GROUP BY 1),
f AS (SELECT issuer_bin, CAST(ce AS BIGINT) AS events, {Q.rate('cd', 'ce')} AS decline_rate,
      {Q.rate('pd', 'pe')} AS prev_decline_rate, {Q.rate('cd', 'ce')} - coalesce({Q.rate('pd', 'pe')}, 0) AS rise
      FROM g WHERE ce >= 20),
c AS (SELECT issuer_bin, decline_code, count(*) AS n FROM es
      WHERE decline_code IS NOT NULL AND event_ts >= {A} - INTERVAL 15 MINUTE GROUP BY 1, 2),
t AS (SELECT issuer_bin, decline_code AS top_decline_code, n AS top_code_events FROM c
      QUALIFY row_number() OVER (PARTITION BY issuer_bin ORDER BY n DESC, decline_code ASC) = 1)
SELECT f.issuer_bin, events, decline_rate, prev_decline_rate, rise, top_decline_code, top_code_events
FROM f LEFT JOIN t USING (issuer_bin) WHERE rise > 10"""


# ---------------------------------------------------------------- all panels at once

def dashboard_snapshot(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, minutes: float = 15,
                       publish_to: str | None = None) -> DataFrame:
    """Every panel of the dashboard at one moment, answered from one published version of both serving tables."""
    raw = raw_table(spark, data_dir)
    root = publish_to or default_publish_root(spark, "dashboard")
    tables = {"minute_metrics": serving.minute_metrics(raw, as_of, by_cluster=True),
              "event_search": clustered(serving.event_search(raw, as_of), serving.EVENT_SEARCH_CLUSTER)}
    version = write_version(spark, root, tables)
    return panel_values(*[read_version(spark, root, version, name, t.schema) for name, t in tables.items()],
                        as_of, minutes)


def _panel_sql(panel: str, position: str, item: str, metrics: list[str], query: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{panel}' AS panel, CAST({position} AS INTEGER) AS position, {item} AS item, '{m}' AS metric, "
        f"CAST({m} AS DOUBLE) AS value FROM ({query})" for m in metrics)


_RATES = ["events", "decline_rate", "avg_latency_ms"]
DASHBOARD_SNAPSHOT_SQL = " UNION ALL ".join([
    _panel_sql("summary", "list_position(['events', 'approval_rate', 'decline_rate', 'avg_latency_ms'], metric)",
               "metric", ["current", "previous", "delta"], KPI_DELTAS_SQL),
    _panel_sql("timeseries", "row_number() OVER (ORDER BY event_minute)", "strftime(event_minute, '%H:%M')", _RATES,
               _timeseries_sql(15)),
    _panel_sql("breakdown", "rank", "dimension_value", _RATES, DECLINE_BREAKDOWN_SQL),
    _panel_sql("histogram", "bucket_order", "bucket", ["events"], LATENCY_HISTOGRAM_SQL),
    _panel_sql("percentiles", "1", "'all'", ["p50", "p95", "p99"], _percentiles_sql()),
    _panel_sql("failures", "rank", "failure_label", ["auth_latency_ms"], RECENT_FAILURES_SQL),
])
