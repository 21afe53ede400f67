"""Fragments of the DuckDB reference SQL used to test the queries.

Every reference query reads the views ``auth_raw``, ``auth_messages`` and
``topic_routes`` and states a query's result independently of Spark.
"""

from __future__ import annotations


def ts(value: str) -> str:
    return f"TIMESTAMP '{value}'"


# Newest landing first; NULL partition and offset lowest; then the event fields break remaining ties.
TIE_BREAK = ("event_ts, merchant_id, merchant_name, region, country, card_brand, issuer_bin, payment_method, "
             "amount, auth_status, auth_latency_ms, payment_id, currency, decline_code")
LATEST_COPY = (
    "QUALIFY row_number() OVER (PARTITION BY env, event_id ORDER BY ingested_at DESC NULLS LAST, "
    "source_partition DESC NULLS LAST, source_offset DESC NULLS LAST, "
    + ", ".join(f"{c} ASC NULLS LAST" for c in TIE_BREAK.split(", ")) + ") = 1"
)

DIMS = "env, merchant_id, merchant_name, region, country, card_brand, issuer_bin, payment_method"
EVENT_FIELDS = (
    "env, event_ts, event_id, payment_id, merchant_id, merchant_name, region, country, card_brand, "
    "issuer_bin, payment_method, amount, currency, auth_status, decline_code, auth_latency_ms"
)


def latest_in_horizon(as_of: str, span: str) -> str:
    return (f"SELECT * FROM auth_raw WHERE ingested_at <= {ts(as_of)} "
            f"AND event_ts >= {ts(as_of)} - INTERVAL {span} {LATEST_COPY}")


def minute_metrics(as_of: str, hours: int = 2) -> str:
    return f"""
SELECT date_trunc('minute', event_ts) AS event_minute, {DIMS},
  count(*) AS event_count,
  count(*) FILTER (WHERE auth_status = 'APPROVED') AS approval_count,
  count(*) FILTER (WHERE auth_status = 'DECLINED') AS decline_count,
  count(*) FILTER (WHERE auth_status IN ('ERROR', 'TIMEOUT')) AS error_count,
  CAST(sum(auth_latency_ms) AS BIGINT) AS latency_sum_ms,
  count(*) AS latency_count,
  count(*) FILTER (WHERE auth_latency_ms < 50) AS latency_0_50ms,
  count(*) FILTER (WHERE auth_latency_ms >= 50 AND auth_latency_ms < 100) AS latency_50_100ms,
  count(*) FILTER (WHERE auth_latency_ms >= 100 AND auth_latency_ms < 200) AS latency_100_200ms,
  count(*) FILTER (WHERE auth_latency_ms >= 200 AND auth_latency_ms < 500) AS latency_200_500ms,
  count(*) FILTER (WHERE auth_latency_ms >= 500 AND auth_latency_ms < 1000) AS latency_500_1000ms,
  count(*) FILTER (WHERE auth_latency_ms >= 1000) AS latency_1000ms_plus,
  CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount,
  CAST(CAST(sign(CAST(sum(amount) * 100 AS BIGINT)) * ((abs(CAST(sum(amount) * 100 AS BIGINT)) * 2 + count(*))
       // (count(*) * 2)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS avg_amount
FROM ({latest_in_horizon(as_of, f"{hours} HOUR")})
GROUP BY ALL"""


def event_search(as_of: str, minutes: int = 60) -> str:
    return f"SELECT {EVENT_FIELDS} FROM ({latest_in_horizon(as_of, f'{minutes} MINUTE')})"


def rate(num: str, den: str) -> str:
    """A 0-100 rate as a double, NULL on a NULL or zero denominator."""
    return f"(CAST({num} AS DOUBLE) * 100 / CAST(nullif({den}, 0) AS DOUBLE))"


def ratio(num: str, den: str) -> str:
    return f"(CAST({num} AS DOUBLE) / CAST(nullif({den}, 0) AS DOUBLE))"


def enriched(as_of: str, days: int = 7) -> str:
    return f"""
SELECT {EVENT_FIELDS}, ingested_at,
  CASE WHEN auth_latency_ms < 100 THEN 'FAST' WHEN auth_latency_ms < 300 THEN 'NORMAL'
       WHEN auth_latency_ms < 1000 THEN 'SLOW' ELSE 'CRITICAL' END AS latency_tier,
  CASE WHEN amount >= 1000 THEN 'HIGH' WHEN amount >= 100 THEN 'MEDIUM' ELSE 'STANDARD' END AS value_tier,
  coalesce(decline_code IN ('ISSUER_UNAVAILABLE', 'SYSTEM_ERROR', 'TIMEOUT'), false) AS is_system_decline,
  CAST(CASE WHEN auth_status = 'APPROVED' THEN 1 ELSE 0 END AS INTEGER) AS is_approved,
  CAST(CASE WHEN auth_status = 'DECLINED' THEN 1 ELSE 0 END AS INTEGER) AS is_declined
FROM auth_raw WHERE ingested_at <= {ts(as_of)} AND event_ts >= {ts(as_of)} - INTERVAL {days} DAY"""


def hourly(as_of: str, days: int = 7) -> str:
    return f"""
SELECT date_trunc('hour', event_ts) AS event_hour, {DIMS},
  count(*) AS event_count,
  count(*) FILTER (WHERE auth_status = 'APPROVED') AS approval_count,
  count(*) FILTER (WHERE auth_status = 'DECLINED') AS decline_count,
  count(*) FILTER (WHERE auth_status IN ('ERROR', 'TIMEOUT')) AS error_count,
  CAST(sum(auth_latency_ms) AS BIGINT) AS latency_sum_ms,
  count(auth_latency_ms) AS latency_count,
  CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount,
  min(amount) AS min_amount, max(amount) AS max_amount,
  {rate("count(*) FILTER (WHERE auth_status = 'APPROVED')", "count(*)")} AS approval_rate
FROM ({enriched(as_of, days)}) GROUP BY ALL"""


def daily(as_of: str, days: int = 7) -> str:
    return f"""
SELECT date_trunc('day', event_ts) AS event_date, env, region, card_brand,
  count(*) AS event_count,
  count(*) FILTER (WHERE auth_status = 'APPROVED') AS approval_count,
  count(*) FILTER (WHERE auth_status = 'DECLINED') AS decline_count,
  count(*) FILTER (WHERE auth_status IN ('ERROR', 'TIMEOUT')) AS error_count,
  CAST(sum(auth_latency_ms) AS BIGINT) AS latency_sum_ms,
  count(auth_latency_ms) AS latency_count,
  quantile_cont(auth_latency_ms, 0.95) AS p95_latency_ms,
  quantile_cont(auth_latency_ms, 0.99) AS p99_latency_ms,
  CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount,
  count(DISTINCT merchant_id) AS unique_merchants,
  count(DISTINCT issuer_bin) AS unique_issuers,
  {rate("count(*) FILTER (WHERE auth_status = 'APPROVED')", "count(*)")} AS approval_rate
FROM ({enriched(as_of, days)}) GROUP BY ALL"""
