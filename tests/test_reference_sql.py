"""Every query with reference SQL equals DuckDB's answer over the same tables."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from authlytics.plans import compaction, curated, dashboard, events, history, ingest, monitoring, schedule, settlements

PAIRS = {
    name: (getattr(module, name), getattr(module, f"{name.upper()}_SQL"))
    for module, names in [
        (dashboard, ["refresh_minute_metrics", "refresh_event_search", "kpi_summary", "kpi_deltas",
                     "latest_minute_volume", "decline_breakdown", "rank_breakdown", "decline_movers",
                     "merchant_decline_rates", "volume_timeseries", "filter_options", "latency_histogram",
                     "latency_cell_range", "latency_percentiles", "serving_totals", "search_events",
                     "event_detail", "recent_failures", "advanced_event_search", "mask_sensitive_events",
                     "filter_catalog", "percentile_timeseries", "compare_p95", "top_decline_codes",
                     "compare_mode_report", "issuer_outage_watch", "dashboard_snapshot"]),
        (curated, ["refresh_enriched", "refresh_hourly_rollup", "refresh_daily_rollup", "hourly_trends",
                   "weighted_hourly_totals", "hourly_totals", "hourly_volume_by_region", "hourly_latency_by_brand",
                   "approval_target_breaches", "latency_target_breaches", "latency_tier_distribution",
                   "latency_by_region_hour", "latency_heatmap", "daily_percentile_trend", "daily_true_percentiles",
                   "sla_breach_days", "merchant_week_over_week", "merchant_scorecard"]),
        (monitoring, ["latest_ingested", "offset_gaps", "ingest_heartbeat", "ingest_rate", "freshness",
                      "freshness_status", "check_not_null", "check_unique_event_ids", "check_accepted_values",
                      "check_lineage", "data_quality_report"]),
        (ingest, ["route_topics"]),
        (history, ["kpi_summary_replay", "refresh_serving_and_curated"]),
        (events, ["event_history", "decline_features", "incident_episodes"]),
        (schedule, ["run_refresh_schedule"]),
        (settlements, ["settlement_reconciliation"]),
    ]
    for name in names
}
# How many files a day holds depends on how its rows have landed.
PAIRS["compact_raw_days"] = (lambda spark, folder: compaction.compact_raw_days(spark, folder).drop("files"), compaction.COMPACT_RAW_DAYS_SQL)
PAIRS["refresh_service"] = (lambda spark, folder: schedule.refresh_service(spark, folder).drop("error_message"), schedule.REFRESH_SERVICE_SQL)


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def ordered(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["auth_raw", "auth_messages", "topic_routes", "settlement_messages"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_equals_reference_sql(spark, tables, name):
    folder, con = tables
    query, sql = PAIRS[name]
    df = query(spark, folder)
    res = con.execute(sql)
    assert df.columns == [d[0] for d in res.description]
    assert ordered(df.collect()) == ordered(res.fetchall())
