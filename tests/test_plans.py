"""Plan checks: filters reach the Parquet scan, columns are pruned, nothing runs in Python."""

import contextlib
import io

import pytest

from authlytics import DEFAULT_AS_OF as AS_OF
from authlytics.operators import serving
from authlytics.plans import curated, dashboard, monitoring
from authlytics.plans.common import raw_table


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_horizon_filters_reach_the_scan(spark, data_root):
    plan = plan_of(dashboard.refresh_minute_metrics(spark, f"{data_root}/sf0.001", publish=False))
    pushed = plan[plan.index("PushedFilters"):]
    assert "LessThanOrEqual(ingested_at" in pushed and "GreaterThanOrEqual(event_ts" in pushed


def test_dedup_limits_rows_before_the_shuffle(spark, data_root):
    plan = plan_of(dashboard.refresh_event_search(spark, f"{data_root}/sf0.001", publish=False))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_unused_columns_are_not_read(spark, data_root):
    plan = plan_of(dashboard.kpi_summary(spark, f"{data_root}/sf0.001"))
    schema = plan[plan.index("ReadSchema"):]
    for column in ("headers", "payload", "payment_id", "source_topic"):
        assert column not in schema


@pytest.mark.parametrize("query", [
    dashboard.kpi_summary, dashboard.decline_breakdown, dashboard.latency_percentiles, dashboard.search_events,
    curated.daily_percentile_trend, curated.merchant_week_over_week, curated.latency_heatmap,
    monitoring.offset_gaps, monitoring.check_unique_event_ids,
])
def test_no_python_in_plans(spark, data_root, query):
    plan = plan_of(query(spark, f"{data_root}/sf0.001"))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "MapInPandas" not in plan


def test_event_lookup_filters_reach_the_scan(spark, data_root):
    plan = plan_of(dashboard.event_detail(spark, f"{data_root}/sf0.001", env="prod", event_id="e-1"))
    pushed = plan[plan.index("PushedFilters"):]
    assert "EqualTo(env,prod)" in pushed and "EqualTo(event_id,e-1)" in pushed


def test_landed_raw_tables_are_pruned_by_event_date(spark, data_root, tmp_path):
    from authlytics.plans.ingest import ingest_batch
    from authlytics.streaming.ingest import landing_paths
    paths = landing_paths(str(tmp_path))
    msgs = spark.read.parquet(f"{data_root}/sf0.001/auth_messages.parquet")
    ingest_batch(spark, msgs, paths["raw"], paths["quarantine"])
    df = dashboard.kpi_summary(spark, str(tmp_path), as_of="2026-03-02 12:00:00")
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(event_date" in plan and "event_date" in plan[plan.index("PartitionFilters"):]
    found = dashboard.advanced_event_search(spark, str(tmp_path), as_of="2026-03-04 00:00:00",
                                            time_from="2026-03-01 00:00:00", time_to="2026-03-02 00:00:00")
    partitions = plan_of(found).partition("PartitionFilters: ")[2].partition("\n")[0]
    assert ">= 2026-03-01" in partitions and "<= 2026-03-02" in partitions
    assert monitoring.latest_ingested(spark, str(tmp_path)).count() == 5


def test_stored_minutes_are_shuffled_once_and_narrow(spark, data_root):
    raw = raw_table(spark, f"{data_root}/sf0.001")
    plan = plan_of(serving.minute_metrics(raw, AS_OF, by_cluster=True))
    dealt = [part for part in plan.split("\n\n") if "Exchange" in part and "event_minute" in part]
    assert len(dealt) == 1 and "rangepartitioning(event_minute" in dealt[0] and "latency_sum_ms" not in dealt[0]
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(serving.minute_metrics(raw, AS_OF, by_cluster=True)) == rows(serving.minute_metrics(raw, AS_OF))
