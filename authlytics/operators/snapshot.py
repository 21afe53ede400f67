"""All dashboard panels as one table of values, read from one state of the serving tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlytics.operators import live, search
from authlytics.operators.ranking import rank_limited

SUMMARY_ORDER = ["events", "approval_rate", "decline_rate", "avg_latency_ms"]
RATES = ["events", "decline_rate", "avg_latency_ms"]


def _values(rows: DataFrame, panel: str, position: Column, item: Column, metrics: list[str]) -> DataFrame:
    """One row per row of a panel and metric; NULL values stay."""
    each = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return rows.select(F.lit(panel).alias("panel"), position.cast("int").alias("position"), item.alias("item"),
                       F.inline(each))


def panel_values(minute_metrics: DataFrame, event_search: DataFrame, as_of, minutes: float = 15) -> DataFrame:
    """Summary, time series, merchant breakdown, latency histogram, percentiles and failures at ``as_of``.

    Each panel is bounded by its own rules (minutes, busiest values, newest
    failures), so its places can be numbered in one task.
    """
    summary = live.kpi_deltas(live.kpi_summary(minute_metrics, as_of, minutes))
    series = rank_limited(live.volume_timeseries(minute_metrics, as_of, minutes), [F.col("event_minute")])
    place = F.array_position(F.array(*[F.lit(m) for m in SUMMARY_ORDER]), F.col("metric"))
    panels = [
        _values(summary, "summary", place, F.col("metric"), ["current", "previous", "delta"]),
        _values(series, "timeseries", F.col("rank"), F.date_format("event_minute", "HH:mm"), RATES),
        _values(live.breakdown(minute_metrics, "merchant_id", as_of, minutes), "breakdown", F.col("rank"),
                F.col("dimension_value"), RATES),
        _values(live.latency_histogram(minute_metrics, as_of, minutes), "histogram", F.col("bucket_order"),
                F.col("bucket"), ["events"]),
        _values(search.latency_percentiles(event_search, as_of, minutes, max_limit=None), "percentiles", F.lit(1),
                F.lit("all"), ["p50", "p95", "p99"]),
        _values(search.recent_failures(event_search), "failures", F.col("rank"), F.col("failure_label"),
                ["auth_latency_ms"]),
    ]
    return reduce(DataFrame.unionByName, panels)
