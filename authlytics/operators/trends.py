"""Historical analysis over the curated tables: hourly trends, latency patterns,
week-over-week merchant figures and target breaches.

Several views average rates, means or percentiles *without* weights (each
group counts once whatever its volume), as the analysis pages always have;
:func:`weighted_hourly_totals` and :func:`daily_true_percentiles` give the
volume-weighted and exact alternatives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authlytics.functions import classify as C
from authlytics.functions import measures as M
from authlytics.functions.time import midnight, minus, ntz, trunc
from authlytics.operators.ranking import top

HISTORY_DAYS = [3, 7, 14, 30]


def reaggregate(rollup: DataFrame, *keys) -> DataFrame:
    """Merge rollup rows (minute, hourly or daily) to any coarser grain.

    Counts are summed; rates are summed counts over summed events and mean
    latency is summed latency over summed count, so the result equals a
    direct aggregate of the events at that grain.
    """
    return rollup.groupBy(*keys).agg(
        F.sum("event_count").cast("long").alias("total_events"),
        M.summed_rate("approval_count").alias("approval_rate"),
        M.summed_rate("decline_count").alias("decline_rate"),
        M.weighted_latency().alias("avg_latency_ms"),
    )


def hourly_trends(hourly: DataFrame, as_of, days: float = 7) -> DataFrame:
    """Per hour x region x brand: events, approval and decline rate, mean latency."""
    rows = hourly.filter(F.col("event_hour") >= ntz(minus(as_of, days=days)))
    return reaggregate(rows, "event_hour", "region", "card_brand")


def weighted_hourly_totals(hourly: DataFrame, as_of, days: float = 7) -> DataFrame:
    """Per hour: events with volume-weighted rates and mean latency."""
    rows = hourly.filter(F.col("event_hour") >= ntz(minus(as_of, days=days)))
    return reaggregate(rows, "event_hour").orderBy("event_hour")


def hourly_totals(trends: DataFrame) -> DataFrame:
    """Per hour: summed events and the unweighted mean of the region x brand figures."""
    return trends.groupBy("event_hour").agg(
        F.sum("total_events").cast("long").alias("total_events"),
        F.avg("approval_rate").alias("approval_rate"),
        F.avg("decline_rate").alias("decline_rate"),
        F.avg("avg_latency_ms").alias("avg_latency_ms"),
    ).orderBy("event_hour")


def hourly_volume_by_region(trends: DataFrame) -> DataFrame:
    return trends.groupBy("event_hour", "region").agg(F.sum("total_events").cast("long").alias("total_events"))


def hourly_latency_by_brand(trends: DataFrame) -> DataFrame:
    """Per hour x brand: the unweighted mean of the regions' mean latency."""
    return trends.groupBy("event_hour", "card_brand").agg(F.avg("avg_latency_ms").alias("avg_latency_ms"))


def latency_tier_distribution(enriched: DataFrame) -> DataFrame:
    """Events per latency tier present, FAST to CRITICAL, with each tier's share of all events."""
    counts = enriched.groupBy("latency_tier").agg(F.count(F.lit(1)).alias("events"))
    # At most four rows reach this window.
    total = F.sum("events").over(Window.partitionBy())
    return counts.select(
        C.latency_tier_order("latency_tier").cast("int").alias("tier_order"), "latency_tier", "events",
        M.rate(F.col("events"), total).alias("share"),
    ).orderBy("tier_order")


def latency_by_region_hour(enriched: DataFrame, as_of, days: float = 7) -> DataFrame:
    """Mean latency and events per region and UTC hour of day."""
    rows = enriched.filter(F.col("event_ts") >= ntz(minus(as_of, days=days)))
    return rows.groupBy("region", F.hour("event_ts").alias("hour_of_day")).agg(
        F.avg("auth_latency_ms").alias("avg_latency_ms"),
        F.count(F.lit(1)).alias("event_count"),
    ).orderBy("region", "hour_of_day")


HOURS = list(range(24))


def latency_heatmap(by_region_hour: DataFrame) -> DataFrame:
    """One row per region and a column per hour of day (always all 24)."""
    pivoted = by_region_hour.groupBy("region").pivot("hour_of_day", HOURS).agg(F.first("avg_latency_ms"))
    return pivoted.select("region", *[F.col(str(h)).cast("double").alias(f"h{h:02d}") for h in HOURS])


def daily_percentile_trend(daily: DataFrame, as_of, days: float = 7) -> DataFrame:
    """Per day: weighted mean latency and the unweighted mean of the groups' p95 and p99.

    The cutoff counts whole days back from the midnight that starts ``as_of``'s day.
    """
    start = midnight(as_of) - dt.timedelta(days=days)
    rows = daily.filter(F.col("event_date") >= ntz(start))
    return rows.groupBy("event_date").agg(
        M.weighted_latency().alias("avg_latency_ms"),
        F.avg("p95_latency_ms").alias("p95_latency_ms"),
        F.avg("p99_latency_ms").alias("p99_latency_ms"),
    ).orderBy("event_date")


def daily_true_percentiles(enriched: DataFrame, as_of, days: float = 7) -> DataFrame:
    """Per day: exact p95 and p99 over all of the day's events."""
    start = midnight(as_of) - dt.timedelta(days=days)
    rows = enriched.filter(F.col("event_ts") >= ntz(start))
    agg = rows.groupBy(trunc("day", "event_ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("auth_latency_ms").alias("avg_latency_ms"),
        M.exact_percentiles("auth_latency_ms", [0.95, 0.99]).alias("_p"),
    )
    return agg.select("event_date", "events", "avg_latency_ms", F.col("_p")[0].alias("p95_latency_ms"),
                      F.col("_p")[1].alias("p99_latency_ms")).orderBy("event_date")


def approval_target_breaches(totals: DataFrame, target: float = 95.0) -> DataFrame:
    """Hours whose approval rate is below ``target`` (at target meets it)."""
    rate = F.col("approval_rate")
    return totals.filter(rate < target).select(
        "event_hour", "approval_rate", "total_events", (F.lit(float(target)) - rate).alias("shortfall"))


def latency_target_breaches(by_brand: DataFrame, threshold_ms: float = 300.0) -> DataFrame:
    """Hour x brand cells whose mean latency exceeds ``threshold_ms``."""
    ms = F.col("avg_latency_ms")
    return by_brand.filter(ms > threshold_ms).select(
        "event_hour", "card_brand", "avg_latency_ms", (ms - F.lit(float(threshold_ms))).alias("excess_ms"))


def sla_breach_days(trend: DataFrame, sla_ms: float = 1000.0) -> DataFrame:
    """Days on which mean, p95 or p99 latency exceeded the SLA."""
    flags = {c: F.coalesce(F.col(c) > sla_ms, F.lit(False)) for c in ["avg_latency_ms", "p95_latency_ms", "p99_latency_ms"]}
    return trend.filter(flags["avg_latency_ms"] | flags["p95_latency_ms"] | flags["p99_latency_ms"]).select(
        "event_date", "avg_latency_ms", "p95_latency_ms", "p99_latency_ms",
        flags["avg_latency_ms"].alias("avg_breach"), flags["p95_latency_ms"].alias("p95_breach"),
        flags["p99_latency_ms"].alias("p99_breach"),
    )


def merchant_week_over_week(hourly: DataFrame, as_of, top_n: int = 20) -> DataFrame:
    """The busiest merchants of the last 7 days against the 7 days before.

    This week is grouped per (merchant_id, merchant_name), last week per
    merchant_id, so a merchant renamed this week gives one row per name that
    share last week's figures.  The top-n cut depends on this week only, so it
    is taken first and the bounded top-n rows are joined to last week.
    """
    week, fortnight = ntz(minus(as_of, days=7)), ntz(minus(as_of, days=14))
    hour = F.col("event_hour")
    this_week = hourly.filter(hour >= week).groupBy("merchant_id", "merchant_name").agg(
        F.sum("event_count").cast("long").alias("events_this_week"),
        M.summed_rate("approval_count").alias("approval_rate_this_week"),
        M.summed_rate("decline_count").alias("decline_rate_this_week"),
        M.weighted_latency().alias("avg_latency_this_week"),
        F.sum("total_amount").cast("decimal(22,2)").alias("total_amount_this_week"),
    )
    order = [F.col("events_this_week").desc(), F.col("merchant_id").asc_nulls_first(),
             F.col("merchant_name").asc_nulls_first()]
    leaders = top(this_week, order, top_n)
    # ``leaders`` holds at most top_n rows, so broadcasting its ids is bounded by the
    # parameter; the semi-join keeps only the leaders' last-week rows before grouping.
    leader_ids = F.broadcast(leaders.select("merchant_id").distinct())
    last_week = (
        hourly.filter((hour >= fortnight) & (hour < week))
        .join(leader_ids, "merchant_id", "left_semi")
        .groupBy("merchant_id").agg(
            F.sum("event_count").cast("long").alias("events_last_week"),
            M.summed_rate("approval_count").alias("approval_rate_last_week"),
        )
    )
    joined = leaders.join(last_week, "merchant_id", "left")
    return joined.select(
        "rank", "merchant_id", "merchant_name", "events_this_week", "approval_rate_this_week",
        "decline_rate_this_week", "avg_latency_this_week", "total_amount_this_week", "events_last_week",
        "approval_rate_last_week",
        (F.col("approval_rate_this_week") - F.coalesce(F.col("approval_rate_last_week"), F.lit(0.0)))
        .alias("approval_rate_delta"),
    ).orderBy("rank")


def merchant_scorecard(week_over_week: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` week-over-week rows, rounded for display (half to even)."""
    return week_over_week.filter(F.col("rank") <= n).select(
        "rank", "merchant_id", "merchant_name", "events_this_week",
        F.bround("approval_rate_this_week", 1).alias("approval_rate"),
        F.bround("decline_rate_this_week", 1).alias("decline_rate"),
        F.bround("approval_rate_delta", 1).alias("approval_rate_delta"),
        F.bround("avg_latency_this_week", 0).alias("avg_latency_ms"),
        (F.col("events_this_week") - F.col("events_last_week")).alias("events_change"),
    ).orderBy("rank")
