"""The curated path: enriched events and their hourly and daily rollups.

The curated path keeps every landed row of its horizon (copies included), as
the analysis pages were built on it; pass ``dedup=True`` to :func:`enrich` for
a latest-copy view instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlytics.functions import classify as C
from authlytics.functions import measures as M
from authlytics.functions.time import trunc
from authlytics.operators.dedup import latest_copy
from authlytics.operators.serving import horizon_rows
from authlytics.sources.schemas import DIMS, EVENT_FIELDS

ENRICHED_COLUMNS = EVENT_FIELDS + [
    "ingested_at", "latency_tier", "value_tier", "is_system_decline", "is_approved", "is_declined",
]


def tiered(rows: DataFrame) -> DataFrame:
    """Add latency and value tiers, the system-decline flag and outcome flags."""
    return rows.select(
        *EVENT_FIELDS, "ingested_at",
        C.latency_tier().alias("latency_tier"),
        C.value_tier().alias("value_tier"),
        C.is_system_decline().alias("is_system_decline"),
        C.flag(F.col("auth_status") == C.APPROVED).alias("is_approved"),
        C.flag(F.col("auth_status") == C.DECLINED).alias("is_declined"),
    )


def enrich(raw: DataFrame, as_of, days: float = 7, dedup: bool = False) -> DataFrame:
    """The enriched table: every landed row of the last ``days`` with tiers and flags."""
    rows = horizon_rows(raw, as_of, days=days)
    if dedup:
        rows = latest_copy(rows)
    return tiered(rows)


def _rollup_measures() -> list:
    return [
        *M.status_counts(),
        F.sum("auth_latency_ms").cast("long").alias("latency_sum_ms"),
        F.count("auth_latency_ms").alias("latency_count"),
    ]


def hourly_rollup(enriched: DataFrame) -> DataFrame:
    """Per hour x the eight dimensions: outcome counts, latency sum and count, amounts."""
    agg = enriched.groupBy(trunc("hour", "event_ts").alias("event_hour"), *DIMS).agg(
        *_rollup_measures(),
        F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    return agg.withColumn("approval_rate", M.rate("approval_count", "event_count"))


DAILY_GRAIN = ["env", "region", "card_brand"]


def daily_rollup(enriched: DataFrame) -> DataFrame:
    """Per day x env, region, brand: counts, exact p95/p99 latency, exact distinct merchants and BINs.

    Exact percentiles keep one count per distinct latency value, and the two
    distinct counts are planned as one ``Expand`` with partial aggregation, so
    no group's rows are ever gathered in one place.
    """
    agg = enriched.groupBy(trunc("day", "event_ts").alias("event_date"), *DAILY_GRAIN).agg(
        *_rollup_measures(),
        M.exact_percentiles("auth_latency_ms", [0.95, 0.99]).alias("_p"),
        F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
        F.count_distinct("merchant_id").alias("unique_merchants"),
        F.count_distinct("issuer_bin").alias("unique_issuers"),
    )
    return agg.select(
        "event_date", *DAILY_GRAIN, *M.MEASURES,
        F.col("_p")[0].alias("p95_latency_ms"), F.col("_p")[1].alias("p99_latency_ms"),
        "total_amount", "unique_merchants", "unique_issuers",
        M.rate("approval_count", "event_count").alias("approval_rate"),
    )
