"""Additive measures of the rollups and the ratios derived from them.

Rollups keep latency as a sum and a count and outcomes as counts, so that any
coarser grain is re-aggregated exactly: rates are summed counts over summed
events, mean latency is summed latency over summed count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from authlytics.functions import classify as C

STATUS_MEASURES = ["event_count", "approval_count", "decline_count", "error_count"]
LATENCY_MEASURES = ["latency_sum_ms", "latency_count"]
MEASURES = STATUS_MEASURES + LATENCY_MEASURES


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_counts(status="auth_status") -> list[Column]:
    """event, approval, decline and error counts; statuses match exactly."""
    s = _col(status)
    return [
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(s == C.APPROVED).alias("approval_count"),
        F.count_if(s == C.DECLINED).alias("decline_count"),
        F.count_if(s.isin(C.ERROR_STATUSES)).alias("error_count"),
    ]


def latency_buckets(ms="auth_latency_ms") -> list[Column]:
    return [
        F.count_if(C.latency_bucket_condition(lo, hi, ms)).alias(name)
        for name, _, lo, hi in C.LATENCY_BUCKETS
    ]


def ratio(numerator, denominator, scale: float = 1.0) -> Column:
    """``numerator * scale / denominator`` as a double; NULL on a NULL or zero denominator."""
    num = _col(numerator).cast("double")
    if scale != 1.0:
        num = num * F.lit(float(scale))
    return F.try_divide(num, _col(denominator).cast("double"))


def rate(count, events) -> Column:
    """A percentage 0-100 of ``events``."""
    return ratio(count, events, 100.0)


def summed_rate(count: str, events: str = "event_count") -> Column:
    return rate(F.sum(count), F.sum(events))


def weighted_latency(total: str = "latency_sum_ms", count: str = "latency_count") -> Column:
    """Mean latency re-aggregated from sums and counts."""
    return ratio(F.sum(total), F.sum(count))


def avg_amount_half_up(total: str, count: str) -> Column:
    """``total / count`` rounded half away from zero to cents, exactly, in integer cents."""
    cents = f"CAST({total} * 100 AS BIGINT)"
    mag = f"((abs({cents}) * 2 + {count}) div ({count} * 2))"
    signed = f"(CASE WHEN {cents} < 0 THEN -{mag} ELSE {mag} END)"
    return F.expr(
        f"CASE WHEN {count} > 0 THEN CAST(CAST({signed} AS DECIMAL(20,0)) / 100 AS DECIMAL(12,2)) END"
    )


def exact_percentiles(col, fractions) -> Column:
    """Continuous percentiles with linear interpolation (position ``1 + p(n-1)``).

    Spark keeps a count per distinct value while aggregating, so the state is
    bounded by the number of distinct latencies, not by the row count, and the
    aggregate runs partially on the map side.
    """
    return F.percentile(_col(col), [float(f) for f in fractions])
