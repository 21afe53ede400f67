"""Row-level classifications of an authorization event."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Authorization statuses as the processor sends them.
APPROVED = "APPROVED"
DECLINED = "DECLINED"
ERROR_STATUSES = ["ERROR", "TIMEOUT"]

# Accepted values of the landing table's environment and status columns.
ACCEPTED_ENVS = ["dev", "preprod", "prod"]
ACCEPTED_STATUSES = ["APPROVED", "DECLINED", "ERROR", "TIMEOUT"]

# Decline codes that point at the payment system rather than the cardholder.
SYSTEM_DECLINE_CODES = ["ISSUER_UNAVAILABLE", "SYSTEM_ERROR", "TIMEOUT"]

# Latency tiers: upper bounds in ms (exclusive) and names, fastest first.
LATENCY_TIERS = [(100, "FAST"), (300, "NORMAL"), (1000, "SLOW"), (None, "CRITICAL")]

# Value tiers: lower bounds of the amount (inclusive) and names, highest first.
VALUE_TIERS = [(1000, "HIGH"), (100, "MEDIUM"), (None, "STANDARD")]

# Serving-table latency buckets: column, display label, lower edge (inclusive), upper edge (exclusive).
LATENCY_BUCKETS = [
    ("latency_0_50ms", "0-50ms", None, 50),
    ("latency_50_100ms", "50-100ms", 50, 100),
    ("latency_100_200ms", "100-200ms", 100, 200),
    ("latency_200_500ms", "200-500ms", 200, 500),
    ("latency_500_1000ms", "500ms-1s", 500, 1000),
    ("latency_1000ms_plus", ">1s", 1000, None),
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latency_tier(ms="auth_latency_ms") -> Column:
    ms = _col(ms)
    expr = None
    for bound, name in LATENCY_TIERS:
        if bound is None:
            return expr.otherwise(F.lit(name))
        expr = F.when(ms < bound, name) if expr is None else expr.when(ms < bound, name)
    return expr


def latency_tier_order(tier="latency_tier") -> Column:
    """Position 1-4 of a latency tier, FAST first."""
    tier = _col(tier)
    expr = None
    for i, (_, name) in enumerate(LATENCY_TIERS, start=1):
        expr = F.when(tier == name, i) if expr is None else expr.when(tier == name, i)
    return expr


def value_tier(amount="amount") -> Column:
    amount = _col(amount)
    expr = None
    for bound, name in VALUE_TIERS:
        if bound is None:
            return expr.otherwise(F.lit(name))
        expr = F.when(amount >= bound, name) if expr is None else expr.when(amount >= bound, name)
    return expr


def is_system_decline(code="decline_code") -> Column:
    """True for a system decline code whatever the status; a NULL code gives false."""
    return F.coalesce(_col(code).isin(SYSTEM_DECLINE_CODES), F.lit(False))


def is_status(status, *values: str, col="auth_status") -> Column:
    return _col(col).isin(list(values)) if len(values) > 1 else (_col(col) == values[0])


def flag(cond: Column) -> Column:
    """1 where ``cond`` holds, else 0 (also for NULL)."""
    return F.when(cond, 1).otherwise(0)


def failure_label(code="decline_code", status="auth_status") -> Column:
    return F.coalesce(_col(code), _col(status))


def latency_bucket_condition(lower, upper, ms="auth_latency_ms") -> Column:
    ms = _col(ms)
    if lower is None:
        return ms < upper
    if upper is None:
        return ms >= lower
    return (ms >= lower) & (ms < upper)


def mask_keep_last(col, keep: int = 4, mask: str = "*") -> Column:
    """Hide all but the last ``keep`` characters; values of ``keep`` or fewer characters stay."""
    c = _col(col)
    n = F.length(c)
    masked = F.concat(F.repeat(F.lit(mask), n - keep), F.substring(c, -keep, keep))
    return F.when(n > keep, masked).otherwise(c)


def mask_keep_first(col, keep: int = 4, mask: str = "*") -> Column:
    """Hide all but the first ``keep`` characters; values of ``keep`` or fewer characters stay."""
    c = _col(col)
    n = F.length(c)
    masked = F.concat(F.substring(c, 1, keep), F.repeat(F.lit(mask), n - keep))
    return F.when(n > keep, masked).otherwise(c)
