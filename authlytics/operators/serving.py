"""The two serving tables the live dashboard reads.

* ``minute_metrics``: per minute and the eight dimensions, outcome counts,
  latency sum, count and histogram, and amounts; two-hour horizon.
* ``event_search``: the latest copy of each event of the last hour, display
  fields only.

Both see the raw table as it stood at ``as_of`` (rows landed by then), apply
the time horizon *before* deduplication, and keep the latest copy per
``(env, event_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlytics.functions import classify as C
from authlytics.functions import measures as M
from authlytics.functions.time import minus, ntz, to_datetime, trunc
from authlytics.operators.dedup import TIE_BREAK, latest_copy
from authlytics.sources.schemas import DIMS, EVENT_FIELDS
from authlytics.sources.tables import EVENT_DATE

MINUTE_METRICS_CLUSTER = ["event_minute", "env", "merchant_id", "region"]
EVENT_SEARCH_CLUSTER = ["event_ts", "env", "merchant_id", "auth_status"]


def landed_by(raw: DataFrame, as_of) -> DataFrame:
    """Rows that had landed at ``as_of``; replays history exactly."""
    return raw.filter(F.col("ingested_at") <= ntz(as_of))


def since(df: DataFrame, start, col: str = "event_ts") -> DataFrame:
    """Rows with ``col >= start`` and no upper bound.

    On a raw table partitioned by event date the same bound is applied to the
    partition column, so whole days are pruned before any file is opened.
    """
    out = df.filter(F.col(col) >= ntz(start))
    if col == "event_ts" and EVENT_DATE in df.columns:
        out = out.filter(F.col(EVENT_DATE) >= F.lit(to_datetime(start).date()))
    return out


def horizon_rows(raw: DataFrame, as_of, *, days: float = 0, hours: float = 0, minutes: float = 0) -> DataFrame:
    """Landed rows whose event time is inside the horizon ending at ``as_of``."""
    return since(landed_by(raw, as_of), minus(as_of, days=days, hours=hours, minutes=minutes))


def latest_in_horizon(raw: DataFrame, as_of, *, hours: float = 0, minutes: float = 0) -> DataFrame:
    """Horizon filter first, then the latest copy per ``(env, event_id)``."""
    return latest_copy(horizon_rows(raw, as_of, hours=hours, minutes=minutes), in_place=True)


# What the minute rollup reads of a raw row: keys, landing order and its own
# fields, which form the leading part of the tie-break order.
ROLLUP_COLUMNS = [
    "env", "event_id", "ingested_at", "source_partition", "source_offset", *TIE_BREAK[:TIE_BREAK.index("payment_id")],
]


def rollup_input(raw: DataFrame) -> DataFrame:
    """The raw columns a rollup needs (plus the date partition, for pruning)."""
    return raw.select(*ROLLUP_COLUMNS, *([EVENT_DATE] if EVENT_DATE in raw.columns else []))


def minute_rollup(events: DataFrame, by_cluster: bool = False) -> DataFrame:
    """Aggregate deduplicated events to minute x dimension rows.

    With ``by_cluster``, the rows come in the order in which the table is stored.
    The few columns that count are then dealt out by that order before they are
    added up, so that the wider result needn't be shuffled again.
    """
    events = events.select(trunc("minute", "event_ts").alias("event_minute"), *DIMS, "auth_status", "auth_latency_ms", "amount")
    if by_cluster:
        events = events.repartitionByRange(*MINUTE_METRICS_CLUSTER)
    agg = events.groupBy("event_minute", *DIMS).agg(
        *M.status_counts(),
        F.sum("auth_latency_ms").cast("long").alias("latency_sum_ms"),
        F.count(F.lit(1)).alias("latency_count"),
        *M.latency_buckets(),
        F.sum("amount").alias("total_amount"),
    )
    rollup = agg.select(
        "event_minute", *DIMS, *M.MEASURES,
        *[name for name, *_ in C.LATENCY_BUCKETS],
        F.col("total_amount").cast("decimal(18,2)").alias("total_amount"),
        M.avg_amount_half_up("total_amount", "event_count").alias("avg_amount"),
    )
    return rollup.sortWithinPartitions(*MINUTE_METRICS_CLUSTER) if by_cluster else rollup


def minute_metrics(raw: DataFrame, as_of, hours: float = 2, by_cluster: bool = False) -> DataFrame:
    """The minute metrics serving table at ``as_of`` over a ``hours`` horizon; ``by_cluster`` in the order to store it."""
    return minute_rollup(latest_in_horizon(rollup_input(raw), as_of, hours=hours), by_cluster)


def event_search(raw: DataFrame, as_of, minutes: float = 60) -> DataFrame:
    """The event search table at ``as_of``: latest copies of the last ``minutes``."""
    return latest_in_horizon(raw, as_of, minutes=minutes).select(*EVENT_FIELDS)
