"""Live dashboard queries over the minute metrics serving table.

Each query takes the serving table (built by
:func:`authlytics.operators.serving.minute_metrics`) and ``as_of``.  Periods
compare the *bucket start* with untruncated bounds: the current period is
``event_minute >= as_of - minutes`` with no upper bound, the previous one
``as_of - 2*minutes <= event_minute < as_of - minutes``.  Both periods are
aggregated in a single pass with conditional sums instead of a self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlytics.functions import classify as C
from authlytics.functions import measures as M
from authlytics.functions.time import minus, ntz
from authlytics.operators.ranking import rank_all, rank_limited, top

BREAKDOWN_DIMENSIONS = ["merchant_id", "region", "country", "card_brand", "issuer_bin"]


def equals_filter(**equals) -> Column:
    """AND of ``col == value`` for every non-NULL value; TRUE when none is given."""
    cond = F.lit(True)
    for col, value in equals.items():
        if value is not None:
            cond = cond & (F.col(col) == F.lit(value))
    return cond


def periods(as_of, minutes: float, col: str = "event_minute") -> tuple[Column, Column]:
    """Conditions for the current and the previous period."""
    cur_start, prev_start = ntz(minus(as_of, minutes=minutes)), ntz(minus(as_of, minutes=2 * minutes))
    return F.col(col) >= cur_start, (F.col(col) >= prev_start) & (F.col(col) < cur_start)


def _kpi_sums(cond: Column, prefix: str) -> list[Column]:
    return [
        F.sum(F.when(cond, F.col(m))).alias(f"_{prefix}_{m}")
        for m in ["event_count", "approval_count", "decline_count", "latency_sum_ms", "latency_count"]
    ]


def _kpi_columns(prefix: str, out: str) -> list[Column]:
    ev = F.col(f"_{prefix}_event_count")
    return [
        ev.cast("long").alias(f"{out}_events"),
        M.rate(f"_{prefix}_approval_count", ev).alias(f"{out}_approval_rate"),
        M.rate(f"_{prefix}_decline_count", ev).alias(f"{out}_decline_rate"),
        M.ratio(f"_{prefix}_latency_sum_ms", f"_{prefix}_latency_count").alias(f"{out}_avg_latency_ms"),
    ]


KPI_COLUMNS = [
    "current_events", "current_approval_rate", "current_decline_rate", "current_avg_latency_ms",
    "prev_events", "prev_approval_rate", "prev_decline_rate", "prev_avg_latency_ms", "last_serve_ts",
]


def kpi_summary(minute_metrics: DataFrame, as_of, minutes: float = 15, env=None, merchant_id=None,
                region=None, card_brand=None) -> DataFrame:
    """One row: volume, approval and decline rate, mean latency, now and before.

    An empty period gives NULL for all four of its figures; ``last_serve_ts``
    is the newest minute of the whole, unfiltered table.  Always one row.
    """
    keep = equals_filter(env=env, merchant_id=merchant_id, region=region, card_brand=card_brand)
    cur, prev = periods(as_of, minutes)
    agg = minute_metrics.agg(
        *_kpi_sums(keep & cur, "c"), *_kpi_sums(keep & prev, "p"),
        F.max("event_minute").alias("last_serve_ts"),
    )
    return agg.select(*_kpi_columns("c", "current"), *_kpi_columns("p", "prev"), "last_serve_ts")


def _judge(delta: Column, rise_is_better: Column, flat_below: float, inclusive: bool) -> Column:
    flat = F.abs(delta) <= flat_below if inclusive else F.abs(delta) < flat_below
    better = F.when(rise_is_better, delta > 0).otherwise(delta < 0)
    return F.when(delta.isNull(), F.lit(None).cast("string")).when(flat, "flat").when(better, "better").otherwise("worse")


def metric_rows(df: DataFrame, metrics: list[tuple[str, Column, Column]]) -> DataFrame:
    rows = F.array(*[
        F.struct(F.lit(name).alias("metric"), cur.cast("double").alias("current"), prev.cast("double").alias("previous"))
        for name, cur, prev in metrics
    ])
    return df.select(F.inline(rows))


def judged(df: DataFrame, rising_good: list[str], flat_below: float = 0.01, inclusive: bool = False) -> DataFrame:
    delta = F.col("current") - F.col("previous")
    return df.select(
        "metric", "current", "previous", delta.alias("delta"),
        _judge(delta, F.col("metric").isin(rising_good), flat_below, inclusive).alias("judgement"),
    )


def kpi_deltas(summary: DataFrame) -> DataFrame:
    """Four rows (events, approval_rate, decline_rate, avg_latency_ms): current, previous,
    delta and a judgement: flat under 0.01, else a rise is better for volume and
    approvals and worse for declines and latency."""
    metrics = [
        (m, F.col(f"current_{m}"), F.col(f"prev_{m}"))
        for m in ["events", "approval_rate", "decline_rate", "avg_latency_ms"]
    ]
    return judged(metric_rows(summary, metrics), ["events", "approval_rate"], inclusive=False)


def breakdown(minute_metrics: DataFrame, dimension: str, as_of, minutes: float = 15, env=None,
              top_n: int = 20) -> DataFrame:
    """The busiest values of one dimension now, with their change from the previous period.

    A value with no previous rows counts as 0 before; values seen only before
    are dropped.  One conditional aggregation replaces the current-LEFT
    JOIN-previous self-join; the grouping key's partial aggregation absorbs a
    hot merchant before the shuffle.
    """
    if dimension not in BREAKDOWN_DIMENSIONS:
        raise ValueError(f"unknown dimension {dimension!r}; expected one of {BREAKDOWN_DIMENSIONS}")
    cur, prev = periods(as_of, minutes)
    rows = minute_metrics.filter(equals_filter(env=env))
    agg = rows.groupBy(F.col(dimension).alias("dimension_value")).agg(*_kpi_sums(cur, "c"), *_kpi_sums(prev, "p"))
    agg = agg.filter(F.col("_c_event_count").isNotNull())
    events = F.col("_c_event_count")
    rate = M.rate("_c_decline_count", events)
    lat = M.ratio("_c_latency_sum_ms", "_c_latency_count")
    prev_rate = M.rate("_p_decline_count", "_p_event_count")
    prev_lat = M.ratio("_p_latency_sum_ms", "_p_latency_count")
    shaped = agg.select(
        "dimension_value",
        events.cast("long").alias("events"),
        rate.alias("decline_rate"),
        lat.alias("avg_latency_ms"),
        (events - F.coalesce(F.col("_p_event_count"), F.lit(0))).cast("long").alias("events_delta"),
        (rate - F.coalesce(prev_rate, F.lit(0.0))).alias("decline_rate_delta"),
        (lat - F.coalesce(prev_lat, F.lit(0.0))).alias("latency_delta"),
    )
    ranked = top(shaped, [F.col("events").desc(), F.col("dimension_value").asc()], top_n)
    return ranked.select("rank", *[c for c in shaped.columns])


RANKABLE = ["events", "decline_rate", "avg_latency_ms"]


def rank_breakdown(breakdown_rows: DataFrame, by: str = "events", ascending: bool = False) -> DataFrame:
    """Re-sort the breakdown's rows by one measure, NULL as 0; the cut by volume stays."""
    if by not in RANKABLE:
        raise ValueError(f"cannot rank by {by!r}; expected one of {RANKABLE}")
    key = F.coalesce(F.col(by).cast("double"), F.lit(0.0))
    order = [key.asc() if ascending else key.desc(), F.col("dimension_value").asc()]
    return rank_limited(breakdown_rows.drop("rank"), order).select("rank", *[c for c in breakdown_rows.columns if c != "rank"])


def decline_movers(breakdown_rows: DataFrame, n: int = 8, band: float = 1.0) -> DataFrame:
    """The first ``n`` breakdown rows flagged worse, better or flat in decline rate."""
    d = F.col("decline_rate_delta")
    movement = F.when(d > band, "worse").when(d < -band, "better").otherwise("flat")
    return breakdown_rows.filter(F.col("rank") <= n).select(
        "dimension_value", "events", "decline_rate", "decline_rate_delta", movement.alias("movement"))


def volume_timeseries(minute_metrics: DataFrame, as_of, minutes: float = 60, env=None, merchant_id=None,
                      region=None, card_brand=None, max_points: int = 1000) -> DataFrame:
    """Per minute with rows: events, decline rate, mean latency; the earliest ``max_points`` minutes."""
    keep = equals_filter(env=env, merchant_id=merchant_id, region=region, card_brand=card_brand)
    rows = minute_metrics.filter(keep & (F.col("event_minute") >= ntz(minus(as_of, minutes=minutes))))
    agg = rows.groupBy("event_minute").agg(
        F.sum("event_count").cast("long").alias("events"),
        M.summed_rate("decline_count").alias("decline_rate"),
        M.weighted_latency().alias("avg_latency_ms"),
    )
    return agg.orderBy("event_minute").limit(max_points)


FILTER_LISTS = [
    ("envs", "env"), ("merchant_ids", "merchant_id"), ("merchant_names", "merchant_name"),
    ("regions", "region"), ("countries", "country"), ("card_brands", "card_brand"),
    ("issuer_bins", "issuer_bin"), ("payment_methods", "payment_method"),
]


def filter_options(minute_metrics: DataFrame, as_of, hours: float = 24) -> DataFrame:
    """One row of sorted distinct non-NULL values per dimension."""
    rows = minute_metrics.filter(F.col("event_minute") >= ntz(minus(as_of, hours=hours)))
    return rows.agg(*[F.sort_array(F.collect_set(col)).alias(name) for name, col in FILTER_LISTS])


def latency_histogram(minute_metrics: DataFrame, as_of, minutes: float = 15, env=None, merchant_id=None,
                      region=None) -> DataFrame:
    """Six fixed latency buckets with counts (0 when empty), the mean latency and total events."""
    keep = equals_filter(env=env, merchant_id=merchant_id, region=region)
    rows = minute_metrics.filter(keep & (F.col("event_minute") >= ntz(minus(as_of, minutes=minutes))))
    agg = rows.agg(
        *[F.sum(name).alias(name) for name, *_ in C.LATENCY_BUCKETS],
        M.weighted_latency().alias("avg_latency_ms"),
        F.sum("event_count").alias("total_events"),
    )
    buckets = F.array(*[
        F.struct(F.lit(i).alias("bucket_order"), F.lit(label).alias("bucket"),
                 F.coalesce(F.col(name), F.lit(0)).cast("long").alias("events"))
        for i, (name, label, _, _) in enumerate(C.LATENCY_BUCKETS, start=1)
    ])
    return agg.select(F.inline(buckets), "avg_latency_ms",
                      F.coalesce(F.col("total_events"), F.lit(0)).cast("long").alias("total_events"))


def latency_cell_range(minute_metrics: DataFrame, as_of, minutes: float = 15, env=None, merchant_id=None,
                       region=None) -> DataFrame:
    """Lowest and highest mean latency of any minute x dimension row of the window."""
    keep = equals_filter(env=env, merchant_id=merchant_id, region=region)
    rows = minute_metrics.filter(keep & (F.col("event_minute") >= ntz(minus(as_of, minutes=minutes))))
    cell = M.ratio("latency_sum_ms", "latency_count")
    return rows.agg(F.min(cell).alias("min_avg_latency_ms"), F.max(cell).alias("max_avg_latency_ms"))


def latest_minute_volume(minute_metrics: DataFrame, as_of, minutes: float = 15, env=None, merchant_id=None,
                         region=None, card_brand=None) -> DataFrame:
    """Events in the latest minute with rows of the current and of the previous period."""
    keep = equals_filter(env=env, merchant_id=merchant_id, region=region, card_brand=card_brand)
    cur, prev = periods(as_of, minutes)
    per_minute = (
        minute_metrics.filter(keep & (cur | prev))
        .groupBy("event_minute").agg(F.sum("event_count").alias("events"))
        .withColumn("_cur", cur)
    )
    return per_minute.agg(
        F.max(F.when(F.col("_cur"), F.col("event_minute"))).alias("current_minute"),
        F.max_by(F.when(F.col("_cur"), F.col("events")), F.when(F.col("_cur"), F.col("event_minute")))
        .cast("long").alias("current_events_per_minute"),
        F.max(F.when(~F.col("_cur"), F.col("event_minute"))).alias("prev_minute"),
        F.max_by(F.when(~F.col("_cur"), F.col("events")), F.when(~F.col("_cur"), F.col("event_minute")))
        .cast("long").alias("prev_events_per_minute"),
    )


def merchant_decline_rates(minute_metrics: DataFrame, as_of, minutes: float = 30) -> DataFrame:
    """Every merchant's events and decline rate over the window, busiest first."""
    rows = minute_metrics.filter(F.col("event_minute") >= ntz(minus(as_of, minutes=minutes)))
    agg = rows.groupBy("merchant_id").agg(
        F.sum("event_count").cast("long").alias("events"),
        F.sum("decline_count").cast("long").alias("declines"),
    ).withColumn("decline_rate", M.rate("declines", "events"))
    ranked = rank_all(agg, [F.col("events").desc(), F.col("merchant_id").asc()])
    return ranked.select("rank", "merchant_id", "events", "declines", "decline_rate")


def serving_totals(minute_metrics: DataFrame, event_search: DataFrame, as_of, search_minutes: float = 15) -> DataFrame:
    """Sanity totals of both serving tables in one row."""
    mm = minute_metrics.agg(
        F.count(F.lit(1)).alias("rollup_rows"),
        F.sum("event_count").cast("long").alias("events"),
        M.weighted_latency().alias("avg_latency_ms"),
    )
    es = event_search.filter(F.col("event_ts") >= ntz(minus(as_of, minutes=search_minutes))).agg(
        F.count(F.lit(1)).alias("search_rows"), F.max("event_ts").alias("newest_event_ts"))
    # Each side is a one-row global aggregate; stack them and fold into one row.
    both = mm.unionByName(es, allowMissingColumns=True)
    return both.agg(*[F.max(c).alias(c) for c in
                      ["rollup_rows", "events", "avg_latency_ms", "search_rows", "newest_event_ts"]])
