"""Event-level queries over the event search table (latest copy per event).

Search results are newest first with a total order (``event_ts`` descending,
then ``env`` and ``event_id`` ascending), so a limit cuts ties the same way on
every run.  Limits are top-k sorts: each task keeps its best ``limit`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authlytics.functions import classify as C
from authlytics.functions.time import minus, ntz, to_datetime, trunc_minutes
from authlytics.functions import measures as M
from authlytics.operators.dedup import latest_copy
from authlytics.operators.live import equals_filter, judged, kpi_summary, metric_rows, periods
from authlytics.operators.ranking import top
from authlytics.operators.serving import landed_by, since
from authlytics.sources.schemas import EVENT_FIELDS
from authlytics.sources.tables import EVENT_DATE

MAX_SEARCH_LIMIT = 500


def newest_first() -> list[Column]:
    return [F.col("event_ts").desc(), F.col("env").asc(), F.col("event_id").asc()]


def search_events(event_search: DataFrame, auth_status=None, payment_id=None, env=None, merchant_id=None,
                  limit: int = 100) -> DataFrame:
    """The newest events matching exact filters, ranked; also the payment-id lookup."""
    if limit > MAX_SEARCH_LIMIT:
        raise ValueError(f"limit {limit} exceeds {MAX_SEARCH_LIMIT}")
    rows = event_search.filter(equals_filter(auth_status=auth_status, payment_id=payment_id, env=env,
                                             merchant_id=merchant_id))
    return top(rows, newest_first(), limit).select("rank", *EVENT_FIELDS)


def newest_event(event_search: DataFrame) -> DataFrame:
    """The newest event's display fields (the drill-down's default)."""
    return event_search.orderBy(*newest_first()).limit(1).select(*EVENT_FIELDS)


def latency_percentiles(event_search: DataFrame, as_of, minutes: float = 15, env=None, merchant_id=None,
                        region=None, max_limit: int | None = 10000) -> DataFrame:
    """Exact p50, p95, p99, min and max latency over the newest ``max_limit`` events of the window.

    The cap is a distributed top-k (each task keeps its newest ``max_limit``);
    with ``max_limit=None`` all events are used, and the exact percentile's
    state stays one count per distinct latency.
    """
    rows = event_search.filter(equals_filter(env=env, merchant_id=merchant_id, region=region)
                               & (F.col("event_ts") >= ntz(minus(as_of, minutes=minutes))))
    if max_limit is not None:
        rows = rows.orderBy(*newest_first()).limit(int(max_limit))
    agg = rows.agg(
        M.exact_percentiles("auth_latency_ms", [0.5, 0.95, 0.99]).alias("_p"),
        F.min("auth_latency_ms").alias("min_ms"), F.max("auth_latency_ms").alias("max_ms"),
        F.count(F.lit(1)).alias("sample_size"),
    )
    return agg.select(F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"), F.col("_p")[2].alias("p99"),
                      "min_ms", "max_ms", "sample_size")


def event_detail(event_search: DataFrame, env: str, event_id: str) -> DataFrame:
    """One event's display fields, or no row when it is not in the table."""
    return event_search.filter((F.col("env") == env) & (F.col("event_id") == event_id)).select(*EVENT_FIELDS)


def recent_failures(event_search: DataFrame, statuses=("DECLINED",), limit: int = 100) -> DataFrame:
    """Newest failures, labelled with the decline code or else the status."""
    rows = event_search.filter(F.col("auth_status").isin(list(statuses)))
    ranked = top(rows, newest_first(), limit)
    return ranked.select(
        "rank", "env", "event_id", "event_ts", "merchant_id", "merchant_name", "card_brand", "issuer_bin",
        "amount", "auth_status", "decline_code", "auth_latency_ms", C.failure_label().alias("failure_label"),
    )


def advanced_search(raw: DataFrame, as_of, time_from, time_to, envs=None, regions=None, countries=None,
                    card_brands=None, payment_methods=None, auth_statuses=None, decline_codes=None,
                    merchant_ids=None, bin_text=None, payment_id=None, limit: int = 100) -> DataFrame:
    """Search latest copies over any time range with list, substring and equality filters.

    The time range is applied before deduplication and the attribute filters
    after it, so a superseded copy can never match.
    """
    rows = since(landed_by(raw, as_of), time_from).filter(F.col("event_ts") < ntz(time_to))
    if EVENT_DATE in raw.columns:
        rows = rows.filter(F.col(EVENT_DATE) <= F.lit(to_datetime(time_to).date()))
    latest = latest_copy(rows)
    cond = F.lit(True)
    for col, values in [("env", envs), ("region", regions), ("country", countries), ("card_brand", card_brands),
                        ("payment_method", payment_methods), ("auth_status", auth_statuses),
                        ("decline_code", decline_codes), ("merchant_id", merchant_ids)]:
        if values:
            cond = cond & F.col(col).isin(list(values))
    if bin_text is not None:
        cond = cond & F.col("issuer_bin").contains(bin_text)
    if payment_id is not None:
        cond = cond & (F.col("payment_id") == payment_id)
    return top(latest.filter(cond), newest_first(), limit).select("rank", *EVENT_FIELDS)


def mask_sensitive(event_search: DataFrame, mask: str = "*") -> DataFrame:
    """Hide all but the last 4 characters of ``payment_id`` and the first 4 of ``issuer_bin``."""
    return event_search.select(*[
        C.mask_keep_last("payment_id", 4, mask).alias(c) if c == "payment_id"
        else C.mask_keep_first("issuer_bin", 4, mask).alias(c) if c == "issuer_bin"
        else F.col(c)
        for c in EVENT_FIELDS
    ])


def filter_catalog(event_search: DataFrame) -> DataFrame:
    """Distinct (kind, value, label): merchants with names, statuses and decline codes."""
    merchants = event_search.select(F.lit("merchant").alias("kind"), F.col("merchant_id").alias("value"),
                                    F.col("merchant_name").alias("label"))
    statuses = event_search.select(F.lit("auth_status").alias("kind"), F.col("auth_status").alias("value"),
                                   F.lit(None).cast("string").alias("label"))
    codes = event_search.filter(F.col("decline_code").isNotNull()).select(
        F.lit("decline_code").alias("kind"), F.col("decline_code").alias("value"),
        F.lit(None).cast("string").alias("label"))
    # Each branch is de-duplicated with a partial (map-side) aggregate before the union.
    return merchants.distinct().unionByName(statuses.distinct()).unionByName(codes.distinct())


def percentile_timeseries(event_search: DataFrame, as_of, minutes: float = 60, bucket_minutes: int = 1,
                          env=None) -> DataFrame:
    """Exact p95 and p99 latency per time bucket of the window."""
    rows = event_search.filter(equals_filter(env=env) & (F.col("event_ts") >= ntz(minus(as_of, minutes=minutes))))
    agg = rows.groupBy(trunc_minutes("event_ts", bucket_minutes).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("events"),
        M.exact_percentiles("auth_latency_ms", [0.95, 0.99]).alias("_p"),
    )
    return agg.select("bucket_start", "events", F.col("_p")[0].alias("p95_latency_ms"),
                      F.col("_p")[1].alias("p99_latency_ms")).orderBy("bucket_start")


def _period_p95(event_search: DataFrame, as_of, minutes: float, env) -> DataFrame:
    cur_start, prev_start = ntz(minus(as_of, minutes=minutes)), ntz(minus(as_of, minutes=2 * minutes))
    ts = F.col("event_ts")
    rows = event_search.filter(equals_filter(env=env) & (ts >= prev_start))
    ms = F.col("auth_latency_ms")
    return rows.agg(
        F.percentile(F.when(ts >= cur_start, ms), 0.95).alias("current_p95"),
        F.percentile(F.when(ts < cur_start, ms), 0.95).alias("prev_p95"),
    )


def compare_p95(event_search: DataFrame, as_of, minutes: float = 15, env=None) -> DataFrame:
    """p95 latency of the last ``minutes`` against the ``minutes`` before, from event rows."""
    p = _period_p95(event_search, as_of, minutes, env)
    return p.select("current_p95", "prev_p95", (F.col("current_p95") - F.col("prev_p95")).alias("delta"))


def top_decline_codes(event_search: DataFrame, as_of, minutes: float = 15, env=None, top_n: int = 5) -> DataFrame:
    """The most frequent decline codes now, with their change from the previous period."""
    cur_start, prev_start = ntz(minus(as_of, minutes=minutes)), ntz(minus(as_of, minutes=2 * minutes))
    ts = F.col("event_ts")
    rows = event_search.filter(equals_filter(env=env) & F.col("decline_code").isNotNull() & (ts >= prev_start))
    agg = rows.groupBy("decline_code").agg(
        F.count_if(ts >= cur_start).alias("current_count"),
        F.count_if(ts < cur_start).alias("prev_count"),
    ).filter(F.col("current_count") > 0)
    agg = agg.withColumn("delta", F.col("current_count") - F.col("prev_count"))
    ranked = top(agg, [F.col("current_count").desc(), F.col("decline_code").asc()], top_n)
    return ranked.select("rank", "decline_code", "current_count", "prev_count", "delta")


def compare_mode_report(minute_metrics: DataFrame, event_search: DataFrame, as_of, minutes: float = 15,
                        env=None) -> DataFrame:
    """Five rows comparing now with before: approval, decline, latency, volume and p95.

    Flat when the change is at most 0.01; a rise is better for volume and
    approval rate and worse for the other three.
    """
    k = kpi_summary(minute_metrics, as_of, minutes, env=env)
    p = _period_p95(event_search, as_of, minutes, env)
    # Both sides are one-row aggregates; stack and fold them into one row.
    wide = k.unionByName(p, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in k.columns + p.columns])
    metrics = [
        (m, F.col(f"current_{m}"), F.col(f"prev_{m}"))
        for m in ["approval_rate", "decline_rate", "avg_latency_ms", "events"]
    ] + [("p95_latency_ms", F.col("current_p95"), F.col("prev_p95"))]
    return judged(metric_rows(wide, metrics), ["events", "approval_rate"], inclusive=True)


def issuer_outage_watch(minute_metrics: DataFrame, event_search: DataFrame, as_of, minutes: float = 15, env=None,
                        min_events: int = 20, rise_points: float = 10.0) -> DataFrame:
    """Issuer BINs whose decline rate rose by more than ``rise_points`` against the previous period.

    Only BINs with at least ``min_events`` current events are judged (a BIN
    without previous rows counts as 0% before).  Each flagged BIN carries its
    most frequent current decline code (ties by code), taken from the event
    rows because the rollup has no decline code.  Both sides are aggregated
    per BIN before they are joined.
    """
    cur, prev = periods(as_of, minutes)
    rows = minute_metrics.filter(equals_filter(env=env))
    agg = rows.groupBy("issuer_bin").agg(
        F.sum(F.when(cur, F.col("event_count"))).alias("_ce"), F.sum(F.when(cur, F.col("decline_count"))).alias("_cd"),
        F.sum(F.when(prev, F.col("event_count"))).alias("_pe"), F.sum(F.when(prev, F.col("decline_count"))).alias("_pd"))
    rate, prev_rate = M.rate("_cd", "_ce"), M.rate("_pd", "_pe")
    rise = rate - F.coalesce(prev_rate, F.lit(0.0))
    flagged = agg.filter((F.col("_ce") >= min_events) & (rise > rise_points)).select(
        "issuer_bin", F.col("_ce").cast("long").alias("events"), rate.alias("decline_rate"),
        prev_rate.alias("prev_decline_rate"), rise.alias("rise"))
    codes = (event_search.filter(equals_filter(env=env) & F.col("decline_code").isNotNull()
                                 & (F.col("event_ts") >= ntz(minus(as_of, minutes=minutes))))
             .groupBy("issuer_bin", "decline_code").agg(F.count(F.lit(1)).alias("top_code_events")))
    # A BIN has a handful of decline codes, so each window partition is tiny.
    by_count = Window.partitionBy("issuer_bin").orderBy(F.col("top_code_events").desc(), F.col("decline_code").asc())
    top_code = (codes.withColumn("_n", F.row_number().over(by_count)).filter(F.col("_n") == 1)
                .select("issuer_bin", F.col("decline_code").alias("top_decline_code"), "top_code_events"))
    return flagged.join(top_code, "issuer_bin", "left").select(
        "issuer_bin", "events", "decline_rate", "prev_decline_rate", "rise", "top_decline_code",
        "top_code_events").orderBy(F.col("rise").desc(), "issuer_bin")
