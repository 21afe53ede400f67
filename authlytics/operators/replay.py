"""Replaying the headline KPIs at every step of a past time range in one job.

Each raw row is visible to the steps ``as_of`` with ``ingested_at <= as_of``
(it had landed) and ``event_ts >= as_of - horizon`` (inside the serving
horizon).  For each copy of an event the steps are found at which it is the
latest visible one.  Copies are then summed by event minute and span of steps,
and only these sums are dealt out to the steps.  So rows are never copied once
per step, and each step sees exactly the table the dashboard would have read then.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authlytics.functions.time import minus, ntz, to_datetime, trunc
from authlytics.operators.dedup import landing_order, latest_copy
from authlytics.operators.live import KPI_COLUMNS, equals_filter
from authlytics.operators.serving import landed_by, rollup_input, since
from authlytics.functions import measures as M

_US = 1_000_000


def spans_as_latest(rows: DataFrame) -> DataFrame:
    """Each copy of an event with the spans of steps (``_from`` to ``_to``) at which it is the latest visible copy.

    ``rows`` have the first and last step at which each is visible as ``_first``
    and ``_last``.  Copies visible at the same steps are reduced to the newest
    before an event's copies meet, so that an event sent over and over is as
    cheap as any other.  A copy's span ends where the next one lands.  Only where
    a later copy leaves the horizon first, because a correction has moved the
    event back in time, the older copy shows again, and its steps are looked at
    one by one.
    """
    copies = latest_copy(rows, keys=("env", "event_id", "_first", "_last"))
    order = landing_order([c for c in copies.columns if c not in ("env", "event_id")])
    newer = Window.partitionBy("env", "event_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    copies = copies.select(
        "*", F.min("_first").over(newer).alias("_next"), F.min("_last").over(newer).alias("_ends"),
        F.collect_list(F.struct("_first", "_last")).over(newer).alias("_newer"),
    )

    def span(first, last):
        return F.struct(first.alias("_from"), last.alias("_to"))

    first, last = F.col("_first"), F.col("_last")
    shown = F.filter(F.sequence(first, last), lambda s: ~F.exists("_newer", lambda n: s.between(n["_first"], n["_last"])))
    spans = F.when(F.col("_ends") < last, F.transform(shown, lambda s: span(s, s))).otherwise(
        F.array(span(first, F.least(last, F.col("_next") - 1))))
    return copies.select("*", F.inline(spans)).filter("_from <= _to").drop("_first", "_last", "_next", "_ends", "_newer")


def kpi_summary_replay(raw: DataFrame, start, end, step_minutes: float = 15, minutes: float = 15, env=None,
                       merchant_id=None, region=None, card_brand=None, hours: float = 2) -> DataFrame:
    start, end = to_datetime(start), to_datetime(end)
    step_us = int(step_minutes * 60 * _US)
    horizon_us = int(hours * 3600 * _US)
    n_steps = int(math.floor((end - start).total_seconds() * _US / step_us)) + 1
    if n_steps <= 0:
        raise ValueError("end precedes start")
    last = F.lit(n_steps - 1)
    rows = since(landed_by(rollup_input(raw), end), minus(start, hours=hours))

    def since_start(c):
        return F.timestamp_diff("MICROSECOND", ntz(start), F.col(c))

    first_step = F.greatest(F.lit(0), F.ceil(since_start("ingested_at") / F.lit(step_us)).cast("int"))
    last_step = F.least(last, F.floor((since_start("event_ts") + F.lit(horizon_us)) / F.lit(step_us)).cast("int"))
    visible = rows.withColumns({"_first": first_step, "_last": last_step}).filter("_first <= _last")
    keep = equals_filter(env=env, merchant_id=merchant_id, region=region, card_brand=card_brand)
    sums = spans_as_latest(visible).groupBy(trunc("minute", "event_ts").alias("_minute"), "_from", "_to").agg(
        F.count_if(keep).alias("_n"),
        F.count_if(keep & (F.col("auth_status") == "APPROVED")).alias("_a"),
        F.count_if(keep & (F.col("auth_status") == "DECLINED")).alias("_d"),
        F.sum(F.when(keep, F.col("auth_latency_ms"))).alias("_l"),
    )
    as_of = F.timestamp_add("MICROSECOND", F.col("_step").cast("long") * step_us, ntz(start))
    minute = F.col("_minute")
    cur = minute >= F.timestamp_add("MICROSECOND", F.lit(-int(minutes * 60 * _US)), as_of)
    prev = (minute >= F.timestamp_add("MICROSECOND", F.lit(-int(2 * minutes * 60 * _US)), as_of)) & ~cur
    per_step = sums.withColumn("_step", F.explode(F.sequence("_from", "_to"))).groupBy("_step").agg(
        *[F.sum(F.when(cond, F.col(f"_{m}"))).alias(f"_{p}_{m}") for p, cond in (("c", cur), ("p", prev)) for m in "nadl"],
        F.max(minute).alias("last_serve_ts"),
    )

    def kpis(p, out):
        n = F.when(F.col(f"_{p}_n") > 0, F.col(f"_{p}_n"))
        return [n.cast("long").alias(f"{out}_events"), M.rate(f"_{p}_a", n).alias(f"{out}_approval_rate"),
                M.rate(f"_{p}_d", n).alias(f"{out}_decline_rate"),
                M.ratio(f"_{p}_l", n).alias(f"{out}_avg_latency_ms")]

    shaped = per_step.select("_step", *kpis("c", "current"), *kpis("p", "prev"), "last_serve_ts")
    steps = raw.sparkSession.range(n_steps).select(F.col("id").cast("int").alias("_step"))
    # ``shaped`` has at most one row per step, a bound set by the parameters.
    joined = steps.join(F.broadcast(shaped), "_step", "left")
    return joined.select(as_of.alias("as_of"), *KPI_COLUMNS).orderBy("as_of")


def approx_latency_percentiles(raw: DataFrame, as_of, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 latency per day and region over the deduplicated history.

    ``percentile_approx`` keeps a mergeable sketch per group whose rank error
    is at most ``1/accuracy`` of the group's rows, so a hot group costs no
    more memory than a small one.
    """
    latest = latest_copy(landed_by(rollup_input(raw), as_of))
    agg = latest.groupBy(F.to_date("event_ts").alias("event_date"), "region").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("auth_latency_ms", [0.5, 0.95, 0.99], accuracy).alias("_p"),
    )
    return agg.select("event_date", "region", "events", *[
        F.col("_p")[i].cast("double").alias(name) for i, name in enumerate(["p50_ms", "p95_ms", "p99_ms"])])
