"""Whole-history analyses of single events: their record, what came before them, and past incidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authlytics.functions import measures as M
from authlytics.functions.classify import DECLINED
from authlytics.functions.time import ntz, seconds_between, trunc
from authlytics.operators.dedup import BUSINESS_KEY, TIE_BREAK, latest_copy, mark_repeated
from authlytics.operators.serving import landed_by
from authlytics.sources.schemas import EVENT_FIELDS

_LANDING = ["ingested_at", "source_partition", "source_offset"]


def _newest_first(as_of) -> Column:
    """A copy as a value that is least for the latest copy, in the order of ``dedup.landing_order``."""
    age = F.timestamp_diff("MICROSECOND", F.col("ingested_at"), ntz(as_of)).alias("age")
    lineage = [x for c in _LANDING[1:] for x in (F.col(c).isNull().alias(f"no_{c}"), (-F.col(c)).alias(c))]
    fields = [x for c in TIE_BREAK for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    return F.struct(age, *lineage, *fields)


def event_history(raw: DataFrame, as_of) -> DataFrame:
    """One row per event: its final state, number of copies, first status and landing delay.

    Least and greatest copy are aggregates, so copies of an event are merged
    before the shuffle and a flood of redeliveries costs one row a task.
    """
    copies = landed_by(raw, as_of).select(*BUSINESS_KEY, *_LANDING, *TIE_BREAK).withColumn("copy", _newest_first(as_of))
    events = copies.groupBy(*BUSINESS_KEY).agg(
        F.min("copy").alias("latest"), F.max("copy").alias("first"), F.count(F.lit(1)).alias("copies"),
        F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("last_ingested_at"),
    )
    return events.select(
        *[F.col(c) if c in BUSINESS_KEY else F.col(f"latest.{c}").alias(c) for c in EVENT_FIELDS],
        "copies", F.col("first.auth_status").alias("first_status"),
        (~F.col("first.auth_status").eqNullSafe(F.col("latest.auth_status"))).alias("outcome_changed"),
        "first_ingested_at", "last_ingested_at",
        seconds_between(F.col("latest.event_ts"), F.col("first_ingested_at")).alias("landing_delay_seconds"),
    )


def _copies(raw: DataFrame, as_of) -> DataFrame:
    return landed_by(raw, as_of).select(*BUSINESS_KEY, *_LANDING, *TIE_BREAK)


def _events_with_attempts(raw: DataFrame, as_of) -> DataFrame:
    """The latest copy of every event, with the number of earlier events of its payment as ``prior_attempts``.

    Most events have one copy and are their payment's only one; these stay where they are.
    """
    payment = ["env", "payment_id"]
    copies = mark_repeated(mark_repeated(_copies(raw, as_of), BUSINESS_KEY, "copied"), payment, "retried")
    several = F.col("copied") | F.col("retried")
    once, others = (copies.where(rows).drop("copied", "retried") for rows in (~several, several))
    earlier = F.rank().over(Window.partitionBy(*payment).orderBy("event_ts")) - 1
    return once.withColumn("prior_attempts", F.lit(0)).union(latest_copy(others).withColumn("prior_attempts", earlier)).drop(*_LANDING)


def _with_past(events: DataFrame, key: str, prefix: str, window_minutes: int) -> DataFrame:
    """Add events, declines and summed amount of the same ``env`` and ``key`` in the window before each event.

    Time is cut into spans as long as the window, so the past of an event lies
    in its own span and the one before.  Each event counts from its own moment
    in its span, and until it leaves the window in the next.  Running sums then
    give every window in one pass, and a busy key is spread over all spans.  Only
    in its own span does an event carry more than what is summed.
    """
    length = window_minutes * 60_000_000
    at = F.timestamp_diff("MICROSECOND", ntz("1970-01-01 00:00:00"), F.col("event_ts"))
    span = F.floor(at / length)
    step = lambda later, shift, sign, own: F.struct((span + later).alias("span"), (at + shift).alias("moment"), F.lit(sign).alias("sign"), F.lit(own).alias("own"))
    steps = F.explode(F.array(step(0, 0, 1, True), step(1, 0, 1, False), step(1, length, -1, False)))
    summed_up = ("env", key, "is_declined", "amount")
    carried = [c if c in summed_up else F.when(F.col("step.own"), F.col(c)).alias(c) for c in events.columns]
    rows = events.withColumn("step", steps).select(*carried, "step.*")
    before = Window.partitionBy("env", key, "span").orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    summed = lambda value: F.coalesce(F.sum(F.when(F.col("sign") > 0, value).otherwise(-value)).over(before), F.lit(0))
    return rows.withColumns({
        f"{prefix}_events": summed(F.lit(1)).cast("bigint"),
        f"{prefix}_declines": summed(F.col("is_declined")),
        f"{prefix}_amount": summed(F.col("amount")),
    }).where("own").drop("span", "moment", "sign", "own")


def decline_features(raw: DataFrame, as_of, window_minutes: int = 60) -> DataFrame:
    """Every event with what its issuer, merchant and payment had done just before it.

    Only earlier moments count, so later events never change a row.
    """
    events = _events_with_attempts(raw, as_of).select(
        "env", "event_id", "event_ts", "region", "card_brand", "payment_method", "amount", "issuer_bin", "merchant_id",
        F.when(F.col("auth_status") == DECLINED, 1).otherwise(0).alias("is_declined"), "prior_attempts",
    )
    rows = _with_past(_with_past(events, "issuer_bin", "issuer", window_minutes), "merchant_id", "merchant", window_minutes)
    return rows.select(
        "env", "event_id", "event_ts", "region", "card_brand", "payment_method", "amount",
        "issuer_events", M.rate("issuer_declines", "issuer_events").alias("issuer_decline_rate"),
        "merchant_events", M.rate("merchant_declines", "merchant_events").alias("merchant_decline_rate"),
        M.ratio("merchant_amount", "merchant_events").alias("merchant_avg_amount"),
        F.col("prior_attempts").cast("bigint").alias("prior_attempts"), "is_declined",
    )


def incident_episodes(raw: DataFrame, as_of, bucket_minutes: int = 5, min_events: int = 20, rise: float = 20,
                      slow_ms: float = 1000) -> DataFrame:
    """Past spells of heavy declines or slow authorizations of an issuer, merchant or region.

    Events are counted per value and time bucket first.  All later steps work
    on these counts, whose number depends on time and not on traffic.
    """
    day = trunc("day", "event_ts")
    bucket = F.floor(F.timestamp_diff("MINUTE", day, F.col("event_ts")) / bucket_minutes) * bucket_minutes
    value = ["dimension", "dimension_value"]
    sides = F.array(*[F.struct(F.lit(c).alias(value[0]), F.col(c).alias(value[1])) for c in ("issuer_bin", "merchant_id", "region")])
    declined = F.col("auth_status") == DECLINED
    counts = (
        latest_copy(_copies(raw, as_of), in_place=True)
        .select(F.timestamp_add("MINUTE", bucket.cast("int"), day).alias("started_at"), declined.alias("declined"),
                F.when(declined, F.col("decline_code")).alias("code"), "auth_latency_ms", F.explode(sides).alias("side"))
        .groupBy("side.dimension", "side.dimension_value", "started_at", "code")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if("declined").alias("declines"), F.sum("auth_latency_ms").alias("latency"))
    )
    sums = [F.sum(c).alias(c) for c in ("events", "declines", "latency")]
    codes = F.collect_list(F.when(F.col("code").isNotNull(), F.struct("code", "declines")))
    buckets = counts.groupBy(*value, "started_at").agg(*sums, codes.alias("codes"))

    always = Window.partitionBy(*value)
    # Cross-multiplied, so that a rise of exactly the limit is not one by a rounding error.
    all_events, all_declines = F.sum("events").over(always).cast("double"), F.sum("declines").over(always).cast("double")
    risen = 100 * (F.col("declines") * all_events - all_declines * F.col("events")) > rise * F.col("events") * all_events
    slow = F.col("latency") > slow_ms * F.col("events")
    ended = F.least(F.timestamp_add("MINUTE", F.lit(bucket_minutes), F.col("started_at")),
                    F.timestamp_add("DAY", F.lit(1), trunc("day", "started_at")))
    kinds = F.array_compact(F.array(F.when(risen, F.lit("DECLINES")), F.when(slow, F.lit("LATENCY"))))
    bad = buckets.withColumns({"kinds": kinds, "ended_at": ended}).where(F.col("events") >= min_events)
    bad = bad.withColumn("kind", F.explode("kinds")).drop("kinds")

    in_time = Window.partitionBy("kind", *value).orderBy("started_at")
    opens = ~F.lag("ended_at").over(in_time).eqNullSafe(F.col("started_at"))
    bad = bad.withColumn("opens", opens.cast("int")).withColumn("episode", F.sum("opens").over(in_time))
    key = ["kind", *value, "episode"]
    episodes = bad.groupBy(*key).agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *sums)
    by_code = bad.select(*key, F.explode("codes").alias("c")).groupBy(*key, "c.code").agg(F.sum("c.declines").alias("n"))
    top = by_code.groupBy(*key).agg(F.min_by("code", F.struct(-F.col("n"), "code")).alias("top_decline_code"))
    return episodes.join(top, key, "left").select(
        "kind", *value, "started_at", "ended_at", "events", "declines", M.rate("declines", "events").alias("decline_rate"),
        M.ratio("latency", "events").alias("avg_latency_ms"), "top_decline_code",
    )
