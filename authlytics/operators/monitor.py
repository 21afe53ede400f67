"""Pipeline monitoring: landing activity, freshness and offset continuity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authlytics.functions.time import minus, ntz, seconds_between, trunc
from authlytics.operators.ranking import rank_limited, top
from authlytics.operators.serving import landed_by

# Landing-lag thresholds of the freshness widget, in seconds.
GREEN_BELOW_S = 30
YELLOW_BELOW_S = 120
# A heartbeat is healthy while the newest row is at most this old.
HEALTHY_LAG_S = 30


def latest_ingested(raw: DataFrame, n: int = 5) -> DataFrame:
    """The last ``n`` rows to land, newest first, with their lineage."""
    # Remaining ties (copies landed together) are broken by the shown fields, so the cut is stable.
    order = [F.col("ingested_at").desc_nulls_last(), F.col("source_partition").desc_nulls_last(),
             F.col("source_offset").desc_nulls_last(), F.col("event_id").asc(), F.col("env").asc_nulls_last(),
             F.col("auth_status").asc_nulls_last(), F.col("merchant_id").asc_nulls_last(),
             F.col("event_ts").asc_nulls_last()]
    cols = ["env", "event_id", "auth_status", "merchant_id", "event_ts", "ingested_at", "source_topic",
            "source_partition", "source_offset"]
    return top(raw.select(*cols), order, n).select("rank", *cols)


# Offsets are split into ranges of this many for gap detection.
OFFSET_RANGE = 1 << 20
# Repeated copies of one offset are reported in chunks of at most this many rows per task.
REPEAT_CHUNK = 1 << 16


def offset_gaps(raw: DataFrame, offset_range: int = OFFSET_RANGE, repeat_chunk: int = REPEAT_CHUNK) -> DataFrame:
    """Rows whose offset is not the previous offset of their topic partition plus one.

    Ordering a partition's rows by offset, a distinct offset is compared with
    the previous distinct offset, and each extra copy of an offset is reported
    against itself (``missing = -1``).  So the work is split in three:

    * copies are counted per offset first, with map-side partial aggregation,
      so a redelivery flood collapses before any shuffle;
    * distinct offsets are windowed per fixed offset range (a hot topic
      partition is not one task), the first offset of a range taking the top
      offset of the nearest earlier non-empty range from a small summary;
    * the rows for extra copies are generated from chunked counts spread over
      tasks, so even one offset holding a third of all rows is reported whole.
    """
    keys = ["source_topic", "source_partition"]
    rows = raw.filter(F.col("source_topic").isNotNull() & F.col("source_partition").isNotNull()
                      & F.col("source_offset").isNotNull())
    offsets = (rows.groupBy(*keys, "source_offset").agg(F.count(F.lit(1)).alias("_copies"))
               .withColumn("_range", F.expr(f"source_offset div {int(offset_range)}")))
    in_range = Window.partitionBy(*keys, "_range").orderBy("source_offset")
    with_prev = offsets.withColumn("_prev", F.lag("source_offset").over(in_range))
    summary = offsets.groupBy(*keys, "_range").agg(F.max("source_offset").alias("_top"))
    carry = summary.select(*keys, "_range", F.lag("_top").over(Window.partitionBy(*keys).orderBy("_range"))
                           .alias("_carry"))
    joined = with_prev.join(carry, [*keys, "_range"])
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    breaks = joined.filter(prev.isNotNull() & (F.col("source_offset") != prev + 1)).select(
        *keys, "source_offset", prev.alias("previous_offset"), (F.col("source_offset") - prev - 1).alias("missing"))
    chunk = int(repeat_chunk)
    extra = F.col("_copies") - 1
    chunks = (offsets.filter(extra > 0)
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0), ((extra - 1) / chunk).cast("long"))))
              .withColumn("_n", F.least(F.lit(chunk).cast("long"), extra - F.col("_chunk") * chunk))
              .repartition(*keys, "source_offset", "_chunk"))
    repeats = chunks.select(*keys, "source_offset", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_i")).select(
        *keys, "source_offset", F.col("source_offset").alias("previous_offset"), F.lit(-1).cast("long").alias("missing"))
    return breaks.unionByName(repeats)


def ingest_heartbeat(raw: DataFrame, as_of, minutes: float = 5) -> DataFrame:
    """One row: rows landed lately, the newest landing time, its lag and a health flag."""
    recent = landed_by(raw, as_of).filter(F.col("ingested_at") >= ntz(minus(as_of, minutes=minutes)))
    agg = recent.agg(F.count(F.lit(1)).alias("recent_rows"), F.max("ingested_at").alias("latest_ingested_at"))
    lag = seconds_between(F.col("latest_ingested_at"), ntz(as_of))
    return agg.select(
        "recent_rows", "latest_ingested_at", lag.alias("lag_seconds"),
        ((F.col("recent_rows") > 0) & F.coalesce(lag <= HEALTHY_LAG_S, F.lit(False))).alias("healthy"),
    )


def ingest_rate(raw: DataFrame, as_of, minutes: float = 5) -> DataFrame:
    """Rows landed per minute of ingest time, newest minute first."""
    rows = landed_by(raw, as_of).filter(F.col("ingested_at") >= ntz(minus(as_of, minutes=minutes)))
    per_minute = rows.groupBy(trunc("minute", "ingested_at").alias("ingest_minute")).agg(
        F.count(F.lit(1)).alias("rows"))
    # One row per minute of the span: bounded by ``minutes``.
    return rank_limited(per_minute, [F.col("ingest_minute").desc()]).select("rank", "ingest_minute", "rows")


def freshness(raw: DataFrame, minute_metrics: DataFrame, as_of) -> DataFrame:
    """Per env: newest landing time, newest served minute and the serving lag between them."""
    landed = landed_by(raw, as_of).groupBy("env").agg(F.max("ingested_at").alias("raw_latest"))
    served = minute_metrics.groupBy("env").agg(F.max("event_minute").alias("serving_latest_minute"))
    # Both sides have one row per env; stacking and folding them avoids a join.
    both = landed.unionByName(served, allowMissingColumns=True).groupBy("env").agg(
        F.max("raw_latest").alias("raw_latest"), F.max("serving_latest_minute").alias("serving_latest_minute"))
    return both.filter(F.col("raw_latest").isNotNull()).select(
        "env", "raw_latest", "serving_latest_minute",
        seconds_between(F.col("serving_latest_minute"), F.col("raw_latest")).alias("serving_lag_seconds"),
    )


def status_of(age_seconds) -> F.Column:
    return (F.when(age_seconds.isNull(), F.lit(None).cast("string"))
            .when(age_seconds < GREEN_BELOW_S, "green").when(age_seconds < YELLOW_BELOW_S, "yellow")
            .otherwise("red"))


def freshness_status(raw: DataFrame, minute_metrics: DataFrame, as_of) -> DataFrame:
    """Two rows, raw and serving: newest time, age at ``as_of`` and a traffic-light status."""
    landed = landed_by(raw, as_of).agg(F.max("ingested_at").alias("latest")).select(F.lit("raw").alias("layer"), "latest")
    served = minute_metrics.agg(F.max("event_minute").alias("latest")).select(F.lit("serving").alias("layer"), "latest")
    age = seconds_between(F.col("latest"), ntz(as_of))
    return landed.unionByName(served).select("layer", "latest", age.alias("age_seconds"), status_of(age).alias("status"))
