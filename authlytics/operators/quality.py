"""Data-quality checks.  A check returns the offending rows; no rows means it passed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlytics.functions import classify as C
from authlytics.operators.curated import DAILY_GRAIN
from authlytics.operators.monitor import offset_gaps
from authlytics.sources.schemas import DIMS, LINEAGE_FIELDS, RAW_SCHEMA

RAW_REQUIRED = ["env", "event_id", "event_ts", "auth_status"]
ENRICHED_REQUIRED = ["event_id", "latency_tier", "value_tier"]


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per column: NULL rows and whether there are none (a single scan)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                              F.col(c).cast("long").alias("null_rows")) for c in columns])
    return agg.select(F.inline(rows)).withColumn("passed", F.col("null_rows") == 0)


def null_bucket_rows(enriched: DataFrame, table: str, bucket: str, grain: list[str]) -> DataFrame:
    """NULL time buckets a rollup would have, without building the rollup.

    A rollup row's bucket is NULL exactly when its events have no event time,
    so the count is the number of distinct groups among those events.
    """
    groups = enriched.filter(F.col("event_ts").isNull()).select(*grain).distinct()
    return groups.agg(F.count(F.lit(1)).alias("null_rows")).select(
        F.lit(table).alias("table_name"), F.lit(bucket).alias("column_name"), "null_rows",
        (F.col("null_rows") == 0).alias("passed"))


def check_not_null(raw: DataFrame, enriched: DataFrame) -> DataFrame:
    """NULL counts of the required columns of raw and enriched and of the rollups' time buckets."""
    return (null_counts(raw, "raw", RAW_REQUIRED)
            .unionByName(null_counts(enriched, "enriched", ENRICHED_REQUIRED))
            .unionByName(null_bucket_rows(enriched, "hourly", "event_hour", DIMS))
            .unionByName(null_bucket_rows(enriched, "daily", "event_date", DAILY_GRAIN)))


def check_unique_event_ids(raw: DataFrame) -> DataFrame:
    """Repeated keys on ``(env, event_id)`` and on ``event_id`` alone.

    Rows are counted once per ``(env, event_id)`` with partial aggregation (a
    hot key collapses on the map side); the per-id counts are summed from
    those counts, not from the raw rows again.
    """
    per_pair = raw.groupBy("env", "event_id").agg(F.count(F.lit(1)).alias("copies"))
    pairs = per_pair.filter(F.col("copies") > 1).select(
        F.lit("env_event_id").alias("grain"), "env", "event_id", "copies")
    ids = per_pair.groupBy("event_id").agg(F.sum("copies").alias("copies")).filter(F.col("copies") > 1).select(
        F.lit("event_id").alias("grain"), F.lit(None).cast("string").alias("env"), "event_id",
        F.col("copies").cast("long").alias("copies"))
    return ids.unionByName(pairs)


ACCEPTED = {"env": C.ACCEPTED_ENVS, "auth_status": C.ACCEPTED_STATUSES}


def check_accepted_values(raw: DataFrame) -> DataFrame:
    """Non-NULL values outside the accepted lists, with their counts (exact text)."""
    cells = raw.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                 (F.col(c).isNotNull() & ~F.col(c).isin(v)).alias("_bad"))
        for c, v in ACCEPTED.items()
    ])))
    return cells.filter("_bad").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def missing_lineage() -> F.Column:
    """Sorted names of the NULL lineage columns of a row."""
    return F.array_sort(F.array_compact(F.array(*[
        F.when(F.col(c).isNull(), F.lit(c)) for c in LINEAGE_FIELDS])))


def check_lineage(raw: DataFrame) -> DataFrame:
    """Rows that landed without topic, partition or offset (backfills)."""
    any_null = F.col("source_topic").isNull() | F.col("source_partition").isNull() | F.col("source_offset").isNull()
    return raw.filter(any_null).select("env", "event_id", "event_ts", "ingested_at",
                                       missing_lineage().alias("missing"))


# Columns compared for exact copies: all but the two always-empty message columns.
COMPARED_COLUMNS = [f.name for f in RAW_SCHEMA.fields if f.name not in ("headers", "payload")]


def data_quality_report(raw: DataFrame) -> DataFrame:
    """One row per raw-table check: offending rows and a pass flag.

    Every row-level check depends only on columns that also identify an exact
    copy, so raw is grouped once by all compared columns (a hot group of
    copies collapses in the map-side partial aggregate).  Row counts, the
    NULL, accepted-value and lineage checks and the exact-duplicate count are
    sums over those groups; distinct ``(env, event_id)`` pairs come from a
    two-column aggregate and offset gaps from the three lineage columns, so
    raw is read at full width only once.
    """
    groups = raw.groupBy(*COMPARED_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    lineage_null = F.col("source_topic").isNull() | F.col("source_partition").isNull() | F.col("source_offset").isNull()
    counted = groups.agg(
        F.sum(n).alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(F.col("env").isNull() | F.col("event_id").isNull() | F.col("event_ts").isNull()
                     | F.col("auth_status").isNull(), n)).alias("not_null"),
        F.sum(F.when(F.col("env").isNotNull() & ~F.col("env").isin(C.ACCEPTED_ENVS), n)).alias("accepted_env"),
        F.sum(F.when(F.col("auth_status").isNotNull() & ~F.col("auth_status").isin(C.ACCEPTED_STATUSES), n))
        .alias("accepted_auth_status"),
        F.sum(F.when(lineage_null, n)).alias("lineage"),
    )
    pairs = groups.groupBy("env", "event_id").count().agg(F.count(F.lit(1)).alias("_pairs"))
    gaps = offset_gaps(raw).agg(F.count(F.lit(1)).alias("offset_gaps"))
    # Three one-row aggregates, stacked and folded into one row.
    wide = counted.unionByName(pairs, allowMissingColumns=True).unionByName(gaps, allowMissingColumns=True)
    wide = wide.agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in
                      ["_rows", "not_null", "accepted_env", "accepted_auth_status", "lineage", "_pairs", "_distinct",
                       "offset_gaps"]])
    checks = [
        ("not_null", F.col("not_null")),
        ("unique_env_event_id", F.col("_rows") - F.col("_pairs")),
        ("accepted_env", F.col("accepted_env")),
        ("accepted_auth_status", F.col("accepted_auth_status")),
        ("lineage", F.col("lineage")),
        ("offset_gaps", F.col("offset_gaps")),
        ("exact_duplicates", F.col("_rows") - F.col("_distinct")),
    ]
    rows = F.array(*[F.struct(F.lit(n).alias("check_name"), v.cast("long").alias("offending")) for n, v in checks])
    return wide.select(F.inline(rows)).withColumn("passed", F.col("offending") == 0)
