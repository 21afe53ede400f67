"""Laws that hold for any input: rollup counts add up, deduplication is stable."""

import pytest
from pyspark.sql import functions as F

from authlytics.functions import classify as C
from authlytics.operators import curated, serving
from authlytics.operators.dedup import latest_copy

AS_OF = "2026-03-02 00:00:00"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw(spark, data_root, request):
    return spark.read.parquet(f"{data_root}/{request.param}/auth_raw.parquet")


def test_minute_metrics_counts_add_up(raw):
    mm = serving.minute_metrics(raw, AS_OF)
    buckets = sum(F.col(name) for name, *_ in C.LATENCY_BUCKETS)
    statuses = F.col("approval_count") + F.col("decline_count") + F.col("error_count")
    broken = mm.filter((buckets != F.col("event_count")) | (statuses > F.col("event_count"))
                       | (F.col("latency_count") != F.col("event_count")))
    assert broken.count() == 0


def test_hourly_counts_add_up(raw):
    hourly = curated.hourly_rollup(curated.enrich(raw, AS_OF, 7))
    statuses = F.col("approval_count") + F.col("decline_count") + F.col("error_count")
    assert hourly.filter(statuses > F.col("event_count")).count() == 0
    assert hourly.agg(F.sum("event_count")).first()[0] == curated.enrich(raw, AS_OF, 7).count()


def test_dedup_is_idempotent_and_ignores_input_order(raw):
    once = latest_copy(raw)
    twice = latest_copy(once)
    shuffled = latest_copy(raw.repartition(7, F.rand(5)))
    cols = [c for c in raw.columns if c != "headers"]
    def rows(df):
        return sorted(map(tuple, df.select(*cols).collect()), key=repr)

    assert rows(once) == rows(twice) == rows(shuffled)
    assert once.count() == raw.select("env", "event_id").distinct().count()


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kolkata"])
def test_buckets_do_not_depend_on_the_session_zone(spark, data_root, zone):
    raw = spark.read.parquet(f"{data_root}/sf0.001/auth_raw.parquet")
    enriched = curated.enrich(raw, AS_OF, 7)
    utc = sorted(map(tuple, curated.daily_rollup(enriched).select("event_date", "env", "event_count").collect()))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        other = sorted(map(tuple, curated.daily_rollup(enriched).select("event_date", "env", "event_count").collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
