"""Incident scenarios on generated traffic, and the approximate percentiles' error bound.

All rows are made up for the tests: steady traffic, then an incident in the
last quarter hour.
"""

import math
import random

import pytest
from pyspark.sql import functions as F

from authlytics.operators import live, search, serving
from authlytics.operators.replay import approx_latency_percentiles
from conftest import raw_rows

AS_OF = "2026-03-30 12:00:00"
BINS = ["411111", "424242", "555555", "510510"]


def traffic(incident: str, seed: int = 11) -> list[dict]:
    rnd = random.Random(seed)
    rows = []
    for i in range(1200):
        minute = i % 30
        current = minute >= 15
        bin_ = BINS[i % 4]
        merchant = f"M000{i % 5 + 1}"
        region = ["NA", "EU", "APAC", "LATAM"][i % 4]
        status, code, ms = "APPROVED", None, rnd.randint(50, 150)
        if rnd.random() < 0.02:
            status, code = "DECLINED", "INSUFFICIENT_FUNDS"
        if current and incident == "issuer" and bin_.startswith("4111") and rnd.random() < 0.9:
            status, code = "DECLINED", "ISSUER_UNAVAILABLE"
        if current and incident == "merchant" and merchant == "M0003" and rnd.random() < 0.6:
            status, code = "DECLINED", "DO_NOT_HONOR"
        if current and incident == "latency" and region == "EU":
            ms = rnd.randint(800, 2000)
        ts = f"2026-03-30 11:{30 + minute:02d}:{i % 60:02d}"
        rows.append(dict(event_id=f"{incident}-{i}", event_ts=ts, ingested_at=ts, issuer_bin=bin_,
                         merchant_id=merchant, region=region, auth_status=status, decline_code=code,
                         auth_latency_ms=ms))
    return rows


def test_issuer_outage_raises_decline_rate_and_shows_in_failures(spark):
    raw = raw_rows(spark, traffic("issuer"))
    k = live.kpi_summary(serving.minute_metrics(raw, AS_OF), AS_OF).first()
    assert k.current_decline_rate > k.prev_decline_rate + 10
    failures = search.recent_failures(serving.event_search(raw, AS_OF), limit=50).collect()
    assert "ISSUER_UNAVAILABLE" in {r.failure_label for r in failures}
    codes = search.top_decline_codes(serving.event_search(raw, AS_OF), AS_OF).first()
    assert codes.decline_code == "ISSUER_UNAVAILABLE" and codes.delta > 0
    watch = search.issuer_outage_watch(serving.minute_metrics(raw, AS_OF), serving.event_search(raw, AS_OF),
                                       AS_OF).collect()
    assert [(r.issuer_bin, r.top_decline_code) for r in watch] == [("411111", "ISSUER_UNAVAILABLE")]


def test_merchant_spike_leads_the_breakdown_by_decline_rate(spark):
    raw = raw_rows(spark, traffic("merchant"))
    rows = live.breakdown(serving.minute_metrics(raw, AS_OF), "merchant_id", AS_OF)
    ranked = live.rank_breakdown(rows, "decline_rate").orderBy("rank").first()
    assert ranked.dimension_value == "M0003"
    movers = {r.dimension_value: r.movement for r in live.decline_movers(rows).collect()}
    assert movers["M0003"] == "worse"


def test_latency_spike_fills_the_slow_buckets_and_raises_p95(spark):
    raw = raw_rows(spark, traffic("latency"))
    hist = live.latency_histogram(serving.minute_metrics(raw, AS_OF), AS_OF).orderBy("bucket_order").collect()
    assert hist[4].events > 0 and hist[5].events > 0
    p = search.compare_p95(serving.event_search(raw, AS_OF), AS_OF).first()
    assert p.current_p95 > 800 > p.prev_p95


def test_approximate_percentiles_stay_within_one_percent_of_rank(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.01/auth_raw.parquet")
    as_of = "2026-03-04 00:00:00"
    approx = {(r.event_date, r.region): r for r in approx_latency_percentiles(raw, as_of).collect()}
    latest = serving.latest_copy(serving.landed_by(raw, as_of))
    exact = (latest.groupBy(F.to_date("event_ts").alias("d"), "region")
             .agg(F.sort_array(F.collect_list("auth_latency_ms")).alias("v")).collect())
    assert len(exact) == len(approx)
    for row in exact:
        values, got = row.v, approx[(row.d, row.region)]
        n = len(values)
        assert got.events == n
        for p, v in [(0.5, got.p50_ms), (0.95, got.p95_ms), (0.99, got.p99_ms)]:
            lo = min(max(math.floor((p - 0.01) * n), 1), n)
            hi = min(max(math.ceil((p + 0.01) * n), 1), n)
            assert values[lo - 1] <= v <= values[hi - 1], (row.d, row.region, p)
