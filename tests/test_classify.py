"""Tier and bucket edges: each edge value falls in the upper class."""

import decimal

from pyspark.sql import functions as F

from authlytics.functions import classify as C
from authlytics.functions import measures as M


def test_latency_tiers_and_buckets_at_their_edges(spark):
    ms = [0, 49, 50, 99, 100, 199, 200, 299, 300, 499, 500, 999, 1000, 6000]
    df = spark.createDataFrame([(m,) for m in ms], "auth_latency_ms int")
    rows = df.groupBy("auth_latency_ms", C.latency_tier().alias("tier")).agg(*M.latency_buckets()).collect()
    tiers = {r.auth_latency_ms: r.tier for r in rows}
    assert tiers == {0: "FAST", 49: "FAST", 50: "FAST", 99: "FAST", 100: "NORMAL", 199: "NORMAL", 200: "NORMAL",
                     299: "NORMAL", 300: "SLOW", 499: "SLOW", 500: "SLOW", 999: "SLOW", 1000: "CRITICAL",
                     6000: "CRITICAL"}
    names = [name for name, *_ in C.LATENCY_BUCKETS]
    bucket_of = {r.auth_latency_ms: [n for n in names if r[n] == 1] for r in rows}
    assert bucket_of[49] == ["latency_0_50ms"] and bucket_of[50] == ["latency_50_100ms"]
    assert bucket_of[99] == ["latency_50_100ms"] and bucket_of[100] == ["latency_100_200ms"]
    assert bucket_of[499] == ["latency_200_500ms"] and bucket_of[500] == ["latency_500_1000ms"]
    assert bucket_of[999] == ["latency_500_1000ms"] and bucket_of[1000] == ["latency_1000ms_plus"]


def test_value_tiers_and_system_declines(spark):
    df = spark.createDataFrame(
        [(decimal.Decimal(a), c) for a, c in [("0.00", None), ("99.99", "TIMEOUT"), ("100.00", "SYSTEM_ERROR"),
                                               ("999.99", "ISSUER_UNAVAILABLE"), ("1000.00", "DO_NOT_HONOR")]],
        "amount decimal(12,2), decline_code string")
    got = [(r.v, r.s) for r in df.select(C.value_tier().alias("v"), C.is_system_decline().alias("s")).collect()]
    assert got == [("STANDARD", False), ("STANDARD", True), ("MEDIUM", True), ("MEDIUM", True), ("HIGH", False)]


def test_average_amount_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(decimal.Decimal("0.05"), 2), (decimal.Decimal("0.15"), 2),
                                (decimal.Decimal("10.00"), 3), (decimal.Decimal("0.00"), 1)],
                               "total decimal(18,2), n bigint")
    got = [r.a for r in df.select(M.avg_amount_half_up("total", "n").alias("a")).collect()]
    assert got == [decimal.Decimal("0.03"), decimal.Decimal("0.08"), decimal.Decimal("3.33"), decimal.Decimal("0.00")]


def test_masking_keeps_length_and_short_values(spark):
    # payment ids and BINs made up for the test
    df = spark.createDataFrame([("PAY-0123456789AB", "411111"), ("ABCD", "4111"), (None, None)], "p string, b string")
    got = [tuple(r) for r in df.select(C.mask_keep_last("p"), C.mask_keep_first("b")).collect()]
    assert got == [("************89AB", "4111**"), ("ABCD", "4111"), (None, None)]
    assert all(len(a) == 16 for a, _ in got[:1])
    assert df.select(F.length(C.mask_keep_last("p"))).first()[0] == 16
