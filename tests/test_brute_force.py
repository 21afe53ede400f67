"""Distributed rewrites checked against their brute-force versions on small made-up rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from authlytics.operators import monitor
from authlytics.operators.ranking import rank_all
from conftest import raw_rows


def test_offset_gaps_edge_case(spark):
    raw = raw_rows(spark, [dict(event_id=f"o{i}", event_ts="2026-03-30 11:00:00",
                                ingested_at="2026-03-30 11:00:01", source_offset=o)
                           for i, o in enumerate([0, 1, 1, 4])])
    got = sorted((r.source_offset, r.previous_offset, r.missing) for r in monitor.offset_gaps(raw).collect())
    assert got == [(1, 1, -1), (4, 1, 2)]


def test_offset_gaps_across_ranges_equals_one_window_per_partition(spark):
    rnd = random.Random(7)
    rows = []
    for part in range(3):
        offset = rnd.randint(0, 50)
        for i in range(300):
            offset += rnd.choice([0, 1, 1, 1, 2, 7, 40])
            rows.append(dict(event_id=f"{part}-{i}", event_ts="2026-03-30 11:00:00",
                             ingested_at="2026-03-30 11:00:01", source_partition=part, source_offset=offset))
    # odd rows: backfills without lineage are ignored
    rows.append(dict(event_id="b", event_ts="2026-03-30 11:00:00", ingested_at="2026-03-30 11:00:01",
                     source_topic=None, source_partition=None, source_offset=None))
    raw = raw_rows(spark, rows)
    w = Window.partitionBy("source_topic", "source_partition").orderBy("source_offset")
    brute = (raw.filter(F.col("source_offset").isNotNull())
             .withColumn("previous_offset", F.lag("source_offset").over(w))
             .filter(F.col("previous_offset").isNotNull() & (F.col("source_offset") != F.col("previous_offset") + 1))
             .select("source_topic", "source_partition", "source_offset", "previous_offset"))
    fast = monitor.offset_gaps(raw, offset_range=16).drop("missing")
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, brute.collect()))


def test_rank_all_equals_a_global_row_number(spark):
    rnd = random.Random(3)
    df = spark.createDataFrame([(f"k{i:03d}", rnd.randint(0, 20)) for i in range(500)], "k string, v int")
    df = df.repartition(7)
    order = [F.col("v").desc(), F.col("k").asc()]
    fast = {r.k: r.rank for r in rank_all(df, order).collect()}
    brute = {r.k: r.rank for r in df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).collect()}
    assert fast == brute


def test_offset_flood_is_reported_once_per_extra_copy(spark):
    # made-up redelivery flood: offset 5 lands 2,500 times
    offsets = [3, 4] + [5] * 2500 + [9]
    raw = raw_rows(spark, [dict(event_id="f", event_ts="2026-03-30 11:00:00", ingested_at="2026-03-30 11:00:01",
                                source_offset=o) for o in offsets])
    got = monitor.offset_gaps(raw, offset_range=4, repeat_chunk=300)
    counts = {(r.source_offset, r.previous_offset, r.missing): r["count"]
              for r in got.groupBy("source_offset", "previous_offset", "missing").count().collect()}
    assert counts == {(5, 5, -1): 2499, (9, 5, 3): 1}


def test_null_bucket_counts_equal_the_rollups_null_rows(spark):
    from authlytics.operators import curated, quality
    # made-up rows, three without an event time across two merchants
    rows = [dict(event_id=f"n{i}", event_ts=None if i < 3 else "2026-03-30 11:00:00",
                 ingested_at="2026-03-30 11:00:01", merchant_id=f"M{i % 2}") for i in range(6)]
    enriched = curated.tiered(raw_rows(spark, rows))
    got = {r.table_name: r.null_rows for r in quality.check_not_null(raw_rows(spark, rows), enriched).collect()
           if r.table_name in ("hourly", "daily")}
    hourly_nulls = curated.hourly_rollup(enriched).filter(F.col("event_hour").isNull()).count()
    daily_nulls = curated.daily_rollup(enriched).filter(F.col("event_date").isNull()).count()
    assert got == {"hourly": hourly_nulls, "daily": daily_nulls} == {"hourly": 2, "daily": 1}
