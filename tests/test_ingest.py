"""Message validation, quarantine reasons, the landing law and JSON round trips."""

import datetime as dt
import decimal
import json

from pyspark.sql import functions as F

from authlytics.plans.ingest import ingest_batch
from authlytics.sources import messages as MS
from authlytics.sources.schemas import EVENT_FIELDS
from authlytics.sources.tables import read_landed

# A made-up, valid authorization message.
GOOD = {
    "env": "prod", "event_ts": "2026-03-02T01:02:03+02:00", "event_id": "e-1", "payment_id": "PAY-00000000ABCD",
    "merchant_id": "M000001", "merchant_name": "Café Ünïcode", "region": "EU", "country": "DE",
    "card_brand": "VISA", "issuer_bin": "411111", "payment_method": "CREDIT", "amount": 12.345, "currency": "USD",
    "auth_status": "APPROVED", "decline_code": None, "auth_latency_ms": 99.5,
}


def messages(spark, values):
    rows = [(None, v, "payments.auth", 3, 100 + i, dt.datetime(2026, 3, 2)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long, "
                                       "timestamp timestamp")


def reasons_of(spark, values):
    parsed = MS.parse(messages(spark, values)).orderBy("offset")
    return [r.reasons for r in parsed.select("reasons").collect()]


def with_(**changes):
    body = dict(GOOD)
    for k, v in changes.items():
        if v is ...:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


def test_conversions(spark):
    parsed = MS.parse(messages(spark, [json.dumps(GOOD)]))
    row = MS.landed_rows(parsed).first()
    assert row.event_ts == dt.datetime(2026, 3, 1, 23, 2, 3)
    assert row.amount == decimal.Decimal("12.35")
    assert row.auth_latency_ms == 100
    assert row.merchant_name == "Café Ünïcode"
    assert (row.source_topic, row.source_partition, row.source_offset) == ("payments.auth", 3, 100)
    assert row.headers is None and row.payload is None and row.ingested_at is not None


def test_unparsable_values(spark):
    # deliberately broken message bodies, made up for the test
    got = reasons_of(spark, ["{bad", "[1]", None, "", "null", '"ok"', '{"env": "prod"'])
    assert got == [["unparsable"]] * 7


def test_lenient_json_and_incomplete_times_are_refused(spark):
    # deliberately broken message bodies, made up for the test
    good = json.dumps(GOOD)
    broken = [good + " tail", good + good, f"{good},{good}", good.replace('"', "'"), good.replace("VISA", "VI\nSA")]
    assert reasons_of(spark, broken) == [["unparsable"]] * len(broken)
    times = ["12:30:00", "2026", 2026, "2026-03-02"]
    assert reasons_of(spark, [with_(event_ts=t) for t in times]) == [["bad_value:event_ts"]] * len(times)


def test_field_reasons(spark):
    got = reasons_of(spark, [
        "{}",
        with_(event_id=...),
        with_(country="DEUTS"),
        with_(amount="12345678901.00"),
        with_(auth_latency_ms="fast"),
        with_(event_ts="yesterday"),
        with_(env=None, decline_code="X" * 33),
        with_(extra={"nested": [1, 2, 3]}),
        json.dumps({**{k: v for k, v in GOOD.items() if k != "event_id"}, "EVENT_ID": "e-1"}),
        with_(amount="7.5", auth_latency_ms="120"),
    ])
    assert got[0] == sorted(f"missing:{f}" for f in MS.REQUIRED_FIELDS)
    assert got[1] == ["missing:event_id"]
    assert got[2] == ["too_long:country"]
    assert got[3] == ["bad_value:amount"]
    assert got[4] == ["bad_value:auth_latency_ms"]
    assert got[5] == ["bad_value:event_ts"]
    assert got[6] == ["missing:env", "too_long:decline_code"]
    assert got[7] == []
    assert got[8] == ["missing:event_id"]
    assert got[9] == []


def test_raw_rows_round_trip_through_json(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/auth_raw.parquet")
    valid = raw.filter(F.length("country") <= 4)
    body = F.to_json(F.struct(*[F.date_format("event_ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("event_ts")
                                if f == "event_ts" else F.col(f) for f in EVENT_FIELDS]))
    msgs = valid.select(F.lit(None).cast("string").alias("key"), body.alias("value"),
                        F.lit("payments.auth").alias("topic"), F.lit(0).alias("partition"),
                        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"))
    landed = MS.landed_rows(MS.parse(msgs)).select(*EVENT_FIELDS)
    assert sorted(map(tuple, landed.collect())) == sorted(map(tuple, valid.select(*EVENT_FIELDS).collect()))


def _keys(df):
    return sorted(map(tuple, df.collect()))


def test_landed_plus_quarantined_is_the_input(spark, data_root):
    msgs = MS.auth_records(spark.read.parquet(f"{data_root}/sf0.01/auth_messages.parquet"))
    parsed = MS.parse(msgs)
    good = MS.landed_rows(parsed).select(F.col("source_topic").alias("topic"), F.col("source_partition").alias("p"),
                                         F.col("source_offset").alias("o"))
    bad = MS.quarantined_rows(parsed).select("topic", F.col("partition").alias("p"), F.col("offset").alias("o"))
    assert _keys(good.unionByName(bad)) == _keys(msgs.select("topic", F.col("partition").alias("p"),
                                                            F.col("offset").alias("o")))
    assert bad.count() > 0


def test_batch_ingest_appends_every_time(spark, data_root, tmp_path):
    msgs = spark.read.parquet(f"{data_root}/sf0.001/auth_messages.parquet")
    raw, quarantine = str(tmp_path / "raw"), str(tmp_path / "quarantine")
    ingest_batch(spark, msgs, raw, quarantine)
    once = read_landed(spark, raw).count()
    ingest_batch(spark, msgs, raw, quarantine)
    landed = read_landed(spark, raw)
    assert landed.count() == 2 * once
    copies = landed.groupBy("source_topic", "source_partition", "source_offset").count()
    assert {r["count"] for r in copies.collect()} == {2}
    assert once + read_landed(spark, quarantine).count() // 2 == MS.auth_records(msgs).count()


def test_routing_keeps_every_record(spark, data_root):
    from authlytics.operators.routing import route_topics
    msgs = spark.read.parquet(f"{data_root}/sf0.01/auth_messages.parquet")
    routes = spark.read.parquet(f"{data_root}/sf0.01/topic_routes.parquet")
    routed = route_topics(msgs, routes)
    assert routed.count() == msgs.count()
    unrouted = {r.topic for r in routed.filter(F.col("target_table").isNull()).select("topic").distinct().collect()}
    assert unrouted == {"payments.auth.sandbox"}


def test_unrouted_records_are_kept_whole_for_each_run(spark, data_root, tmp_path):
    from authlytics.plans.ingest import route_topics
    from authlytics.sources.tables import INGEST_BATCH

    aside, messages = str(tmp_path / "unrouted"), spark.read.parquet(f"{data_root}/sf0.001/auth_messages.parquet")
    for _ in range(2):
        route_topics(spark, f"{data_root}/sf0.001", aside)
    kept = read_landed(spark, aside)
    assert kept.select(INGEST_BATCH).distinct().count() == 2
    expected = messages.filter("topic = 'payments.auth.sandbox'")
    for (run,) in kept.select(INGEST_BATCH).distinct().collect():
        found = kept.filter(F.col(INGEST_BATCH) == run).select(*messages.columns)
        assert found.exceptAll(expected).count() == 0 and found.count() == expected.count() > 0


def test_fail_mode_writes_nothing(spark, tmp_path):
    msgs = messages(spark, [json.dumps(GOOD), "{bad"])
    raw, quarantine = str(tmp_path / "raw"), str(tmp_path / "quarantine")
    try:
        ingest_batch(spark, msgs, raw, quarantine, on_error="fail")
        raised = False
    except ValueError as exc:
        raised = "unparsable" in str(exc)
    assert raised
    assert not (tmp_path / "raw").exists()


def test_reaggregating_a_rollup_equals_the_direct_aggregate(spark, data_root):
    from authlytics.operators import curated, serving
    from authlytics.operators.trends import reaggregate
    raw = spark.read.parquet(f"{data_root}/sf0.01/auth_raw.parquet")
    as_of = "2026-03-02 00:00:00"
    events = serving.latest_in_horizon(raw, as_of, hours=2)
    via_rollup = reaggregate(serving.minute_rollup(events), "region")
    direct = reaggregate(curated.hourly_rollup(curated.tiered(events)), "region")
    assert sorted(map(tuple, via_rollup.collect())) == sorted(map(tuple, direct.collect()))
