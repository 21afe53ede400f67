"""Settlement landing, its quarantine, and the reconciliation's verdicts."""

import datetime as dt
import decimal
import json
import shutil

import duckdb
import pytest

from authlytics.operators.settlement import reconcile
from authlytics.plans.settlements import VALID_SETTLEMENTS_SQL, settlement_ingest
from authlytics.sources import messages as MS
from authlytics.sources.schemas import MESSAGE_SCHEMA, ROUTE_SCHEMA, SETTLEMENT_FIELDS
from authlytics.sources.tables import read_landed
from conftest import raw_rows, ts

# A made-up settlement.
GOOD = {"settlement_id": "s-1", "payment_id": "PAY-1", "merchant_id": "M1", "amount": 10.005, "currency": "USD",
        "settled_at": "2026-03-01T12:00:00+02:00"}


def landed_and_quarantined(spark, folder, root):
    landed = settlement_ingest(spark, folder, str(root))
    rows = landed.drop("target_table", "ingested_at").collect()
    assert {r.target_table for r in landed.select("target_table").collect()} == {"settlement_events_raw"}
    return rows, read_landed(spark, f"{root}/quarantine.parquet").collect()


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_every_record_lands_or_is_quarantined(spark, data_root, tmp_path, size):
    folder = f"{data_root}/{size}"
    landed, bad = landed_and_quarantined(spark, folder, tmp_path)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["auth_messages", "settlement_messages"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    assert sorted(map(tuple, landed)) == sorted(con.execute(VALID_SETTLEMENTS_SQL).fetchall())
    records = con.execute("""SELECT topic, partition, "offset" FROM (
        SELECT * FROM settlement_messages UNION ALL SELECT * FROM auth_messages) WHERE topic = 'payments.settlement'""")
    both = [(r.source_topic, r.source_partition, r.source_offset) for r in landed]
    both += [(r.topic, r.partition, r.offset) for r in bad]
    assert bad and sorted(both) == sorted(records.fetchall())


def test_reasons(spark):
    # deliberately broken settlements, made up for the test
    cases = [({}, []), ({"settled_at": "2026-03-01T12:00:00"}, ["bad_value:settled_at"]),
             ({"settled_at": "12:00:00Z"}, ["bad_value:settled_at"]), ({"amount": None}, ["missing:amount"]),
             ({"amount": 1e11}, ["bad_value:amount"]), ({"amount": "7.5"}, []), ({"currency": "EUROS"}, ["too_long:currency"]),
             ({"settled_at": "2026-03-01 12:00:00.5Z"}, [])]
    rows = [(None, json.dumps(GOOD | change), "payments.settlement", 0, i, ts("2026-03-02"))
            for i, (change, _) in enumerate(cases)]
    parsed = MS.parse(spark.createDataFrame(rows, MESSAGE_SCHEMA), SETTLEMENT_FIELDS).orderBy("offset").collect()
    assert [r.reasons for r in parsed] == [expected for _, expected in cases]
    assert parsed[0]._event.amount == decimal.Decimal("10.01")
    assert parsed[0]._event.settled_at == dt.datetime(2026, 3, 1, 10)


def test_nothing_lands_without_a_route(spark, data_root, tmp_path):
    for name in ["auth_messages", "settlement_messages"]:
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", tmp_path)
    spark.createDataFrame([("payments.auth", "auth_events_raw")], ROUTE_SCHEMA).write.parquet(f"{tmp_path}/topic_routes.parquet")
    assert settlement_ingest(spark, str(tmp_path), f"{tmp_path}/landing").count() == 0
    aside = read_landed(spark, f"{tmp_path}/landing/unrouted_settlements.parquet")
    assert aside.count() > 0 and set(MESSAGE_SCHEMA.names) <= set(aside.columns)
    assert not (tmp_path / "landing" / "quarantine.parquet").exists()


def test_verdicts(spark):
    at = "2026-03-01 10:00:00"

    def event(payment, **changes):
        return {"event_id": payment, "payment_id": payment, "event_ts": at, "ingested_at": at} | changes

    raw = raw_rows(spark, [
        event("matched"), event("short"), event("over"), event("pending"),
        event("unsettled", event_ts="2026-02-20 10:00:00"),
        event("corrected"), event("corrected", auth_status="DECLINED", ingested_at="2026-03-01 11:00:00"),
        event("late", ingested_at="2026-03-03 10:00:00"),
    ])
    settled = [("1", "matched", "4.00", 1), ("2", "matched", "6.00", 2), ("3", "short", "9.99", 3),
               ("4", "over", "10.00", 4), ("4", "over", "10.01", 5), ("5", "corrected", "10.00", 6)]
    settlements = spark.createDataFrame(
        [(i, p, "M0001", decimal.Decimal(a), "USD", ts(at), "payments.settlement", 0, o) for i, p, a, o in settled],
        "settlement_id string, payment_id string, merchant_id string, amount decimal(12,2), currency string, "
        "settled_at timestamp_ntz, source_topic string, source_partition int, source_offset bigint")
    got = {r.payment_id: (r.status, str(r.difference), r.settlements)
           for r in reconcile(raw, settlements, "2026-03-02 00:00:00").collect()}
    assert got == {
        "matched": ("MATCHED", "0.00", 2), "short": ("SHORT", "-0.01", 1), "over": ("OVER", "0.01", 1),
        "pending": ("PENDING", "-10.00", 0), "unsettled": ("UNSETTLED", "-10.00", 0),
        "corrected": ("UNAUTHORIZED", "10.00", 1),
    }
