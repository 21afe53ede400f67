"""Property tests on generated copies of events (all values made up)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from authlytics.functions.time import minus
from authlytics.operators import serving
from authlytics.operators.dedup import latest_copy
from authlytics.streaming.serving import STATE_COLUMNS, prune_state
from conftest import raw_rows

BASE = dt.datetime(2026, 3, 30, 9, 0)
AS_OF = dt.datetime(2026, 3, 30, 12, 0)

copy = st.fixed_dictionaries({
    "event_id": st.sampled_from(["a", "b", "c"]),
    "env": st.sampled_from(["prod", "dev"]),
    "event_min": st.integers(0, 180),
    "lag_min": st.integers(0, 60),
    "source_partition": st.one_of(st.none(), st.integers(0, 2)),
    "source_offset": st.one_of(st.none(), st.integers(0, 3)),
    "auth_status": st.sampled_from(["APPROVED", "DECLINED"]),
})


def to_rows(copies):
    rows = []
    for c in copies:
        event_ts = BASE + dt.timedelta(minutes=c["event_min"])
        rows.append(dict(env=c["env"], event_id=c["event_id"], event_ts=event_ts,
                         ingested_at=min(event_ts + dt.timedelta(minutes=c["lag_min"]), AS_OF),
                         source_partition=c["source_partition"], source_offset=c["source_offset"],
                         auth_status=c["auth_status"]))
    return rows


def brute_latest(rows):
    """Latest landing per key; NULL partition and offset lowest.  Returns the winning order keys."""
    best = {}
    for r in rows:
        order = (r["ingested_at"], -1 if r["source_partition"] is None else r["source_partition"],
                 -1 if r["source_offset"] is None else r["source_offset"])
        key = (r["env"], r["event_id"])
        if key not in best or order > best[key]:
            best[key] = order
    return best


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(copy, min_size=1, max_size=12))
def test_latest_copy_matches_brute_force(spark, copies):
    rows = to_rows(copies)
    got = latest_copy(raw_rows(spark, rows)).collect()
    want = brute_latest(rows)
    assert {(r.env, r.event_id) for r in got} == set(want)
    for r in got:
        order = (r.ingested_at, -1 if r.source_partition is None else r.source_partition,
                 -1 if r.source_offset is None else r.source_offset)
        assert order == want[(r.env, r.event_id)]


@SETTINGS
@given(st.lists(copy, min_size=1, max_size=12), st.lists(st.integers(0, 3), min_size=12, max_size=12))
def test_stream_state_gives_the_batch_answer_for_any_batching(spark, copies, batch_of):
    rows = to_rows(copies)
    everything = raw_rows(spark, rows)
    batches = {}
    for i, r in enumerate(rows):
        batches.setdefault(batch_of[i], []).append(r)
    state = raw_rows(spark, []).select(*STATE_COLUMNS)
    clock = None
    for b in sorted(batches):
        part = batches[b]
        clock = max([r["ingested_at"] for r in part] + ([clock] if clock else []))
        state = prune_state(state.unionByName(raw_rows(spark, part).select(*STATE_COLUMNS)), minus(clock, hours=2)).select(*STATE_COLUMNS)
        state = spark.createDataFrame(state.collect(), state.schema)
    cols = ["env", "event_id", "event_ts", "auth_status"]
    streamed = serving.latest_in_horizon(state, AS_OF, hours=2).select(*cols)
    batch = serving.latest_in_horizon(everything, AS_OF, hours=2).select(*cols)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), min_size=0, max_size=8)
event = st.fixed_dictionaries({
    "env": st.sampled_from(["prod", "dev", "preprod"]),
    "event_ts": st.datetimes(min_value=dt.datetime(2020, 1, 1), max_value=dt.datetime(2030, 1, 1)),
    "event_id": text.filter(bool), "payment_id": text.filter(bool), "merchant_id": text.filter(bool),
    "merchant_name": st.one_of(st.none(), text), "region": st.sampled_from(["NA", "EU"]),
    "country": st.text(max_size=4), "card_brand": st.just("VISA"), "issuer_bin": st.text(max_size=8),
    "payment_method": st.just("DEBIT"), "amount_cents": st.integers(0, 10 ** 11),
    "currency": st.just("USD"), "auth_status": st.just("APPROVED"), "decline_code": st.one_of(st.none(), text),
    "latency_tenths": st.integers(0, 60000),
})


@SETTINGS
@given(st.lists(event, min_size=1, max_size=8))
def test_generated_events_round_trip_through_json(spark, events):
    import decimal
    import json
    from authlytics.sources import messages as MS
    values = []
    for e in events:
        body = {k: v for k, v in e.items() if k not in ("amount_cents", "latency_tenths")}
        body["event_ts"] = e["event_ts"].isoformat() + "Z"
        body["amount"] = f"{decimal.Decimal(e['amount_cents']) / 100:.2f}"
        body["auth_latency_ms"] = e["latency_tenths"] / 10
        values.append((json.dumps(body, ensure_ascii=bool(e["latency_tenths"] % 2)),))
    msgs = spark.createDataFrame(values, "value string").selectExpr(
        "CAST(NULL AS STRING) AS key", "value", "'payments.auth' AS topic", "0 AS partition",
        "CAST(monotonically_increasing_id() AS BIGINT) AS offset", "current_timestamp() AS timestamp")
    landed = MS.landed_rows(MS.parse(msgs)).collect()
    assert len(landed) == len(events)
    got = sorted(((r.event_id, r.merchant_name, r.country, r.event_ts, r.amount, r.auth_latency_ms) for r in landed),
                 key=repr)
    want = sorted(((e["event_id"], e["merchant_name"], e["country"], e["event_ts"],
                    decimal.Decimal(e["amount_cents"]) / 100,
                    int(decimal.Decimal(e["latency_tenths"]) / 10 + decimal.Decimal("0.5"))) for e in events), key=repr)
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 40)), min_size=1, max_size=40),
       st.integers(1, 16), st.integers(1, 5))
def test_offset_gaps_match_a_plain_scan(spark, lineage, offset_range, repeat_chunk):
    from authlytics.operators.monitor import offset_gaps
    rows = [dict(event_id=f"g{i}", event_ts="2026-03-30 11:00:00", ingested_at="2026-03-30 11:00:01",
                 source_partition=p, source_offset=o) for i, (p, o) in enumerate(lineage)]
    want = []
    for part in sorted({p for p, _ in lineage}):
        offsets = sorted(o for p, o in lineage if p == part)
        for prev, cur in zip(offsets, offsets[1:]):
            if cur != prev + 1:
                want.append((part, cur, prev, cur - prev - 1))
    got = offset_gaps(raw_rows(spark, rows), offset_range=offset_range, repeat_chunk=repeat_chunk)
    assert sorted((r.source_partition, r.source_offset, r.previous_offset, r.missing) for r in got.collect()) == \
        sorted(want)
