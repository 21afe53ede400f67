"""Hand-worked expectations over eight made-up rows, and edge cases of empty input."""

import pytest

from authlytics.operators import curated, live, monitor, quality, search, serving
from hand_rows import AS_OF, ROWS
from conftest import raw_rows, ts


@pytest.fixture(scope="module")
def raw(spark):
    return raw_rows(spark, ROWS)


@pytest.fixture(scope="module")
def mm(raw):
    return serving.minute_metrics(raw, AS_OF)


@pytest.fixture(scope="module")
def es(raw):
    return serving.event_search(raw, AS_OF)


def test_event_search_keeps_latest_copies_inside_the_hour(es):
    got = sorted((r.env, r.event_id, r.auth_status) for r in es.collect())
    assert got == [("dev", "e1", "APPROVED"), ("prod", "e1", "APPROVED"), ("prod", "e2", "DECLINED"),
                   ("prod", "e3", "TIMEOUT"), ("prod", "e4", "APPROVED"), ("prod", "e5", "DECLINED")]


def test_kpi_summary(mm):
    r = live.kpi_summary(mm, AS_OF, 15).first()
    assert (r.current_events, r.current_approval_rate, r.current_decline_rate) == (4, 50.0, 25.0)
    assert r.current_avg_latency_ms == pytest.approx(362.5)
    assert (r.prev_events, r.prev_approval_rate, r.prev_decline_rate) == (2, 50.0, 50.0)
    assert r.prev_avg_latency_ms == pytest.approx(350.0)
    assert r.last_serve_ts == ts("2026-03-30 11:59:00")


def test_breakdown_by_merchant(mm):
    rows = {r.dimension_value: r for r in live.breakdown(mm, "merchant_id", AS_OF, 15).collect()}
    m1, m2 = rows["M0001"], rows["M0002"]
    assert (m1.rank, m1.events, m1.decline_rate, m1.events_delta) == (1, 3, 0.0, 1)
    assert m1.avg_latency_ms == pytest.approx(383.333, abs=1e-3)
    assert m1.decline_rate_delta == pytest.approx(-50.0)
    assert m1.latency_delta == pytest.approx(33.333, abs=1e-3)
    assert (m2.rank, m2.events, m2.decline_rate, m2.avg_latency_ms) == (2, 1, 100.0, 300.0)
    assert (m2.events_delta, m2.decline_rate_delta, m2.latency_delta) == (1, 100.0, 300.0)


def test_breakdown_rejects_unknown_dimension(mm):
    with pytest.raises(ValueError):
        live.breakdown(mm, "payment_id", AS_OF)


def test_latency_histogram(mm):
    rows = live.latency_histogram(mm, AS_OF, 15).orderBy("bucket_order").collect()
    assert [r.events for r in rows] == [0, 1, 1, 1, 0, 1]
    assert {r.total_events for r in rows} == {4}


def test_latency_percentiles(es):
    r = search.latency_percentiles(es, AS_OF, 15).first()
    assert (r.p50, r.min_ms, r.max_ms, r.sample_size) == (200.0, 50, 1000, 4)
    assert r.p95 == pytest.approx(895.0)
    assert r.p99 == pytest.approx(979.0)


def test_enriched_tiers(raw):
    e = curated.enrich(raw, AS_OF, 7).collect()
    assert len(e) == 8
    tiers = sorted(r.latency_tier for r in e)
    assert tiers == sorted(["FAST"] * 2 + ["NORMAL"] * 2 + ["SLOW"] * 3 + ["CRITICAL"])
    values = sorted(r.value_tier for r in e)
    assert values == sorted(["HIGH"] + ["MEDIUM"] * 2 + ["STANDARD"] * 5)
    assert sorted(r.event_id for r in e if r.is_system_decline) == ["e2", "e3", "e6"]


def test_heartbeat(raw):
    r = monitor.ingest_heartbeat(raw, AS_OF, 5).first()
    assert (r.recent_rows, r.lag_seconds, r.healthy) == (1, 5, True)


def test_unique_event_ids(raw):
    got = {(r.grain, r.env, r.event_id): r.copies for r in quality.check_unique_event_ids(raw).collect()}
    assert got == {("event_id", None, "e1"): 3, ("env_event_id", "prod", "e1"): 2}


def test_bucket_straddling_the_cutoff_counts_as_previous_but_is_a_recent_event(spark):
    raw = raw_rows(spark, [dict(event_id="x", event_ts="2026-03-30 11:45:40", ingested_at="2026-03-30 11:45:41",
                                auth_latency_ms=120)])
    as_of = "2026-03-30 12:00:30"
    k = live.kpi_summary(serving.minute_metrics(raw, as_of), as_of, 15).first()
    assert (k.current_events, k.prev_events) == (None, 1)
    p = search.latency_percentiles(serving.event_search(raw, as_of), as_of, 15).first()
    assert p.sample_size == 1


def test_empty_table(spark):
    raw = raw_rows(spark, [])
    mm = serving.minute_metrics(raw, AS_OF)
    k = live.kpi_summary(mm, AS_OF).collect()
    assert len(k) == 1 and all(v is None for v in k[0])
    assert [r.events for r in live.latency_histogram(mm, AS_OF).collect()] == [0] * 6
    opts = live.filter_options(mm, AS_OF).collect()
    assert len(opts) == 1 and all(v == [] for v in opts[0])
    assert live.volume_timeseries(mm, AS_OF).count() == 0
    assert live.breakdown(mm, "region", AS_OF).count() == 0


def test_correction_moves_an_event_between_minutes(spark):
    raw = raw_rows(spark, [
        dict(event_id="c", event_ts="2026-03-30 11:50:10", ingested_at="2026-03-30 11:50:11", merchant_id="M1"),
        dict(event_id="c", event_ts="2026-03-30 11:52:10", ingested_at="2026-03-30 11:53:00", merchant_id="M2",
             auth_status="DECLINED"),
    ])
    rows = serving.minute_metrics(raw, AS_OF).collect()
    assert [(r.event_minute, r.merchant_id, r.event_count, r.decline_count) for r in rows] == [
        (ts("2026-03-30 11:52:00"), "M2", 1, 1)]


def test_replay_sees_only_rows_landed_at_each_step(spark):
    from authlytics.operators.replay import kpi_summary_replay
    raw = raw_rows(spark, [
        dict(event_id="a", event_ts="2026-03-30 11:50:00", ingested_at="2026-03-30 11:50:01"),
        # a correction landing later: before it lands the event is approved
        dict(event_id="a", event_ts="2026-03-30 11:50:00", ingested_at="2026-03-30 12:10:00",
             auth_status="DECLINED"),
    ])
    got = {r.as_of: r for r in kpi_summary_replay(raw, "2026-03-30 11:45:00", "2026-03-30 12:15:00", 15).collect()}
    assert got[ts("2026-03-30 11:45:00")].current_events is None
    assert got[ts("2026-03-30 12:00:00")].current_approval_rate == 100.0
    assert got[ts("2026-03-30 12:15:00")].prev_decline_rate == 100.0
    for as_of, row in got.items():
        expected = live.kpi_summary(serving.minute_metrics(raw, as_of), as_of).first()
        assert tuple(row)[1:] == tuple(expected)


def test_replay_follows_corrections_that_move_events_in_time(spark):
    """At one-minute steps and a short horizon, made-up copies appear, hide older ones and leave before them."""
    from authlytics.operators.replay import kpi_summary_replay
    clock = lambda m: f"2026-03-30 {10 + m // 60}:{m % 60:02d}:30"
    copies = {
        "later": [(60, 61), (75, 76)], "earlier": [(80, 81), (66, 84), (70, 88)], "again": [(70, 70 + i) for i in range(12)],
        "gaps": [(95, 95), (70, 97), (76, 103)], "future": [(110, 90), (70, 91)],
    }
    raw = raw_rows(spark, [
        dict(event_id=name, event_ts=clock(event), ingested_at=clock(landed), auth_latency_ms=10 * i + 1, auth_status=["APPROVED", "DECLINED"][i % 2])
        for name, rows in copies.items() for i, (event, landed) in enumerate(rows)
    ]).cache()
    got = kpi_summary_replay(raw, "2026-03-30 11:00:00", "2026-03-30 12:10:00", 1, 10, hours=0.5).collect()
    assert len(got) == 71
    for row in got[::3]:
        expected = live.kpi_summary(serving.minute_metrics(raw, row.as_of, hours=0.5), row.as_of, 10).first()
        assert tuple(row)[1:] == tuple(expected), row.as_of
