"""Hand-worked expectations of the whole-history queries; all events are made up for the tests."""

import datetime as dt

from authlytics.operators import dedup, history, serving
from authlytics.operators.dedup import BUSINESS_KEY, mark_repeated
from authlytics.plans import schedule
from authlytics.sources.publish import published_versions
from conftest import raw_rows, ts

AS_OF = "2026-03-31 00:00:00"
D = "2026-03-30 "


def event(name, at, landed=None, **fields):
    return dict(event_id=name, event_ts=D + at, ingested_at=D + (landed or at), **fields)


def test_event_history_tells_corrections_and_delay(spark):
    raw = raw_rows(spark, [
        event("a", "10:00:00", "10:00:05", auth_status="DECLINED", decline_code="DO_NOT_HONOR"),
        event("a", "10:00:02", "10:01:00", auth_status="APPROVED"),
        event("a", "10:00:02", "10:01:00", auth_status="APPROVED"),
        event("b", "10:00:09", "10:00:07"),
    ])
    a, b = sorted(history.event_history(raw, AS_OF).collect(), key=lambda r: r.event_id)
    assert (a.auth_status, a.first_status, a.outcome_changed, a.copies, a.landing_delay_seconds) == ("APPROVED", "DECLINED", True, 3, 3)
    assert (a.first_ingested_at, a.last_ingested_at) == (ts(D + "10:00:05"), ts(D + "10:01:00"))
    assert (b.copies, b.outcome_changed, b.landing_delay_seconds) == (1, False, -2)


def test_decline_features_count_only_the_hour_before(spark):
    raw = raw_rows(spark, [
        event("a", "09:30:00", auth_status="DECLINED", amount="10.00", payment_id="P1"),
        event("b", "10:30:00", amount="30.00", payment_id="P1"),  # exactly an hour later: a still counts
        event("c", "10:30:00", amount="50.00", payment_id="P2"),  # the same moment as b: neither counts for the other
        event("d", "10:30:01", merchant_id="M0002", payment_id="P1"),
        event("e", "12:00:00", payment_id="P1"),
    ])
    rows = {r.event_id: r for r in history.decline_features(raw, AS_OF).collect()}
    got = {k: (r.issuer_events, r.issuer_decline_rate, r.merchant_events, r.merchant_avg_amount, r.prior_attempts) for k, r in rows.items()}
    assert got == {
        "a": (0, None, 0, None, 0),
        "b": (1, 100.0, 1, 10.0, 1),
        "c": (1, 100.0, 1, 10.0, 0),
        "d": (2, 0.0, 0, None, 2),
        "e": (0, None, 0, None, 3),
    }


def test_events_without_copies_or_retries_are_not_shuffled_whole(spark):
    raw = raw_rows(spark, [
        event("once", "10:00:00", payment_id="P1"),
        event("twice", "10:00:01", payment_id="P2"), event("twice", "10:00:01", "10:05:00", payment_id="P2", amount="20.00"),
        event("first", "10:00:02", payment_id="P3"), event("retry", "10:00:03", payment_id="P3"),
        event(None, "10:00:04", payment_id=None), event(None, "10:00:04", "10:06:00", payment_id=None, amount="30.00"),
    ])
    assert {r.event_id for r in mark_repeated(raw, BUSINESS_KEY, "copied").where("copied").collect()} == {"twice", None}
    assert {r.event_id for r in mark_repeated(raw, ["env", "payment_id"], "retried").where("retried").collect()} == {"twice", "first", "retry", None}
    rows = {r.event_id: (float(r.amount), r.prior_attempts) for r in history.decline_features(raw, AS_OF).collect()}
    assert rows == {"once": (10, 0), "twice": (20, 0), "first": (10, 0), "retry": (10, 1), None: (30, 0)}


def test_a_refresh_looks_for_the_latest_copy_only_among_copies(spark, monkeypatch):
    raw = raw_rows(spark, [event(f"e{i}", "23:30:00") for i in range(50)] + [event("e7", "23:30:00", "23:40:00", amount="20.00")])
    compared, latest_copy = [], dedup.latest_copy
    monkeypatch.setattr(dedup, "latest_copy", lambda df, *rest: compared.append(df.count()) or latest_copy(df, *rest))
    found = serving.event_search(raw, AS_OF)
    assert compared == [2]
    assert found.count() == 50 and [float(r.amount) for r in found.where("event_id = 'e7'").collect()] == [20]


def test_many_repeated_keys_share_few_marks(spark, monkeypatch):
    monkeypatch.setattr(dedup, "MARKED_WORDS", 2)
    raw = raw_rows(spark, [event(f"e{i}", "10:00:00", f"10:0{copy}:00", amount=f"{copy}.00") for i in range(300) for copy in range(1 + i % 3)])
    marked = mark_repeated(raw, BUSINESS_KEY, "copied")
    assert marked.count() == 600 and marked.where("not copied").groupBy("event_id").count().where("count > 1").count() == 0
    assert sorted(map(tuple, dedup.latest_copy(raw, in_place=True).select("event_id", "amount").collect())) == sorted(
        map(tuple, dedup.latest_copy(raw).select("event_id", "amount").collect()))


def test_incident_episodes_join_adjacent_buckets(spark):
    declined = dict(auth_status="DECLINED", decline_code="ISSUER_UNAVAILABLE")
    buckets = [("10:00", {}), ("10:05", declined), ("10:10", declined), ("10:15", {}), ("10:20", declined), ("10:25", {})]
    raw = raw_rows(spark, [event(f"{at}-{i}", f"{at}:{i:02d}", **fields) for at, fields in buckets for i in range(4)])
    found = history.incident_episodes(raw, AS_OF, min_events=4).where("dimension = 'region'").orderBy("started_at").collect()
    assert [(r.kind, r.started_at, r.ended_at, r.events, r.declines, r.decline_rate, r.top_decline_code) for r in found] == [
        ("DECLINES", ts(D + "10:05:00"), ts(D + "10:15:00"), 8, 8, 100.0, "ISSUER_UNAVAILABLE"),
        ("DECLINES", ts(D + "10:20:00"), ts(D + "10:25:00"), 4, 4, 100.0, "ISSUER_UNAVAILABLE"),
    ]


def test_schedule_refreshes_while_nothing_lands_and_bounds_versions(spark, data_root, tmp_path):
    end = dt.datetime(2026, 3, 2, 0, 0)
    minutes = schedule.simulated_minutes(end - dt.timedelta(minutes=4), end)
    log = list(schedule.refresh_by_clock(spark, minutes, f"{data_root}/sf0.001", str(tmp_path), keep=2))
    assert [m for name, m, *_ in log if name == "minute_metrics"] == [end - dt.timedelta(minutes=i) for i in range(4, -1, -1)]
    assert sum(name == "daily" for name, *_ in log) == 1
    assert len(published_versions(spark, f"{tmp_path}/minute_metrics")) == 2


def test_a_failing_table_is_logged_and_stops_no_other(spark, data_root, tmp_path):
    # Of three refreshes of the search table, the second breaks before anything is built and the third while publishing.
    refresh, seconds, newest = schedule.SCHEDULE["event_search"]
    moments = list(schedule.simulated_minutes("2026-03-01 23:58:00", "2026-03-02 00:00:00"))

    def fragile(spark, data_dir, as_of, **options):
        if as_of == moments[1]:
            raise OSError("no folder")
        table = refresh(spark, data_dir, as_of=as_of, **options)
        return table if as_of == moments[0] else table.select("no_such_column")

    tables = {"event_search": (fragile, seconds, newest), "minute_metrics": schedule.SCHEDULE["minute_metrics"]}
    log = spark.read.parquet(schedule.keep_fresh(spark, f"{data_root}/sf0.001", str(tmp_path), moments, tables))
    found = {(r.table_name, r.due_at): r for r in log.collect()}
    assert len(found) == 6 and all(found["minute_metrics", m].state == "SUCCEEDED" and found["minute_metrics", m].served_as_of == m for m in moments)
    searched = [found["event_search", m] for m in moments]
    assert [r.state for r in searched] == ["SUCCEEDED", "FAILED", "FAILED"]
    assert searched[1].error_message == "no folder" and "no_such_column" in searched[2].error_message
    assert [(r.served_as_of, r.lag_seconds, r.behind) for r in searched] == [(moments[0], 0, False), (moments[0], 60, False), (moments[0], 120, False)]
    assert len(published_versions(spark, f"{tmp_path}/event_search")) == 1
