"""The listed landing table: appends, compaction and reads that open few files."""

import pytest

from authlytics.plans.compaction import days_held
from authlytics.plans.monitoring import ingest_heartbeat, ingest_rate, latest_ingested
from authlytics.sources import landing
from authlytics.sources.landing import LandingTable
from conftest import raw_rows

AS_OF = "2026-03-10 12:00:00"


def batch(spark, first: int, day: str, landed: str, n: int = 3):
    """Made-up rows of one event date that landed at one moment, one of them twice."""
    rows = [dict(event_id=f"e{first + i}", event_ts=f"{day} 10:00:0{i}", ingested_at=landed, source_offset=first + i) for i in range(n)]
    return raw_rows(spark, rows + rows[:1]).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    """Two days of small files, a late row among them, and a day that isn't finished."""
    made = LandingTable(spark, str(tmp_path / "raw"))
    for i, (day, landed) in enumerate([
        ("2026-03-01", "2026-03-01 10:01:00"), ("2026-03-01", "2026-03-01 10:02:00"), ("2026-03-02", "2026-03-02 10:01:00"),
        ("2026-03-01", "2026-03-02 10:02:00"), ("2026-03-02", "2026-03-02 10:03:00"), ("2026-03-10", "2026-03-10 11:00:00"),
        ("2026-03-10", "2026-03-10 11:57:00"), ("2026-03-10", "2026-03-10 11:59:50"),
    ]):
        made.append(batch(spark, 10 * i, day, landed))
    return made


def contents(table):
    return sorted(map(repr, table.read().collect()))


def files_by_day(table):
    return {r.event_date.isoformat()[:10]: (r.rows, r.finished, r.files) for r in days_held(table, AS_OF).collect()}


def test_compaction_keeps_every_row_in_one_file_for_each_finished_day(spark, table):
    before = contents(table)
    assert files_by_day(table) == {"2026-03-01": (12, True, 3), "2026-03-02": (8, True, 2), "2026-03-10": (12, False, 3)}
    reader = table.read()  # planned before the swap
    table.compact(AS_OF)
    assert sorted(map(repr, reader.collect())) == before == contents(table)
    table.remove_replaced()
    assert contents(LandingTable(spark, table.root)) == before
    compacted = {"2026-03-01": (12, True, 1), "2026-03-02": (8, True, 1), "2026-03-10": (12, False, 3)}
    assert files_by_day(table) == compacted
    listed = sorted(table.files().collect())
    table.compact(AS_OF)
    assert sorted(table.files().collect()) == listed

    table.append(batch(spark, 100, "2026-03-01", "2026-03-09 00:00:00"))
    assert files_by_day(table)["2026-03-01"] == (16, True, 2)
    table.compact(AS_OF)
    assert files_by_day(table)["2026-03-01"] == (16, True, 1) and len(contents(table)) == len(before) + 4


def test_large_days_keep_several_files(table, monkeypatch):
    before = contents(table)
    monkeypatch.setattr(landing, "FILE_BYTES", 9000)
    table.compact(AS_OF)
    day = [f for f in table.files().collect() if f.event_date.day == 1]
    assert len(day) <= -(-sum(f.bytes for f in day) // 9000) and contents(table) == before


def test_a_failed_compaction_leaves_the_table_as_it_was(table, monkeypatch):
    before, listed = contents(table), sorted(table.files().collect())
    log = table._logged

    def stop(*entry):
        raise OSError("made up for the test")

    monkeypatch.setattr(table, "_logged", stop)
    with pytest.raises(OSError):
        table.compact(AS_OF)
    monkeypatch.setattr(table, "_logged", log)
    assert contents(table) == before and sorted(table.files().collect()) == listed


def test_a_batch_that_lands_during_a_compaction_stays(spark, table, monkeypatch):
    before, log, late = len(contents(table)), table._logged, []

    def land_first(*entry):
        if not late:
            late.append(LandingTable(spark, table.root))
            late[0].append(batch(spark, 200, "2026-03-02", "2026-03-10 11:59:59"))
        return log(*entry)

    monkeypatch.setattr(table, "_logged", land_first)
    table.compact(AS_OF)
    assert len(contents(table)) == before + 4 and files_by_day(table)["2026-03-02"][0] == 12


def test_of_two_compactions_at_once_one_fails(spark, table, monkeypatch):
    before, log, other = contents(table), table._logged, []

    def compact_first(*entry):
        if not other:
            other.append(LandingTable(spark, table.root))
            other[0].compact(AS_OF)
        return log(*entry)

    monkeypatch.setattr(table, "_logged", compact_first)
    with pytest.raises(RuntimeError):
        table.compact(AS_OF)
    assert contents(table) == before and files_by_day(table)["2026-03-01"][2] == 1


def test_questions_about_recent_rows_open_recent_files(spark, table):
    recent = table.read("2026-03-10 11:55:00", AS_OF)
    assert len(recent.inputFiles()) == 2 and recent.count() == 8
    assert len(table.newest(3).inputFiles()) == 1
    assert table.newest(1000).count() == 32
    beat = ingest_heartbeat(spark, "", AS_OF, 5, listed_at=table.root).first()
    assert (beat.recent_rows, beat.lag_seconds, beat.healthy) == (8, 10, True)
    assert [r.rows for r in ingest_rate(spark, "", AS_OF, 5, listed_at=table.root).collect()] == [4, 4]
    assert {r.event_id for r in latest_ingested(spark, "", 4, listed_at=table.root).collect()} == {"e70", "e71", "e72"}


def test_an_empty_table(spark, tmp_path):
    table = LandingTable(spark, str(tmp_path / "raw"))
    table.append(raw_rows(spark, []))
    table.compact(AS_OF)
    assert table.read().count() == 0 and table.newest(5).count() == 0 and days_held(table, AS_OF).count() == 0
