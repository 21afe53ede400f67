"""Refreshing the serving and curated tables by the clock, whether or not rows land."""

from __future__ import annotations

import datetime as dt
import time
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlytics import DEFAULT_AS_OF
from authlytics.functions.time import to_datetime
from authlytics.plans import curated, dashboard
from authlytics.plans import sql as Q
from authlytics.session import work_root
from authlytics.sources import publish as P

#: Per table: its refresh, the seconds between refreshes, and the column that tells how new it is.
SCHEDULE = {
    "minute_metrics": (dashboard.refresh_minute_metrics, 60, "event_minute"),
    "event_search": (dashboard.refresh_event_search, 60, "event_ts"),
    "enriched": (curated.refresh_enriched, 300, "event_ts"),
    "hourly": (curated.refresh_hourly_rollup, 1800, "event_hour"),
    "daily": (curated.refresh_daily_rollup, 3600, "event_date"),
}
LOG_SCHEMA = "table_name string, refreshed_at timestamp_ntz, rows bigint, newest timestamp_ntz"
SERVICE_SCHEMA = ("table_name string, due_at timestamp_ntz, state string, error_message string, served_as_of timestamp_ntz, "
                  "rows bigint, lag_seconds bigint, behind boolean")
SCHEDULE_START = "2026-03-01 23:50:00"
#: Refreshes that break in a rehearsal of the service: table, from, until.
OUTAGES = (
    ("event_search", "2026-03-01 23:52:00", "2026-03-01 23:56:00"),
    ("daily", "2026-03-01 23:50:00", "2026-03-01 23:51:00"),
)


def simulated_minutes(start, end) -> Iterator[dt.datetime]:
    """Every minute from ``start`` to ``end``, both included, without waiting."""
    moment = to_datetime(start)
    while moment <= to_datetime(end):
        yield moment
        moment += dt.timedelta(minutes=1)


def real_minutes() -> Iterator[dt.datetime]:
    """The current UTC minute at once and then every further one as it begins, without end.

    Minutes that pass while a refresh runs are skipped.
    """
    minute = int(time.time() // 60)
    while True:
        yield dt.datetime(1970, 1, 1) + dt.timedelta(minutes=minute)
        minute = max(minute + 1, int(time.time() // 60))
        time.sleep(max(0, minute * 60 - time.time()))


class Refresh(NamedTuple):
    """One log row: a refresh that was due, and what readers of the table are served since."""

    table_name: str
    due_at: dt.datetime
    error: str | None
    served_as_of: dt.datetime | None
    rows: int | None
    newest: dt.datetime | None


def refresh_by_clock(spark: SparkSession, moments: Iterable[dt.datetime], data_dir: str, root: str, *,
                     keep: int = 3, schedule: dict | None = None) -> Iterator[Refresh]:
    """Refresh every table that is due at each of ``moments``; yields one log row per refresh.

    Each refresh publishes a new version under ``<root>/<table>``, so readers
    see the old or the new table.  When one fails, the version before stays
    published, the error is logged, and the table is tried again at its next
    moment; all other refreshes go on.  Of the versions written by this run the
    newest ``keep`` stay, which leaves readers that many intervals to finish.
    """
    due: dict[str, dt.datetime] = {}
    written: dict[str, list[str]] = defaultdict(list)
    broken: dict[str, list[str]] = defaultdict(list)
    served: dict[str, tuple] = {}
    for moment in moments:
        for name, (refresh, seconds, newest) in (schedule or SCHEDULE).items():
            if moment < due.get(name, moment):
                continue
            due[name] = moment + dt.timedelta(seconds=seconds)
            folder, version, error = f"{root}/{name}", P.new_version(), None
            try:
                table = refresh(spark, data_dir, as_of=moment, publish_to=folder, version=version)
                served[name] = (moment, *table.agg(F.count(F.lit(1)), F.max(newest)).first())
                written[name].append(version)
                P.drop_versions(spark, folder, written[name][:-keep])
                written[name] = written[name][-keep:]
            except Exception as problem:  # whatever it is, the other tables still need their refreshes
                error = str(problem) or type(problem).__name__
                if version not in written[name]:
                    broken[name].append(version)
            broken[name] = [v for v in broken[name] if not _dropped(spark, folder, v)]
            yield Refresh(name, moment, error, *served.get(name, (None, None, None)))


def _dropped(spark: SparkSession, folder: str, version: str) -> bool:
    """Delete what a failed refresh has left, so that readers keep the version before; it may fail like the refresh."""
    try:
        P.drop_versions(spark, folder, [version])
        return True
    except Exception:
        return False


def run_refresh_schedule(spark: SparkSession, data_dir: str, start=SCHEDULE_START, end=DEFAULT_AS_OF,
                         root: str | None = None) -> DataFrame:
    """Replay the refresh schedule from ``start`` to ``end``; returns the log of its refreshes, which is also stored.

    Fails at the end, with the first error, if any refresh has failed.
    """
    root = root or f"{work_root(spark)}/published/scheduled"
    log = list(refresh_by_clock(spark, simulated_minutes(start, end), data_dir, root))
    stored = f"{root}/refresh_log/{P.new_version()}"
    done = [(r.table_name, r.due_at, r.rows, r.newest) for r in log if r.error is None]
    spark.createDataFrame(done, LOG_SCHEMA).coalesce(1).write.parquet(stored)
    for r in log:
        if r.error is not None:
            raise RuntimeError(f"{r.table_name} at {r.due_at}: {r.error}")
    return spark.read.schema(LOG_SCHEMA).parquet(stored)


def keep_fresh(spark: SparkSession, data_dir: str, root: str, moments: Iterable[dt.datetime] | None = None,
               schedule: dict | None = None) -> str:
    """Refresh all tables as their moments come, and store a log row for each refresh; returns the log's folder.

    By default the moments are those of the real clock, and this never ends.
    A table is ``behind`` when readers are served a version older than two of its intervals.
    """
    schedule = schedule or SCHEDULE
    stored, waiting = f"{root}/service_log/{P.new_version()}", []
    interval = {name: seconds for name, (_, seconds, _) in schedule.items()}

    def store() -> None:
        spark.createDataFrame(waiting, SERVICE_SCHEMA).coalesce(1).write.mode("append").parquet(stored)
        waiting.clear()

    for r in refresh_by_clock(spark, moments if moments is not None else real_minutes(), data_dir, root, schedule=schedule):
        if waiting and waiting[-1][1] != r.due_at:
            store()
        lag = None if r.served_as_of is None else int((r.due_at - r.served_as_of).total_seconds())
        behind = lag is None or lag > 2 * interval[r.table_name]
        waiting.append((r.table_name, r.due_at, "FAILED" if r.error else "SUCCEEDED", r.error, r.served_as_of, r.rows, lag, behind))
    store()
    return stored


def refresh_service(spark: SparkSession, data_dir: str, start=SCHEDULE_START, end=DEFAULT_AS_OF, failures=OUTAGES,
                    root: str | None = None) -> DataFrame:
    """Rehearse the refresh service from ``start`` to ``end`` with broken refreshes; returns its log.

    ``failures`` lists (table, from, until): refreshes of the table due in that span break while they run.
    """
    spans = [(name, to_datetime(since), to_datetime(until)) for name, since, until in failures]

    def breaking(name: str, refresh):
        def run(spark, data_dir, as_of, **options):
            if any(name == table and since <= as_of < until for table, since, until in spans):
                # Fails on the executors, as soon as rows are computed.
                broken = spark.range(1).select(F.raise_error(F.lit(f"rehearsed failure of {name}")).alias("row"))
                P.write_version(spark, options["publish_to"], {name: broken}, options["version"])
            return refresh(spark, data_dir, as_of=as_of, **options)

        return run

    schedule = {name: (breaking(name, refresh), seconds, newest) for name, (refresh, seconds, newest) in SCHEDULE.items()}
    root = root or f"{work_root(spark)}/published/service"
    return spark.read.schema(SERVICE_SCHEMA).parquet(keep_fresh(spark, data_dir, root, simulated_minutes(start, end), schedule))


def _log_sql() -> str:
    tables = {"minute_metrics": Q.minute_metrics, "event_search": Q.event_search, "enriched": Q.enriched,
              "hourly": Q.hourly, "daily": Q.daily}
    parts = []
    for minute, moment in enumerate(simulated_minutes(SCHEDULE_START, DEFAULT_AS_OF)):
        for name, (_, seconds, newest) in SCHEDULE.items():
            if minute * 60 % seconds == 0:
                at = moment.isoformat(sep=" ")
                parts.append(f"SELECT '{name}' AS table_name, {Q.ts(at)} AS refreshed_at, count(*) AS rows, "
                             f"CAST(max({newest}) AS TIMESTAMP) AS newest FROM ({tables[name](at)})")
    return "\nUNION ALL\n".join(parts)


RUN_REFRESH_SCHEDULE_SQL = _log_sql()


def _service_sql() -> str:
    outages = ", ".join(f"('{name}', {Q.ts(since)}, {Q.ts(until)})" for name, since, until in OUTAGES)
    intervals = ", ".join(f"('{name}', {seconds})" for name, (_, seconds, _) in SCHEDULE.items())
    return f"""WITH log AS ({RUN_REFRESH_SCHEDULE_SQL}), outage(name, since, until) AS (VALUES {outages}), every(name, seconds) AS (VALUES {intervals}),
tried AS (
  SELECT log.*, seconds, EXISTS (SELECT 1 FROM outage WHERE name = table_name AND refreshed_at >= since AND refreshed_at < until) AS failed
  FROM log JOIN every ON name = table_name),
served AS (
  SELECT *, max(CASE WHEN NOT failed THEN refreshed_at END) OVER (PARTITION BY table_name ORDER BY refreshed_at) AS served_as_of FROM tried)
SELECT s.table_name, s.refreshed_at AS due_at, CASE WHEN s.failed THEN 'FAILED' ELSE 'SUCCEEDED' END AS state, s.served_as_of, l.rows,
  date_diff('second', s.served_as_of, s.refreshed_at) AS lag_seconds,
  coalesce(date_diff('second', s.served_as_of, s.refreshed_at) > 2 * s.seconds, true) AS behind
FROM served s LEFT JOIN log l ON l.table_name = s.table_name AND l.refreshed_at = s.served_as_of"""


#: All but the error messages.
REFRESH_SERVICE_SQL = _service_sql()
