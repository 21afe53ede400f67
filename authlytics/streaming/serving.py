"""Keep the serving tables current from the raw table read as a stream.

The job keeps, in its own checkpointed state, every copy of an event that
could still be the latest copy inside the horizon: a copy is dropped once a
later-landed copy of the same event has an event time at least as late
(that copy stays inside any horizon the older one is in), and every copy
leaves when its event time falls behind the horizon.  The state is therefore
bounded by the horizon's traffic, and each refresh equals the batch tables at
that moment: a correction that moves an event to another minute or merchant
takes it out of its old bucket, duplicates never count twice, and late rows
inside the horizon count.

State and tables are kept in buckets of one minute of event time.  A copy also
carries the greatest event time among later-landed copies of its event: until
that time is behind the horizon, the later copy hides it.  An index tells in which
minutes an event has copies.  A micro-batch therefore reads and rewrites only the
minutes of its own rows and of earlier copies of the same events, the minute that the
horizon cuts, and those in which a hidden copy comes back.

A version is named after its micro-batch, so a batch re-run after a crash rebuilds
the same version from the same inputs.  Refresh time is the newest landing time seen
(the data clock), so a replay of history behaves like the live run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authlytics.functions.time import minus, ntz, to_datetime
from authlytics.operators import serving
from authlytics.operators.dedup import landing_order, latest_copy
from authlytics.sources import publish as P
from authlytics.sources.schemas import EVENT_FIELDS, RAW_SCHEMA
from authlytics.streaming.buckets import BUCKET, BucketedTables, bucket_of

STATE_COLUMNS = EVENT_FIELDS + ["ingested_at", "source_partition", "source_offset"]
SERVING_HORIZON_HOURS = 2
SEARCH_HORIZON_MINUTES = 60
HIDDEN_UNTIL = "hidden_until"
INDEX_SCHEMA = "event bigint, minute int"


def prune_state(rows: DataFrame, horizon_start) -> DataFrame:
    """Drop copies behind the horizon and copies dominated by a later-landed copy; add ``hidden_until``.

    Copies sharing an event time are reduced to the latest one first, with a
    top-1 per key that Spark also applies before the shuffle, so even an event
    redelivered millions of times reaches the domination window as one row
    per distinct event time.
    """
    later = Window.partitionBy("env", "event_id").orderBy(*landing_order(rows.columns)).rowsBetween(
        Window.unboundedPreceding, -1)
    latest_later_ts = F.max("event_ts").over(later)
    inside = rows.filter(F.col("event_ts") >= ntz(horizon_start))
    return (latest_copy(inside, keys=("env", "event_id", "event_ts"))
            .withColumn(HIDDEN_UNTIL, latest_later_ts)
            .filter(F.col(HIDDEN_UNTIL).isNull() | (F.col(HIDDEN_UNTIL) < F.col("event_ts"))))


def minute_of(time) -> F.Column:
    """The number of a zone-less time's minute."""
    return F.timestamp_diff("MINUTE", F.expr("TIMESTAMP_NTZ'1970-01-01'"), time).cast("int")


def _minute(time) -> int:
    return int((to_datetime(time) - to_datetime("1970-01-01")).total_seconds() // 60)


class ServingRefresher:
    """The ``foreachBatch`` body and the publishing of the serving tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, until=None, hours: float = SERVING_HORIZON_HOURS,
                 minutes: float = SEARCH_HORIZON_MINUTES):
        self.spark, self.tables = spark, BucketedTables(spark, root)
        self.until = to_datetime(until) if until is not None else None
        self.hours, self.minutes = hours, minutes

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        version = f"{epoch_id:012d}"
        rows = batch.select(*STATE_COLUMNS).persist()
        try:
            _, note = self.tables.newest(before=version)
            newest = rows.agg(F.max("ingested_at")).first()[0]
            if newest is None:
                return  # no new rows: the clock and every table stay as published
            newest = newest if self.until is None else min(newest, self.until)
            clock = max(c for c in (note["clock"] and to_datetime(note["clock"]), newest) if c is not None)
            self._advance(version, note, rows, clock)
        finally:
            rows.unpersist()

    def refresh(self, refresh_at) -> str:
        """Republish both tables at ``refresh_at`` (the final or an idle-time refresh).

        ``refresh_at`` may not precede the newest landing already consumed: the
        state no longer holds copies that later landings superseded.
        """
        previous, note = self.tables.newest()
        version, refresh_at = P.refresh_version(previous), to_datetime(refresh_at)
        if note["clock"] is not None and refresh_at < to_datetime(note["clock"]):
            raise ValueError(f"cannot refresh at {refresh_at}: rows landed up to {note['clock']} were already merged")
        self._advance(version, note, self.spark.createDataFrame([], _rows_schema()), refresh_at)
        return version

    def _advance(self, version: str, note: dict, rows: DataFrame, clock) -> None:
        """Merge rows into the minutes they touch and publish all tables as of ``clock``."""
        start, folders = minus(clock, hours=self.hours), {name: dict(f) for name, f in note["folders"].items()}
        rows = rows.unionByName(self.tables.read(note, "waiting", _rows_schema()))
        waiting = rows.filter(F.col("ingested_at") > ntz(clock)).withColumn(BUCKET, F.lit(0))
        folders["waiting"] = self.tables.write(version, "waiting", waiting)
        rows = prune_state(rows.filter(F.col("ingested_at") <= ntz(clock)), start).drop(HIDDEN_UNTIL).persist()
        try:
            names = rows.select(F.xxhash64("env", "event_id").alias("event"), minute_of(F.col("event_ts")).alias("minute"))
            earlier = self.tables.read(note, "index", INDEX_SCHEMA).join(names.select("event").distinct(), "event", "left_semi")
            minutes = names.unionByName(earlier).select("minute").distinct().filter(F.col("minute") >= _minute(start))
            touched = {r.minute for r in minutes.collect()}  # at most the minutes of the horizon
            folders["state"] = {m: f for m, f in folders.get("state", {}).items() if int(m) >= _minute(start)}
            if touched:
                held = self.tables.read(note, "state", _state_schema(), touched)
                again = rows.select("env", "event_id").distinct()
                same = held.join(again, ["env", "event_id"], "left_semi").drop(HIDDEN_UNTIL)
                merged = prune_state(same.unionByName(rows), start).unionByName(held.join(again, ["env", "event_id"], "left_anti"))
                written = self.tables.write(version, "state", merged.withColumn(BUCKET, minute_of(F.col("event_ts"))))
                folders["state"] = {m: f for m, f in folders["state"].items() if int(m) not in touched} | written
                # Each batch adds a part to the index, which goes once its last minute is behind the horizon.
                last = self.tables.write(version, "index", names.withColumn(BUCKET, F.lit(max(touched))))
                parts = {p: f for p, f in folders.get("index", {}).items() if bucket_of(p) >= _minute(start)}
                folders["index"] = parts | {f"{part}.{version}": f for part, f in last.items()}
        finally:
            rows.unpersist()
        note = {"clock": clock.isoformat(sep=" "), "folders": folders, "returns": note.get("returns", {})}
        self._rebuild(version, note, "minute_metrics", touched, start, serving.minute_rollup)
        self._rebuild(version, note, "event_search", touched, minus(clock, minutes=self.minutes), lambda events: events.select(*EVENT_FIELDS))
        self.tables.publish(version, note)

    def _rebuild(self, version: str, note: dict, name: str, touched: set[int], start, build) -> None:
        """Rewrite the minutes of a table that a refresh changes, and drop those behind its horizon."""
        cut = _minute(start)
        held = {m: f for m, f in note["folders"].get(name, {}).items() if int(m) >= cut}
        returns = {m: t for m, t in note["returns"].get(name, {}).items() if int(m) >= cut}
        back = {int(m) for m, time in returns.items() if to_datetime(time) < start}
        changed = {m for m in touched | back | {cut} if m >= cut}
        rows = self.tables.read(note, "state", _state_schema(), changed).filter(F.col("event_ts") >= ntz(start))
        hidden = F.coalesce(F.col(HIDDEN_UNTIL) >= ntz(start), F.lit(False))
        events = rows.filter(~hidden).drop(HIDDEN_UNTIL)
        table = build(events)
        time = "event_minute" if name == "minute_metrics" else "event_ts"
        written = self.tables.write(version, name, table.withColumn(BUCKET, minute_of(F.col(time))))
        next_back = rows.filter(hidden).groupBy(minute_of(F.col("event_ts")).alias("minute")).agg(F.min(HIDDEN_UNTIL).alias("time"))
        note["folders"][name] = {m: f for m, f in held.items() if int(m) not in changed} | written
        note["returns"] = note["returns"] | {
            name: {m: t for m, t in returns.items() if int(m) not in changed} | {str(r.minute): r.time.isoformat(sep=" ") for r in next_back.collect()}}

    def table(self, name: str, as_of=None) -> DataFrame:
        """A published serving table; with ``as_of``, rows behind its horizon then are left out.

        No micro-batch runs while nothing lands, so an idle stream publishes no
        new version; reading with ``as_of`` still expires what left the horizon.
        """
        table = self.tables.read(self.tables.newest()[1], name, self._schema(name))
        if as_of is None:
            return table
        if name == "minute_metrics":
            return table.filter(F.col("event_minute") >= ntz(minus(as_of, hours=self.hours)))
        return table.filter(F.col("event_ts") >= ntz(minus(as_of, minutes=self.minutes)))

    def _schema(self, name: str) -> T.StructType:
        empty = self.spark.createDataFrame([], _rows_schema())
        return (serving.minute_rollup(empty) if name == "minute_metrics" else empty.select(*EVENT_FIELDS)).schema


def _rows_schema() -> T.StructType:
    by_name = {f.name: f for f in RAW_SCHEMA.fields}
    return T.StructType([by_name[c] for c in STATE_COLUMNS])


def _state_schema() -> T.StructType:
    return T.StructType([*_rows_schema().fields, T.StructField(HIDDEN_UNTIL, T.TimestampNTZType())])


def maintain_serving(raw: DataFrame, root: str, checkpoint: str, until=None, trigger: dict | None = None):
    """Start the serving refresh query over a raw-table stream."""
    refresher = ServingRefresher(raw.sparkSession, root, until)
    query = (raw.writeStream.foreachBatch(refresher.process).option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
    return query, refresher
