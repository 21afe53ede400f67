"""Keep the curated tables current from the raw table read as a stream.

* :func:`maintain_enriched` appends tiered rows through Spark's file sink,
  whose log makes the append exactly once across restarts.  The seven-day
  horizon is applied when the table is read (:func:`read_enriched`).
* :class:`RollupRefresher` adds each micro-batch's enriched rows to a store kept in
  buckets of one hour.  It then recomputes the hourly rollup of exactly the
  hours the batch touched and the daily rollup of their days, and of the hour
  and day that the horizon cuts.  Exact percentiles and distinct counts are
  therefore recomputed, never merged from partial results.  All other hours
  and days keep their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlytics.functions.time import minus, ntz, to_datetime
from authlytics.operators import curated
from authlytics.operators.serving import landed_by, since
from authlytics.sources import publish as P
from authlytics.sources.schemas import RAW_SCHEMA
from authlytics.sources.tables import EVENT_DATE
from authlytics.streaming.buckets import BUCKET, BucketedTables, bucket_of

CURATED_DAYS = 7


def maintain_enriched(raw: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Append every raw row, tiered, to the enriched table partitioned by event date."""
    rows = curated.tiered(raw).withColumn(EVENT_DATE, F.to_date("event_ts"))
    return (rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
            .partitionBy(EVENT_DATE).outputMode("append").trigger(**(trigger or {"availableNow": True})).start())


def read_enriched(spark: SparkSession, path: str, as_of, days: float = CURATED_DAYS) -> DataFrame:
    """The enriched table as of ``as_of``: rows landed by then inside the horizon."""
    rows = spark.read.parquet(path)
    return since(landed_by(rows, as_of), minus(as_of, days=days)).select(*curated.ENRICHED_COLUMNS)


#: An hour of the store that has grown by more parts than this is written anew.
MOST_PARTS = 16


def hour_of(time) -> F.Column:
    """The number of a zone-less time's hour."""
    return F.timestamp_diff("HOUR", F.expr("TIMESTAMP_NTZ'1970-01-01'"), time).cast("int")


class RollupRefresher:
    """``foreachBatch`` body maintaining the hourly and daily rollups under ``root``."""

    def __init__(self, spark: SparkSession, root: str, until=None, days: float = CURATED_DAYS):
        self.spark, self.tables = spark, BucketedTables(spark, root)
        self.until = to_datetime(until) if until is not None else None
        self.days = days
        self.enriched = curated.tiered(spark.createDataFrame([], RAW_SCHEMA)).schema

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        version = f"{epoch_id:012d}"
        enriched = curated.tiered(batch.select(*RAW_SCHEMA.names)).persist()
        try:
            newest = enriched.agg(F.max("ingested_at")).first()[0]
            if newest is None:
                return  # no new rows: nothing to land or rebuild
            _, note = self.tables.newest(before=version)
            newest = newest if self.until is None else min(newest, self.until)
            clock = max(c for c in (note["clock"] and to_datetime(note["clock"]), newest) if c is not None)
            self._advance(version, note, enriched, clock)
        finally:
            enriched.unpersist()

    def refresh(self, refresh_at) -> str:
        """Republish at ``refresh_at``: drop what left the horizon, recompute the hour and day that it cuts."""
        previous, note = self.tables.newest()
        refresh_at = to_datetime(refresh_at)
        if note["clock"] is not None and refresh_at < to_datetime(note["clock"]):
            raise ValueError(f"cannot refresh at {refresh_at}: rows landed up to {note['clock']} were already merged")
        version = P.refresh_version(previous)
        self._advance(version, note, self.spark.createDataFrame([], self.enriched), refresh_at)
        return version

    def _advance(self, version: str, note: dict, rows: DataFrame, clock) -> None:
        """Store rows that have landed by ``clock`` and rebuild the hours and days that they change."""
        start = minus(clock, days=self.days)
        cut = int((start - to_datetime("1970-01-01")).total_seconds() // 3600)
        rows = rows.unionByName(self.tables.read(note, "waiting", self.enriched))
        waiting = self.tables.write(version, "waiting", rows.filter(F.col("ingested_at") > ntz(clock)).withColumn(BUCKET, F.lit(0)))
        rows = since(landed_by(rows, clock), start).withColumn(BUCKET, hour_of(F.col("event_ts")))
        touched = {r[BUCKET] for r in rows.select(BUCKET).distinct().collect()}  # at most the hours of the horizon

        parts = {part: folder for part, folder in note["folders"].get("enriched", {}).items() if bucket_of(part) >= cut}
        held = [bucket_of(part) for part in parts]
        many = {hour for hour in touched if held.count(hour) >= MOST_PARTS}
        if many:
            rows = rows.unionByName(self.tables.read(note, "enriched", self.enriched, many).withColumn(BUCKET, hour_of(F.col("event_ts"))))
        added = self.tables.write(version, "enriched", rows) if touched else {}
        parts = {part: folder for part, folder in parts.items() if bucket_of(part) not in many}
        folders = {"waiting": waiting, "enriched": parts | {f"{hour}.{version}": folder for hour, folder in added.items()}}

        days = {hour // 24 for hour in touched | {cut}}
        stored = {"folders": folders}
        for name, changed, hours, build, time, width in (
            ("hourly", touched | {cut}, touched | {cut}, curated.hourly_rollup, "event_hour", 1),
            ("daily", days, {24 * day + hour for day in days for hour in range(24)}, curated.daily_rollup, "event_date", 24),
        ):
            table = build(since(self.tables.read(stored, "enriched", self.enriched, hours), start))
            bucket = F.floor(hour_of(F.col(time).cast("timestamp_ntz")) / width).cast("int")
            written = self.tables.write(version, name, table.withColumn(BUCKET, bucket))
            kept = {b: f for b, f in note["folders"].get(name, {}).items() if int(b) >= cut // width and int(b) not in changed}
            folders[name] = kept | written
        self.tables.publish(version, {"clock": clock.isoformat(sep=" "), "folders": folders})

    def table(self, name: str) -> DataFrame:
        """The published ``hourly`` or ``daily`` rollup."""
        build = curated.hourly_rollup if name == "hourly" else curated.daily_rollup
        return self.tables.read(self.tables.newest()[1], name, build(self.spark.createDataFrame([], self.enriched)).schema)


def maintain_rollups(raw: DataFrame, root: str, checkpoint: str, until=None, trigger: dict | None = None):
    refresher = RollupRefresher(raw.sparkSession, root, until)
    query = (raw.writeStream.foreachBatch(refresher.process).option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
    return query, refresher
