"""The raw landing table as a list of files, with what each holds.

Every batch adds files and one entry to the table's log; compaction swaps the
files of finished days for few large ones with one entry.  Readers go by the log
alone, so they see a change as a whole or not at all.  The list knows the event
date and the landing times of each file, so that questions about recent rows
open recent files only, and questions about the table's size open none.

Layout under ``root``: ``data/<batch>/event_date=<day>/*.parquet``, ``lists/<batch>``
(Parquet, one row for each file) and ``log/<number>`` (JSON, the name of a list).
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authlytics.functions.time import minus, ntz
from authlytics.sources.publish import _fs
from authlytics.sources.schemas import RAW_SCHEMA
from authlytics.sources.tables import EVENT_DATE

FILE_BYTES = 128 << 20
FILES_SCHEMA = f"path string, {EVENT_DATE} date, bytes bigint, rows bigint, first_ingested_at timestamp_ntz, last_ingested_at timestamp_ntz"


class LandingTable:
    """A raw table under ``root``.  Batches may land while it is read or compacted."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType = RAW_SCHEMA):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self._landed_here: set[str] = set()
        self._replaced: list[str] = []

    def append(self, rows: DataFrame) -> None:
        """Land a batch, with one file for each event date and partition; an empty batch changes nothing."""
        batch = self._written(rows.select(*self.schema.names).withColumn(EVENT_DATE, F.to_date("event_ts")))
        if not batch:
            return
        while not self._logged(self._entries()[0] + 1, {"list": batch}):
            pass  # another batch took this number

    def files(self) -> DataFrame:
        """The files that make up the table now: path, event date, bytes, rows, and their first and last landing time."""
        return self._files(self._entries()[1])

    def read(self, landed_from=None, landed_to=None) -> DataFrame:
        """The rows, by default all; with landing times (both included), only files that can hold such rows are opened."""
        files = self.files()
        if landed_from is not None:
            files = files.where(F.col("last_ingested_at") >= ntz(landed_from))
        if landed_to is not None:
            files = files.where(F.col("first_ingested_at") <= ntz(landed_to))
        rows = self._rows(files)
        if landed_from is not None:
            rows = rows.where(F.col("ingested_at") >= ntz(landed_from))
        return rows if landed_to is None else rows.where(F.col("ingested_at") <= ntz(landed_to))

    def newest(self, n: int, landed_to=None) -> DataFrame:
        """Rows landed by ``landed_to``, if given, that include the last ``n`` of them, from few files."""
        whole = self.files()
        if landed_to is not None:
            whole = whole.where(F.col("last_ingested_at") <= ntz(landed_to))
        # Each file holds a row at least, so n files suffice.
        latest = whole.orderBy(F.desc("first_ingested_at")).limit(n).select("first_ingested_at", "rows").collect()
        held = 0
        for file in latest:
            held += file.rows
            if held >= n:
                return self.read(file.first_ingested_at, landed_to)
        return self.read(landed_to=landed_to)

    def compact(self, as_of, settle_days: float = 2) -> None:
        """Rewrite each finished day that has more than one file for each started 128 MB.

        A day is finished ``settle_days`` after its end; rows that land later are
        kept, and the next run takes them in.  One compaction runs at a time: if
        another one has ended meanwhile, this one fails and leaves the table as it is.
        """
        # Rewritten rows may take less space, and then fewer files.
        while self._compacted_once(minus(as_of, days=settle_days + 1)):
            pass

    def remove_replaced(self) -> None:
        """Delete the files that this object has landed and since replaced; call it when no earlier reader is left.

        Files landed by other processes stay: they are in ``data`` but in no current list.
        """
        for path in self._replaced:
            fs, file = _fs(self.spark, f"{self.root}/data/{path}")
            fs.delete(file, False)
        self._replaced = []

    def _compacted_once(self, last_day) -> bool:
        number, lists = self._entries()
        files = self._files(lists).persist()
        written = None
        try:
            days = files.where(F.col(EVENT_DATE) <= ntz(last_day).cast("date")).groupBy(EVENT_DATE)
            days = days.agg(F.count("*").alias("now"), F.greatest(F.lit(1), F.ceil(F.sum("bytes") / FILE_BYTES)).cast("int").alias("files"))
            days = days.where("now > files").select(EVENT_DATE, "files").collect()  # one row for each day
            if not days:
                return False
            old = files.join(F.broadcast(self.spark.createDataFrame(days, f"{EVENT_DATE} date, files int")), EVENT_DATE)
            written = self._written(self._in_files(self._rows(old), {d[EVENT_DATE]: d.files for d in days}))
            new = self._files([written])
            if old.agg(F.sum("rows")).first() != new.agg(F.sum("rows")).first():
                raise RuntimeError("the rewritten files do not hold the rows of the old ones")
            kept = files.join(old.select("path"), "path", "left_anti").select(*files.columns).unionByName(new)
            listed = uuid.uuid4().hex
            kept.coalesce(1).write.parquet(f"{self.root}/lists/{listed}")
            replaced = [r.path for r in old.select("path").collect()]
            entry, last = {"list": listed, "upto": number}, number
            while not self._logged(last + 1, entry):
                last, now = self._entries()
                if lists[0] not in now:
                    raise RuntimeError("another compaction has ended meanwhile")
            written = None
            self._replaced += [path for path in replaced if path.partition("/")[0] in self._landed_here]
            return True
        finally:
            files.unpersist()
            if written:  # the rewritten files are in no list
                fs, folder = _fs(self.spark, f"{self.root}/data/{written}")
                fs.delete(folder, True)

    def _in_files(self, rows: DataFrame, files: dict) -> DataFrame:
        """Deal each day's rows into its number of files, in the order of their event time."""
        first, total = {}, 0
        for day, n in sorted(files.items()):
            first[day], total = (total, n), total + n
        slots = self.spark.createDataFrame([(day, at, n) for day, (at, n) in first.items()], f"{EVENT_DATE} date, first int, files int")
        rows = rows.withColumn(EVENT_DATE, F.to_date("event_ts")).join(F.broadcast(slots), EVENT_DATE)
        place = F.col("first") + F.pmod(F.xxhash64("event_id", "ingested_at", "source_offset"), F.col("files")).cast("int")
        return rows.repartitionById(total, place).drop("first", "files").sortWithinPartitions(EVENT_DATE, "event_ts")

    def _written(self, rows: DataFrame) -> str | None:
        """Write rows and a list of their files; returns the name of both, or None if there are no rows."""
        batch = uuid.uuid4().hex
        folder = f"{self.root}/data/{batch}"
        rows.write.partitionBy(EVENT_DATE).parquet(folder)
        self._landed_here.add(batch)
        stored = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField(EVENT_DATE, T.DateType())])).parquet(folder)
        files = stored.groupBy(F.col("_metadata.file_path").alias("path"), EVENT_DATE).agg(
            F.max("_metadata.file_size").alias("bytes"), F.count("*").alias("rows"),
            F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("last_ingested_at"))
        files = files.withColumn("path", F.substring_index("path", "/data/", -1))
        files.coalesce(1).write.parquet(f"{self.root}/lists/{batch}")
        return None if self._files([batch]).isEmpty() else batch

    def _rows(self, files: DataFrame) -> DataFrame:
        paths = [f"{self.root}/data/{r.path}" for r in files.select("path").collect()]  # Spark plans a scan from such a list
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def _files(self, lists: list[str]) -> DataFrame:
        if not lists:
            return self.spark.createDataFrame([], FILES_SCHEMA)
        return self.spark.read.schema(FILES_SCHEMA).parquet(*(f"{self.root}/lists/{name}" for name in lists))

    def _entries(self) -> tuple[int, list[str]]:
        """The number of the last log entry, and the lists that now count: that of the last compaction first."""
        fs, log = _fs(self.spark, f"{self.root}/log")
        numbers = sorted((int(s.getPath().getName()) for s in fs.listStatus(log)), reverse=True) if fs.exists(log) else []
        later, base, since = {}, [], 0
        for number in numbers:
            if number <= since:
                break
            stream = fs.open(_fs(self.spark, f"{self.root}/log/{number:012d}")[1])
            try:
                text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            if not text.endswith("}"):
                continue  # not written yet, or never finished
            entry = json.loads(text)
            if "upto" not in entry:
                later[number] = entry["list"]
            elif not base:
                base, since = [entry["list"]], entry["upto"]
        return max(numbers, default=0), base + [name for _, name in sorted(later.items())]

    def _logged(self, number: int, entry: dict) -> bool:
        """Add an entry to the log, unless there is one of this number."""
        fs, path = _fs(self.spark, f"{self.root}/log/{number:012d}")
        try:
            out = fs.create(path, False)
        except Exception:
            if fs.exists(path):
                return False
            raise
        try:
            out.write(bytearray(json.dumps(entry).encode()))
        finally:
            out.close()
        return True
