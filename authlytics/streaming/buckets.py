"""Published tables kept in buckets of time, of which a new version rewrites only some.

Each version lists, for every table, the folder that holds each bucket: one that
it has written itself, or one of an earlier version.  The list is stored in the
version's marker, so that all tables change in one step.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlytics.sources import publish as P

#: Partition column of every stored table: the number of the time bucket.
BUCKET = "bucket"
#: Folders that the newest few versions list stay, so that readers can finish.
KEEP_VERSIONS = 3


def bucket_of(part: str) -> int:
    """The bucket that a listed folder belongs to: ``<bucket>``, or ``<bucket>.<version>`` where versions add to a bucket."""
    return int(part.partition(".")[0])


class BucketedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._written: set[str] = set()
        self._listed: list[set[str]] = []

    def newest(self, before: str | None = None) -> tuple[str | None, dict]:
        """The last published version, or the last one before a given name, with its note."""
        versions = [v for v in P.published_versions(self.spark, self.root) if before is None or v < before]
        if not versions:
            return None, {"clock": None, "folders": {}}
        return versions[-1], json.loads(P.published_note(self.spark, self.root, versions[-1]))

    def write(self, version: str, name: str, rows: DataFrame) -> dict[str, str]:
        """Store the rows of some buckets; returns the folders of those that have any."""
        path = P.version_path(self.root, version, name)
        rows.hint("rebalance", F.col(BUCKET)).write.mode("overwrite").partitionBy(BUCKET).parquet(path)
        folders = {b: f"v{version}/{name}/{BUCKET}={b}" for b in P.partition_values(self.spark, path, BUCKET)}
        self._written |= set(folders.values())
        return folders

    def read(self, note: dict, name: str, schema, buckets=None) -> DataFrame:
        """A table as a version lists it, or only some of its buckets."""
        folders = note["folders"].get(name, {})
        paths = [f"{self.root}/{folder}" for part, folder in sorted(folders.items()) if buckets is None or bucket_of(part) in buckets]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def publish(self, version: str, note: dict) -> None:
        """Make a version the current one, and delete folders of this run that no recent version lists."""
        P.mark_published(self.spark, self.root, version, json.dumps(note))
        self._listed = [*self._listed, {f for folders in note["folders"].values() for f in folders.values()}][-KEEP_VERSIONS:]
        stale = self._written - set().union(*self._listed)
        for folder in stale:
            fs, path = P._fs(self.spark, f"{self.root}/{folder}")
            fs.delete(path, True)
        self._written -= stale
