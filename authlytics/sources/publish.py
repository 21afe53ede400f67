"""Atomic publishing of table versions on any Hadoop-compatible file system.

A refresh writes every table of a version into a new folder
``<root>/v<version>/<table>`` and, only after all writes succeeded, creates the
marker ``<root>/v<version>/_PUBLISHED``.  Readers take the newest version with a
marker, so they see either the old or the new set of tables, never a mix, and
a failed refresh leaves the previous version published.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

MARKER = "_PUBLISHED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def new_version() -> str:
    """A version name that sorts after every earlier one."""
    return f"{time.time_ns():020d}"


def published_versions(spark: SparkSession, root: str) -> list[str]:
    """Versions under ``root`` that carry the publish marker, oldest first."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    jvm = spark.sparkContext._jvm
    names = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v"):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)):
                names.append(name[1:])
    return sorted(names)


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = published_versions(spark, root)
    return versions[-1] if versions else None


def version_path(root: str, version: str, table: str) -> str:
    return f"{root.rstrip('/')}/v{version}/{table}"


def write_version(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame],
    version: str | None = None,
    partition_by: dict[str, list[str]] | None = None,
) -> str:
    """Write all ``tables`` as one version and publish it atomically; return the version."""
    version = version or new_version()
    partition_by = partition_by or {}
    for name, df in tables.items():
        writer = df.write.mode("overwrite").option("compression", "zstd")
        if partition_by.get(name):
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(version_path(root, version, name))
    mark_published(spark, root, version)
    return version


def refresh_version(previous: str | None) -> str:
    """A name that sorts after ``previous``, a micro-batch or its earlier refresh, and before the next micro-batch.

    A refresh before any micro-batch sorts before the first one.
    """
    return f"{(previous or '').partition('-')[0]}-{new_version()}"


def read_version(spark: SparkSession, root: str, version: str, table: str, schema) -> DataFrame:
    """A table of one version, also when it is empty."""
    return spark.read.schema(schema).parquet(version_path(root, version, table))


def read_published(spark: SparkSession, root: str, table: str, schema=None) -> DataFrame:
    """The table as of the newest published version that holds it."""
    for version in reversed(published_versions(spark, root)):
        if exists(spark, version_path(root, version, table)):
            reader = spark.read.schema(schema) if schema is not None else spark.read
            return reader.parquet(version_path(root, version, table))
    raise FileNotFoundError(f"no published {table} under {root}")


def drop_versions(spark: SparkSession, root: str, versions: list[str]) -> None:
    """Delete versions this process published earlier and no longer serves."""
    for version in versions:
        fs, path = _fs(spark, f"{root.rstrip('/')}/v{version}")
        fs.delete(path, True)


def mark_published(spark: SparkSession, root: str, version: str, note: str = "") -> None:
    """Publish a version whose tables were written under :func:`version_path`.

    ``note`` (small text, such as the refresh clock) is stored in the marker
    itself, so it becomes visible in the same atomic step as the tables.
    """
    folder = f"{root.rstrip('/')}/v{version}"
    fs, marker = _fs(spark, f"{folder}/{MARKER}")
    _, unfinished = _fs(spark, f"{folder}/{MARKER}.{new_version()}")
    out = fs.create(unfinished, True)
    try:
        if note:
            out.write(bytearray(note.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(unfinished, marker) and not fs.exists(marker):
        raise OSError(f"cannot publish {folder}")


def published_note(spark: SparkSession, root: str, version: str) -> str:
    """The note stored when ``version`` was published."""
    fs, marker = _fs(spark, f"{root.rstrip('/')}/v{version}/{MARKER}")
    stream = fs.open(marker)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of ``column`` in the ``column=value`` folders directly under ``path``."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    prefix = f"{column}="
    return sorted(s.getPath().getName()[len(prefix):] for s in fs.listStatus(hpath)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))
