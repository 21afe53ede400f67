"""Data passed between tasks: small tables, and files in the shared working folder."""

from __future__ import annotations

import ctypes
import mmap
import shutil
import tempfile
import uuid
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlytics.session import work_root

#: At most so many rows are sent to every task; more are joined by shuffling.
SENT_ROWS = 1_000_000


def sent_if_small(rows: DataFrame) -> DataFrame:
    """Compute narrow rows once, and mark them for sending to every task if they are few."""
    work_root(rows.sparkSession)
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= SENT_ROWS else rows


def new_folder(spark: SparkSession, name: str) -> str:
    """The address of a folder of its own under the shared working folder; it is made with its first file."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def located(address: str) -> tuple[fs.FileSystem, str]:
    """The store and the path in it that an address such as ``file:/a/b`` or ``s3://a/b`` names."""
    if address.startswith(("/", "file:")):
        return fs.LocalFileSystem(), unquote(urlparse(address).path)
    return fs.FileSystem.from_uri(address)


def mapped(address: str) -> mmap.mmap:
    """A file's content mapped into memory, so that workers of one machine share its pages.

    A file that isn't on a mounted folder is first copied to a nameless local one.
    """
    store, path = located(address)
    if isinstance(store, fs.LocalFileSystem):
        with open(path, "rb") as file:
            return mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    with tempfile.TemporaryFile() as copy:
        with store.open_input_stream(path) as file:
            shutil.copyfileobj(file, copy)
        copy.flush()
        return mmap.mmap(copy.fileno(), 0, access=mmap.ACCESS_READ)


def give_back_memory() -> None:
    """Return freed memory to the system.

    A Python worker outlives its tasks, and would keep what large arrays have
    left behind while other steps need it.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)
