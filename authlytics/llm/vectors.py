"""Whole-number vectors, and query vectors that every task reads block by block from the shared folder."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import Column
from pyspark.sql import functions as F

from authlytics.llm.files import located

#: Rows that a task holds at a time, and queries that it compares with them at a time.
ROWS, QUERIES = 32_768, 128


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    return F.col(vector).isNotNull() & F.forall(vector, finite)


def whole_numbers(vector: str, scale: int) -> Column:
    """floor(scale * x) of every component, so that inner products are exact."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def matrix(column: pa.ListArray, width: int = 0) -> np.ndarray:
    """One row for each vector; vectors shorter than the longest, or than ``width``, end in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False)
    width = max(width, int(lengths.max(initial=0)))
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two whole-number matrices; vectors may differ in length."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * width
    if largest < 1 << 53:  # then floating-point numbers hold every sum exactly
        return a.astype(float) @ b.astype(float).T
    return a @ b.T


def row_blocks(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Join Arrow batches into blocks of about ROWS rows, each in the order of ``key``."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= ROWS:
            yield pa.Table.from_batches(held).sort_by(key).combine_chunks()
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held).sort_by(key).combine_chunks()


def stored_blocks(folder: str) -> Iterator[pa.RecordBatch]:
    """Read stored queries in their order, QUERIES at a time at most."""
    store, path = located(folder)
    files = ds.dataset(path, format="parquet", filesystem=store)
    for batch in files.to_batches(batch_size=QUERIES, batch_readahead=1, fragment_readahead=1, use_threads=False):
        if len(batch):
            yield batch


def first_of_each(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best entries of each group: the highest scores, and of equal ones the smaller ids."""
    order = np.lexsort((ids, -scores, groups))
    ordered = groups[order]
    rank = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    return order[rank < k]
