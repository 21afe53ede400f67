"""Exact search for the rows with the highest inner products, in the three phases of the uniform threshold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authlytics.llm.files import new_folder
from authlytics.llm.vectors import first_of_each, matrix, products, row_blocks, stored_blocks, usable, whole_numbers

#: Parts into which a score is split for the uniform threshold.
PARTS = 2
NONE = -(1 << 62)


def top_matches(rows: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for each query: ``query_id``, ``rank``, ``key`` and ``score``.

    Components count as floor(scale * x), so scores are whole numbers and exact;
    of equal scores, the smaller key comes first.  A row is no match of a query
    with its own key.  Rows and queries without a key, or whose vector is null or
    holds a null or non-finite component, take no part; a shorter vector counts as
    filled up with zeros.  Of queries with one key, that with the least vector
    counts; repeated rows are matches of their own.  Other columns are left out.

    1. Every row is looked at, and for each part of the vector, tasks list the k rows
       that score best in it.  The k-th best whole score of the listed rows is the
       cutoff: so many rows reach it, so nothing below it can count.
    2. The cutoffs go to all tasks.  A score is a sum over parts of the vector; a
       row can only reach the cutoff if at least one part reaches its equal share.
       These rows are collected.
    3. Their remaining parts are added up exactly, and those below the cutoff go.

    Queries lie in the shared folder and are read block by block, so that neither
    their number nor that of the rows is bounded by memory.
    """
    whole = lambda table: table.where(F.col(key).isNotNull() & usable(vector)).select(F.col(key).cast("bigint").alias("id"), whole_numbers(vector, scale).alias("vector"))
    rows, folder = whole(rows), new_folder(rows.sparkSession, "search")
    queries = whole(queries).groupBy(F.col("id").alias("query_id")).agg(F.min("vector").alias("vector"))
    queries.write.parquet(f"{folder}/queries")
    queries = rows.sparkSession.read.schema(queries.schema).parquet(f"{folder}/queries")

    listed = rows.mapInArrow(_lists(f"{folder}/queries", k), "query_id bigint, scores array<bigint>")
    best = F.sort_array(F.flatten(F.collect_list("scores")), asc=False)
    cutoffs = listed.groupBy("query_id").agg(F.get(best, F.lit(k - 1)).alias("cutoff"))
    queries.join(cutoffs, "query_id", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(NONE))).write.parquet(f"{folder}/cutoffs")

    found = rows.mapInArrow(_collect(f"{folder}/cutoffs", k), "query_id bigint, id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")


def _others(ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Which of the rows, in the order of their ids, each query may match."""
    return queries[:, None] != ids


def _parts(wanted: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """The scores of all rows with all queries, split into those of each part of the vector."""
    return [products(wanted[:, i::PARTS], vectors[:, i::PARTS]) for i in range(PARTS)]


def _lists(folder: str, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches, "id"):
            ids, vectors = block["id"].to_numpy(), matrix(block["vector"].combine_chunks())
            for part in stored_blocks(folder):
                others, last = _others(ids, part["query_id"].to_numpy()), min(k, len(ids)) - 1
                parts = _parts(matrix(part["vector"]), vectors)
                rows = np.concatenate([np.argpartition(np.where(others, -p, -NONE), last, axis=1)[:, :k] for p in parts], axis=1)
                rows.sort(axis=1)
                scores = sum(np.take_along_axis(p, rows, axis=1) for p in parts).astype(np.int64)
                again = np.diff(rows, axis=1, prepend=-1) == 0  # listed for more than one part
                scores[again | ~np.take_along_axis(others, rows, axis=1)] = NONE
                best = -np.partition(-scores, last, axis=1)[:, :k]
                lists = pa.array([x[x != NONE] for x in best], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part["query_id"], lists], ["query_id", "scores"])

    return run


def _collect(folder: str, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches, "id"):
            ids, vectors = block["id"].to_numpy(), matrix(block["vector"].combine_chunks())
            for part in stored_blocks(folder):
                names, cutoffs, wanted = part["query_id"].to_numpy(), part["cutoff"].to_numpy(), matrix(part["vector"])
                parts = _parts(wanted, vectors)
                enough = np.any([p * PARTS >= cutoffs[:, None] for p in parts], axis=0)
                query, row = np.nonzero(enough & _others(ids, names))
                scores = sum(p[query, row] for p in parts).astype(np.int64)
                high = scores >= cutoffs[query]
                query, row, scores = query[high], row[high], scores[high]
                best = first_of_each(query, scores, ids[row], k)
                yield pa.RecordBatch.from_arrays([pa.array(names[query[best]]), pa.array(ids[row[best]]), pa.array(scores[best])], ["query_id", "id", "score"])

    return run
