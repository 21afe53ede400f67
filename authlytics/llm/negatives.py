"""Hard negatives: rows of other labels that score nearly as high with an anchor as its positives do."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authlytics.llm.files import new_folder
from authlytics.llm.vectors import first_of_each, matrix, products, row_blocks, stored_blocks, usable, whole_numbers

#: Cluster centers are fitted on so many anchors at most; every anchor is then put into a cluster.
FITTED_ANCHORS = 10_000
ANCHORS_PER_CENTER, MOST_CENTERS = 128, 1024
#: A first walk over one row in so many finds scores from which the walk over all rows starts.
AHEAD = 16
LEAST, MOST = -(1 << 62), 1 << 62
#: Added to angles, in radians, far above their rounding errors.
_SLACK = 1e-6


def hard_negatives(
    rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, most_percent: int = 100,
    scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring negatives within reach of the positive's score.

    Scores are inner products with the anchor, of components floor(scale * x); of
    equal scores, the smaller key comes first.  ``anchor`` tells which rows are
    anchors.  An anchor's positives are its best other rows of the same label; a
    positive's negatives are the best rows of other labels whose scores lie
    between ``least_percent`` and ``most_percent`` of the positive's score.
    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``; pairs without a negative have no row.

    Rows whose key, label or vector is null, or whose vector holds a null or
    non-finite component, take no part.  Keys should be unique: repeated rows
    count as rows of their own, but never as positives of an anchor with their
    key, and of anchors with one key that with the least label and vector counts.
    Other columns are left out.

    Anchors are clustered by direction.  Every task sorts its rows once for each
    cluster, by the highest score that the angle to the center allows for any
    member, and each anchor walks that list until no later row can count.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("_anchor", F.coalesce(anchor, F.lit(False))).where(F.col(key).isNotNull() & F.col(label).isNotNull() & usable(vector))
    rows = rows.select(F.col(key).cast("bigint").alias("id"), F.col(label).cast("string").alias("label"), whole_numbers(vector, scale).alias("vector"), "_anchor")
    anchors = rows.where("_anchor").groupBy(F.col("id").alias("anchor")).agg(F.min(F.struct("label", "vector")).alias("row")).select("anchor", "row.*")
    rows, folder = rows.drop("_anchor"), new_folder(spark, "negatives")
    centers = _centers(anchors)
    anchors.mapInArrow(_assign(centers), "anchor bigint, label string, vector array<bigint>, cluster int, angle double").write.parquet(f"{folder}/anchors")
    anchors = spark.read.schema("anchor bigint, label string, vector array<bigint>, cluster int, angle double").parquet(f"{folder}/anchors")
    spread = np.zeros(len(centers))
    for r in anchors.groupBy("cluster").agg(F.max("angle").alias("angle")).collect():  # one row for each center
        spread[r.cluster] = r.angle
    anchors = anchors.drop("angle")

    def best(wanted: DataFrame, n: int, same: bool, name: str) -> DataFrame:
        """The first n rows for each range of scores that an anchor asks for."""
        for step, table in (("ahead", rows.where(F.pmod(F.xxhash64("id"), F.lit(AHEAD)) == 0)), ("all", rows)):
            path = f"{folder}/{name}-{step}"
            asked = wanted.groupBy("anchor").agg(F.collect_list(F.struct("slot", "low", "high")).alias("ranges"))
            asked.join(anchors, "anchor").repartitionByRange("cluster").sortWithinPartitions("cluster").write.parquet(path)
            found = table.mapInArrow(_walk(path, centers, spread, n, same), "anchor bigint, slot bigint, id bigint, score bigint")
            order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
            found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            if step == "ahead":  # n rows are known to score as high as the last of these
                known = found.where(F.col("rank") == n).select("anchor", "slot", "score")
                wanted = wanted.join(known, ["anchor", "slot"], "left").withColumn("low", F.greatest("low", "score")).drop("score")
        return found

    every = anchors.select("anchor", F.lit(0).cast("bigint").alias("slot"), F.lit(LEAST).alias("low"), F.lit(MOST).alias("high"))
    best(every, positives, True, "positives").write.parquet(f"{folder}/positives")
    # Positives are told apart by their rank, since repeated rows share a key.
    pairs = spark.read.schema("anchor bigint, slot bigint, id bigint, score bigint, rank int").parquet(f"{folder}/positives")
    pairs = pairs.select("anchor", F.col("rank").cast("bigint").alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    share = lambda percent: F.col("positive_score").cast("decimal(25,0)") * percent / 100
    ranges = pairs.select("anchor", "slot", F.ceil(share(least_percent)).cast("bigint").alias("low"), F.floor(share(most_percent)).cast("bigint").alias("high")).where("low <= high")
    return best(ranges, negatives, False, "negatives").join(pairs, ["anchor", "slot"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )


def _directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; those of length 0 stay."""
    vectors = vectors.astype(float)
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, lengths, out=np.zeros_like(vectors), where=lengths > 0)


def _cosines(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    width = min(vectors.shape[1], centers.shape[1])
    return np.clip(_directions(vectors)[:, :width] @ centers[:, :width].T, -1, 1)


def _centers(anchors: DataFrame) -> np.ndarray:
    """Directions around which the anchors lie, by k-means on at most FITTED_ANCHORS of them."""
    n = anchors.count()
    some = anchors.select("vector").orderBy(F.xxhash64("anchor")).limit(FITTED_ANCHORS).toArrow()["vector"].combine_chunks()
    vectors = _directions(matrix(some))
    centers = vectors[: max(1, min(MOST_CENTERS, n // ANCHORS_PER_CENTER, len(vectors) // 4))]
    for _ in range(10 if len(vectors) else 0):
        nearest = (vectors @ centers.T).argmax(1)
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, vectors)
        centers = _directions(sums)
    return centers if len(centers) else np.zeros((1, 1))


def _assign(centers: np.ndarray):
    """Add each anchor's cluster and its angle to the center."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch["vector"])
            cosines = _cosines(vectors, centers)
            # The score of a vector without length is 0 whatever the angle.
            angles = np.where(vectors.any(1), np.arccos(cosines.max(1)), 0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cosines.argmax(1).astype(np.int32)), pa.array(angles)], ["anchor", "label", "vector", "cluster", "angle"])

    return run


def _walk(folder: str, centers: np.ndarray, spread: np.ndarray, n: int, same: bool):
    """For each range that an anchor asks for, the first n of a task's rows with, or without, the anchor's label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches, "id"):
            ids, vectors = block["id"].to_numpy(), matrix(block["vector"].combine_chunks())
            known = block["label"].unique()
            labels, lengths = pc.index_in(block["label"], value_set=known).to_numpy(), np.linalg.norm(vectors.astype(float), axis=1)
            sorted_for = None
            for part in stored_blocks(folder):
                clusters = part["cluster"].to_numpy()
                for cluster in np.unique(clusters):
                    if cluster != sorted_for:
                        angles = np.arccos(_cosines(vectors, centers[cluster : cluster + 1])[:, 0])
                        highest = lengths * np.cos(np.maximum(0, angles - spread[cluster] - _SLACK)) * (1 + _SLACK)
                        order, sorted_for = np.argsort(-highest, kind="stable"), cluster
                    members = part.filter(pa.array(clusters == cluster))
                    own_labels = pc.fill_null(pc.index_in(members["label"], value_set=known), -1).to_numpy(zero_copy_only=False)
                    yield _walked(members, own_labels, ids[order], labels[order], vectors[order], highest[order], n, same)

    return run


def _walked(members: pa.RecordBatch, own_labels, ids, labels, vectors, highest, n: int, same: bool) -> pa.RecordBatch:
    """Walk a sorted list for all members of a cluster at once, until no range can gain a row."""
    own, ranges = matrix(members["vector"]), members["ranges"]
    names = members["anchor"].to_numpy()
    owner = np.repeat(np.arange(len(members)), ranges.value_lengths().to_numpy())
    slots, low, high = (ranges.flatten().field(name).to_numpy().copy() for name in ("slot", "low", "high"))
    lengths = np.linalg.norm(own.astype(float), axis=1)
    found = np.zeros((3, 0), np.int64)  # range, score, id
    at, step = 0, 1024
    while at < len(ids):
        active = np.flatnonzero(lengths[owner] * highest[at] >= low)
        if not len(active):
            break
        here = slice(at, at + step)
        walking, place = np.unique(owner[active], return_inverse=True)
        scores = products(own[walking], vectors[here])
        allowed = (own_labels[walking][:, None] == labels[here]) == same
        if same:
            allowed &= names[walking][:, None] != ids[here]
        scores_of = scores[place]
        which, row = np.nonzero(allowed[place] & (scores_of >= low[active][:, None]) & (scores_of <= high[active][:, None]))
        new = np.stack([active[which], scores_of[which, row].astype(np.int64), ids[here][row]])
        found = np.concatenate([found, new], axis=1)
        found = found[:, first_of_each(*found, n)]
        # A full range only takes rows that score as high as its last one.
        full, first, count = np.unique(found[0], return_index=True, return_counts=True)
        last = (first + n - 1)[count == n]
        low[full[count == n]] = np.maximum(low[full[count == n]], found[1, last])
        at, step = at + step, min(2 * step, 8192)
    return pa.RecordBatch.from_arrays([pa.array(names[owner[found[0]]]), pa.array(slots[found[0]]), pa.array(found[2]), pa.array(found[1])], ["anchor", "slot", "id", "score"])
