"""Severity of toxic language by ordinal regression over the words of a text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlytics.llm.text import span_hashes, spans, text_blocks

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


def text_features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hashes of the words (runs of letters, any case) in blocks of texts, each once a text.

    Yields the first row of the block, its number of texts, the hashes and each hash's text.
    """
    for first, data, offsets in text_blocks(column):
        starts, ends, texts = spans(_LETTER[data], offsets)
        hashes = span_hashes(data, starts, ends)
        order = np.lexsort((hashes, texts))
        hashes, texts = hashes[order], texts[order]
        new = np.ones(len(order), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
        yield first, len(offsets) - 1, hashes[new], texts[new]


@dataclass
class SeverityModel:
    """P(grade <= k) = sigmoid(thresholds[k] - score); the score sums the weights of the words present."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def grade_odds(self, scores: np.ndarray) -> np.ndarray:
        """The probability of each grade, one row per score."""
        upto = _sigmoid(self.thresholds[None, :] - scores[:, None])
        edge = np.zeros((len(scores), 1))
        return np.diff(np.concatenate((edge, upto, edge + 1), 1), axis=1)

    def graded(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The expected and the likeliest grade of each text, in blocks beginning at some row."""
        for first, n, hashes, texts in text_features(column):
            odds = self.grade_odds(self.scores(hashes, texts, n))
            yield first, odds @ np.arange(odds.shape[1]), odds.argmax(1)

    def scores(self, hashes: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
        if not len(self.features):
            return np.zeros(n)
        at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
        return np.bincount(texts, self.weights[at] * (self.features[at] == hashes), n)


def _times_log(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(y, 1e-300))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_severity(docs: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text", key: str = "doc_id", max_rows: int = 20_000) -> SeverityModel:
    """Learn severity grades from documents that are labelled toxic (1) or not (0).

    The model is fitted on at most ``max_rows`` labelled documents, picked by a
    hash of their key.  A toxic document's grade is 1, or 2 or 3 with two or with
    four and more different words that mark toxic documents.  Rows without a
    label, key or text are left out.  Without any toxic row every document gets
    grade 0.
    """
    rows = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).dropna()
    picked = F.broadcast(rows.orderBy(F.xxhash64("key"), "key").limit(max_rows))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).dropna()

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, hashes, owner in text_features(batch.column(1)):
                ends = np.searchsorted(owner, np.arange(n + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), lists], ["label", "words"])

    found = texts.join(picked, "key").select("label", "text").mapInArrow(features, "label int, words array<bigint>").toArrow()
    labels_ = found.column("label").to_numpy().astype(np.int64)
    lists = found.column("words").combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    counts = np.diff(lists.offsets.to_numpy())
    return fit_grades(np.repeat(np.arange(len(labels_)), counts), lists.flatten().to_numpy().view(np.uint64), (labels_ > 0).astype(np.int64))


def fit_grades(rows: np.ndarray, hashes: np.ndarray, toxic: np.ndarray, steps: int = 300) -> SeverityModel:
    """Fit weights and thresholds to rows of word hashes and their 0/1 labels."""
    names, column, seen = np.unique(hashes, return_inverse=True, return_counts=True)
    bad = np.bincount(column, toxic[rows], len(names))
    n, n_bad = len(toxic), int(toxic.sum())
    if not n_bad or n_bad == n:
        return SeverityModel(names[:0], np.zeros(0), np.array([np.inf if not n_bad else -np.inf]))
    # A word counts when chance would hardly spread it so unevenly, given how many words were tried.
    share, base = bad / seen, n_bad / n
    surprise = seen * (_times_log(share, share / base) + _times_log(1 - share, (1 - share) / (1 - base)))
    kept = np.flatnonzero((surprise > np.log(len(names)) + 2) & (seen >= 3))
    place = np.full(len(names), -1)
    place[kept] = np.arange(len(kept))
    column = place[column]
    rows, column = rows[column >= 0], column[column >= 0]

    telling = (bad / seen > 0.8)[kept]
    words = np.bincount(rows, telling[column], n)
    grade = toxic * (1 + (words >= 2) + (words >= 4))
    grades, grade = np.unique(grade, return_inverse=True)
    k = len(grades) - 1

    weights, cuts = np.zeros(len(kept)), np.linspace(1, 1 + k, k)
    state = [np.zeros(len(kept) + k), np.zeros(len(kept) + k)]
    for step in range(1, steps + 1):
        score = np.bincount(rows, weights[column], n)
        edges = np.concatenate(([-np.inf], cuts, [np.inf]))
        upper, lower = _sigmoid(edges[grade + 1] - score), _sigmoid(edges[grade] - score)
        upper[grade == k], lower[grade == 0] = 1, 0
        p = np.maximum(upper - lower, 1e-9)
        slope = np.bincount(column, (1 - upper - lower)[rows], len(kept)) / n + 1e-5 * weights
        tilt = np.bincount(grade, lower * (1 - lower) / p, k + 1)[1:] - np.bincount(grade, upper * (1 - upper) / p, k + 1)[:-1]
        gradient = np.concatenate((slope, tilt / n))
        state = [0.9 * state[0] + 0.1 * gradient, 0.99 * state[1] + 0.01 * gradient**2]
        move = 0.1 * state[0] / (1 - 0.9**step) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
        weights -= move[: len(kept)]
        cuts = np.sort(cuts - move[len(kept) :])
    return SeverityModel(names[kept], weights, cuts)


def severity(docs: DataFrame, model: SeverityModel, limit: float = 0.25, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Grade every document: ``key``, ``severity`` (expected grade), ``grade`` (likeliest) and ``toxic``.

    A document is toxic when its expected grade reaches ``limit``.  A null or
    empty text is scored as a text without words.  Other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[key].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, expected, grades in shared.value.graded(batch.column(1)):
                columns = [pa.array(expected), pa.array(grades, pa.int32()), pa.array(expected >= limit)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(grades)), *columns], ["key", "severity", "grade", "toxic"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(score, f"key {kind}, severity double, grade int, toxic boolean").withColumnRenamed("key", key)


def without_toxic(docs: DataFrame, model: SeverityModel, limit: float = 0.25, text: str = "text") -> DataFrame:
    """The documents whose expected grade is below ``limit``, with all their columns."""
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, expected, _ in shared.value.graded(batch.column(place)):
                yield batch.slice(first, len(expected)).filter(pa.array(expected < limit))

    return docs.mapInArrow(keep, docs.schema)
