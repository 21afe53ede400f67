"""Language identification by Bloom filters that hold, for each n-gram, the set of languages using it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authlytics.llm.text import mix, text_blocks

#: What each byte counts as in an n-gram: A-Z in lower case, other ASCII but letters as a blank.
_AS = np.full(256, 32, np.uint32)
_AS[97:123] = _AS[65:91] = np.arange(97, 123)
_AS[128:] = np.arange(128, 256)
GRAM, HASHES, UNKNOWN = 4, 3, "und"
_PLAIN_LETTER = np.zeros(256, bool)
_PLAIN_LETTER[65:91] = _PLAIN_LETTER[97:123] = True


def text_grams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """All n-grams of 4 bytes in blocks of texts.

    Yields the first row of the block, the n-grams as numbers, the offset at
    which each text's n-grams start, with the end last, and the block's bytes
    as read by ``_AS``.  Every text gets a blank at both ends; n-grams with
    two blanks in a row are dropped.
    """
    for first, data, offsets in text_blocks(column):
        n = len(offsets) - 1
        padded = np.full(len(data) + 2 * n, 32, np.uint32)
        padded[np.arange(len(data)) + np.repeat(2 * np.arange(n) + 1, np.diff(offsets))] = _AS[data]
        begin = offsets + 2 * np.arange(n + 1)
        if len(padded) < GRAM:
            yield first, padded[:0], np.zeros(n + 1, np.int64), data
            continue
        a, b, c, d = (padded[i : len(padded) - GRAM + 1 + i] for i in range(GRAM))
        blank = padded == 32
        double = blank[1:] & blank[:-1]
        kept = ~(double[:-2] | double[1:-1] | double[2:])  # also drops those that span two texts
        places = np.concatenate(([0], np.cumsum(kept)))
        yield first, (a << 24 | b << 16 | c << 8 | d)[kept], places[np.minimum(begin, len(kept))], data


@dataclass
class LanguageFilters:
    """``slices[i][position]`` has a bit for each of up to 64 languages; an n-gram's languages are those set at all its positions."""

    languages: list[str]
    slices: list[np.ndarray]
    chance: np.ndarray

    @classmethod
    def build(cls, grams: np.ndarray, language: np.ndarray, languages: list[str]) -> LanguageFilters:
        size = 1 << max(10, int(12 * len(grams)).bit_length())
        slices, chance = [], []
        for at in range(0, max(1, len(languages)), 64):
            own = (language >= at) & (language < at + 64)
            width = np.uint8 if len(languages) <= 8 else np.uint64
            slices.append(np.zeros(size, width))
            bits = width(1) << (language[own] - at).astype(width)
            for places in _places(grams[own], size):
                np.bitwise_or.at(slices[-1], places, bits)
            chance += [float(((slices[-1] >> width(i)) & width(1)).mean()) ** HASHES for i in range(min(64, len(languages) - at))]
        return cls(languages, slices, np.array(chance))

    def counts(self, grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """How many of each text's n-grams each language has, less those expected by chance."""
        n = np.diff(offsets)
        found = np.zeros((len(n), len(self.languages)))
        full = np.flatnonzero(n)
        for i, bits in enumerate(self.slices):
            first, *rest = _places(grams, len(bits))
            sets = bits[first]
            for places in rest:
                sets &= bits[places]
            for j in range(min(64, len(self.languages) - 64 * i)):
                if len(full):
                    found[full, 64 * i + j] = np.add.reduceat((sets >> bits.dtype.type(j)) & bits.dtype.type(1), offsets[:-1][full], dtype=np.int64)
        return np.maximum(found - n[:, None] * self.chance, 0) / (1 - np.minimum(self.chance, 0.99))

    def predicted(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The language of each text and the share of its n-grams that the language has, in blocks beginning at some row."""
        names = np.array([*self.languages, UNKNOWN], object)
        for first, grams, offsets, data in text_grams(column):
            n = len(offsets) - 1
            texts = column.slice(first, n)
            counts = np.append(self.counts(grams, offsets), np.zeros((n, 1)), axis=1)
            best = counts.argmax(1)
            score = np.clip(counts[np.arange(n), best] / np.maximum(np.diff(offsets), 1), 0, 1)
            ends = np.cumsum([0, *(len(t.as_buffer()) if t.is_valid else 0 for t in texts)])
            plain = np.concatenate(([0], np.cumsum(_PLAIN_LETTER[data])))
            for i in np.flatnonzero(plain[ends[1:]] == plain[ends[:-1]]):
                if not any(map(str.isalpha, texts[int(i)].as_py() or "")):
                    best[i], score[i] = len(self.languages), 0
            yield first, names[best], score


def _places(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
    mixed = mix(grams.astype(np.uint64) + np.uint64(1))
    for i in range(HASHES):
        yield (mixed >> np.uint64(20 * i) & np.uint64(size - 1)).astype(np.int64)


def fit_languages(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", max_rows: int = 20_000, least_share: float = 1e-5) -> LanguageFilters:
    """Learn which n-grams each language uses, from documents whose language is known.

    Of each language about ``max_rows`` documents are read, picked by a hash of
    their key, or all if it has no more.  A language has an n-gram that makes up ``least_share`` of its text and at
    least a fifth of the share it has in any other language; so no language has
    more than 1 / ``least_share`` n-grams.  Rows without text or language are
    left out; of languages with equal counts the first by name wins.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(language).alias("language"), F.col(text).alias("text")).where("language is not null")
    known = rows.where("text is not null")
    sizes = F.broadcast(known.groupBy("language").agg(F.count("*").alias("size")))
    picked = known.join(sizes, "language").where(F.pmod(F.xxhash64("key"), "size") < max_rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(0).dictionary_encode()
            own = codes.indices.to_numpy()
            for first, grams, offsets, _ in text_grams(batch.column(1)):
                owner = np.repeat(own[first : first + len(offsets) - 1], np.diff(offsets)).astype(np.uint64)
                pairs, n = np.unique(owner << np.uint64(32) | grams, return_counts=True)
                names = codes.dictionary.take(pa.array((pairs >> np.uint64(32)).astype(np.int64)))
                yield pa.RecordBatch.from_arrays([names, pa.array((pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n)], ["language", "gram", "n"])

    counted = picked.select("language", "text").mapInArrow(count, "language string, gram bigint, n bigint").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    counted = counted.persist()
    totals = {r[0]: r[1] for r in counted.groupBy("language").agg(F.sum("n")).collect()}
    languages = sorted(totals, key=lambda x: (-totals[x], x))
    sizes = docs.sparkSession.createDataFrame([(x, totals[x], i) for i, x in enumerate(languages)], "language string, total bigint, code int")
    share = counted.join(F.broadcast(sizes), "language").withColumn("share", F.col("n") / F.col("total"))
    share = share.withColumn("most", F.max("share").over(Window.partitionBy("gram")))
    kept = share.where((F.col("share") >= least_share) & (F.col("share") >= F.col("most") / 5)).select("gram", "code").toArrow()
    counted.unpersist()
    return LanguageFilters.build(kept.column(0).to_numpy().astype(np.uint32), kept.column(1).to_numpy(), languages)


def identify(docs: DataFrame, model: LanguageFilters, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The language of every document: ``key``, ``lang_pred`` and ``score``, the share of n-grams that the language has.

    A text that is null or has no letter gets ``und`` and 0.  Text too short for
    any known n-gram gets the language with most training text and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[key].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, names, score in shared.value.predicted(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(names)), pa.array(names, pa.string()), pa.array(score)], ["key", "lang_pred", "score"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(predict, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)


def in_known_language(docs: DataFrame, model: LanguageFilters, least_score: float = 0.25, text: str = "text") -> DataFrame:
    """The documents in one of the model's languages, with all their columns.

    Those without a letter go, and those of whose n-grams every language has less than ``least_score``.
    """
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, names, score in shared.value.predicted(batch.column(place)):
                yield batch.slice(first, len(names)).filter(pa.array((names != UNKNOWN) & (score >= least_score)))

    return docs.mapInArrow(keep, docs.schema)
