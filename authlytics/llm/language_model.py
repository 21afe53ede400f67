"""A language model of word pairs or triples with interpolated modified Kneser-Ney smoothing.

They are counted by Spark and stored as sorted arrays of hashes, some files
for each bin of middle words.  Workers map the files into memory to score texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlytics.llm.files import located, mapped, new_folder
from authlytics.llm.text import U64, mix, span_hashes, text_blocks, word_spans

START, END = U64(1), U64(2)
#: Text bytes counted at once, and text bytes for each bin of the model, about.
COUNTED_BYTES, BIN_BYTES = 4 << 20, 16 << 20
#: The numbers of most rows, which are stored without them: a count of one, or a context with one such successor.
USUAL = np.array([1, 1, 0, 0])[:, None]
#: Numbers kept by each kind of table.  Contexts and heads have a total, and how many successors count 1, 2 and 3 or more.
COLUMNS = {"counts": 1, "triples": 1, "contexts": 4, "pairs": 1, "heads": 4, "after": 1}
PARTS = "bin bigint, kind string, data binary, path string, about array<bigint>"
SCHEMA = pa.schema([("bin", pa.int64()), ("kind", pa.string()), ("data", pa.binary()), ("path", pa.string()), ("about", pa.list_(pa.int64()))])


def text_tokens(data: np.ndarray, offsets: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of a block of texts, each text closed by an end; the two tokens before each; where each text ends.

    An order of 2 sees one token before; the other is then a start.
    """
    starts, ends, texts = word_spans(data, offsets)
    closes = np.cumsum(np.bincount(texts, minlength=len(offsets) - 1) + 1)
    tokens = np.full(closes[-1], END)
    tokens[np.arange(len(starts)) + texts] = span_hashes(data, starts, ends)
    before = np.append(START, tokens[:-1])
    before[closes[:-1]] = START
    earlier = np.full(len(tokens), START)
    if order > 2:
        earlier[1:] = before[:-1]
        earlier[closes[:-1]] = START
    return tokens, before, earlier, closes


def _summed(keys: list[np.ndarray], values: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Each different key once, in order, with the sums of its values."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0])
    keys = [k[order] for k in keys]
    first = np.flatnonzero(np.append(True, np.any([k[1:] != k[:-1] for k in keys], axis=0))) if len(order) else order
    return [k[first] for k in keys], [np.add.reduceat(v[order], first) if len(first) else v for v in values]


def _kinds(n: np.ndarray) -> list[np.ndarray]:
    """Each count, and whether it is 1, 2, or 3 and more, to be summed for a context."""
    return [n, *((np.minimum(n, 3) == k).astype(np.int64) for k in (1, 2, 3))]


def _key(*words: np.ndarray) -> np.ndarray:
    """One hash for a pair or triple of words."""
    key = words[0]
    for word in words[1:]:
        key = mix(key * U64(3) + mix(word))
    return key


def discounts(n: list[int]) -> np.ndarray:
    """What to take off counts of 1, 2 and 3 or more, from how many counts are 1 to 4."""
    n1, n2, n3, n4 = n
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.9])


@dataclass
class Bins:
    """Where n-grams are kept: by their middle or first word, and for a frequent word spread over several bins.

    ``frequent`` holds the sorted hashes of frequent words, ``slots`` the number of bins of each.
    """

    number: int
    frequent: np.ndarray
    slots: np.ndarray

    def spread(self, words: np.ndarray) -> np.ndarray:
        at = _lookup(self.frequent, words)
        return np.where(at >= 0, self.slots[at], U64(1)) if len(self.slots) else np.ones(len(words), U64)

    def of(self, words: np.ndarray, others: np.ndarray | None = None) -> np.ndarray:
        slot = U64(0) if others is None else mix(others) % self.spread(words)
        return mix(words + slot * U64(0x9E3779B97F4A7C15)) % U64(self.number)


def _dealt(kind: str, bins: np.ndarray, columns: list[np.ndarray]) -> Iterator[tuple]:
    """For each bin a row with its part of the columns, compressed."""
    order = np.argsort(bins, kind="stable")
    names, first = np.unique(bins[order], return_index=True)
    columns = np.stack([c.astype(U64) for c in columns])
    for name, at in zip(names.tolist(), np.split(order, first[1:]) if len(names) else []):
        yield name, kind, zstandard.compress(columns[:, at].tobytes(), 1), None, None


def _gathered(table: pa.Table, kind: str, words: int, numbers: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The columns sent for one kind, summed for each different key of so many words."""
    parts = [d for k, d in zip(table.column("kind").to_pylist(), table.column("data").to_pylist()) if k == kind]
    columns = [np.frombuffer(zstandard.decompress(d), U64).reshape(words + numbers, -1) for d in parts]
    columns = np.concatenate(columns, axis=1) if columns else np.zeros((words + numbers, 0), U64)
    return _summed(list(columns[:words]), list(columns[words:].astype(np.int64)))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(SCHEMA)], schema=SCHEMA)


def _stored(folder: str, kind: str, bin_: int, keys: np.ndarray, numbers: list[np.ndarray]) -> list[tuple]:
    """Write a table sorted by its keys, and give the row that describes its file."""
    if not len(keys):
        return []
    order = np.argsort(keys)
    keys, numbers = keys[order], np.stack(numbers)[:, order]
    usual = np.all(numbers == USUAL[: len(numbers)], axis=0)
    others = numbers[:, ~usual]
    others = others.astype(np.min_scalar_type(int(others.max(initial=0))))
    store, path = located(folder)
    store.create_dir(path)
    name = f"{kind}-{bin_}-{np.random.default_rng().integers(1 << 62):x}"
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        for array in (keys[usual], keys[~usual], others):
            out.write(np.ascontiguousarray(array).tobytes())
    n = numbers[0]
    about = [bin_, int(usual.sum()), others.shape[1], others.itemsize, int(n.sum()), *np.bincount(np.minimum(n, 5), minlength=5)[1:5].tolist()]
    return [(-1, kind, None, f"{folder}/{name}", about)]


@dataclass
class LanguageModel:
    """Where the model's tables lie, by kind and bin, and the figures that hold for all of them."""

    order: int
    bins: Bins
    files: dict[str, dict[int, list[tuple]]]
    tokens: int
    vocabulary: int
    types: int
    triple_discounts: np.ndarray
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    left: float

    def find(self, kind: str, bins: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The numbers stored for each key, zeros for those that were never met."""
        result = np.zeros((COLUMNS[kind], len(keys)))
        order = np.lexsort((keys, bins))
        names, first = np.unique(bins[order], return_index=True)
        for name, at in zip(names.tolist(), np.split(order, first[1:]) if len(names) else []):
            for path, usual, others, size in self.files.get(kind, {}).get(name, ()):
                data = _open(path)
                hit = _lookup(np.frombuffer(data, U64, usual), keys[at]) >= 0
                result[:, at[hit]] = USUAL[: len(result)]
                hit = _lookup(np.frombuffer(data, U64, others, 8 * usual), keys[at])
                numbers = np.frombuffer(data, f"u{size}", len(result) * others, 8 * (usual + others)).reshape(len(result), others)
                result[:, at[hit >= 0]] = numbers[:, hit[hit >= 0]]
        return result

    def log10(self, tokens: np.ndarray, before: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's log10 probability after the two before it, and its count in training."""
        words, at = np.unique(tokens, return_inverse=True)
        count = self.find("counts", self.bins.of(words), words)[0][at]
        if not self.types:
            return np.full(len(tokens), -np.log10(self.vocabulary + 1)), count
        after = self.find("after", self.bins.of(words), words)[0]
        chance = ((after - _taken(self.word_discounts, after)) / self.types + self.left / (self.vocabulary + 1))[at]
        if self.order > 2:
            heads, at = np.unique(before, return_inverse=True)
            heads = self.find("heads", self.bins.of(heads), heads)[:, at]
            seen = self.find("pairs", self.bins.of(before, tokens), _key(before, tokens))[0]
            chance = _interpolated(seen, heads, self.pair_discounts, chance)
        contexts = self.find("contexts", self.bins.of(before, earlier), _key(earlier, before))
        seen = self.find("triples", self.bins.of(before, _key(earlier, tokens)), _key(earlier, before, tokens))[0]
        return np.log10(_interpolated(seen, contexts, self.triple_discounts, chance)), count


def _taken(d: np.ndarray, n: np.ndarray) -> np.ndarray:
    return d[np.minimum(n, 3).astype(int)]


def _interpolated(seen: np.ndarray, context: np.ndarray, d: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Discounted shares of the context's total, with what was taken off dealt out by the shorter context's chances."""
    total, *kinds = context
    rest = sum(d[k + 1] * kind for k, kind in enumerate(kinds))
    return np.where(total > 0, (seen - _taken(d, seen) + rest * lower) / np.maximum(total, 1), lower)


def _lookup(sorted_hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted hash, or -1."""
    if not len(sorted_hashes):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(sorted_hashes, wanted), len(sorted_hashes) - 1)
    return np.where(sorted_hashes[at] == wanted, at, -1)


@lru_cache(maxsize=1000)
def _open(path: str) -> memoryview:
    return memoryview(mapped(path))


def fit_language_model(docs: DataFrame, text: str = "text", order: int = 3, bin_bytes: int = BIN_BYTES) -> LanguageModel:
    """Count the words, pairs and, for an order of 3, triples of all texts; store them as files under the shared working folder.

    Words are separated by ASCII white space, with A-Z in lower case; every text,
    also a null or empty one, is closed by an end that counts as a token.

    A first pass counts words.  The second sends each block's different triples
    to the bin of their middle word, which then knows all pairs that begin or
    end with this word.  Words met more than ``bin_bytes / 8`` times have their
    triples spread over several bins, and sums over these are made in one more
    step.  There is at most one such word for every ``bin_bytes / 8`` tokens.
    With an order of 2 the first word of all triples is a start.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "language-model")
    texts = docs.select(F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    often = max(1, bin_bytes // 8)
    plain = Bins(size // bin_bytes + 1, np.zeros(0, U64), np.zeros(0, U64))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _open.cache_clear()  # a worker may still hold the files of an earlier model
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0), COUNTED_BYTES):
                words, n = np.unique(text_tokens(data, offsets, 2)[0], return_counts=True)
                yield _batch(list(_dealt("counts", plain.of(words), [words, n])))

    def store_counts(table: pa.Table) -> pa.Table:
        (words,), (n,) = _gathered(table, "counts", 1, 1)
        frequent = n > often
        rows = _stored(folder, "counts", table.column("bin")[0].as_py(), words, [n])
        return pa.Table.from_batches([_batch(rows + list(_dealt("frequent", np.zeros(frequent.sum(), U64), [words[frequent], n[frequent]])))])

    counted = texts.mapInArrow(count_words, PARTS).groupBy("bin").applyInArrow(store_counts, PARTS).collect()
    sent = [np.frombuffer(zstandard.decompress(bytes(r.data)), U64).reshape(2, -1) for r in counted if r.kind == "frequent"]
    words, n = np.concatenate(sent, axis=1) if sent else np.zeros((2, 0), U64)
    words, n = np.append(words, np.full((words == END).sum(), START)), np.append(n, n[words == END])  # texts start as often as they end
    sorted_ = np.argsort(words)
    bins = Bins(plain.number, words[sorted_], n[sorted_] // U64(often) + U64(1))
    shared = spark.sparkContext.broadcast(bins)

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _open.cache_clear()
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0), COUNTED_BYTES):
                tokens, before, earlier, _ = text_tokens(data, offsets, order)
                (b, a, c), (n,) = _summed([before, earlier, tokens], [np.ones(len(tokens), np.int64)])
                yield _batch(list(_dealt("triples", shared.value.of(b, _key(a, c)), [b, a, c, n])))

    def finished(bin_: int, contexts: tuple, pairs: tuple) -> list[tuple]:
        """Store the contexts and pairs of middle words whose triples are all summed; tell their words' bins."""
        ((b, a), sums), ((first, second), (n,)) = contexts, pairs
        rows = _stored(folder, "contexts", bin_, _key(a, b), sums)
        if order > 2:
            rows += _stored(folder, "pairs", bin_, _key(first, second), [n])
            (heads,), sums = _summed([first], _kinds(n))
            rows += _dealt("heads", plain.of(heads), [heads, *sums])
        (words,), (after,) = _summed([second], [np.ones(len(second), np.int64)])
        return rows + list(_dealt("after", plain.of(words), [words, after]))

    def store_triples(table: pa.Table) -> pa.Table:
        bin_, known = table.column("bin")[0].as_py(), shared.value
        (b, a, c), (n,) = _gathered(table, "triples", 3, 1)
        rows = _stored(folder, "triples", bin_, _key(a, b, c), [n])
        complete = []
        for kind, other, values in (("part contexts", a, _kinds(n)), ("part pairs", c, [np.ones(len(b), np.int64)])):
            (word, other), sums = _summed([b, other], values)
            part = known.spread(word) > 1
            rows += _dealt(kind, known.of(word[part], other[part]), [x[part] for x in (word, other, *sums)])
            complete.append(([word[~part], other[~part]], [x[~part] for x in sums]))
        return pa.Table.from_batches([_batch(rows + finished(bin_, *complete))])

    def store_parts(table: pa.Table) -> pa.Table:
        found = finished(table.column("bin")[0].as_py(), _gathered(table, "part contexts", 2, 4), _gathered(table, "part pairs", 2, 1))
        return pa.Table.from_batches([_batch(found)])

    def store_words(table: pa.Table) -> pa.Table:
        bin_ = table.column("bin")[0].as_py()
        if bin_ < 0:  # what is known of the files written before
            return table
        (heads,), sums = _gathered(table, "heads", 1, 4)
        (words,), after = _gathered(table, "after", 1, 1)
        return pa.Table.from_batches([_batch(_stored(folder, "heads", bin_, heads, sums) + _stored(folder, "after", bin_, words, after))])

    texts.mapInArrow(count_triples, PARTS).groupBy("bin").applyInArrow(store_triples, PARTS).write.parquet(f"{folder}/parts")
    stored = spark.read.schema(PARTS).parquet(f"{folder}/parts")
    in_parts = F.col("kind").startswith("part ")
    summed = stored.where(in_parts).groupBy("bin").applyInArrow(store_parts, PARTS)
    rest = stored.where(~in_parts).unionByName(summed).groupBy("bin").applyInArrow(store_words, PARTS).collect()

    files: dict[str, dict[int, list[tuple]]] = {kind: {} for kind in COLUMNS}
    sums = {kind: np.zeros(6, np.int64) for kind in COLUMNS}  # rows, their first number, how many of these are 1 to 4
    for r in counted + rest:
        if r.path:
            bin_, usual, others, width, total, *spread = r.about
            files[r.kind].setdefault(bin_, []).append((r.path, usual, others, width))
            sums[r.kind] += [usual + others, total, *spread]
    spread = {kind: s[2:].tolist() for kind, s in sums.items()}
    d, types = discounts(spread["after"]), int(sums["after"][1])
    once, twice = spread["after"][:2]
    left = (d[1:] * [once, twice, sums["after"][0] - once - twice]).sum() / max(types, 1)
    return LanguageModel(
        order=order, bins=bins, files=files, tokens=int(sums["counts"][1]), vocabulary=int(sums["counts"][0]), types=types,
        triple_discounts=discounts(spread["triples"]), pair_discounts=discounts(spread["pairs"]), word_discounts=d, left=float(left),
    )


def score_texts(docs: DataFrame, model: LanguageModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Score every text: ``key``, ``n_tokens``, ``n_known`` (tokens met in training), ``base_score`` and ``score``.

    ``score`` is the log10 probability of the text with its end, ``base_score``
    that under single words with one added to each count.  The perplexity is
    ``10 ** (-score / n_tokens)``.  A null text is scored as an empty one; other
    columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[key].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1), COUNTED_BYTES):
                tokens, before, earlier, closes = text_tokens(data, offsets, known.order)
                logs, counts = known.log10(tokens, before, earlier)
                base = np.log10((counts + 1) / (known.tokens + known.vocabulary + 1))
                begins = np.append(0, closes[:-1])
                sums = [np.add.reduceat(x, begins) for x in ((counts > 0).astype(np.int64), base, logs)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(closes)), pa.array(closes - begins), *map(pa.array, sums)], ["key", "n_tokens", "n_known", "base_score", "score"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(score, f"key {kind}, n_tokens bigint, n_known bigint, base_score double, score double").withColumnRenamed("key", key)
