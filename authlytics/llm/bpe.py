"""Byte-pair encoding and decoding by a priority queue of merges over a linked list of symbols."""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts between white space whose ids a worker keeps at most, and the longest one kept.
KEPT_CHUNKS, KEPT_LENGTH = 1_000_000, 64


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable bytes stand for themselves; the others follow from U+0100 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class ByteMerges:
    """Applies the merges of a byte-level vocabulary to many short pieces of text at once.

    Every round merges one pair of each piece, the one of lowest rank and leftmost
    among equals, so that the ids are those of merging each piece on its own.
    """

    NONE = 1 << 30

    def __init__(self, model: dict):
        ids = model["vocab"]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self.single = np.array([ids[c] for c in byte_characters()], np.int64)
        self.merged = np.array([ids[left + right] for left, right in pairs], np.int64)
        keys = np.array([ids[left] << 32 | ids[right] for left, right in pairs], np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        self.of_bytes = self.rank(np.repeat(self.single, 256), np.tile(self.single, 256))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, or ``NONE``."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], self.NONE)

    def merge(self, text: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Merge pieces of ``sizes`` bytes, none empty, that follow each other in ``text``.

        Returns one number per byte: the id of the token that starts there, or -1.
        """
        ids = self.single[text]
        symbols, at = ids.copy(), np.arange(len(ids))
        ranks = np.full(len(ids), self.NONE)
        ranks[:-1] = self.of_bytes[text[:-1].astype(np.int64) << 8 | text[1:]]
        ranks[np.cumsum(sizes) - 1] = self.NONE
        while len(sizes):
            starts = np.cumsum(sizes) - sizes
            lowest = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), starts)
            more = lowest >> 32 < self.NONE
            left, merged = lowest[more] & 0xFFFFFFFF, self.merged[lowest[more] >> 32]
            ids[at[left]], ids[at[left + 1]], symbols[left] = merged, -1, merged
            kept = np.repeat(more, sizes)
            kept[left + 1] = False
            symbols, at, ranks = symbols[kept], at[kept], ranks[kept]
            inside, sizes = left - starts[more], sizes[more] - 1
            here = np.cumsum(sizes) - sizes + inside
            ranks[here] = self.NONE
            for first in (here[inside < sizes - 1], here[inside > 0] - 1):
                ranks[first] = self.rank(symbols[first], symbols[first + 1])
        return ids


class BpeCodec:
    """Encodes texts by a vocabulary file with word ends, and decodes ids.

    The file's own rules hold: texts are composed (NFC) and put in lower case,
    white space separates words and is dropped, and each word is merged on its
    own.  Special tokens written out in a text become their ids.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(pattern).findall
        self.ids: dict[str, int] = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[self.ids[left], self.ids[right]] = rank, self.ids[left + right]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in self.ids.items()} | {i: t for t, i in self.special.items()}
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None
        self.bytes = byte_characters()
        self.known = _Chunks(self)

    def encode(self, text: str) -> list[int]:
        """The ids of a text."""
        if len(self.known) > KEPT_CHUNKS:
            self.known.clear()
        if self.split and any(s in text for s in self.special):
            return [i for part in self.split(text) for i in ([self.special[part]] if part in self.special else self._plain(part))]
        return self._plain(text)

    def decode(self, ids: list[int]) -> str:
        """The vocabulary's strings of the ids, joined by spaces as a vocabulary without a decoder asks."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def _plain(self, text: str) -> list[int]:
        if not text.isascii():
            # Each character has its own lower case: a final sigma is not told apart.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # str.split() takes these for white space, the patterns don't
            return self.merge_words(text)
        return list(chain.from_iterable(map(self.known.__getitem__, text.split())))

    def merge_words(self, text: str) -> list[int]:
        return [i for word in self.pieces(text) for i in self.merge(word)]

    def merge(self, word: str) -> list[int]:
        """Apply the merges to one word, lowest rank first and leftmost among equals."""
        symbols = [self.bytes[b] for b in word.encode()]
        symbols[-1] += self.end
        ids = [self.ids[s] for s in symbols if s in self.ids]
        n, merges = len(ids), self.merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = []
        for i in range(n - 1):
            if found := merges.get((ids[i], ids[i + 1])):
                queue.append((found[0], i, found[1], ids[i], ids[i + 1]))
        heapq.heapify(queue)
        while queue:
            _, i, merged, left, right = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue  # a neighbour has changed since this entry was made
            ids[i], ids[j] = merged, -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if found := merges.get((merged, ids[k])):
                    heapq.heappush(queue, (found[0], i, found[1], merged, ids[k]))
            if (h := before[i]) >= 0 and (found := merges.get((ids[h], merged))):
                heapq.heappush(queue, (found[0], h, found[1], ids[h], merged))
        return [i for i in ids if i >= 0]


class _Chunks(dict):
    """Ids of the texts between white space met so far."""

    def __init__(self, codec: BpeCodec):
        self.codec = codec

    def __missing__(self, chunk: str) -> tuple[int, ...]:
        ids = tuple(self.codec.merge_words(chunk))
        if len(chunk) <= KEPT_LENGTH:
            self[chunk] = ids
        return ids


_codecs: dict[str, BpeCodec] = {}


def codec_for(definition: str) -> BpeCodec:
    """The codec of a vocabulary, kept by each worker process between tasks."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = BpeCodec(definition)
    return _codecs[key]


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode a text column: one row per document with ``key`` and ``ids`` (array of int).

    ``vocabulary`` is the path of a vocabulary file on the driver.  A null text
    counts as empty and has no ids; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(open(vocabulary, encoding="utf-8").read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(shared.value)
        for batch in small(batches):
            ids = [codec.encode(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["key", "ids"])

    return _mapped(docs, key, text, encode, "ids array<int>")


def round_trip_digests(docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode each text, decode its ids, and return digests of both.

    One row per document: ``key``, ``n_tokens``, ``ids_sha256`` (of the decimal
    ids joined by one space) and ``decoded_sha256`` (of the decoded text).  A
    null text counts as empty.  The ids themselves never leave the worker.
    """
    shared = docs.sparkSession.sparkContext.broadcast(open(vocabulary, encoding="utf-8").read())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, sha = codec_for(shared.value), lambda s: hashlib.sha256(s.encode()).hexdigest()
        for batch in small(batches):
            counts, ids_sha, text_sha = [], [], []
            for t in batch.column(1).to_pylist():
                ids = codec.encode(t or "")
                counts.append(len(ids))
                ids_sha.append(sha(" ".join(map(str, ids))))
                text_sha.append(sha(codec.decode(ids)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha), pa.array(text_sha)],
                ["key", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return _mapped(docs, key, text, digest, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def small(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut batches, so that a worker holds the Python objects of few texts at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _mapped(docs: DataFrame, key: str, text: str, function, columns: str) -> DataFrame:
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(function, f"key {kind}, {columns}").withColumnRenamed("key", key)
