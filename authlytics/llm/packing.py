"""Pack tokenized documents into fixed-length training sequences by the sum-of-squares rule."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from authlytics.llm.bpe import KEPT_LENGTH, ByteMerges, byte_characters, small
from authlytics.llm.files import give_back_memory

PIECES = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
#: Parts whose ids a worker keeps by default.  It outlives its tasks, and so do these.
KEPT_PARTS = 1_000_000
#: Characters of text whose new parts are merged together.
GROUP_LENGTH = 250_000
#: Options of a vocabulary under which its merges alone don't give the ids.
_OWN_RULES = ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix")
_SAFE_SPLIT = re.compile(r"(?<=\S) (?=\S)").split
#: How byte-level vocabularies of this kind cut a text before merging.
PIECE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenBytes:
    """Ids of a text as little-endian 32-bit numbers, by a byte-level vocabulary file.

    Such vocabularies never merge across a single space that stands between two
    other characters, so the ids of the parts between such spaces are found once
    and kept.  Many parts are rare words, so the new ones of a group of texts are
    merged together instead of one by one.
    """

    def __init__(self, definition: str, kept_parts: int = KEPT_PARTS):
        self.kept_parts = kept_parts
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = _Parts(self)
        self.pieces, self.bytes = regex.compile(PIECE).findall, byte_characters()
        model = json.loads(definition)["model"]
        self.merges = None if any(model.get(option) for option in _OWN_RULES) else ByteMerges(model)

    def part(self, text: str) -> bytes:
        """The ids of a text without white space at its end, piece by piece."""
        tokenize, own = self.tokenizer.model.tokenize, self.bytes
        return np.array([t.id for p in self.pieces(text) for t in tokenize("".join([own[b] for b in p.encode()]))], "<u4").tobytes()

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        group, length = [], 0
        for text in texts:
            group.append(self._parts(text))
            length += len(text)
            if length >= GROUP_LENGTH:
                yield from self._finish(group)
                group, length = [], 0
        yield from self._finish(group)

    def _finish(self, group: list[list[bytes | bytearray]]) -> Iterator[bytes]:
        self.known.fill()
        if len(self.known) > self.kept_parts:
            self.known.clear()
        return map(b"".join, group)

    def _parts(self, text: str) -> list[bytes | bytearray]:
        """The ids of the parts of a text; those of new parts are filled in later."""
        if any(s in text for s in self.special):
            return [self.whole(text)]
        first, *rest = text.split(" ")
        try:
            if rest and (not first or first[-1].isspace()):
                raise _Unsafe
            return [self.whole(first), *map(self.known.__getitem__, rest)]
        except _Unsafe:
            first, *rest = _SAFE_SPLIT(text)
            last = [self.whole(" " + rest.pop())] if rest else []
            return [self.whole(first), *map(self.known.__getitem__, rest), *last]


class _Unsafe(Exception):
    """The text has white space beside a space, where the parts can't be encoded apart."""


class _Parts(dict):
    """Ids of parts.  A new part gets an empty place, which ``fill`` fills."""

    def __init__(self, owner: TokenBytes):
        self.owner, self.new = owner, {}

    def __missing__(self, part: str) -> bytes | bytearray:
        if not part or part[0].isspace() or part[-1].isspace():
            raise _Unsafe
        if len(part) > KEPT_LENGTH:
            return self.owner.part(" " + part)
        if " " in part or not self.owner.merges:
            ids = self[part] = self.owner.part(" " + part)
            return ids
        place = self[part] = self.new[part] = bytearray()
        return place

    def fill(self) -> None:
        """Merge all new parts together."""
        if not self.new:
            return
        pieces = [p.encode() for p in self.owner.pieces(" " + " ".join(self.new))]
        content = np.frombuffer(b"".join(pieces), np.uint8)
        ids = self.owner.merges.merge(content, np.fromiter(map(len, pieces), np.int64, len(pieces)))
        tokens = ids >= 0
        before = np.cumsum(tokens) - tokens
        cuts = [*(4 * before[content == ord(" ")]).tolist(), None]  # each part starts with its only space
        found = ids[tokens].astype("<u4").tobytes()
        for (part, place), (start, end) in zip(self.new.items(), pairwise(cuts), strict=True):
            place += found[start:end]
            self[part] = bytes(place)
        self.new = {}


class Packer:
    """Places pieces into windows of ``size`` tokens as they come.

    ``levels[h]`` counts the open windows filled up to ``h``.  A piece goes to
    the level, or to a new window, that makes the sum of the squared counts
    least; this keeps all levels equally rare, so that most pieces find a
    window which they fill exactly.
    """

    def __init__(self, size: int, first_id: int):
        self.size, self.next_id = size, first_id
        self.levels = np.zeros(size, np.int64)
        self.open: list[list[list[tuple]]] = [[] for _ in range(size)]

    def add(self, doc, start: int, ids: bytes, total: int) -> list[tuple]:
        """Place the ids of one document from ``start`` on; returns the rows of a window that is now full."""
        n, size, levels = len(ids) // 4, self.size, self.levels
        if n == size:
            return self.close([(doc, start, ids, total)])
        # Leaving level h takes 2 * levels[h] - 1 off the sum; entering level g adds 2 * levels[g] + 1.
        gain = -2 * levels[: size - n + 1]
        gain[:-1] += 2 * levels[n:] + 1
        gain[1:] += 1
        gain[1:][levels[1 : size - n + 1] == 0] = np.iinfo(np.int64).max
        level = int(gain.argmin())
        window = self.open[level].pop() if level else []
        levels[level] -= level > 0
        window.append((doc, start, ids, total))
        if level + n == size:
            return self.close(window)
        levels[level + n] += 1
        self.open[level + n].append(window)
        return []

    def close(self, window: list[tuple]) -> list[tuple]:
        rows, at = [], 0
        for doc, start, ids, total in window:
            rows.append((doc, start, len(ids) // 4, ids, total, self.next_id, at))
            at += len(ids) // 4
        self.next_id += 1
        return rows

    def finish(self) -> Iterator[list[tuple]]:
        """Close what is still open: the emptiest windows are cut up to fill the others.

        What is left in the end is cut into sequences whose lengths are powers of two, which need no padding.
        """
        left = [(level, window) for level, windows in enumerate(self.open) for window in windows]
        spare: list[tuple] = []
        low = 0
        while left[low:]:
            level, window = left.pop()
            room = self.size - level
            while room:
                if not spare:
                    if low >= len(left):
                        break
                    spare = left[low][1][::-1]
                    low += 1
                taken, rest = _cut(spare.pop(), room)
                spare += rest
                window.append(taken)
                room -= len(taken[2]) // 4
            if room:
                spare = window[::-1]
                break
            yield self.close(window)
        rest = sum(len(p[2]) // 4 for p in spare)
        while rest:
            room = 1 << (min(rest, self.size).bit_length() - 1)
            rest -= room
            window = []
            while room:
                taken, more = _cut(spare.pop(), room)
                spare += more
                window.append(taken)
                room -= len(taken[2]) // 4
            yield self.close(window)


def _cut(piece: tuple, room: int) -> tuple[tuple, list[tuple]]:
    doc, start, ids, total = piece
    if len(ids) <= 4 * room:
        return piece, []
    return (doc, start, ids[: 4 * room], total), [(doc, start + room, ids[4 * room :], total)]


def pack(docs: DataFrame, vocabulary: str, size: int = 2048, separator: int = 1, text: str = "text", key: str = "doc_id",
         kept_parts: int = KEPT_PARTS) -> DataFrame:
    """Tokenize documents and pack their ids, each followed by ``separator``, into sequences of ``size`` tokens.

    One row per piece: ``key``, ``start`` (ids of its document before it),
    ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id``
    and ``offset`` in that sequence.  ``vocabulary`` is the path of a byte-level
    vocabulary file on the driver.  Every task packs its own documents, so no row
    is shuffled; a document longer than ``size`` fills whole sequences first.  A
    null text counts as empty and is a lone separator.  Other columns are left out.
    A worker keeps the ids of ``kept_parts`` parts of text: fewer take less memory
    and more time, and give the same result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(open(vocabulary, encoding="utf-8").read())
    kind = docs.schema[key].dataType.simpleString()

    def table(rows: list[tuple], keys: pa.DataType) -> pa.RecordBatch:
        types = [keys, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()  # of other steps
        tokens, rows, keys = _tokens(shared.value, kept_parts), [], None
        packer = Packer(size, TaskContext.get().partitionId() << 36)
        end = np.array([separator], "<u4").tobytes()
        for batch in small(batches):
            keys = batch.column(0).type
            texts = (content or "" for content in batch.column(1).to_pylist())
            for doc, ids in zip(batch.column(0).to_pylist(), tokens.encode_all(texts)):
                ids += end
                for start in range(0, len(ids) // 4, size):
                    rows += packer.add(doc, start, ids[4 * start : 4 * (start + size)], len(ids) // 4)
                if len(rows) > 1000:
                    yield table(rows, keys)
                    rows = []
        for closed in packer.finish():
            rows += closed
            if len(rows) > 1000:
                yield table(rows, keys)
                rows = []
        if rows:
            yield table(rows, keys)
        del packer, rows
        give_back_memory()

    pairs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return pairs.mapInArrow(run, f"key {kind}, {PIECES}").withColumnRenamed("key", key)


_kept: dict[int, TokenBytes] = {}


def _tokens(definition: str, kept_parts: int) -> TokenBytes:
    mark = hash((definition, kept_parts))
    if mark not in _kept:
        _kept.clear()
        _kept[mark] = TokenBytes(definition, kept_parts)
    return _kept[mark]
