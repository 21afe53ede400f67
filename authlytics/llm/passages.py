"""Removal of passages that an earlier document already has, found with suffix arrays.

Every string of 50 bytes has an anchor: the least hash among the 20-byte strings
in it.  Equal strings have equal anchors, so only stretches of text around
anchors that occur in several documents can repeat, and equal stretches meet
when anchors are dealt out to tasks.  There a suffix array puts equal strings
side by side.

Documents are dealt into blocks by a hash of their key and anchors into bins by
their own value.  Blocks and bins exchange packed lists, in which a passage that
many documents share counts once for each block.

A common anchor can stand in ever more different stretches as texts are added.
These are then taken apart into single 50-byte strings, each dealt out by a hash
of its own: equal strings still meet, and no task gets all that have the anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlytics.llm.files import give_back_memory
from authlytics.llm.suffix_array import repeated_windows
from authlytics.llm.text import U64, span_hashes, text_blocks

ANCHOR = 20
#: Text bytes in a block, bytes sorted at once, and windows in one stretch, at most about.
BLOCK_BYTES, SORTED_BYTES, STRETCH = 16 << 20, 1 << 14, 256
#: Text bytes hashed at once; the arrays made of them then fit a processor's cache.
HASHED_BYTES = 1 << 17
#: Anchors are 6 bytes of a hash.  Two that are equal by chance only have more stretches compared.
ANCHOR_BITS = U64((1 << 48) - 1)
#: The last bits of an anchor are left free: one for a yes or no, and four for the size of a count as a power of 2.
FREE_BITS = U64(31)
#: Anchors with about so many different stretches or more are common.
COMMON = 1 << 13
SPANS = "n_bytes bigint, starts array<bigint>, ends array<bigint>, kept binary"


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``length``-byte windows with one anchor: text, first window, number of windows, anchor."""
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, U64),)
    at = np.arange(len(data) - ANCHOR + 1)
    least = span_hashes(data, at, at + ANCHOR, lower=False)
    span, width = length - ANCHOR + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (span - width)], least[span - width :])[:n]
    opens = np.zeros(n, bool)
    opens[1:] = least[1:] != least[:-1]
    full = np.flatnonzero(np.diff(offsets) >= length)
    opens[offsets[full]] = True
    stops = offsets[full + 1] - length + 1  # the first window that would leave the text
    opens[stops[stops < n]] = True
    starts = np.flatnonzero(opens)
    counts = np.diff(np.append(starts, n))
    text = np.searchsorted(offsets, starts, "right") - 1
    inside = starts + length <= offsets[text + 1]
    starts, counts, text = starts[inside], counts[inside], text[inside]
    if len(counts) and counts.max() > STRETCH:
        parts = -(-counts // STRETCH)
        step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, text = np.repeat(starts, parts) + step * STRETCH, np.repeat(text, parts)
        counts = np.minimum(np.repeat(counts, parts) - step * STRETCH, STRETCH)
    return text, starts, counts, least[starts] & ANCHOR_BITS & ~FREE_BITS


def _among(anchors: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which anchors are in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(anchors), bool)
    return known[np.minimum(np.searchsorted(known, anchors), len(known) - 1)] == anchors


def _hashed(data: np.ndarray, found: tuple[np.ndarray, ...], common: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches with their hashes last; those around common anchors are cut into single windows, with anchors of their own."""
    text, starts, counts, anchors = found
    apart = _among(anchors, common)
    if apart.any():
        parts = np.where(apart, counts, 1)
        which = np.repeat(np.arange(len(parts)), parts)
        starts = starts[which] + np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts)
        text, anchors, apart = text[which], anchors[which], apart[which]
        counts = np.where(apart, 1, counts[which])
    hashes = span_hashes(data, starts, starts + counts + length - 1, lower=False)
    return text, starts, counts, np.where(apart, hashes & ANCHOR_BITS & ~FREE_BITS, anchors), hashes


def _packed(numbers: np.ndarray) -> bytes:
    return np.ascontiguousarray(numbers).tobytes()


def _packed_anchors(anchors: np.ndarray) -> bytes:
    return np.ascontiguousarray(anchors, "<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _anchors(packed: bytes) -> np.ndarray:
    whole = np.zeros((len(packed) // 6, 8), np.uint8)
    whole[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return whole.view("<u8").ravel()


def _marks(texts: list[bytes]) -> np.ndarray:
    """The hash that names each stretch of text."""
    stops = np.cumsum([len(t) for t in texts])
    return span_hashes(np.frombuffer(b"".join(texts), np.uint8), np.append(0, stops[:-1]), stops, lower=False)


def _by_bin(bins: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(bins, kind="stable")
    cuts = np.searchsorted(bins[order], np.arange(most + 1)) if most < len(bins) else None
    if cuts is None:
        names, first = np.unique(bins[order], return_index=True)
        yield from zip(names.tolist(), np.split(order, first[1:]) if len(names) else [])
    else:
        yield from ((b, order[cuts[b] : cuts[b + 1]]) for b in range(most) if cuts[b] < cuts[b + 1])


def _bin(anchors: np.ndarray, bins: int) -> np.ndarray:
    return ((anchors >> U64(12)) % U64(bins)).astype(np.int64)


def remove_repeats(docs: DataFrame, length: int = 50, text: str = "text", key: str = "doc_id", carry: tuple[str, ...] = (), characters: bool = False) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts in a document with a smaller key.

    Per document: ``key``, ``n_bytes``, the removed runs as ``starts`` and
    ``ends``, and ``kept``, the remaining bytes.  Texts count as UTF-8 bytes, a
    null text as empty; strings are judged on the texts as given.  Keys are
    integers without nulls or repeats.  Of other columns, those in ``carry`` are
    returned too.  With ``characters``, a character cut in part is removed whole.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = bins = size // BLOCK_BYTES + 1
    rows = docs.select(F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block"), F.col(key).cast("bigint").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.struct(key, *carry).alias("own"))

    kind = rows.schema["own"].dataType.simpleString()

    def offer(table: pa.Table) -> pa.Table:
        """The anchors of a block by bin.

        The last bit tells that two of its documents have it, the four before it how many different stretches do.
        """
        give_back_memory()  # of the block before
        found, owner, hashes = [], [], []
        texts = table.column("text").combine_chunks()
        for first, data, offsets in text_blocks(texts, HASHED_BYTES):
            doc, start, count, anchors = stretches(data, offsets, length)
            found.append(anchors)
            owner.append(doc + first)
            hashes.append(span_hashes(data, start, start + count + length - 1, lower=False))
        anchors, owner, hashes = map(np.concatenate, (found, owner, hashes))
        if len(anchors):
            order = np.lexsort((hashes, anchors))
            anchors, owner, hashes = anchors[order], owner[order], hashes[order]
            new = np.append(True, anchors[1:] != anchors[:-1])
            first = np.flatnonzero(new)
            several = np.minimum.reduceat(owner, first) != np.maximum.reduceat(owner, first)
            different = np.add.reduceat(np.append(True, hashes[1:] != hashes[:-1]) | new, first, dtype=np.int64)
            power = np.minimum(np.frexp(different)[1] - 1, 15)
            anchors = anchors[first] | power.astype(U64) << U64(1) | several.astype(U64)
        cut = [(b, _packed_anchors(anchors[at])) for b, at in _by_bin(_bin(anchors, bins), bins)]
        block = table.column("block")[0].as_py()
        return pa.table({"block": pa.array([block] * len(cut), pa.int64()), "bin": pa.array([b for b, _ in cut], pa.int64()), "anchors": pa.array([a for _, a in cut], pa.binary())})

    def choose(table: pa.Table) -> pa.Table:
        """Tell each block which of its anchors another document has too; the last bit marks common ones."""
        lists = [_anchors(a) for a in table.column("anchors").to_pylist()]
        anchors = np.concatenate(lists)
        names, at, count = np.unique(anchors & ~FREE_BITS, return_inverse=True, return_counts=True)
        shared = (count > 1)[at] | (anchors & U64(1)).astype(bool)
        different = np.bincount(at, U64(1) << ((anchors & FREE_BITS) >> U64(1)), len(names))
        anchors = names[at] | (different >= COMMON)[at].astype(U64)
        cuts = np.cumsum([len(x) for x in lists])[:-1]
        told = [_packed_anchors(a[s]) for a, s in zip(np.split(anchors, cuts), np.split(shared, cuts))]
        return pa.table({"block": table.column("block"), "anchors": pa.array(told, pa.binary())})

    def cut(docs_: pa.Table, told: pa.Table) -> pa.Table:
        """The different stretches of a block around shared anchors, each with the least key that has it.

        The last bit of the anchor tells that other documents of the block have it too.
        The first row also names the block's common anchors.
        """
        give_back_memory()
        shared = np.sort(_anchors(b"".join(told.column("anchors").to_pylist())))
        common, shared = shared[(shared & U64(1)).astype(bool)] & ~U64(1), shared & ~U64(1)
        columns: dict[str, list] = {"block": [], "bin": [], "anchors": [], "lows": [], "texts": [], "common": []}
        if not len(shared) or not docs_.num_rows:
            return pa.table(columns, STRETCHES)
        keys, hashes, places, anchor_list, owners, content, base = docs_.column("key").to_numpy(), [], [], [], [], [], 0
        for first, data, offsets in text_blocks(docs_.column("text").combine_chunks(), HASHED_BYTES):
            found = stretches(data, offsets, length)
            known = _among(found[3], shared)
            doc, start, count, anchors, own = _hashed(data, tuple(x[known] for x in found), common, length)
            hashes.append(own)
            places.append(np.stack((start, start + count + length - 1), 1) + base)
            anchor_list.append(anchors)
            owners.append(keys[doc + first])
            content.append(data)
            base += len(data)
        hashes, places, anchors, owners, data = map(np.concatenate, (hashes, places, anchor_list, owners, content))
        order = np.lexsort((owners, hashes))
        first = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1])) if len(order) else order
        several = owners[order[np.append(first[1:], len(order)) - 1]] != owners[order[first]] if len(order) else order
        order = order[first]
        places, anchors, lows, raw = places[order], anchors[order] | np.asarray(several).astype(U64), owners[order], data.tobytes()
        block = docs_.column("block")[0].as_py()
        for b, at in _by_bin(_bin(anchors, bins), bins):
            values = (block, b, _packed_anchors(anchors[at]), _packed(lows[at]), [raw[i:j] for i, j in places[at].tolist()], b"" if columns["block"] else _packed_anchors(common))
            for column, value in zip(columns.values(), values):
                column.append(value)
        return pa.table(columns, STRETCHES)

    def compare(table: pa.Table) -> pa.Table:
        """Sort the stretches of a bin; runs of windows go back with the least key that has them."""
        give_back_memory()
        lists = table.column("texts").to_pylist()
        texts = [t for part in lists for t in part]
        anchors = _anchors(b"".join(table.column("anchors").to_pylist()))
        lows = np.frombuffer(b"".join(table.column("lows").to_pylist()), np.int64)
        several, anchors = (anchors & U64(1)).astype(bool), anchors & ~U64(1)
        marks = np.concatenate([_marks(part) for part in lists])
        order = np.lexsort((lows, marks, anchors))
        new = np.append(True, marks[order][1:] != marks[order][:-1])
        different = order[new]
        # A stretch that is the only one with its anchor has nothing to be sorted against.
        _, at, count = np.unique(anchors[different], return_inverse=True, return_counts=True)
        alone, different = different[count[at] == 1], different[count[at] > 1]
        ends = np.array([len(texts[i]) - length + 1 for i in alone.tolist()], np.int64)
        single = np.column_stack((alone, np.zeros_like(alone), ends, lows[alone]))  # stretch, first window, end, least key
        found = []
        sizes = np.cumsum([len(texts[i]) for i in different])
        at = 0
        while at < len(different):
            # Stretches with one anchor stay together.
            to = int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SORTED_BYTES)) + 1
            if to < len(different):
                to = int(np.searchsorted(anchors[different], anchors[different[to - 1]], "right"))
            part = different[at:to]
            for i, least in zip(part.tolist(), repeated_windows([texts[i] for i in part], lows[part].tolist(), length)):
                begin = 0
                for j in range(1, len(least) + 1):
                    if j == len(least) or least[j] != least[begin]:
                        found.append((i, begin, j, least[begin]))
                        begin = j
            at = to
        runs = np.concatenate((single, np.array(found, np.int64).reshape(-1, 4)))
        mark = marks[runs[:, 0]]
        by_mark = np.argsort(mark, kind="stable")
        runs, mark = runs[by_mark], mark[by_mark]
        answers, begin = [], 0
        for part in lists:
            own = marks[begin : begin + len(part)]
            begin += len(part)
            first, last = np.searchsorted(mark, own), np.searchsorted(mark, own, "right")
            rows_ = np.repeat(first, last - first) + np.arange((last - first).sum()) - np.repeat(np.cumsum(last - first) - (last - first), last - first)
            # Where the block's only document with a stretch is the first to have it, there is nothing to tell.
            asked = np.repeat(np.arange(begin - len(part), begin), last - first)
            rows_ = rows_[several[asked] | (lows[asked] > runs[rows_, 3])]
            answers.append(_packed(np.column_stack((mark[rows_].view(np.int64), runs[rows_, 1:]))))
        return pa.table({"block": table.column("block"), "runs": pa.array(answers, pa.binary()), "common": table.column("common")})

    def remove(docs_: pa.Table, told: pa.Table) -> pa.Table:
        give_back_memory()
        runs = np.frombuffer(b"".join(told.column("runs").to_pylist()), np.int64).reshape(-1, 4)
        common = _anchors(b"".join(told.column("common").to_pylist()))
        mark = runs[:, 0].view(U64) if len(runs) else np.zeros(0, U64)
        order = np.argsort(mark, kind="stable")
        runs, mark = runs[order], mark[order]
        keys, sizes, starts, ends, kept = docs_.column("key").to_numpy(), [], [], [], []
        for first, data, offsets in text_blocks(docs_.column("text").combine_chunks(), HASHED_BYTES):
            doc, start, _, _, hashes = _hashed(data, stretches(data, offsets, length), common, length)
            low, high = np.searchsorted(mark, hashes), np.searchsorted(mark, hashes, "right")
            which = np.repeat(np.arange(len(low)), high - low)
            run = runs[np.arange(len(which)) - np.repeat(np.cumsum(high - low) - high, high - low)]
            later = keys[doc[which] + first] > run[:, 3]
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, (start[which] + run[:, 1])[later], 1)
            np.add.at(change, (start[which] + run[:, 2] + length - 1)[later], -1)
            gone = np.cumsum(change)[:-1] > 0
            if characters and gone.any():
                begins = data & 0xC0 != 0x80
                begins[offsets[offsets < len(data)]] = True
                begins = np.flatnonzero(begins)
                gone = np.repeat(np.logical_or.reduceat(gone, begins), np.diff(np.append(begins, len(data))))
            raw = data.tobytes()
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                edges = np.flatnonzero(np.diff(gone[a:b].astype(np.int8), prepend=0, append=0))
                sizes.append(b - a)
                starts.append(edges[::2])
                ends.append(edges[1::2])
                kept.append(data[a:b][~gone[a:b]].tobytes() if len(edges) else raw[a:b])
        return pa.table({"own": docs_.column("own"), "n_bytes": pa.array(sizes, pa.int64()), "starts": pa.array(starts, pa.list_(pa.int64())), "ends": pa.array(ends, pa.list_(pa.int64())), "kept": pa.array(kept, pa.large_binary()).cast(pa.binary())})

    offered = rows.groupBy("block").applyInArrow(offer, "block bigint, bin bigint, anchors binary")
    chosen = offered.groupBy("bin").applyInArrow(choose, "block bigint, anchors binary")
    cuts = rows.groupBy("block").cogroup(chosen.groupBy("block")).applyInArrow(cut, "block bigint, bin bigint, anchors binary, lows binary, texts array<binary>, common binary")
    compared = cuts.groupBy("bin").applyInArrow(compare, "block bigint, runs binary, common binary")
    done = rows.groupBy("block").cogroup(compared.groupBy("block")).applyInArrow(remove, f"own {kind}, {SPANS}")
    return done.select("own.*", "n_bytes", "starts", "ends", "kept")


STRETCHES = pa.schema([("block", pa.int64()), ("bin", pa.int64()), ("anchors", pa.binary()), ("lows", pa.binary()), ("texts", pa.list_(pa.binary())), ("common", pa.binary())])
