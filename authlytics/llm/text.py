"""Vectorised helpers over Arrow text columns: blocks of bytes, words and their 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=U64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    x = x ^ (x >> U64(32))
    x = x * U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 20), base, U64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=U64)
    return known[:n]


def text_blocks(column: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of whole texts, of about ``most`` bytes or one longer text.

    Yields the block's first row, its UTF-8 bytes and the offset at which each
    text starts, with the end last.  A null counts as an empty text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of bytes other than ASCII white space, and the text it lies in."""
    return spans(~_SPACE[data], offsets)


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each maximal run of true bytes within one text, and that text's number."""
    if not len(inside):
        return (np.zeros(0, np.int64),) * 3
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(inside))]
    opens[borders] = inside[borders]
    closes[borders - 1] = inside[borders - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(offsets, starts, "right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each span's bytes, by default with A-Z in lower case; equal spans hash alike anywhere."""
    if not len(starts):
        return np.zeros(0, U64)
    sums = np.zeros(len(data) + 1, U64)
    codes = _CODES[_LOWER[data]] if lower else _CODES[data]
    np.cumsum(codes * powers(_ODD, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data))[starts])


def join_hashes(hashes: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` consecutive hashes beginning at ``starts``."""
    joined = np.full(len(starts), n, U64)
    for i in range(n):
        joined = joined * U64(_ODD) + hashes[starts + i]
        joined ^= joined >> U64(29)
    return mix(joined)


def shingles(hashes: np.ndarray, texts: np.ndarray, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n``-word shingles with their text's number; a shorter text is one shingle of all its words."""
    if not len(hashes):
        return np.zeros(0, U64), np.zeros(0, np.int64)
    first = np.flatnonzero(np.concatenate(([True], texts[1:] != texts[:-1])))
    count = np.diff(np.append(first, len(texts)))
    whole = np.flatnonzero(texts[: max(0, len(texts) - n + 1)] == texts[n - 1 :])
    found, owner = [join_hashes(hashes, whole, n)], [texts[whole]]
    for k in range(1, n):
        short = first[count == k]
        found.append(join_hashes(hashes, short, k))
        owner.append(texts[short])
    found, owner = np.concatenate(found), np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return found[order], owner[order]
