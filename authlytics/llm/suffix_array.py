"""A suffix array of many short texts, built by grouping suffixes by their Lyndon prefix."""

from __future__ import annotations

import numpy as np


def suffix_array(texts: list[bytes]) -> tuple[list[int], list[int]]:
    """All suffixes of ``texts`` in order, as positions in the texts joined by one byte, and where each text begins.

    A suffix's Lyndon prefix ends where the next smaller suffix begins.  Suffixes
    with one prefix form a group, and groups stand in the order of their prefixes.
    Within a group the order is that of the next smaller suffixes.  These come
    earlier in the array, so one walk over it fills every group: each suffix met
    places those that it ends, found by following the pointers to the previous
    smaller suffix.  No suffix is renamed or compared again.  Texts end with a
    mark below every byte; equal suffixes stand in any order.
    """
    begins, total = [], 0
    for text in texts:
        begins.append(total)
        total += len(text) + 1
    prefix: list[bytes] = [b""] * total
    # The places between texts have no next smaller suffix, which ends every walk to the left.
    next_smaller, previous_smaller = [-1] * total, [-1] * total
    for text, begin in zip(texts, begins):
        end = begin + len(text)
        for i in range(end - 1, begin - 1, -1):
            at, here = i + 1, i - begin
            word = text[here : here + 1]
            while at < end and word < prefix[at]:
                previous_smaller[at] = i
                at = next_smaller[at]
                word = text[here : at - begin]
            prefix[i] = word
            next_smaller[i] = at

    ranks = {word: n for n, word in enumerate(sorted(set(prefix)))}
    group = [ranks[word] for word in prefix]
    free = np.cumsum(np.bincount(group, minlength=1)) if total else np.zeros(1, np.int64)
    free = np.append(0, free - len(texts))[:-1].tolist()  # the group of the ends is left out
    order = [0] * (total - len(texts))
    for text, begin in zip(texts, begins):
        end = begin + len(text)
        i = end - 1
        while next_smaller[i] == end:
            order[free[group[i]]] = i
            free[group[i]] += 1
            i = previous_smaller[i]
    for smaller in order:
        i = smaller - 1
        while next_smaller[i] == smaller:
            order[free[group[i]]] = i
            free[group[i]] += 1
            i = previous_smaller[i]
    return order, begins


def repeated_windows(texts: list[bytes], least: list[int], length: int) -> list[list[int]]:
    """For every ``length``-byte string of every text, the least number among the texts that hold it."""
    order, begins = suffix_array(texts)
    joined = b"\0".join(texts)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    ends = np.repeat(np.array([b + len(t) for b, t in zip(begins, texts)]), [len(t) + 1 for t in texts])
    suffixes = np.array(order, np.int64)
    suffixes = suffixes[suffixes + length <= ends[suffixes]]
    found = np.zeros(len(joined) + 1, np.int64)
    if len(suffixes):
        strings = [joined[i : i + length] for i in suffixes.tolist()]
        new = np.fromiter((a != b for a, b in zip(strings, [b"", *strings])), bool, len(strings))
        lows = np.minimum.reduceat(np.array(least, np.int64)[owner[suffixes]], np.flatnonzero(new))
        found[suffixes] = lows[np.cumsum(new) - 1]
    return [found[b : b + max(0, len(t) - length + 1)].tolist() for b, t in zip(begins, texts)]
