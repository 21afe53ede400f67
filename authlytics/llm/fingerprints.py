"""Fingerprints of documents by one-permutation MinHash, in built-in column functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS, BITS, SHINGLE = 128, 4, 5
_TOP = BINS.bit_length() - 1
_REST = (1 << (64 - _TOP)) - 1


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add a fingerprint of a text column: 4 bits, written as a hex digit, for each of 128 bins.

    Every shingle of five lower-case words is hashed once; the first bits of the
    hash name a bin and the bin keeps its least hash.  An empty bin takes the
    value of the non-empty bin that comes first in its own random order, so that
    two documents borrow alike.  A text of fewer words is one shingle.  Null and
    texts without a word get an empty fingerprint.
    """
    words, hashes, least = f"_{name}_words", f"_{name}_hashes", f"_{name}_least"
    word = lambda i, k: F.get(F.col(words), i + F.lit(k))
    bin_of = lambda h: F.shiftrightunsigned(h, 64 - _TOP)
    # The greatest hash of each bin stands for "empty" and makes every bin occur once.
    ends = F.array(*(F.lit(((b << (64 - _TOP)) | _REST) - ((b >= BINS // 2) << 64)) for b in range(BINS)))
    docs = docs.withColumn(words, F.filter(F.split(F.lower(F.col(text)), r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    last = F.greatest(F.size(words) - SHINGLE, F.lit(0))
    shingle = lambda i: F.xxhash64(*(word(i, k) for k in range(SHINGLE)))
    docs = docs.withColumn(hashes, F.when(F.size(words) > 0, F.sort_array(F.concat(F.transform(F.sequence(F.lit(0), last), shingle), ends)))).drop(words)
    first = lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(F.col(hashes), i - 1)))
    docs = docs.withColumn(least, F.filter(hashes, first)).drop(hashes)

    # In sorted order the bins follow one another, those with the sign bit first.
    empty = lambda h: h.bitwiseAND(F.lit(_REST)) == _REST
    full = f"_{name}_full"
    docs = docs.withColumn(full, F.filter(F.transform(least, lambda h, i: F.when(~empty(h), i)), lambda i: i.isNotNull()))
    order = lambda i: F.array_min(F.transform(full, lambda j: F.xxhash64(i, j).bitwiseAND(F.lit(-BINS)).bitwiseOR(j.cast("long"))))
    lent = lambda i: F.get(F.col(least), order(i).bitwiseAND(F.lit(BINS - 1)).cast("int"))
    digit = lambda h, i: F.hex(F.xxhash64(h, i).bitwiseAND(F.lit((1 << BITS) - 1)))
    digits = F.transform(least, lambda h, i: digit(F.when(empty(h) & (F.size(full) < BINS), lent(i)).otherwise(h), i))
    return docs.withColumn(name, F.coalesce(F.array_join(digits, ""), F.lit(""))).drop(least, full)


def likeness(a: str | Column, b: str | Column) -> Column:
    """The share of shingles that two fingerprinted texts have in common, 0 to 1.

    Digits of different values agree by chance once in 16; that is taken off.  Two
    texts without words are alike, and unlike any other.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    same = F.size(F.filter(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x == y), lambda x: x)) / F.lit(BINS)
    chance = 1 / (1 << BITS)
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(F.greatest(F.lit(0.0), (same - chance) / (1 - chance)))
