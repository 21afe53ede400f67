"""Near-duplicate documents by MinHash bands and odd sketches, confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlytics.llm.components import components
from authlytics.llm.text import U64, join_hashes, mix, shingles, span_hashes, text_blocks, word_spans
from authlytics.session import work_root

#: 24 bands of 5 samples miss a pair of similarity 0.85 once in a million, one of 0.8 once in ten thousand.
BANDS, ROWS, SKETCH_BITS = 24, 5, 256
SAMPLES = BANDS * ROWS
_FACTORS = np.random.Generator(np.random.PCG64(3)).integers(0, 1 << 63, SAMPLES, dtype=U64) * U64(2) + U64(1)
#: Pairs that the sketches put below this similarity are no candidates; it lies six deviations under 0.85.
_LEAST_LIKELY = 0.5


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The distinct 5-word shingles of each text, hashed and sorted, in blocks of texts."""
    for first, data, offsets in text_blocks(column):
        starts, ends, texts = word_spans(data, offsets)
        found, owner = shingles(span_hashes(data, starts, ends), texts)
        cuts = np.searchsorted(owner, np.arange(len(offsets)))
        yield first, [np.unique(found[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


def minhash(hashes: np.ndarray) -> np.ndarray:
    """For each of 120 hash functions, the least value over a set of hashes."""
    least = np.full(SAMPLES, ~U64(0))
    for at in range(0, len(hashes), 256):
        np.minimum(least, (hashes[at : at + 256, None] * _FACTORS).min(0), out=least)
    return least


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """256 bits: each bit tells whether an odd number of samples falls on it.

    In the XOR of two sketches, samples that agree cancel out.
    """
    places = mix(samples + np.arange(SAMPLES, dtype=U64)) % U64(SKETCH_BITS)
    bits = np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def most_differing_bits(similarity: float) -> int:
    """How many bits differ on average between the sketches of two sets of this similarity."""
    return round(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * SAMPLES * (1 - similarity))))


def signatures(docs: DataFrame, text: str, key: str) -> DataFrame:
    """Per document: ``key``, ``n`` shingles, ``same`` (equal for equal sets), ``bands`` and the odd ``sketch``."""
    kind = docs.schema[key].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column(1)):
                samples = np.stack([minhash(s) for s in sets])
                bands = join_hashes(samples.ravel(), np.arange(0, samples.size, ROWS), ROWS).reshape(-1, BANDS) + np.arange(BANDS, dtype=U64)
                same = [s.sum(dtype=U64).tobytes() + mix(s).sum(dtype=U64).tobytes() + np.uint32(len(s)).tobytes() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int64()), pa.array(same, pa.binary()),
                        pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())), pa.array([odd_sketch(s) for s in samples], pa.list_(pa.int64())),
                    ],
                    ["key", "n", "same", "bands", "sketch"],
                )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(sign, f"key {kind}, n bigint, same binary, bands array<bigint>, sketch array<bigint>")


def sets_of(docs: DataFrame, kind: str) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column(1)):
                lists = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sets)), lists], ["key", "shingles"])

    return docs.select("key", "text").mapInArrow(cut, f"key {kind}, shingles array<bigint>")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and sketches of two rows allow the similarity."""
    differing = sum((F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    sizes = F.least(f"{a}.n", f"{b}.n") * 100 >= F.greatest(f"{a}.n", f"{b}.n") * percent
    return sizes & (differing <= most_differing_bits(_LEAST_LIKELY))


def near_duplicate_groups(docs: DataFrame, percent: int = 85, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Group documents whose 5-word shingle sets are alike: ``key``, ``n_shingles`` and ``component``.

    Two documents are linked when their sets share at least ``percent`` % of
    their union (80 or more); ``component`` is the least key reachable over
    links.  Null texts and texts without words are linked with nothing.  Other
    columns are left out.

    Documents with equal sets stand together as one.  In each band, every document
    is first compared with a center and with that center's source.  Two documents
    that are still apart can only be alike if they differ from the source in the same
    shingle, and one of few; only those that do are compared with each other.  A large group of copies thus
    takes about one comparison for each copy.
    """
    work_root(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    signed = signatures(docs, text, key).checkpoint()
    filled = signed.where("n > 0")
    first = filled.groupBy("same").agg(F.min("key").alias("first"))
    distinct = filled.join(first.select(F.col("first").alias("key")), "key").drop("same")
    banded = distinct.select("key", "n", "sketch", F.explode("bands").alias("band"))
    # Bands of one document need no comparison.
    sizes = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    banded = banded.join(sizes, "band").checkpoint()
    # The document that lies in the fullest bands, and of several the first, is the likeliest source of the others:
    # in a band, its center.  If the center has been edited itself, its own source is the best center of its bands.
    scores = banded.groupBy("key").agg(F.sum("size").alias("score"))
    scored = banded.join(scores, "key")
    rank = (-F.col("score")).alias("rank")
    centers = scored.groupBy("band").agg(F.min(F.struct(rank, "key", "n", "sketch")).alias("center"))
    sources = banded.join(centers, "band").groupBy("key").agg(F.min("center").alias("source")).select(F.col("key").alias("of"), F.col("source.key").alias("source"))
    centers = centers.join(sources, F.col("center.key") == F.col("of")).drop("of")
    banded = banded.drop("size").join(centers, "band").checkpoint()

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(scores.select("key"), "key")
    sets = sets_of(texts, kind).checkpoint()
    own = banded.select(F.struct("key", "n", "sketch").alias("own"), "center", "source")
    likely = own.where(_may_link("own", "center", percent)).select(F.col("own.key").alias("a"), F.col("center.key").alias("b"))
    pairs = likely.union(own.select("own.key", "source")).where("a != b")
    compared = _compared(pairs, sets).withColumns(_differences(percent)).drop("of_a", "of_b").checkpoint()
    links = compared.where(_alike("common", "n_a", "n_b", percent)).select("a", "b")

    groups = components(links)
    placed = banded.drop("center").join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    parts = placed.groupBy("band", "component").agg(F.count("*").alias("size"))
    split = parts.groupBy("band").agg(F.max_by("component", F.struct("size", "component")).alias("largest"), F.count("*").alias("parts")).where("parts > 1")
    apart = placed.join(split.select("band", "largest"), "band").join(compared.withColumnsRenamed({"a": "key", "b": "source"}), ["key", "source"]).checkpoint()
    found = _candidates(apart, percent)
    more = _compared(found.select(F.greatest("own.key", "other.key").alias("a"), F.least("own.key", "other.key").alias("b")), sets)
    groups = components(links.union(more.where(_alike("common", "n_a", "n_b", percent)).select("a", "b")))

    joined = signed.select("key", "n", "same").join(first, "same", "left").withColumn("first", F.coalesce("first", "key"))
    joined = joined.join(groups.withColumnRenamed("key", "first"), "first", "left")
    return joined.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component"))


def _differences(percent: int) -> dict[str, Column]:
    """What a document has added to its source and what it misses: how many shingles, and the first ones by hash.

    At most a share of 1 - t of a document's shingles is not in a document of
    similarity t, whose size is at most 1 / t of its own.  So if two such documents
    have added any shingle both, one of the first ones of each is such a shingle.
    If they have added none both, the same holds for the shingles that both miss, of
    which even fewer can differ.
    """
    first = lambda of, other, most: F.slice(F.sort_array(F.array_except(of, other)), F.lit(1), F.greatest(F.floor(most) + 1, F.lit(0)).cast("int"))
    spare, added = F.col("n_a") * (100 - percent), F.col("n_a") - F.col("common")
    return {
        "added": first("of_a", "of_b", spare / 100), "missing": first("of_b", "of_a", spare / percent - added),
        "n_added": added, "n_missing": F.col("n_b") - F.col("common"),
    }


def _candidates(apart: DataFrame, percent: int) -> DataFrame:
    """Pairs of a band that aren't grouped yet and share a difference from the source: ``own`` and ``other``.

    Of two documents in different groups, one at least isn't linked with the source.
    If they are alike, both have added the same shingle, or both miss the same one.
    If only the latter, the other document is smaller than the source, and all that
    one of them has added counts as a difference between them.
    """
    linked = _alike("common", "n_a", "n_b", percent)
    none = F.expr("cast(array() as array<bigint>)")
    some = lambda wanted, kind: F.transform(F.when(wanted, F.col(kind)).otherwise(none), lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("shingle")))
    keys = lambda added, missing: F.explode(F.concat(some(added, "added"), some(missing, "missing"))).alias("difference")
    row = F.struct("key", "n", "sketch", "component", "n_added", "n_missing")
    own = apart.select("band", keys(F.col("component") != F.col("largest"), ~linked), row.alias("own"))
    other = apart.select("band", keys(F.lit(True), F.col("n_a") < F.col("n_b")), row.alias("other"))
    found = own.join(other, ["band", "difference"]).where("own.component != other.component")
    differing = F.expr("own.n_added + other.n_added + abs(own.n_missing - other.n_missing)")
    few = (100 + percent) * differing <= (100 - percent) * F.expr("own.n + other.n")
    return found.where(_may_link("own", "other", percent) & ((F.col("difference.kind") == "added") | few))


def _alike(common: str, n_a: str, n_b: str, percent: int) -> Column:
    return 100 * F.col(common) >= percent * (F.col(n_a) + F.col(n_b) - F.col(common))


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Each pair (a, b) once, with the sizes of its whole sets and of what they have in ``common``."""
    pairs = pairs.distinct().join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("of_a")), "a")
    pairs = pairs.join(sets.select(F.col("key").alias("b"), F.col("shingles").alias("of_b")), "b")
    return pairs.withColumns({"n_a": F.size("of_a"), "n_b": F.size("of_b"), "common": F.size(F.array_intersect("of_a", "of_b"))})
