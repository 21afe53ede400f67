"""Latest-copy deduplication of redelivered and corrected events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUSINESS_KEY = ("env", "event_id")
#: Repeated keys are marked in so many words of 64 bits, which every task gets.
MARKED_WORDS = 1 << 20


# Copies that landed at the same moment with the same lineage can still differ
# (a name spelled differently); these fields, compared in this order, break the
# tie so that every run keeps the same copy.  The fields the rollups read come
# first: a rollup that deduplicates only its own columns then uses a prefix of
# this order and keeps the same copy whenever the choice changes its output.
TIE_BREAK = [
    "event_ts", "merchant_id", "merchant_name", "region", "country", "card_brand", "issuer_bin", "payment_method",
    "amount", "auth_status", "auth_latency_ms", "payment_id", "currency", "decline_code",
]


def landing_order(columns=None) -> list[Column]:
    """Newest landing first: ingest time, then partition, then offset, NULL lowest.

    Remaining ties are broken by the event fields in ``TIE_BREAK`` order
    (ascending, NULL last) where ``columns`` holds them, so the order is total.
    """
    order = [
        F.col("ingested_at").desc_nulls_last(),
        F.col("source_partition").desc_nulls_last(),
        F.col("source_offset").desc_nulls_last(),
    ]
    present = TIE_BREAK if columns is None else [c for c in TIE_BREAK if c in columns]
    return order + [F.col(c).asc_nulls_last() for c in present]


def latest_copy(df: DataFrame, keys=BUSINESS_KEY, order: list[Column] | None = None, in_place: bool = False) -> DataFrame:
    """Keep one row per key: the most recently landed copy.

    A ``row_number() == 1`` filter over a window lets Spark insert a
    ``WindowGroupLimit`` before and after the shuffle, so only one candidate
    per key and map task crosses the network.  The business key is nearly
    unique (a few copies per event), so no partition of the window is large.

    With ``in_place``, rows without a copy stay where they are and only the others
    are shuffled.  That suits large stored tables in which most keys have one
    row; ``df`` is then read three times, once for its keys alone.
    """
    if in_place:
        marked = mark_repeated(df, keys, "_copied")
        once, copied = marked.filter(~F.col("_copied")), marked.filter("_copied")
        return once.drop("_copied").union(latest_copy(copied.drop("_copied"), keys, order))
    order = order or landing_order([c for c in df.columns if c not in keys])
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_copy_rank", F.row_number().over(w)).filter(F.col("_copy_rank") == 1).drop("_copy_rank")


def mark_repeated(df: DataFrame, keys, mark: str) -> DataFrame:
    """Add the flag ``mark``: true for every row whose key other rows have too, and for a few single rows.

    Only hashes of the keys are shuffled.  Those that occur more than once set a
    bit in a table of bounded size, which is sent to all tasks.  The more keys are
    repeated, the more single rows share a bit with them, but none is missed.
    """
    word = lambda hashed: F.pmod(hashed, F.lit(MARKED_WORDS))
    place = lambda hashed: F.shiftright(hashed, 32).bitwiseAND(63).cast("int")
    hashes = df.groupBy(F.xxhash64(*keys).alias("_hash")).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place(F.col("_hash")))
    words = hashes.groupBy(word(F.col("_hash")).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    own = F.xxhash64(*keys)
    marked = df.join(F.broadcast(words), word(own) == F.col("_word"), "left")
    return marked.withColumn(mark, F.coalesce(F.getbit("_bits", place(own)) == 1, F.lit(False))).drop("_word", "_bits")
