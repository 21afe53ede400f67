"""A manifest of hashes over a whole dataset, which later tells for every row whether it is still the same.

Rows are the leaves of a hash tree for each group (such as a source), and the
groups' roots are the leaves of one more tree.  Every three neighbours become the
hash of their digests.  Aligned blocks of 243 leaves keep each level of their part of
the tree as one string of hexadecimal digests; a parent is the hash of a
substring of fixed width, and a digest's siblings are the substrings beside it.
The blocks' own roots are leaves again, until one root is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authlytics.session import work_root

FAN, LEVELS, DIGITS = 3, 5, 64
BLOCK = FAN**LEVELS
_NO_PATH = "cast(array() as array<struct<before: string, after: string>>) as path"


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of the columns' values, each as its length in bytes, a colon and its text; a null is a dash."""
    part = lambda c: F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))
    return F.sha2(F.concat(*(part(F.col(c).cast("string")) for c in columns)), 256)


def manifest(rows: DataFrame, columns: list[str], key: str = "doc_id", group: str = "source") -> DataFrame:
    """The hash trees over all rows: one row for each block of up to 243 neighbours of a group.

    ``columns`` are those that the digests cover.  Leaves stand in the order of
    their key within their group, groups in the order of their names, nulls
    first; repeated keys are leaves of their own, in the order of their digests.
    Each block has its ``members`` (key and leaf), ``levels``, the ``path`` of siblings
    above it, its group's ``subroot`` and the ``root`` of all.  No rows, no blocks.
    """
    work_root(rows.sparkSession)
    # A name that is never null and sorts like the group, nulls first.
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(name.alias("group"), F.col(key).alias("key"), row_digest(columns).alias("digest"))
    trees = _climb(_placed(leaves))
    groups = trees[-1].select(F.lit("").alias("group"), F.col("group").alias("key"), F.col("top").alias("digest"))
    above = _climb(_placed(groups))
    top = above[-1].select("group", "block", F.expr(_NO_PATH), F.col("top").alias("root"))
    found = _descend(above, top).select(F.col("key").alias("group"), F.lit(0).cast("bigint").alias("block"), "path", F.col("digest").alias("subroot"), "root")
    for blocks in trees[:0:-1]:
        found = _members(blocks.join(found, ["group", "block"]), "subroot", "root").select("group", F.col("key").alias("block"), "path", "subroot", "root")
    return trees[0].drop("top").join(found, ["group", "block"])


def verify(stored: DataFrame, rows: DataFrame, columns: list[str], key: str = "doc_id") -> DataFrame:
    """Fold every row's present digest with its stored siblings and compare the result with the stored root.

    One row for each leaf of the manifest: ``key``, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256`` (of all siblings, from the leaf up), ``folded_root`` and
    ``verified``.  A row that is gone has no folded root and isn't verified; rows
    that are new are left out.  Of present rows with one key, that with the least
    digest counts.  Only digests travel between tasks, never siblings.
    """
    now = rows.select(F.col(key).alias("key"), row_digest(columns).alias("now")).groupBy("key").agg(F.min("now").alias("now"))
    named = stored.select("group", "block", F.posexplode("members").alias("at", "member")).select("group", "block", "at", F.col("member.key").alias("named"))
    present = named.join(now, F.col("named").eqNullSafe(F.col("key")), "left").groupBy("group", "block")
    present = present.agg(F.array_sort(F.collect_list(F.struct("at", "now"))).alias("present"))
    found = _members(stored.join(present, ["group", "block"]), "subroot", "root", now=lambda i: F.col("present")[i]["now"])
    fold = F.aggregate("path", F.col("now"), lambda h, s: F.sha2(F.concat(s["before"], h, s["after"]), 256))
    proof = F.sha2(F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), ""), 256)
    found = found.select(F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", proof.alias("proof_sha256"), fold.alias("folded_root"))
    return found.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def _placed(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``place`` in its group, from 0, and the group's size ``n``.

    Sorted partitions are counted apart, so that a large group isn't sorted by one task.
    """
    order = ["group", "key", "digest"]
    leaves = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("at", 33).alias("part")
    runs = leaves.groupBy("group", part).agg(F.min("at").alias("first"), F.count("*").alias("size"))
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumns({"before": F.coalesce(F.sum("size").over(earlier), F.lit(0)), "n": F.sum("size").over(Window.partitionBy("group"))})
    leaves = leaves.withColumn("part", part).join(runs, ["group", "part"])
    return leaves.select("group", "key", "digest", (F.col("before") + F.col("at") - F.col("first")).alias("place"), "n")


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """The blocks over the leaves, the blocks over their roots, and so on up to one block for each group."""
    found = []
    while True:
        block = F.floor(F.col("place") / BLOCK).alias("block")
        members = F.array_sort(F.collect_list(F.struct("place", "key", "digest")))
        blocks = leaves.groupBy("group", block).agg(F.min("n").alias("n"), members.alias("members"))
        blocks = blocks.withColumn("level0", F.array_join("members.digest", ""))
        for level in range(LEVELS):
            below, width = f"level{level}", FAN * DIGITS
            starts = F.sequence(F.lit(1), F.length(below), F.lit(width))
            parents = F.transform(starts, lambda at: F.sha2(F.substring(F.col(below), at, F.lit(width)), 256))
            # A single digest is a root already.
            blocks = blocks.withColumn(f"level{level + 1}", F.when(F.col("n") > FAN**level, F.array_join(parents, "")).otherwise(F.col(below)))
        levels = F.array(*(f"level{level}" for level in range(LEVELS))).alias("levels")
        blocks = blocks.select("group", "block", "n", "members", levels, F.col(f"level{LEVELS}").alias("top")).checkpoint()
        found.append(blocks)
        if blocks.where(F.col("n") > BLOCK).isEmpty():
            return found
        leaves = blocks.select("group", F.col("block").alias("key"), F.col("top").alias("digest"), F.col("block").alias("place"), F.ceil(F.col("n") / BLOCK).alias("n"))


def _descend(levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """Carry the ``path`` and ``root`` of the topmost blocks down to the leaves."""
    for blocks in levels[:0:-1]:
        top = _members(blocks.join(top, ["group", "block"]), "root").select("group", F.col("key").alias("block"), "path", "root")
    return _members(levels[0].join(top, ["group", "block"]), "root")


def _members(blocks: DataFrame, *kept: str, **more) -> DataFrame:
    """One row for each member of a block, with the siblings on its whole ``path`` up to the root."""

    def siblings(at: Column, level: int) -> Column:
        place = F.floor(at / FAN**level).cast("int")
        within, digests = place % FAN, F.col("levels")[level]
        before = F.substring(digests, (place - within) * DIGITS + 1, within * DIGITS)
        after = F.substring(digests, (place + 1) * DIGITS + 1, (FAN - 1 - within) * DIGITS)
        return F.when(F.col("n") > FAN**level, F.struct(before.alias("before"), after.alias("after")))

    def member(m: Column, at: Column) -> Column:
        own = F.filter(F.array(*(siblings(at, level) for level in range(LEVELS))), lambda s: s.isNotNull())
        extra = (value(at).alias(name) for name, value in more.items())
        return F.struct(m["key"].alias("key"), m["digest"].alias("digest"), F.concat(own, F.col("path")).alias("path"), *extra)

    return blocks.select("group", *kept, F.explode(F.transform("members", member)).alias("member")).select("group", *kept, "member.*")
