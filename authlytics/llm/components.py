"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlytics.session import work_root


def components(links: DataFrame) -> DataFrame:
    """The least key that each linked key can reach: ``key`` and ``component``.

    ``links`` has keys ``a`` and ``b`` of one type.  Every round ties each key's
    neighbours to its least neighbour, first the greater ones and then the smaller
    ones, until each component is a star around its least key.  This takes
    about log(n) rounds, for chains as well.  Each round is checkpointed.
    """
    work_root(links.sparkSession)  # makes sure that there is a checkpoint folder
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    mark = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == mark or not now[0]:
            break
        mark = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        greater = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = greater.groupBy("a").agg(F.min("b").alias("low"))
        smaller = greater.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = smaller.union(least).distinct().checkpoint()
    stars = links.select(F.col("a").alias("key"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b").distinct())
