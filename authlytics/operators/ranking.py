"""Ranks over sorted results without pulling every row into one task.

``row_number()`` over a window with no partition moves all rows into a single
task.  That is fine after a ``limit`` (the rows are bounded by it), but a full
ranking of an unbounded result instead sorts it across the cluster and adds,
to each row's position inside its sorted partition, the number of rows in all
earlier partitions.  Only one count per partition is gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authlytics.session import work_root


def rank_limited(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """1-based position in ``order`` for a result already bounded by a limit."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top(df: DataFrame, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank (a distributed top-k)."""
    return rank_limited(df.orderBy(*order).limit(int(n)), order, name)


def rank_all(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """1-based position of every row in ``order`` (a total order), computed across partitions.

    ``monotonically_increasing_id`` holds the partition index in its upper 31
    bits and the row's index within the partition in the lower 33.  After a
    global sort, partition order is sort order, so the rank is the row's
    in-partition index plus the sizes of all earlier partitions.  The sorted
    rows are checkpointed to the shared checkpoint folder first: the sizes and
    the ranks then read the very same partitions, whatever the range
    partitioner's sampling would pick on a recomputation.
    """
    work_root(df.sparkSession)
    sorted_df = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
        .checkpoint(eager=True)
    )
    sizes = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_before",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_before")
    ranked = sorted_df.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(name, (F.col("_before") + F.col("_idx") + 1).cast("int")).drop("_part", "_idx", "_before")
