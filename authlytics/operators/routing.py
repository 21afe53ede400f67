"""Routing topic records to their landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def route_topics(records: DataFrame, routes: DataFrame) -> DataFrame:
    """Each record with the landing table of its topic (exact match), NULL when unrouted.

    Routing never looks at the value, so malformed records are routed too.
    """
    routed = records.select("topic", "partition", "offset").join(routes.select("topic", "target_table"), "topic", "left")
    return routed.select("topic", "partition", "offset", "target_table")


def unrouted(records: DataFrame, routes: DataFrame) -> DataFrame:
    """The records to set aside because their topic has no route, whole, so that they can be replayed."""
    named = routes.where(F.col("target_table").isNotNull()).select("topic")
    return records.join(named, "topic", "left_anti").select(*records.columns)
