"""Settlement records: what lands of them, and how they agree with the authorizations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlytics.functions.time import minus, ntz
from authlytics.operators.dedup import latest_copy
from authlytics.operators.serving import landed_by
from authlytics.sources.schemas import EVENT_FIELDS, LINEAGE_FIELDS, SETTLEMENT_FIELDS

PAYMENT_KEY = ["payment_id", "merchant_id", "currency"]


def valid_settlements(parsed: DataFrame) -> DataFrame:
    """Typed settlement rows with their lineage, of the messages that can land."""
    return parsed.filter(F.size("reasons") == 0).select(
        *[F.col("_event")[f].alias(f) for f in SETTLEMENT_FIELDS],
        F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"))


def reconcile(raw: DataFrame, settlements: DataFrame, as_of, grace_hours: float = 48) -> DataFrame:
    """One row per payment, merchant and currency with what was authorized, what was settled, and the verdict.

    Both sides are stacked and summed in one aggregation instead of being
    joined: each task adds up its own rows first, so a busy merchant or a
    payment with many records never gathers in one task.  Corrected events
    count in their latest copy and repeated settlements once.
    """
    events = latest_copy(landed_by(raw, as_of).select(*EVENT_FIELDS, "ingested_at", *LINEAGE_FIELDS[1:]))
    approved = events.filter(F.col("auth_status") == "APPROVED").select(
        *PAYMENT_KEY, F.col("amount").alias("authorized"), F.lit(None).cast("decimal(12,2)").alias("settled"),
        F.col("event_ts").alias("authorized_at"), F.lit(0).alias("is_settlement"))
    newest = [F.col("source_offset").desc(), F.col("source_partition").desc()]
    settled = latest_copy(settlements.filter(F.col("settled_at") <= ntz(as_of)), ["settlement_id"], newest).select(
        *PAYMENT_KEY, F.lit(None).cast("decimal(12,2)").alias("authorized"), F.col("amount").alias("settled"),
        F.lit(None).cast("timestamp_ntz").alias("authorized_at"), F.lit(1).alias("is_settlement"))

    def total(column: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(22,2)")

    payments = approved.unionByName(settled).groupBy(*PAYMENT_KEY).agg(
        total("authorized").alias("authorized_amount"), total("settled").alias("settled_amount"),
        F.sum("is_settlement").alias("settlements"), F.max("authorized_at").alias("last_authorized_at"))
    difference = (F.col("settled_amount") - F.col("authorized_amount")).cast("decimal(22,2)")
    in_grace = F.col("last_authorized_at") > ntz(minus(as_of, hours=grace_hours))
    status = (F.when(F.col("last_authorized_at").isNull(), "UNAUTHORIZED")
              .when(F.col("settlements") == 0, F.when(in_grace, "PENDING").otherwise("UNSETTLED"))
              .when(F.col("difference") == 0, "MATCHED")
              .when(F.col("difference") < 0, "SHORT").otherwise("OVER"))
    return payments.withColumn("difference", difference).withColumn("status", status)
