"""Explicit schemas of the landing table, the topic records and the route table."""

from pyspark.sql import types as T

# The 16 fields of an authorization event, in message order.
EVENT_FIELDS = [
    "env", "event_ts", "event_id", "payment_id", "merchant_id", "merchant_name",
    "region", "country", "card_brand", "issuer_bin", "payment_method", "amount",
    "currency", "auth_status", "decline_code", "auth_latency_ms",
]

# The fields of a settlement message; all are required.
SETTLEMENT_FIELDS = ["settlement_id", "payment_id", "merchant_id", "amount", "currency", "settled_at"]

# Lineage of a landed row: where on the topic it came from.
LINEAGE_FIELDS = ["source_topic", "source_partition", "source_offset"]

# The eight dimensions the serving and hourly rollups group by.
DIMS = [
    "env", "merchant_id", "merchant_name", "region", "country", "card_brand",
    "issuer_bin", "payment_method",
]

# Maximum string lengths of the landing tables' text columns.
FIELD_LENGTHS = {
    "env": 16, "event_id": 64, "payment_id": 64, "merchant_id": 32,
    "merchant_name": 256, "region": 8, "country": 4, "card_brand": 16,
    "issuer_bin": 8, "payment_method": 16, "currency": 4, "auth_status": 16,
    "decline_code": 32, "settlement_id": 64,
}

# Event fields that may be absent or NULL in a message; the other 14 are required.
OPTIONAL_FIELDS = ["merchant_name", "decline_code"]

EVENT_SCHEMA = T.StructType([
    T.StructField("env", T.StringType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("payment_id", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("card_brand", T.StringType()),
    T.StructField("issuer_bin", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("amount", T.DecimalType(12, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("auth_status", T.StringType()),
    T.StructField("decline_code", T.StringType()),
    T.StructField("auth_latency_ms", T.IntegerType()),
])

MAP_TYPE = T.MapType(T.StringType(), T.StringType())

RAW_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [
    T.StructField("source_topic", T.StringType()),
    T.StructField("source_partition", T.IntegerType()),
    T.StructField("source_offset", T.LongType()),
    T.StructField("headers", MAP_TYPE),
    T.StructField("payload", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

ROUTE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("target_table", T.StringType()),
])
