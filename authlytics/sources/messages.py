"""Parse topic records into typed raw rows, and explain the ones that cannot land.

A message lands when its value is a JSON object whose 14 required event fields
are present (keys match case-sensitively), non-NULL and convertible, whose
strings fit the landing lengths and whose amount fits ``decimal(12,2)``.
Everything else is quarantined with its reasons, so that landed plus
quarantined messages are exactly the input.  All of it is built-in Spark
expressions; nothing runs per row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authlytics.sources.schemas import EVENT_FIELDS, FIELD_LENGTHS, MAP_TYPE, OPTIONAL_FIELDS

AUTH_TOPIC = "payments.auth"
SETTLEMENT_TOPIC = "payments.settlement"
REQUIRED_FIELDS = [f for f in EVENT_FIELDS if f not in OPTIONAL_FIELDS]
UNPARSABLE = "unparsable"
# A cast alone would also read a lone time as today's, and a lone year as its first day.
DATE_AND_TIME = r"^\s*\d{4,}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{1,2}"
WITH_OFFSET = DATE_AND_TIME + r"\S*?(Z|[+-]\d{1,2}(:?\d{2})?)\s*$"
CONVERTED_FIELDS = ["event_ts", "settled_at", "amount", "auth_latency_ms"]


def _wide_decimal(text: Column) -> Column:
    return text.try_cast(T.DecimalType(38, 18))


def converted(field: str, text: Column) -> Column:
    """The typed value of a field, NULL when the text does not convert.

    * ``event_ts``: ISO 8601 with any offset, converted to UTC and stored without zone.
    * ``settled_at``: likewise, but it must name its offset.
    * ``amount``: rounded half up to cents; NULL when it does not fit ``decimal(12,2)``.
    * ``auth_latency_ms``: rounded half up to a whole millisecond (99.5 gives 100).
    """
    if field in ("event_ts", "settled_at"):
        complete = text.rlike(WITH_OFFSET if field == "settled_at" else DATE_AND_TIME)
        return F.when(complete, text.try_cast(T.TimestampType()).cast(T.TimestampNTZType()))
    if field == "amount":
        return F.round(_wide_decimal(text), 2).try_cast(T.DecimalType(12, 2))
    if field == "auth_latency_ms":
        return F.round(_wide_decimal(text), 0).try_cast(T.IntegerType())
    return text


def parse(messages: DataFrame, fields: list[str] = EVENT_FIELDS) -> DataFrame:
    """Add ``_fields`` (each of ``fields`` as text), the typed ``_event`` and the sorted ``reasons``.

    The JSON is parsed once per message: the parse result comes out of a
    one-element ``explode``, which the optimizer does not inline into the
    many expressions that read its fields (it would otherwise re-parse the
    text for each of them).
    """
    # Every field is first read as text: a JSON string gives its content, any other
    # JSON value its JSON text, so conversion rules are applied uniformly.
    as_text = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    # The lenient readers take a first object followed by other text, and single quotes.
    one_value = F.json_array_length(F.concat(F.lit("["), "value", F.lit("]"))) == 1
    strict = one_value & F.try_parse_json("value").isNotNull()
    is_object = F.coalesce(strict, F.lit(False)) & F.json_object_keys("value").isNotNull()
    parse_once = F.explode(F.array(F.struct(
        is_object.alias("is_object"), F.from_json("value", as_text).alias("fields"))))
    parsed = messages.select("*", parse_once.alias("_parse")).select(
        "*", F.col("_parse.is_object").alias("_is_object"),
        F.when(F.col("_parse.is_object"), F.col("_parse.fields")).alias("_fields")).drop("_parse")
    text = {f: F.col("_fields")[f] for f in fields}
    typed = {f: converted(f, text[f]) for f in fields}
    problems = []
    for f in fields:
        if f not in OPTIONAL_FIELDS:
            problems.append(F.when(text[f].isNull(), F.lit(f"missing:{f}")))
        if f in CONVERTED_FIELDS:
            problems.append(F.when(text[f].isNotNull() & typed[f].isNull(), F.lit(f"bad_value:{f}")))
        if f in FIELD_LENGTHS:
            problems.append(F.when(F.length(text[f]) > FIELD_LENGTHS[f], F.lit(f"too_long:{f}")))
    reasons = F.when(~F.col("_is_object"), F.array(F.lit(UNPARSABLE))).otherwise(
        F.array_sort(F.array_distinct(F.array_compact(F.array(*problems)))))
    event = F.struct(*[typed[f].alias(f) for f in fields])
    return parsed.withColumn("_event", event).withColumn("reasons", reasons)


def auth_records(messages: DataFrame, topic: str = AUTH_TOPIC) -> DataFrame:
    return messages.filter(F.col("topic") == topic)


def landed_rows(parsed: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Raw-table rows of the valid messages, with lineage and landing time."""
    ingested_at = ingested_at if ingested_at is not None else F.current_timestamp().cast(T.TimestampNTZType())
    return parsed.filter(F.size("reasons") == 0).select(
        *[F.col("_event")[f].alias(f) for f in EVENT_FIELDS],
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.lit(None).cast(MAP_TYPE).alias("headers"),
        F.lit(None).cast(T.StringType()).alias("payload"),
        ingested_at.alias("ingested_at"),
    )


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    """One row per message that cannot land, with its reasons."""
    return parsed.filter(F.size("reasons") > 0).select(
        "topic", "partition", "offset", F.col("value").alias("raw_value"), "reasons")


ON_ERROR = ("quarantine", "fail")


def check_on_error(on_error: str) -> None:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")


def fail_on_invalid(parsed: DataFrame) -> None:
    """Stop the run if any message cannot land (the strict alternative to quarantining)."""
    bad = quarantined_rows(parsed).select("topic", "partition", "offset", "reasons").limit(1).collect()
    if bad:
        r = bad[0]
        raise ValueError(f"message {r.topic}/{r.partition}/{r.offset} cannot land: {', '.join(r.reasons)}")
