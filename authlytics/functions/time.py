"""Time literals, buckets and differences on zone-less (UTC) timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_datetime(value) -> dt.datetime:
    """Accept ``'YYYY-MM-DD HH:MM:SS'`` text or a naive datetime; return a naive UTC datetime."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).replace("T", " "))


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal, which Catalyst folds and pushes into the scan."""
    text = to_datetime(value).isoformat(sep=" ", timespec="microseconds")
    return F.expr(f"TIMESTAMP_NTZ'{text}'")


def minus(value, *, days: float = 0, hours: float = 0, minutes: float = 0) -> dt.datetime:
    """``value`` moved back by the given span, computed on the driver as a constant."""
    return to_datetime(value) - dt.timedelta(days=days, hours=hours, minutes=minutes)


# Origin of zone-less bucket arithmetic; every event time lies after it.
_ORIGIN = "0001-01-01 00:00:00"


def trunc(unit: str, col) -> Column:
    """Start of the ``unit`` (minute, hour or day) holding a zone-less timestamp.

    Whole units are counted from a fixed origin and added back, all on
    zone-less values, so buckets do not depend on the session time zone
    (``date_trunc`` would go through a zoned timestamp).
    """
    col = F.col(col) if isinstance(col, str) else col
    unit = unit.upper()
    if unit not in ("MINUTE", "HOUR", "DAY"):
        raise ValueError(f"unsupported bucket unit {unit!r}")
    origin = F.expr(f"TIMESTAMP_NTZ'{_ORIGIN}'")
    return F.timestamp_add(unit, F.timestamp_diff(unit, origin, col), origin)


def trunc_minutes(col, bucket_minutes: int) -> Column:
    """Start of the ``bucket_minutes``-wide bucket, counted from the top of the hour."""
    col = F.col(col) if isinstance(col, str) else col
    hour = trunc("hour", col)
    offset = F.floor(F.minute(col) / F.lit(bucket_minutes)) * bucket_minutes
    return F.timestamp_add("MINUTE", offset.cast("int"), hour)


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", start, end)


def midnight(value) -> dt.datetime:
    """Midnight that starts ``value``'s day."""
    d = to_datetime(value)
    return dt.datetime(d.year, d.month, d.day)
