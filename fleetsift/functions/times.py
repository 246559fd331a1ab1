"""Arithmetic on UTC TIMESTAMP_NTZ values, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    pmod,
    substring,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
)


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the whole BIGINT range."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def interval_seconds(seconds: int) -> Column:
    return expr(f"INTERVAL {seconds:d} SECONDS")


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def time_literal(dt: datetime) -> Column:
    return lit(as_utc(dt).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def parse_instant(text: Column) -> Column:
    """The time of a real instant written exactly like 2025-03-04T05:06:07Z; null for any other text."""
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        substring(text, 1, 19).try_cast("timestamp_ntz"),
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware TIMESTAMP to TIMESTAMP_NTZ in UTC."""
    return _epoch() + expr("INTERVAL 1 MICROSECOND") * unix_micros(timestamp)


def micros_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(19, 6)") * MICROS_PER_SECOND).cast("bigint")


def epoch_micros(time: Column) -> Column:
    return micros_between(_epoch(), time)


def epoch_millis(time: Column) -> Column:
    return floor_div(epoch_micros(time), 1000)


def period_number(time: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing `time`, counted from the Unix epoch."""
    return floor_div(epoch_micros(time), period_seconds * MICROS_PER_SECOND)
