"""Decode, window, query and encode events. All functions accept batch or streaming DataFrames."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    format_string,
    java_method,
    length,
    lit,
    raise_error,
    when,
    window,
)
from pyspark.sql.types import StringType

from fleetsift.functions import wire
from fleetsift.functions.indicators import DEFAULT_INDICATOR, Indicator
from fleetsift.functions.times import epoch_millis
from fleetsift.schemas import EVENT_FIELDS

DEFAULT_WINDOW = "5 seconds"

# Table names a SQL statement can use for its input. PCOLLECTION is the Apache Beam SQL name.
STATEMENT_TABLES = ("events", "PCOLLECTION")

# Name prefix of the observed metrics (total and undecodable message counts) in streaming progress reports.
DECODING_METRICS = "decoding"


def locate_fields(messages: DataFrame) -> DataFrame:
    """Add the `wire.layout_summary` columns for `msg_value`, unless they are already present.

    Functions in this module accept messages with or without these columns, so a cached batch is parsed only once.
    """
    if "_fault" in messages.columns:
        return messages
    with_layout = messages
    for step_exprs in wire.layout_steps("msg_value"):
        with_layout = with_layout.selectExpr("*", *step_exprs)
    # `observe` also acts as a codegen boundary: the JVM only JIT-compiles the generated method if it stays small.
    return with_layout.select(*messages.columns, expr(wire.layout_summary())).observe(
        f"{DECODING_METRICS}_{uuid.uuid4().hex[:8]}",
        count("*").alias("messages"),
        count("_fault").alias("undecodable"),
    )


def _non_layout_columns(messages: DataFrame) -> list[str]:
    return [name for name in messages.columns if name not in wire.layout_columns()]


def is_decodable() -> Column:
    """Return true for decodable messages. Requires the columns added by `locate_fields`."""
    return col("_fault").isNull()


def require_decodable(messages: DataFrame) -> DataFrame:
    """Apply `locate_fields` and fail the job on any undecodable message."""
    error_text = format_string(
        "Undecodable message at partition %d, offset %d", "partition_id", "msg_offset"
    )
    validated = locate_fields(messages).filter(
        when(is_decodable(), True).otherwise(raise_error(error_text))
    )
    # `observe` blocks predicate pushdown, which could otherwise run a later filter first and hide a bad message.
    return validated.observe(
        f"accepted_{uuid.uuid4().hex[:8]}", count("*").alias("messages")
    )


def decode_events(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Replace `msg_value` by the five event fields. Undecodable messages are left out, or if `strict` fail."""
    decodable = (
        require_decodable(messages)
        if strict
        else locate_fields(messages).filter(is_decodable())
    )
    envelope_cols = [
        name for name in _non_layout_columns(messages) if name != "msg_value"
    ]
    return decodable.select(
        *envelope_cols,
        *(field.alias(name) for name, field in wire.decode_fields("msg_value").items()),
    )


def inspect_messages(messages: DataFrame, diagnose: bool = False) -> DataFrame:
    """Add the five event fields to every message, with nulls for undecodable messages.

    With `diagnose`, also add `reason` and `field_no` (see `undecodable_messages`), null for decodable messages.
    """
    fields = [
        when(is_decodable(), field).alias(name)
        for name, field in wire.decode_fields("msg_value").items()
    ]
    return locate_fields(messages).select(
        *_non_layout_columns(messages),
        *fields,
        *(_decode_error_columns() if diagnose else ()),
    )


def decode_alerts(
    messages: DataFrame, indicator: Indicator = DEFAULT_INDICATOR
) -> DataFrame:
    """Return decoded events that match the indicator. A prefilter on the raw bytes avoids decoding most others."""
    candidates = messages.filter(indicator.may_match(col("msg_value")))
    return filter_alerts(decode_events(candidates), indicator)


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Return undecodable messages with the `reason` and `field_no` of their first decode error.

    The reason is 'null' or 'empty' for a value with no fields, otherwise 'bad_length' or 'truncated'.
    """
    return (
        locate_fields(messages)
        .filter(~is_decodable())
        .select(*_non_layout_columns(messages), *_decode_error_columns())
    )


def _decode_error_columns() -> tuple[Column, Column]:
    size = length("msg_value")
    reason = (
        when(size.isNull(), "null")
        .when(size == 0, "empty")
        .when(col("_fault") < 0, "bad_length")
        .when(col("_fault") > 0, "truncated")
    )
    return reason.alias("reason"), when(size > 0, F.abs("_fault")).alias("field_no")


def filter_alerts(
    events: DataFrame, indicator: Indicator = DEFAULT_INDICATOR
) -> DataFrame:
    return events.filter(indicator.matches())


def assign_windows(
    events: DataFrame, timestamp: Column, duration: str = DEFAULT_WINDOW
) -> DataFrame:
    """Add each row's tumbling `window` (start, end) without aggregating. The timestamp must not be null."""
    return events.withColumn("window", window(timestamp, duration))


def reported_time() -> Column:
    """Return an uploaded event's host timestamp, falling back to the time the collector received it."""
    return coalesce("event_time", "received_at")


def run_statement(events: DataFrame, statement: str) -> DataFrame:
    """Run a SQL query on `events`, exposed under the `STATEMENT_TABLES` names, then drop the temp view."""
    spark = events.sparkSession
    view_name = f"statement_input_{uuid.uuid4().hex}"
    ctes = ", ".join(f"{name} AS (TABLE {view_name})" for name in STATEMENT_TABLES)
    events.createTempView(view_name)
    try:
        return spark.sql(
            f"WITH {ctes} SELECT * FROM (\n{statement.strip().rstrip(';')}\n)"
        )
    finally:
        spark.catalog.dropTempView(view_name)


def require_event_fields(df: DataFrame) -> None:
    """Raise ValueError unless the DataFrame has all five event fields as string columns."""
    string_cols = {
        field.name.lower()
        for field in df.schema
        if isinstance(field.dataType, StringType)
    }
    if missing := [name for name in EVENT_FIELDS if name not in string_cols]:
        raise ValueError(
            f"An event needs these columns as strings: {', '.join(missing)}"
        )


def is_publishable() -> Column:
    """Return true where all five event fields are non-null. The wire format cannot represent nulls."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in EVENT_FIELDS))


def encode_events(events: DataFrame, key: Column | None = None) -> DataFrame:
    """Encode each event as a message with `msg_key` and `msg_value`. The key is null if none is given."""
    require_event_fields(events)
    key = lit(None).cast("string") if key is None else key
    # Compute the key in a separate projection: `clock_key` uses reflection, which disables whole-stage codegen.
    keyed = events.select(key.alias("msg_key"), *EVENT_FIELDS)
    return keyed.select("msg_key", wire.encode_event().alias("msg_value"))


def clock_key() -> Column:
    """Return the wall-clock time in epoch milliseconds, as a string.

    Evaluated per row. `current_timestamp` would give a whole batch the same key, and so one Kafka partition.
    """
    return java_method(lit("java.lang.System"), lit("currentTimeMillis"))


def time_key(timestamp: Column) -> Column:
    """Return the timestamp in epoch milliseconds, as a string key that is deterministic across reruns."""
    return epoch_millis(timestamp).cast("string")
