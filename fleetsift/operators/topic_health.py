"""Completeness, ordering and arrival-rate checks for messages and events."""

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    median,
    octet_length,
    struct,
    when,
    window,
)

from fleetsift.functions.text import is_ascii
from fleetsift.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    floor_div,
    time_literal,
)
from fleetsift.operators.events import is_publishable
from fleetsift.operators.inventory import current_inventory
from fleetsift.plans.limits import MAX_GROUP_ROWS
from fleetsift.plans.ordered import (
    SLICE_COLUMN,
    RunningAggregate,
    running_max,
    with_running_aggregates,
)
from fleetsift.plans.skew import SALT_BUCKETS_PER_LIMIT
from fleetsift.schemas import EVENT_FIELDS, MESSAGE_ID


def _with_running_by_offset(
    messages: DataFrame, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Add running aggregates per topic partition. Offsets are unique, so slicing by offset range bounds slice size."""
    slice_width = math.ceil(MAX_GROUP_ROWS.of(messages) / SALT_BUCKETS_PER_LIMIT)
    sliced_df = messages.withColumn(
        SLICE_COLUMN, floor_div(col("msg_offset"), slice_width)
    )
    return with_running_aggregates(
        sliced_df, ["partition_id"], ["msg_offset"], aggregates
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each range of missing offsets in a partition, with the timestamps of the messages on either side."""
    previous = running_max(struct("msg_offset", "msg_time"))
    first_missing = col("previous.msg_offset") + 1
    last_missing = col("msg_offset") - 1
    return (
        _with_running_by_offset(
            messages.select(*MESSAGE_ID, "msg_time"), {"previous": previous}
        )
        .filter(first_missing <= last_missing)
        .select(
            "partition_id",
            first_missing.alias("first_missing"),
            last_missing.alias("last_missing"),
            (last_missing - first_missing + 1).alias("missing"),
            col("previous.msg_time").alias("time_before"),
            col("msg_time").alias("time_after"),
        )
    )


def lateness_report(messages: DataFrame, window_seconds: int = 5) -> DataFrame:
    """Count, per partition, the timestamped messages that are out of order and those arriving after their window closed.

    Each message is compared with its watermark: the latest timestamp among the preceding messages.
    """
    timestamped_df = messages.dropna(subset="msg_time").select(
        *MESSAGE_ID, epoch_micros(col("msg_time")).alias("time")
    )
    time, watermark = col("time"), col("mark")
    window_micros = window_seconds * MICROS_PER_SECOND
    return (
        _with_running_by_offset(timestamped_df, {"mark": running_max(time)})
        .groupBy("partition_id")
        .agg(
            count("*").alias("messages"),
            count_if(time < watermark).alias("out_of_order"),
            count_if(
                floor_div(time, window_micros) < floor_div(watermark, window_micros)
            ).alias("late"),
            greatest(F.max(watermark - time), lit(0)).alias("max_lag_us"),
        )
    )


def silent_hosts(
    messages: DataFrame,
    lookup: DataFrame,
    checked_at: datetime,
    silence: timedelta = timedelta(days=3),
) -> DataFrame:
    """Return inventory hosts that sent no messages in the `silence` interval before `checked_at`."""
    last_seen_by_host = (
        messages.filter(col("msg_time") < time_literal(checked_at))
        .groupBy(col("msg_key").alias("line_key"))
        .agg(F.max("msg_time").alias("last_seen"))
    )
    last_seen = col("last_seen")
    return (
        current_inventory(lookup)
        .join(last_seen_by_host, "line_key", "left")
        .filter(last_seen.isNull() | (last_seen < time_literal(checked_at - silence)))
        .select("line_key", "site", "team", "last_seen")
    )


def rate_anomalies(
    messages: DataFrame, min_hours: int = 4, deviations: float = 5
) -> DataFrame:
    """Return hours in which a host's message count exceeds its median plus `deviations` median absolute deviations.

    Hours without messages are ignored, and the deviation is floored at 1. Medians are computed over hourly
    counts, so the work per host scales with the time range rather than its message volume.
    """
    hourly_counts = (
        messages.dropna(subset=["msg_key", "msg_time"])
        .groupBy("msg_key", window("msg_time", "1 hour")["start"].alias("hour_start"))
        .agg(count("*").alias("messages"))
    )
    host_window = Window.partitionBy("msg_key")
    message_count = col("messages")
    median_count = col("usual")
    return (
        hourly_counts.withColumns(
            {
                "usual": median(message_count).over(host_window),
                "hours": count("*").over(host_window),
            }
        )
        .filter(col("hours") >= min_hours)
        .withColumn(
            "deviation", median(F.abs(message_count - median_count)).over(host_window)
        )
        .filter(
            message_count > median_count + deviations * greatest("deviation", lit(1.0))
        )
        .drop("hours")
    )


def event_field_audit(events: DataFrame) -> DataFrame:
    """Profile each event field by received date: null, empty and non-ASCII counts, cardinality and maximum size."""
    value, row_count = col("value"), col("rows")
    value_counts = (
        events.select(
            col("received_at").cast("date").alias("received_date"),
            is_publishable().alias("whole"),
            *EVENT_FIELDS
        )
        .unpivot(["received_date", "whole"], list(EVENT_FIELDS), "field_name", "value")
        .groupBy("received_date", "field_name", "value")
        .agg(count("*").alias("rows"), count_if(~col("whole")).alias("unpublishable"))
    )
    return value_counts.groupBy("received_date", "field_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(value.isNull(), row_count).otherwise(0)).alias("nulls"),
        F.sum(when(value == "", row_count).otherwise(0)).alias("empties"),
        F.sum(when(~is_ascii(value), row_count).otherwise(0)).alias("non_ascii"),
        count(value).alias("distinct_values"),
        F.max(octet_length(value)).cast("bigint").alias("max_bytes"),
        F.sum("unpublishable").alias("unpublishable"),
    )
