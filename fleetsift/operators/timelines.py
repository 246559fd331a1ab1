"""Time-based patterns in a host's events: sessions, incidents, and writes that follow an alert."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    make_interval,
    sort_array,
    struct,
    when,
)

from fleetsift.functions.times import period_number, interval_seconds
from fleetsift.plans.as_of import as_of_join
from fleetsift.plans.limits import MAX_GROUP_ROWS
from fleetsift.plans.ordered import (
    running_min,
    running_sum,
    slice_skewed_groups,
    with_running_aggregates,
)
from fleetsift.plans.scratch import materialize
from fleetsift.plans.skew import find_skewed_keys, join_dimension
from fleetsift.schemas import MESSAGE_ID

_HOST_KEY = ["msg_key"]

# Maximum alert timestamps per host to fold in a single row. The fold copies the incident array on each new incident.
_MAX_SEQUENTIAL_TIMELINE_LENGTH = 2000


def activity_spans(events: DataFrame, is_alert: Column, gap_seconds: int) -> DataFrame:
    """Pre-aggregate events into one span per host and period of `gap_seconds`. No session can end inside a span.

    A host has at most one span per period regardless of event volume, so its spans can be sessionized in one task.
    """
    return (
        events.groupBy(
            *_HOST_KEY, period_number(col("msg_time"), gap_seconds).alias("period")
        )
        .agg(
            F.min("msg_time").alias("first_at"),
            F.max("msg_time").alias("last_at"),
            count("*").alias("events"),
            count_if(is_alert).alias("alerts"),
        )
        .drop("period")
    )


def merge_spans(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each host's spans, or existing sessions, into sessions when they are at most `gap_seconds` apart."""
    duration = (col("last_at") - col("first_at")).cast("decimal(18, 6)")
    session_window = F.session_window(
        "first_at", make_interval(secs=duration + gap_seconds)
    )
    return (
        spans.groupBy(*_HOST_KEY, session_window)
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("events").alias("events"),
            F.sum("alerts").alias("alerts"),
        )
        .drop("session_window")
    )


def throttle_alerts(alert_counts: DataFrame, quiet_seconds: int) -> DataFrame:
    """Group (`msg_key`, `msg_time`, `alerts`) into incidents, each lasting `quiet_seconds` from its first alert.

    Each incident's start depends on the previous one, so a window function can't express this. Hosts with few
    alert timestamps are processed sequentially; for skewed hosts, incident starts are found by pointer jumping.
    """
    alert_times = alert_counts.groupBy(*_HOST_KEY, "msg_time").agg(
        F.sum("alerts").alias("alerts")
    )
    skewed_hosts = find_skewed_keys(
        alert_counts,
        _HOST_KEY,
        min(MAX_GROUP_ROWS.of(alert_times), _MAX_SEQUENTIAL_TIMELINE_LENGTH),
    )
    if not skewed_hosts:
        return _group_incidents_sequentially(alert_times, quiet_seconds)
    non_skewed_df, skewed_df = skewed_hosts.split(alert_times)
    return _group_incidents_sequentially(non_skewed_df, quiet_seconds).unionByName(
        _group_incidents_by_pointer_jumping(materialize(skewed_df).frame, quiet_seconds)
    )


def _group_incidents_sequentially(
    alert_times: DataFrame, quiet_seconds: int
) -> DataFrame:
    def make_incident(
        opened_at: Column, last_alert_at: Column, alerts: Column
    ) -> Column:
        return struct(
            opened_at.alias("opened_at"),
            last_alert_at.alias("last_alert_at"),
            alerts.alias("alerts"),
        )

    def make_state(closed: Column, current: Column) -> Column:
        return struct(closed.alias("closed"), current.alias("current"))

    def close_incident(acc: Column) -> Column:
        return array_append(acc["closed"], acc["current"])

    def update_state(acc: Column, entry: Column) -> Column:
        current = acc["current"]
        time = entry["msg_time"]
        alerts = entry["alerts"]
        extended_state = make_state(
            acc["closed"],
            make_incident(current["opened_at"], time, current["alerts"] + alerts),
        )
        new_incident_state = make_state(
            close_incident(acc), make_incident(time, time, alerts)
        )
        return when(
            time < current["opened_at"] + interval_seconds(quiet_seconds),
            extended_state,
        ).otherwise(new_incident_state)

    incident_schema = (
        "struct<opened_at: timestamp_ntz, last_alert_at: timestamp_ntz, alerts: bigint>"
    )
    initial_state = make_state(array(), lit(None)).cast(
        f"struct<closed: array<{incident_schema}>, current: {incident_schema}>"
    )
    timelines = alert_times.groupBy(*_HOST_KEY).agg(
        sort_array(collect_list(struct("msg_time", "alerts"))).alias("timeline")
    )
    return timelines.select(
        *_HOST_KEY,
        inline(
            array_compact(
                aggregate("timeline", initial_state, update_state, close_incident)
            )
        ),
    )


def _group_incidents_by_pointer_jumping(
    alert_times: DataFrame, quiet_seconds: int
) -> DataFrame:
    """Group alerts into incidents. `jumps` maps each candidate start to the start 1, then 2, 4, ... incidents later."""
    join_keys = [*_HOST_KEY, "msg_time"]
    jumps = materialize(_find_next_incident_starts(alert_times, quiet_seconds))
    known_starts = materialize(
        alert_times.groupBy(*_HOST_KEY).agg(F.min("msg_time").alias("msg_time"))
    )
    while jumps.rows:
        new_starts = join_dimension(jumps.frame, known_starts, join_keys).select(
            *_HOST_KEY, "target"
        )
        known_starts = materialize(known_starts.frame.union(new_starts))
        first_hops = jumps.frame.select(
            *_HOST_KEY, col("msg_time").alias("source"), col("target").alias("msg_time")
        )
        jumps = materialize(
            join_dimension(first_hops, jumps, join_keys).select(
                *_HOST_KEY, col("source").alias("msg_time"), "target"
            )
        )
    incident_starts = known_starts.frame.withColumnRenamed("msg_time", "opened_at")
    return (
        as_of_join(alert_times, incident_starts, "msg_key", "msg_time", "opened_at")
        .groupBy(*_HOST_KEY, "opened_at")
        .agg(F.max("msg_time").alias("last_alert_at"), F.sum("alerts").alias("alerts"))
    )


def _find_next_incident_starts(alert_times: DataFrame, quiet_seconds: int) -> DataFrame:
    """Map each alert time to a `target`: the host's first alert time at least `quiet_seconds` later, if any."""
    order_by = ["at", "is_alert"]
    time = col("msg_time")
    timeline = alert_times.select(
        *_HOST_KEY, "msg_time", explode(lit([True, False])).alias("is_alert")
    ).withColumn(
        "at",
        when(col("is_alert"), time).otherwise(time + interval_seconds(quiet_seconds)),
    )
    aggregates = {"target": running_min(when(col("is_alert"), time))}
    with_next_alert = with_running_aggregates(
        slice_skewed_groups(timeline, _HOST_KEY, order_by),
        _HOST_KEY,
        order_by,
        aggregates,
        backwards=True,
    )
    return (
        with_next_alert.filter(~col("is_alert"))
        .select(*_HOST_KEY, "msg_time", "target")
        .dropna()
    )


def assign_periods(alerts_and_writes: DataFrame, within_seconds: int) -> DataFrame:
    """Assign alerts and writes to each `period` in which `writes_after_alerts` needs them.

    Alert rows have a `MESSAGE_ID`; write rows have `writes` and `key_name` instead. A write can follow alerts
    in its own period or the previous one, so it is also copied into the previous period, flagged as
    `borrowed` and with its `position` shifted back by one period.
    """
    borrowed_flags = when(col("writes").isNull(), lit([False])).otherwise(
        lit([False, True])
    )
    time = col("msg_time")
    return (
        alerts_and_writes.withColumn("borrowed", explode(borrowed_flags))
        .withColumn(
            "position",
            when(col("borrowed"), time - interval_seconds(within_seconds)).otherwise(
                time
            ),
        )
        .withColumn("period", period_number(col("position"), within_seconds))
    )


def writes_after_alerts(events_by_period: DataFrame) -> DataFrame:
    """Return the write count and first write for each alert followed by writes within one period's length.

    An alert matches its period's own writes after it and the `borrowed` writes at or before its position. Two
    running totals cover these without joining alerts to writes, however dense both are.
    """
    partition_keys = [*_HOST_KEY, "period"]
    order_by = ["position", *MESSAGE_ID]
    is_alert = col("writes").isNull()
    is_borrowed = col("borrowed")
    alert_period_events = join_dimension(
        events_by_period,
        events_by_period.filter(is_alert).select(*partition_keys).distinct(),
        partition_keys,
        "left_semi",
    )
    # A write has a null offset, so it sorts before an alert at the same position, as both totals require.
    totals = slice_skewed_groups(alert_period_events, partition_keys, order_by)
    write = struct("msg_time", "key_name")
    for prefix, condition, backwards in (
        ("own", ~is_borrowed & ~is_alert, True),
        ("borrowed", is_borrowed, False),
    ):
        aggregates = {
            f"{prefix}_writes": running_sum(when(condition, col("writes"))),
            f"{prefix}_first": running_min(when(condition, write)),
        }
        totals = with_running_aggregates(
            totals, partition_keys, order_by, aggregates, backwards
        )
    first_write = least("own_first", "borrowed_first")
    return totals.filter(is_alert & first_write.isNotNull()).select(
        *MESSAGE_ID,
        *partition_keys,
        (col("own_writes") + col("borrowed_writes")).alias("writes"),
        first_write["msg_time"].alias("first_write_at"),
        first_write["key_name"].alias("first_key_name"),
    )
