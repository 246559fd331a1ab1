"""Per-host time series jobs. Messages with a null key or timestamp are ignored."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from fleetsift.functions.indicators import DEFAULT_INDICATOR, Indicator
from fleetsift.functions.times import interval_seconds
from fleetsift.operators import timelines
from fleetsift.operators.events import decode_alerts, decode_events
from fleetsift.plans.scratch import materialize
from fleetsift.plans.skew import join_dimension
from fleetsift.schemas import ENVELOPE_SCHEMA, MESSAGE_ID, REGISTRY_WRITTEN
from fleetsift.sources.layouts import BucketLayout, by_hash, by_period, by_time
from fleetsift.sources.tables import POSITION_COLUMN
from fleetsift.streaming.incremental import KeyedJob, RecomputingJob
from fleetsift.streaming.runner import StreamRun


def _filter_with_host_and_time(messages: DataFrame) -> DataFrame:
    return messages.dropna(subset=["msg_key", "msg_time"])


@dataclass(frozen=True)
class HostSessions(KeyedJob):
    """Sessionizes each host's events, starting a new session after more than `gap_seconds` of inactivity.

    Sessions can be merged the same way as events, so the output table is the only state. A micro-batch
    rewrites only the sessions near its events, and a late event can merge two existing sessions.
    """

    gap_seconds: int = 300
    indicator: Indicator = DEFAULT_INDICATOR

    SCHEMA = (
        "msg_key STRING, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, events BIGINT, alerts BIGINT, "
        "first_minute BIGINT"
    )
    KEY = ("msg_key", "last_at")
    TIME = "last_at"

    def read(self) -> DataFrame:
        return self.table.read().drop("first_minute")

    def _start(self, stream: DataFrame, run: StreamRun) -> StreamingQuery:
        return run.for_each_batch(_filter_with_host_and_time(stream), self._merge)

    def _merge(self, batch: DataFrame, batch_name: str) -> None:
        table, gap = self.table, self.gap_seconds
        spans = timelines.activity_spans(
            decode_events(batch), self.indicator.matches(), gap
        )
        if not table.exists():
            table.insert(self._sessions(spans), batch_name)
            return
        spans = materialize(spans).frame
        host_bounds = spans.groupBy("msg_key").agg(
            (F.min("first_at") - interval_seconds(gap)).alias("from"),
            (F.max("last_at") + interval_seconds(gap)).alias("to"),
        )
        overlaps_bounds = (col("last_at") >= col("from")) & (
            col("first_at") <= col("to")
        )
        minute_ranges = self.layout.ranges_of(spans, 2 * gap)
        is_near_batch = minute_ranges.overlap(col("first_minute"), col(POSITION_COLUMN))

        def filter_affected_sessions(sessions: DataFrame) -> DataFrame:
            return join_dimension(
                sessions.filter(is_near_batch), host_bounds, ["msg_key"]
            ).filter(overlaps_bounds)

        # Sessions are bucketed by end time, which can be arbitrarily later than an event within the session.
        affected = materialize(
            table.read(filter_affected_sessions, minute_ranges.onwards())
        ).frame.drop("first_minute")
        table.replace(affected, self._sessions(affected.unionByName(spans)), batch_name)

    def _sessions(self, spans: DataFrame) -> DataFrame:
        return timelines.merge_spans(spans, self.gap_seconds).withColumn(
            "first_minute", by_time("first_at").position
        )


@dataclass(frozen=True)
class AlertIncidents(RecomputingJob):
    """Throttles a host's alerts into at most one incident every `quiet_seconds`.

    A late alert can shift all subsequent incidents, so a host's incidents are recomputed from its earliest new alert.
    """

    quiet_seconds: int = 600
    indicator: Indicator = DEFAULT_INDICATOR

    SCHEMA = "msg_key STRING, opened_at TIMESTAMP_NTZ, last_alert_at TIMESTAMP_NTZ, alerts BIGINT"
    KEY = ("msg_key", "opened_at")
    FACT_SCHEMA = "msg_key STRING, msg_time TIMESTAMP_NTZ, alerts BIGINT"
    REREADS_FACTS = True

    @property
    def layout(self) -> BucketLayout:
        return by_hash("msg_key")

    def summarize(self, batch: DataFrame) -> DataFrame:
        alerts = decode_alerts(_filter_with_host_and_time(batch), self.indicator)
        return alerts.groupBy("msg_key", "msg_time").agg(count("*").alias("alerts"))

    def derive(self, keyed_facts: DataFrame) -> DataFrame:
        return timelines.throttle_alerts(keyed_facts, self.quiet_seconds)

    def affected_by(self, new_facts: DataFrame) -> tuple[DataFrame, DataFrame]:
        host_key = ["msg_key"]
        earliest = materialize(
            new_facts.groupBy(*host_key).agg(F.min("msg_time").alias("since"))
        )
        is_open = col("opened_at") + interval_seconds(self.quiet_seconds) > col("since")
        ranges = self.layout.ranges_of(earliest.frame)
        stale = materialize(
            self.table.read(
                lambda incidents: join_dimension(incidents, earliest, host_key).filter(
                    is_open
                ),
                ranges,
            )
        ).frame
        cutoffs = (
            earliest.frame.union(stale.select(*self.KEY))
            .groupBy(*host_key)
            .agg(F.min("since").alias("since"))
        )
        alerts = join_dimension(self.facts.around(earliest.frame), cutoffs, host_key)
        return stale, alerts.filter(col("msg_time") >= col("since")).drop("since")


@dataclass(frozen=True)
class AlertFollowUps(RecomputingJob):
    """Finds alerts followed by a registry write on the same host within `within_seconds`."""

    within_seconds: int = 60
    indicator: Indicator = DEFAULT_INDICATOR

    SCHEMA = (
        "partition_id BIGINT, msg_offset BIGINT, msg_key STRING, period BIGINT, "
        "writes BIGINT, first_write_at TIMESTAMP_NTZ, first_key_name STRING"
    )
    KEY = ("msg_key", "period")
    FACT_SCHEMA = f"{ENVELOPE_SCHEMA}, writes BIGINT, key_name STRING"
    FACT_TIME = "msg_time"
    REREADS_FACTS = True

    def __post_init__(self) -> None:
        if self.indicator.event_type == REGISTRY_WRITTEN:
            raise ValueError(
                "Alerts must be of another type than the writes that follow them"
            )

    @property
    def reach_seconds(self) -> int:
        return 2 * self.within_seconds

    @property
    def layout(self) -> BucketLayout:
        return by_period("period", self.within_seconds)

    def summarize(self, batch: DataFrame) -> DataFrame:
        """Return one fact per alert, plus one per host and timestamp with registry writes."""
        is_write = col("event_type") == REGISTRY_WRITTEN
        return (
            decode_events(_filter_with_host_and_time(batch))
            .filter(is_write | self.indicator.matches())
            .groupBy(
                "msg_key",
                "msg_time",
                *(when(~is_write, col(name)).alias(name) for name in MESSAGE_ID),
            )
            .agg(
                F.sum(when(is_write, 1)).alias("writes"),
                F.min(when(is_write, col("action_register_key_name"))).alias(
                    "key_name"
                ),
            )
        )

    def place(self, facts: DataFrame) -> DataFrame:
        return timelines.assign_periods(facts, self.within_seconds)

    def derive(self, keyed_facts: DataFrame) -> DataFrame:
        return timelines.writes_after_alerts(keyed_facts)

    def read(self) -> DataFrame:
        return self.table.read().drop("period")
