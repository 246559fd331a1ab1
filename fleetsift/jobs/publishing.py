"""Batch jobs that publish to a topic. Each task encodes and sends its own partition."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count_if,
    lit,
    startswith,
    substr,
    substring,
    when,
)

from fleetsift.functions.indicators import DEFAULT_INDICATOR, Indicator
from fleetsift.functions.times import as_utc
from fleetsift.functions.wire import encode_event
from fleetsift.operators.events import (
    clock_key,
    decode_alerts,
    decode_events,
    encode_events,
    inspect_messages,
    is_publishable,
    require_event_fields,
    undecodable_messages,
)
from fleetsift.plans.scratch import materialize, scratch_scope
from fleetsift.plans.skew import explode_range
from fleetsift.schemas import (
    EVENT_FIELDS,
    EVENT_SCHEMA,
    MESSAGE_COLUMNS,
    MESSAGE_ID,
    MESSAGE_SCHEMA,
)
from fleetsift.sources.folders import Folder
from fleetsift.sources.tables import AppendTable
from fleetsift.sources.topics import Destination, Source, with_origin_columns

logger = logging.getLogger(__name__)

# Schema registry header: a zero magic byte followed by a four-byte big-endian schema id.
_MAGIC_BYTE = b"\x00"
_HEADER_BYTES = 5


@dataclass(frozen=True)
class PublishReport:
    published: int
    rejected: int


def publish_events(
    events: DataFrame,
    destination: Destination,
    key: Column | None = None,
    rejects_path: str | None = None,
) -> PublishReport:
    """Publish one message per row, with an optional `key`, and block until all are delivered.

    Rows with a null field can't be encoded. They are counted as rejected and written to `rejects_path` if set.
    """
    require_event_fields(events)
    observation = Observation()
    observed_df = events.observe(
        observation,
        count_if(is_publishable()).alias("published"),
        count_if(~is_publishable()).alias("rejected"),
    )
    destination.publish(encode_events(observed_df.filter(is_publishable()), key))
    report = PublishReport(**observation.get)
    if report.rejected:
        logger.warning("Rejected %d events with a null field", report.rejected)
        if rejects_path:
            events.filter(~is_publishable()).write.parquet(rejects_path, mode="append")
    return report


def replicate_events(events: DataFrame, num_copies: int) -> DataFrame:
    """Return `num_copies` copies of each event, distributed across the cluster, for load testing."""
    if num_copies < 1:
        raise ValueError("It takes at least one copy")
    return (
        explode_range(events, lit(1), lit(num_copies), "_copy").drop("_copy")
        if num_copies > 1
        else events
    )


def publish_missing(
    events: DataFrame, published_messages: DataFrame, destination: Destination
) -> DataFrame:
    """Reconcile `events` against `published_messages`, publish the missing copies and return their counts.

    Messages carry no id, so events are compared by their five fields. The result has one row per distinct event
    with missing copies: `msg_value`, `table_copies`, `topic_copies`, and the difference, `published`.
    """
    require_event_fields(events)
    table_events = events.filter(is_publishable()).select(
        *EVENT_FIELDS, lit(True).alias("in_table")
    )
    topic_events = decode_events(published_messages).select(*EVENT_FIELDS, lit(False))
    # Materialize first, because publishing may modify the topic this result is computed from.
    missing = materialize(
        table_events.union(topic_events)
        .groupBy(*EVENT_FIELDS)
        .agg(
            count_if("in_table").alias("table_copies"),
            count_if(~col("in_table")).alias("topic_copies"),
        )
        .withColumn("published", col("table_copies") - col("topic_copies"))
        .filter(col("published") > 0)
        .select(
            encode_event().alias("msg_value"),
            "table_copies",
            "topic_copies",
            "published",
        )
    )
    if missing.rows:
        copies = explode_range(missing.frame, lit(1), col("published"), "copy")
        destination.publish(
            copies.select(lit(None).cast("string").alias("msg_key"), "msg_value")
        )
    return missing.frame


@scratch_scope()
def replay_alerts(
    source: Source,
    destination: Destination,
    start: datetime,
    end: datetime,
    indicator: Indicator = DEFAULT_INDICATOR,
) -> None:
    """Reprocess a time range of a topic (see `Source.read_between`) to backfill alerts after an outage.

    This is a batch read, so it uses no checkpoint and does not affect the streaming filter's checkpoint.
    """
    if as_utc(end) < as_utc(start):
        raise ValueError("A replay can't end before it starts")
    alerts = decode_alerts(source.read_between(start, end), indicator)
    destination.publish(
        with_origin_columns(alerts).withColumns(
            {"msg_key": clock_key(), "msg_value": encode_event()}
        )
    )


class Redrive:
    """Repairs and republishes messages that are undecodable because a producer prepended a schema registry header.

    Each attempt is logged in `folder` before publishing and marked as published afterwards. A rerun therefore
    attempts only new dead letters, and completes any run that crashed between those two steps.
    """

    SCHEMA = f"{MESSAGE_SCHEMA}, reason STRING, field_no INT, schema_id BIGINT, {EVENT_SCHEMA}"

    def __init__(
        self, spark: SparkSession, folder: str, indicator: Indicator = DEFAULT_INDICATOR
    ):
        self._spark = spark
        self._folder = folder
        self._indicator = indicator
        self._attempts = AppendTable(spark, f"{folder}/attempts", self.SCHEMA)

    def run(self, messages: DataFrame, destination: Destination) -> None:
        """Redrive the undecodable rows in `messages`, which may come from a topic or its dead-letter table."""
        dead_letters = undecodable_messages(messages.select(*MESSAGE_COLUMNS))
        if self._attempts.exists():
            dead_letters = dead_letters.join(
                self._attempts.read(), list(MESSAGE_ID), "left_anti"
            )
        self._attempts.append(self._try_without_header(dead_letters))

        for commit in self._attempts.commits():
            published_marker = Folder(
                self._spark, f"{self._folder}/published/{commit.name}"
            )
            if not published_marker.exists():
                destination.publish(
                    with_origin_columns(self._repairs(self._attempts.read([commit]))),
                    commit.name,
                )
                published_marker.create()

    def repaired(self) -> DataFrame:
        """Return the repaired messages with their original `schema_id` and an `is_alert` flag."""
        return self._repairs(self._attempts.read())

    def still_dead(self) -> DataFrame:
        """Return the dead letters that could not be repaired, unmodified."""
        return (
            self._attempts.read()
            .filter(~_is_repaired())
            .select(*MESSAGE_COLUMNS, "reason", "field_no")
        )

    @staticmethod
    def _try_without_header(dead_letters: DataFrame) -> DataFrame:
        original = col("original")
        body = when(
            startswith(original, lit(_MAGIC_BYTE)),
            substr(original, lit(_HEADER_BYTES + 1)),
        )
        parsed = inspect_messages(
            dead_letters.withColumnRenamed("msg_value", "original").withColumn(
                "msg_value", body
            )
        )
        schema_id = conv(F.hex(substring(original, 2, _HEADER_BYTES - 1)), 16, 10).cast(
            "bigint"
        )
        return parsed.withColumns(
            {"msg_value": original, "schema_id": when(_is_repaired(), schema_id)}
        )

    def _repairs(self, attempts: DataFrame) -> DataFrame:
        output_cols = {
            "msg_value": encode_event(),
            "is_alert": self._indicator.matches(),
        }
        return (
            attempts.filter(_is_repaired())
            .withColumns(output_cols)
            .select(*MESSAGE_COLUMNS, "schema_id", "is_alert")
        )


def _is_repaired() -> Column:
    return col("event_type").isNotNull()
