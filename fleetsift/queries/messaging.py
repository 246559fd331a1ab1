"""Queries that publish, filter, forward and store messages.

Topics are backed by folders in the shared scratch space, and message values are returned as uppercase hex.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetsift.functions.indicators import DEFAULT_INDICATOR, Indicator
from fleetsift.jobs import publishing
from fleetsift.operators import events
from fleetsift.plans.scratch import scratch_folder
from fleetsift.queries.dataset import Dataset
from fleetsift.schemas import EVENT_FIELDS, MESSAGE_ID
from fleetsift.sources.topics import ORIGIN_COLUMNS, FolderTopic, with_origin_columns
from fleetsift.streaming import landing
from fleetsift.streaming.filtering import run_filter
from fleetsift.streaming.journal import ProgressJournal
from fleetsift.streaming.runner import StreamRun

# A statement may return the event fields in any order and may include extra columns.
REDACTED_AUTOSTART_FEED = """
    SELECT 'redacted' AS action_register_data, action_register_key_name, action_file_md5, action_file_name,
           event_type, length(action_register_data) AS redacted_length
    FROM events
    WHERE event_type IN ('4', '5') AND contains(action_register_key_name, 'Autostart')
"""

# One event per window, type and hash. The registry fields hold the window start (epoch ms) and the event count.
CONDENSED_FEED = """
    SELECT event_type, min(action_file_name) AS action_file_name, action_file_md5,
           coalesce(string(bigint(1000 * CAST(window.start - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(19, 6)))), '')
               AS action_register_key_name,
           string(count(*)) AS action_register_data
    FROM events
    GROUP BY window, event_type, action_file_md5
"""


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize uploaded events with no null fields to the wire format."""
    publishable_df = (
        Dataset(spark, data_dir).read("endpoint_events").filter(events.is_publishable())
    )
    return events.encode_events(publishable_df).select(_value_hex())


def indicator_filter(
    spark: SparkSession, data_dir: str, indicator: Indicator = DEFAULT_INDICATOR
) -> DataFrame:
    """Return the uploaded events that match the indicator."""
    return events.filter_alerts(
        Dataset(spark, data_dir).read("endpoint_events"), indicator
    ).drop("received_at")


def publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the uploaded events as keyless messages and read them back."""
    topic = _create_scratch_topic(spark)
    publishing.publish_events(Dataset(spark, data_dir).read("endpoint_events"), topic)
    return _read_keys_and_values(topic)


def timestamp_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the uploaded events keyed by reported time in epoch milliseconds and read them back."""
    topic = _create_scratch_topic(spark)
    key = events.time_key(events.reported_time())
    publishing.publish_events(
        Dataset(spark, data_dir).read("endpoint_events"), topic, key
    )
    return _read_keys_and_values(topic)


def topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream uploaded events with no null fields to a topic, keyed by host name, and read them back."""
    topic = _create_scratch_topic(spark)
    publishable_df = (
        Dataset(spark, data_dir)
        .stream("endpoint_events")
        .filter(events.is_publishable())
    )
    _create_scratch_run(spark).publish(
        events.encode_events(publishable_df, col("host_name")), topic
    ).awaitTermination()
    return _read_keys_and_values(topic)


def topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages from the earliest offsets into a mirror topic and read them back."""
    mirror_topic = _create_scratch_topic(spark)
    _create_scratch_run(spark).publish(
        with_origin_columns(Dataset(spark, data_dir).topic().stream()), mirror_topic
    ).awaitTermination()
    return mirror_topic.read().select(
        *_origin_columns(), "msg_time", "msg_key", _value_hex()
    )


def stream_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming filter on the topic and return the published alerts, keyed by wall-clock time."""
    alerts_topic = _create_scratch_topic(spark)
    run_filter(
        Dataset(spark, data_dir).topic(), alerts_topic, _create_scratch_run(spark)
    )
    return _read_keys_and_values(alerts_topic)


def stream_sql(
    spark: SparkSession, data_dir: str, statement: str = REDACTED_AUTOSTART_FEED
) -> DataFrame:
    """Run a SQL statement on the topic and return the published messages (by default, redacted autostart changes)."""
    sink_topic = _create_scratch_topic(spark)
    run_filter(
        Dataset(spark, data_dir).topic(),
        sink_topic,
        _create_scratch_run(spark),
        statement=statement,
    )
    return sink_topic.read().select(_value_hex())


def window_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = CONDENSED_FEED,
    time_column: str = "msg_time",
    window: str = events.DEFAULT_WINDOW,
) -> DataFrame:
    """Run a windowed SQL aggregation and return its decoded output (by default, a condensed feed of all events)."""
    sink_topic = _create_scratch_topic(spark)
    source_topic = Dataset(spark, data_dir).topic()
    run_filter(
        source_topic,
        sink_topic,
        _create_scratch_run(spark),
        statement=statement,
        time_column=time_column,
        window=window,
    )
    return events.decode_events(sink_topic.read(), strict=True).select(*EVENT_FIELDS)


def publish_then_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and filter the uploaded events, then return the decoded alerts a consumer would receive."""
    uploads_topic = _create_scratch_topic(spark)
    alerts_topic = _create_scratch_topic(spark)
    publishing.publish_events(
        Dataset(spark, data_dir).read("endpoint_events"), uploads_topic
    )
    run_filter(uploads_topic, alerts_topic, _create_scratch_run(spark))
    return events.decode_events(alerts_topic.read(), strict=True).select(*EVENT_FIELDS)


def stream_progress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the streaming filter's throughput, match rate and backlog per partition and 5 seconds of run time."""
    journal = ProgressJournal(spark, scratch_folder(spark))
    run_filter(
        Dataset(spark, data_dir).topic(),
        _create_scratch_topic(spark),
        _create_scratch_run(spark),
        journal=journal,
    )
    return journal.metrics()


def decode_events(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Ingest the topic into a typed event table, separating out undecodable messages."""
    table = landing.DecodedEvents(spark, scratch_folder(spark), strict)
    return table.catch_up(Dataset(spark, data_dir).topic().stream())


def tumbling_window(
    spark: SparkSession, data_dir: str, window: str = events.DEFAULT_WINDOW
) -> DataFrame:
    """Stream the uploaded events and assign each to its tumbling window."""
    job = landing.WindowedEvents(spark, scratch_folder(spark), window)
    return job.catch_up(Dataset(spark, data_dir).stream("endpoint_events"))


def topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic into daily partitions and return the manifest."""
    archive = landing.TopicArchive(spark, scratch_folder(spark))
    archive.start(Dataset(spark, data_dir).topic().stream()).awaitTermination()
    return archive.manifest()


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's undecodable messages with their failure reasons."""
    dead_letters_df = landing.DeadLetters(spark, scratch_folder(spark)).catch_up(
        Dataset(spark, data_dir).topic().stream()
    )
    return dead_letters_df.select(*MESSAGE_ID, "reason", "field_no", _value_hex())


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish and return the messages that can be repaired by stripping a schema header."""
    redrive = publishing.Redrive(spark, scratch_folder(spark))
    redrive.run(Dataset(spark, data_dir).topic().read(), _create_scratch_topic(spark))
    return redrive.repaired().select(
        *MESSAGE_ID, "msg_key", "schema_id", _value_hex(), "is_alert"
    )


def topic_replay(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 3, 5),
    end: datetime = datetime(2025, 3, 7),
) -> DataFrame:
    """Replay a historical time range of the topic and return the published alerts."""
    backfill_topic = _create_scratch_topic(spark)
    publishing.replay_alerts(
        Dataset(spark, data_dir).topic(), backfill_topic, start, end
    )
    return backfill_topic.read().select(*_origin_columns(), _value_hex())


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent messages, forward the result to a new topic and read it back."""
    job = landing.Deduplicator(
        spark, scratch_folder(spark), _create_scratch_topic(spark)
    )
    return job.catch_up(Dataset(spark, data_dir).topic().stream()).select(
        "msg_key", "msg_time", _value_hex()
    )


def stream_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the topic's messages and return the route each was stored under."""
    routed_df = landing.TopicRouter(spark, scratch_folder(spark)).catch_up(
        Dataset(spark, data_dir).topic().stream()
    )
    return routed_df.select(*MESSAGE_ID, "route")


def publish_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish uploaded events missing from the topic and report how many copies of each were published."""
    dataset = Dataset(spark, data_dir)
    missing_df = publishing.publish_missing(
        dataset.read("endpoint_events"),
        dataset.topic().read(),
        _create_scratch_topic(spark),
    )
    return missing_df.select(_value_hex(), "table_copies", "topic_copies", "published")


def _create_scratch_topic(spark: SparkSession) -> FolderTopic:
    return FolderTopic(spark, scratch_folder(spark))


def _create_scratch_run(spark: SparkSession) -> StreamRun:
    return StreamRun(scratch_folder(spark))


def _value_hex() -> Column:
    return F.hex("msg_value").alias("value_hex")


def _origin_columns() -> list[Column]:
    return [col(origin).alias(name) for name, origin in ORIGIN_COLUMNS.items()]


def _read_keys_and_values(topic: FolderTopic) -> DataFrame:
    return topic.read().select(col("msg_key").alias("out_key"), _value_hex())
