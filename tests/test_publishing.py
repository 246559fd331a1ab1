"""Tests for publishing, backfill, replay and dead-letter redrive. Corrupted values are synthetic."""

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import lit, timestamp_seconds

from fleetsift.jobs.publishing import (
    PublishReport,
    Redrive,
    publish_events,
    publish_missing,
    replay_alerts,
)
from fleetsift.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA
from fleetsift.sources.folders import Folder
from fleetsift.sources.topics import (
    CapturedTopic,
    Destination,
    FolderTopic,
    KafkaTopic,
    with_origin_columns,
)
from fleetsift.streaming.landing import DecodedEvents
from tests.support import (
    create_arrow_table,
    make_timestamp,
    append_parquet_file,
    encode,
    create_dataframe,
    make_message_rows,
    get_query_plan,
    collect_rows,
    collect_values,
)

ALERT = ("3", "bad.exe", "", "", "")
HEARTBEAT = ("6", "", "", "", "")
INCOMPLETE = ("3", "bad.exe", "", "", None)


class FailingPublisher(Destination):
    def publish(self, messages, delivery=None):
        raise ConnectionError


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, f"{tmp_path}/topic")


@pytest.mark.parametrize("whole", [[ALERT, ALERT, HEARTBEAT], []])
def test_rows_with_a_null_field_are_rejected_and_reported(
    spark, topic, tmp_path, whole
):
    events = create_dataframe(spark, [*whole, INCOMPLETE], EVENT_SCHEMA)
    assert publish_events(
        events, topic, rejects_path=f"{tmp_path}/rejects"
    ) == PublishReport(len(whole), 1)
    assert collect_rows(topic.read().select("msg_key", "msg_value")) == Counter(
        (None, encode(*row)) for row in whole
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/rejects")) == Counter(
        [INCOMPLETE]
    )


def test_publish_rejects_missing_or_non_string_columns(spark, topic):
    events = (
        create_dataframe(spark, [ALERT], EVENT_SCHEMA)
        .withColumn("event_type", lit(3))
        .drop("action_file_md5")
    )
    with pytest.raises(ValueError, match="event_type, action_file_md5"):
        publish_events(events, topic)


def test_backfill_publishes_only_missing_copies(spark, topic, tight_limits):
    publish_events(
        create_dataframe(spark, [ALERT, HEARTBEAT, HEARTBEAT], EVENT_SCHEMA), topic
    )
    events = create_dataframe(
        spark, [ALERT] * 100 + [HEARTBEAT, INCOMPLETE], EVENT_SCHEMA
    )
    assert collect_rows(publish_missing(events, topic.read(), topic)) == Counter(
        [(encode(*ALERT), 100, 1, 99)]
    )
    assert publish_missing(events, topic.read(), topic).count() == 0
    assert collect_values(topic.read(), "msg_value") == {
        encode(*ALERT): 100,
        encode(*HEARTBEAT): 2,
    }
    assert topic.read().select("partition_id", "msg_offset").distinct().count() == 102


def test_replay_resolves_time_range_to_offset_ranges(spark, topic, tmp_path):
    timestamps = {
        0: [
            make_timestamp(9),
            None,
            make_timestamp(10),
            make_timestamp(0),
            None,
            make_timestamp(20),
            make_timestamp(15),
        ],
        1: [make_timestamp(0), None],
        2: [make_timestamp(19), make_timestamp(0)],
        3: [make_timestamp(20)],
    }
    rows = [
        (partition, offset, timestamp, None, encode(*ALERT))
        for partition in timestamps
        for offset, timestamp in enumerate(timestamps[partition])
    ]
    append_parquet_file(tmp_path / "capture", create_arrow_table(rows, MESSAGE_SCHEMA))
    replay_alerts(
        CapturedTopic(spark, f"{tmp_path}/capture"),
        topic,
        make_timestamp(10),
        make_timestamp(20),
    )
    origins = topic.read().select("origin_partition", "origin_offset")
    assert collect_rows(origins) == Counter([(0, 2), (0, 3), (0, 4), (2, 0), (2, 1)])
    plan = get_query_plan(
        CapturedTopic(spark, f"{tmp_path}/capture").read_between(
            make_timestamp(10), make_timestamp(20)
        ),
        "formatted",
    )
    assert (
        "GreaterThanOrEqual(msg_offset,2)" in plan and "LessThan(msg_offset,5)" in plan
    )


@pytest.mark.parametrize("last_step", ["write_text", "create"])
def test_interrupted_publish_is_invisible_to_readers_until_retried(
    spark, topic, tmp_path, monkeypatch, last_step
):
    messages = create_dataframe(
        spark, make_message_rows([encode(*ALERT)] * 3), MESSAGE_SCHEMA
    )
    consumer = DecodedEvents(spark, f"{tmp_path}/job")
    topic.publish(messages, "first")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, last_step, lambda *args: 1 / 0)
        topic.publish(messages, "second")
    assert list(tmp_path.glob("topic/commit=second/*/*.parquet"))
    assert topic.read().count() == consumer.catch_up(topic.stream()).count() == 3
    for commit_name in ("first", "second"):
        topic.publish(messages, commit_name)
    assert topic.read().count() == consumer.catch_up(topic.stream()).count() == 6


def test_redrive_publishes_repaired_messages_once_after_outage(spark, topic, tmp_path):
    header = b"\x00\xff\x00\x00\x01"
    values = [
        encode(*ALERT),
        header + encode(*ALERT),
        header + b"\x01",
        None,
        header + encode(*HEARTBEAT),
    ]
    messages = create_dataframe(spark, make_message_rows(values), MESSAGE_SCHEMA)
    redrive = Redrive(spark, f"{tmp_path}/redrive")
    with pytest.raises(ConnectionError):
        redrive.run(messages.filter("msg_offset < 3"), FailingPublisher())
    redrive.run(messages, topic)
    redrive.run(messages, topic)

    assert collect_rows(
        topic.read().select("origin_offset", "msg_key", "msg_value")
    ) == Counter([(1, "ws-1", encode(*ALERT)), (4, "ws-1", encode(*HEARTBEAT))])
    assert collect_values(redrive.repaired(), "schema_id") == {0xFF000001: 2}
    assert collect_values(redrive.still_dead(), "msg_value") == Counter(
        [header + b"\x01", None]
    )


def test_kafka_settings_map_to_connector_options(spark):
    topic = KafkaTopic(spark, "a:9092,b:9092", "events", {"groupIdPrefix": "soc"})
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "groupIdPrefix": "soc",
        "subscribe": "events",
        "includeHeaders": "true",
        "startingOffsets": "earliest",
    }
    assert (
        topic.read_options({0: 5, 1: 7})["startingOffsets"]
        == '{"events": {"0": 5, "1": 7}}'
    )
    options = topic.range_options(
        datetime(1970, 1, 1, 1),
        datetime(1970, 1, 1, 3, tzinfo=timezone(timedelta(hours=1))),
    )
    assert (options["startingTimestamp"], options["endingTimestamp"]) == (
        "3600000",
        "7200000",
    )


def test_kafka_stream_limits_batch_size_and_skips_expired_offsets_only_if_enabled(
    spark,
):
    options = KafkaTopic(spark, "a:9092", "events").stream_options()
    assert (
        int(options["maxOffsetsPerTrigger"]) > 0 and options["failOnDataLoss"] == "true"
    )
    assert int(options["minPartitions"]) == spark.sparkContext.defaultParallelism
    options = KafkaTopic(
        spark, "a:9092", "events", {"maxOffsetsPerTrigger": "7"}, skip_expired=True
    ).stream_options()
    assert (options["maxOffsetsPerTrigger"], options["failOnDataLoss"]) == (
        "7",
        "false",
    )


def test_messages_round_trip_through_kafka_records(spark):
    def simulate_kafka_read(records):
        headers = lit(None).cast("array<struct<key: string, value: binary>>")
        broker_metadata = {
            "partition": lit(4),
            "offset": lit(9),
            "timestamp": timestamp_seconds(lit(0)),
        }
        return KafkaTopic.to_messages(
            records.withColumns(
                broker_metadata
                if "headers" in records.columns
                else broker_metadata | {"headers": headers}
            )
        )

    messages = create_dataframe(
        spark,
        [(1, 2, make_timestamp(1800.000001), "h", b"v"), (1, 3, None, None, None)],
        MESSAGE_SCHEMA,
    )
    assert collect_rows(
        simulate_kafka_read(KafkaTopic.to_records(with_origin_columns(messages)))
    ) == Counter(
        [
            (4, 9, make_timestamp(1800.000001), "h", b"v", 1, 2),
            (4, 9, None, None, None, 1, 3),
        ]
    )
    assert collect_rows(
        simulate_kafka_read(
            KafkaTopic.to_records(messages.select("msg_key", "msg_value").dropna())
        )
    ) == Counter([(4, 9, datetime(1970, 1, 1), "h", b"v", None, None)])
