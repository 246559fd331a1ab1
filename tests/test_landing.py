"""Tests for the output written by the streaming landing jobs."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import to_date

from fleetsift.operators.events import undecodable_messages
from fleetsift.queries.dataset import Dataset
from fleetsift.queries.messaging import decode_events, tumbling_window
from fleetsift.schemas import MESSAGE_COLUMNS
from fleetsift.streaming.landing import DecodedEvents, TopicArchive, TopicRouter
from tests.support import collect_rows, collect_values


@pytest.fixture
def topic(spark, odd_dir):
    return Dataset(spark, odd_dir).topic()


def test_router_preserves_message_keys_and_values(spark, topic, tmp_path):
    routed_df = TopicRouter(spark, str(tmp_path)).catch_up(topic.stream())
    assert collect_rows(routed_df.select(*MESSAGE_COLUMNS)) == collect_rows(
        topic.read()
    )


def test_archive_writes_one_file_per_date_partition_regardless_of_parallelism(
    spark, topic, tmp_path
):
    TopicArchive(spark, str(tmp_path)).catch_up(topic.stream().repartition(6))
    counts_by_date = collect_values(
        topic.read().select(to_date("msg_time").alias("date")), "date"
    )
    assert len(counts_by_date) == len(list(tmp_path.glob("table/msg_date=*"))) > 2
    for date, count in counts_by_date.items():
        (file,) = tmp_path.glob(
            f"table/msg_date={date or '__HIVE_DEFAULT_PARTITION__'}/*.parquet"
        )
        assert collect_values(
            spark.read.parquet(str(file)).select(to_date("msg_time").alias("date")),
            "date",
        ) == {date: count}


def test_tumbling_window_supports_custom_duration(spark, odd_dir):
    events = Dataset(spark, odd_dir).read("endpoint_events").collect()
    event_times = {row.event_id: row.event_time or row.received_at for row in events}
    for event_id, _, start, end in tumbling_window(
        spark, odd_dir, "10 minutes"
    ).collect():
        assert start <= event_times[event_id] < end == start + timedelta(minutes=10)
        assert (start.minute % 10, start.second, start.microsecond) == (0, 0, 0)


def test_undecodable_messages_are_quarantined_or_raise_in_strict_mode(
    spark, topic, odd_dir, tmp_path
):
    job = DecodedEvents(spark, str(tmp_path))
    assert (
        job.catch_up(topic.stream()).count() + job.set_aside().count()
        == topic.read().count()
    )
    assert collect_rows(job.set_aside()) == collect_rows(
        undecodable_messages(topic.read())
    )
    with pytest.raises(Exception, match="Undecodable message"):
        decode_events(spark, odd_dir, strict=True)
