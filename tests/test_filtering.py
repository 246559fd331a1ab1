"""Tests for the streaming filter. The corrupt message values used here are synthetic."""

import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.sql.functions import udf

from fleetsift.functions.indicators import DEFAULT_STATEMENT
from fleetsift.jobs.publishing import publish_events
from fleetsift.operators.events import decode_events
from fleetsift.queries import with_shared_sql
from fleetsift.queries.messaging import stream_filter_job, stream_progress_metrics
from fleetsift.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA
from fleetsift.sources.topics import CapturedTopic, FolderTopic, OffsetsExpiredError
from fleetsift.streaming.filtering import run_filter
from fleetsift.streaming.journal import ProgressJournal
from fleetsift.streaming.landing import DeadLetters
from fleetsift.streaming.runner import StreamRun
from fleetsift.streaming.statements import Statement
from tests.support import (
    create_arrow_table,
    make_timestamp,
    connect_duckdb,
    append_parquet_file,
    encode,
    create_dataframe,
    make_message_rows,
    get_query_plan,
    collect_rows,
    collect_values,
)

BENIGN_EVENT = encode("3", "ok.exe")

COUNT_BY_WINDOW = """
    SELECT '6' AS event_type, '' AS action_file_name, '' AS action_file_md5,
           coalesce(string(second(window.start)), '') AS action_register_key_name,
           string(count(*)) AS action_register_data
    FROM events GROUP BY window.start"""


def encode_alert(label):
    return encode("3", "bad.exe", "", "", label)


class FilterHarness:
    """Test harness that runs the filter between file-backed input and output topics."""

    def __init__(self, spark, folder):
        self.folder = folder
        self.source = CapturedTopic(spark, f"{folder}/in")
        self.output = FolderTopic(spark, f"{folder}/out")
        self.journal = ProgressJournal(spark, f"{folder}/journal")
        self.next_offset = 0

    def send(self, *values, partition=0):
        append_parquet_file(
            self.folder / "in",
            create_arrow_table(
                make_message_rows(values, self.next_offset, partition), MESSAGE_SCHEMA
            ),
        )
        self.next_offset += len(values)

    def send_at(self, *seconds):
        """Send one heartbeat per value in `seconds`. None produces a null timestamp."""
        offset_times = enumerate(
            (None if second is None else make_timestamp(second) for second in seconds),
            self.next_offset,
        )
        append_parquet_file(
            self.folder / "in",
            create_arrow_table(
                [
                    (0, *offset_time, "ws-1", encode("6"))
                    for offset_time in offset_times
                ],
                MESSAGE_SCHEMA,
            ),
        )
        self.next_offset += len(seconds)

    def forget_last_batch(self):
        """Delete the latest checkpoint commit to simulate a crash just after the batch was published."""
        commits_dir = self.folder / "checkpoint/filter/commits"
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    def filter(self, **options):
        run_filter(
            self.source, self.output, StreamRun(f"{self.folder}/checkpoint"), **options
        )
        return collect_values(self.output.read(), "msg_value")


@pytest.fixture
def bench(spark, tmp_path):
    return FilterHarness(spark, tmp_path)


def test_alerts_are_reencoded_and_keyed_by_processing_time(spark, odd_dir):
    start_ms = time.time() * 1000
    published_df = stream_filter_job(spark, odd_dir)
    assert all(
        start_ms <= int(key) <= time.time() * 1000
        for key in collect_values(published_df, "out_key")
    )
    alerts = connect_duckdb(odd_dir).sql(
        with_shared_sql("SELECT wire_hex(fields) FROM topic_events WHERE is_alert")
    )
    assert collect_rows(published_df.select("value_hex")) == Counter(alerts.fetchall())


def test_delivers_exactly_once_across_restart_and_batch_replay(spark, bench, tmp_path):
    dead_letters = DeadLetters(spark, f"{tmp_path}/dead")
    bench.send(
        encode_alert("a") + b"tail",
        BENIGN_EVENT,
        encode_alert("cut")[:-1],
        encode_alert("a"),
    )
    bench.filter(dead_letters=dead_letters)
    bench.forget_last_batch()
    bench.send(None, encode_alert("b"))
    assert bench.filter(dead_letters=dead_letters) == Counter(
        [encode_alert("a"), encode_alert("a"), encode_alert("b")]
    )
    assert collect_rows(
        dead_letters.read().select("msg_offset", "msg_key", "msg_value", "reason")
    ) == Counter(
        [(2, "ws-1", encode_alert("cut")[:-1], "truncated"), (4, "ws-1", None, "null")]
    )


def test_file_with_old_modification_time_is_processed_once(bench):
    bench.send(encode_alert("new"))
    bench.filter()
    bench.send(encode_alert("restored"))
    os.utime(bench.folder / "in/part-2.parquet", (time.time() - 30 * 86_400,) * 2)
    assert (
        bench.filter()
        == bench.filter()
        == Counter([encode_alert("new"), encode_alert("restored")])
    )


def test_strict_mode_fails_on_undecodable_message_and_stops_all_queries(
    spark, bench, tmp_path
):
    bench.send(encode_alert("a"), b"\x01")
    run = StreamRun(f"{tmp_path}/checkpoint", "1 second")
    dead_letters = DeadLetters(spark, f"{tmp_path}/dead")
    with pytest.raises(Exception, match="Undecodable message at partition 0, offset 1"):
        run_filter(
            bench.source,
            bench.output,
            run,
            strict=True,
            dead_letters=dead_letters,
            journal=bench.journal,
        )
    assert bench.output.read().count() == 0 and not spark.streams.active


def test_starting_offsets_skip_earlier_messages(bench):
    bench.send(encode_alert("a"), encode_alert("b"))
    bench.send(encode_alert("c"), partition=1)
    assert bench.filter(starting_offsets={0: 1}) == Counter(
        [encode_alert("b"), encode_alert("c")]
    )


def test_latest_offsets_are_resolved_only_on_first_start(bench):
    bench.send(encode_alert("old"))
    assert not bench.filter(starting_offsets="latest")
    bench.send(encode_alert("new"))
    assert bench.filter(starting_offsets="latest") == Counter([encode_alert("new")])


def test_statement_supports_alternate_table_name_and_ctes(spark, bench):
    bench.send(encode("1", "a"), encode("2", "b"))
    statement = "WITH kept AS (select * from PCOLLECTION where event_type rlike '1{1}') SELECT * FROM kept;"
    assert bench.filter(statement=statement) == Counter([encode("1", "a")])
    assert not spark.sql("SHOW VIEWS").collect()


def test_windowed_counts_are_correct_after_batch_replay(bench):
    statement = """
        SELECT event_type, '' AS action_file_name, '' AS action_file_md5, '' AS action_register_key_name,
               string(count(*)) AS action_register_data
        FROM events GROUP BY window, event_type"""
    bench.send(encode("1"), encode("1"), encode("2"))
    bench.filter(statement=statement, window="1000 days")
    bench.forget_last_batch()
    bench.send(encode("6"))
    counts = bench.filter(statement=statement, window="1000 days")
    assert counts == Counter(
        [
            encode("1", "", "", "", "2"),
            encode("2", "", "", "", "1"),
            encode("6", "", "", "", "1"),
        ]
    )


def encode_window_count(start_second, count):
    return encode("6", "", "", start_second, str(count))


def test_event_time_windows_are_all_published_and_updated_by_late_events(bench):
    bench.source = replace(bench.source, options={"maxFilesPerTrigger": "1"})
    for seconds in ([0, 4.999, 5], [None, 1], [20]):
        bench.send_at(*seconds)
    initial_output = bench.filter(statement=COUNT_BY_WINDOW, time_column="msg_time")
    assert initial_output == Counter(
        [
            encode_window_count("0", 3),
            encode_window_count("5", 1),
            encode_window_count("20", 1),
            encode_window_count("", 1),
        ]
    )
    bench.forget_last_batch()
    bench.send_at(6, None)
    assert bench.filter(
        statement=COUNT_BY_WINDOW, time_column="msg_time"
    ) - initial_output == Counter(
        [encode_window_count("5", 2), encode_window_count("", 2)]
    )


def test_long_running_stream_publishes_window_without_waiting_for_later_events(
    spark, bench
):
    bench.send_at(0, 1)
    run = StreamRun(f"{bench.folder}/checkpoint", "100 milliseconds")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            run_filter,
            bench.source,
            bench.output,
            run,
            statement=COUNT_BY_WINDOW,
            time_column="msg_time",
        )
        deadline = time.monotonic() + 120
        while not (
            (bench.folder / "checkpoint/filter/commits/0").exists()
            or future.done()
            or time.monotonic() > deadline
        ):
            time.sleep(0.1)
        for query in spark.streams.active:
            query.stop()
    future.result()
    assert collect_values(bench.output.read(), "msg_value") == Counter(
        [encode_window_count("0", 2)]
    )


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT * FROM events LIMIT 3",
        "SELECT DISTINCT * EXCEPT (window) FROM events",
        "SELECT * FROM (SELECT *, rank() OVER (ORDER BY event_type) AS place FROM events) WHERE place = 1",
        "SELECT a.* FROM events a JOIN events b USING (event_type)",
        "SELECT * FROM events WHERE event_type = (SELECT max(event_type) FROM events)",
        "SELECT * EXCEPT (window, partition_id) FROM events UNION ALL SELECT '', '', '', '', ''",
        COUNT_BY_WINDOW.replace(
            "GROUP BY window.start", "GROUP BY second(window.start)"
        ),
    ],
)
def test_unbounded_statement_fails_fast(bench, statement):
    bench.send(BENIGN_EVENT)
    with pytest.raises(ValueError, match="never be completed"):
        bench.filter(statement=statement)
    assert not (bench.folder / "checkpoint").exists()


@pytest.mark.parametrize(
    "statement, grouped",
    [
        (
            "SELECT * FROM events WHERE event_type IN (SELECT string(id) FROM range(3) GROUP BY id)",
            False,
        ),
        (
            "SELECT * FROM events UNION ALL SELECT * FROM events WHERE event_type = '3'",
            False,
        ),
        (
            "SELECT DISTINCT * FROM (SELECT * FROM events UNION ALL SELECT * FROM events)",
            True,
        ),
        (
            "FROM (SELECT *, rank() OVER (PARTITION BY window ORDER BY event_type) n FROM events) |> WHERE n = 1",
            True,
        ),
    ],
)
def test_distinguishes_row_level_and_windowed_statements(bench, statement, grouped):
    bench.send(BENIGN_EVENT)
    assert Statement(statement).needs_whole_windows(bench.source.stream()) == grouped


@pytest.mark.parametrize(
    "columns",
    ["* EXCEPT (action_file_md5)", "* EXCEPT (action_file_md5), 1 AS action_file_md5"],
)
def test_statement_with_invalid_output_schema_fails_fast(bench, columns):
    bench.send(BENIGN_EVENT)
    with pytest.raises(ValueError, match="action_file_md5"):
        bench.filter(statement=f"SELECT {columns} FROM events")


def test_filter_decodes_once_without_shuffle(bench):
    bench.send(BENIGN_EVENT)
    statement = Statement(DEFAULT_STATEMENT)
    plan = get_query_plan(
        statement.messages(statement.table_of(decode_events(bench.source.read())))
    )
    assert plan.count("Generate stack") == 1 and "Exchange" not in plan
    (encoder_node,) = (line for line in plan.splitlines() if "AS msg_value" in line)
    assert encoder_node.startswith("*(") and plan.count("currentTimeMillis") == 1


def test_single_scan_feeds_output_and_default_dead_letter_sink(spark, bench):
    rows_read = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda value: rows_read.add(1) or value, "binary"
    ).asNondeterministic()

    class CountingTopic(CapturedTopic):
        def stream(self, *args):
            return (
                super().stream(*args).withColumn("msg_value", counting_udf("msg_value"))
            )

    bench.send(encode_alert("a"), BENIGN_EVENT, None)
    bench.source = CountingTopic(spark, bench.source.path)
    assert bench.filter() == Counter([encode_alert("a")]) and rows_read.value == 3
    assert collect_values(
        DeadLetters(spark, f"{bench.folder}/checkpoint/dead-letters").read(), "reason"
    ) == {"null": 1}


def test_events_published_during_downtime_are_processed_once(spark, bench, tmp_path):
    bench.source = FolderTopic(spark, f"{tmp_path}/published")
    assert not bench.filter()
    for label in "ab":
        rows = [
            ("3", "bad.exe", "", "", label),
            ("3", "bad.exe", "", None, label),
            ("1", "", "", "", label),
        ]
        publish_events(create_dataframe(spark, rows, EVENT_SCHEMA), bench.source)
        bench.filter()
    assert collect_values(
        decode_events(bench.output.read()), "action_register_data"
    ) == Counter("ab")


def test_slow_batch_metrics_are_prorated_across_periods(spark, bench):
    class SlowTopic(FolderTopic):
        def publish(self, messages, delivery=None):
            time.sleep(4)
            super().publish(messages, delivery)

    bench.output = SlowTopic(spark, bench.output.path)
    bench.send(*[encode_alert("a"), BENIGN_EVENT, None, BENIGN_EVENT] * 500)
    start_time = time.monotonic()
    assert bench.filter(journal=bench.journal) == {encode_alert("a"): 500}
    elapsed = time.monotonic() - start_time

    periods = (
        bench.journal.metrics(period_seconds=1)
        .filter("busy_seconds > 0")
        .orderBy("period_start")
        .collect()
    )
    busy_seconds = sum(period.busy_seconds for period in periods)
    assert len(periods) >= 5 and 4 < busy_seconds < elapsed
    assert [period.messages_per_second for period in periods] == pytest.approx(
        [2000 / busy_seconds] * len(periods)
    )
    assert [
        sum(period[name] for period in periods)
        for name in ("messages", "undecodable", "matches")
    ] == [2000, 500, 500]
    assert periods[2].match_rate == pytest.approx(0.25, abs=0.02)
    assert periods[2].backlog > periods[3].backlog >= periods[-1].backlog == 0


def test_expired_offsets_raise_unless_skip_expired_is_set(bench):
    bench.send(encode_alert("read"))
    bench.filter(journal=bench.journal)
    bench.next_offset = 5
    bench.send(encode_alert("left"))
    (bench.folder / "in/part-1.parquet").unlink()
    with pytest.raises(OffsetsExpiredError):
        bench.filter(journal=bench.journal)
    bench.source = replace(bench.source, skip_expired=True)
    assert bench.filter(journal=bench.journal) == Counter(
        [encode_alert("read"), encode_alert("left")]
    )
    assert collect_rows(bench.journal.skipped.read()) == Counter([(0, 1, 5)])


def test_metrics_account_for_every_message(spark, odd_dir):
    totals_df = (
        stream_progress_metrics(spark, odd_dir)
        .groupBy("partition_id")
        .sum("messages", "undecodable", "matches")
    )
    statement = """
        SELECT partition_id, count(*), count(*) - count(is_alert), count(*) FILTER (is_alert)
        FROM topic_messages LEFT JOIN topic_events USING (partition_id, msg_offset) GROUP BY partition_id"""
    assert collect_rows(totals_df) == Counter(
        connect_duckdb(odd_dir).sql(with_shared_sql(statement)).fetchall()
    )
