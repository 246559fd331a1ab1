"""Tests that streaming jobs produce the same result regardless of batching, restarts and replays."""

import os
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetsift.queries import equivalent_sql, with_shared_sql
from fleetsift.queries.dataset import TABLE_SCHEMAS, Dataset
from fleetsift.schemas import MESSAGE_SCHEMA, UPLOADED_EVENT_SCHEMA
from fleetsift.sources.tables import BucketedTable
from fleetsift.sources.text import stream_lines
from fleetsift.sources.topics import CapturedTopic, FolderTopic, stream_parquet
from fleetsift.streaming import detection, hosts, landing, upserts, windows
from tests.support import (
    create_arrow_table,
    assert_same_table,
    make_timestamp,
    connect_duckdb,
    append_parquet_file,
    encode,
    create_lines_df,
    collect_rows,
    run_ahead,
)

# Maps query name to (job class, input table). The query's SQL defines the job's expected result.
JOBS = {
    "decode_events": (landing.DecodedEvents, "topic_messages"),
    "dead_letters": (landing.DeadLetters, "topic_messages"),
    "topic_source": (landing.TopicArchive, "topic_messages"),
    "stream_route": (landing.TopicRouter, "topic_messages"),
    "tumbling_window": (landing.WindowedEvents, "endpoint_events"),
    "window_counts": (windows.WindowCounts, "topic_messages"),
    "window_top_files": (windows.TopPrograms, "topic_messages"),
    "sliding_alert_bursts": (windows.AlertBursts, "topic_messages"),
    "host_sessions": (hosts.HostSessions, "topic_messages"),
    "alert_incidents": (hosts.AlertIncidents, "topic_messages"),
    "alert_then_registry": (hosts.AlertFollowUps, "topic_messages"),
    "file_catalog_upsert": (upserts.FileCatalog, "endpoint_events"),
    "registry_state_upsert": (upserts.RegistryState, "endpoint_events"),
}


def run_with_interruptions(job, odd_dir, table_name, tmp_path):
    """Run the job on the shuffled rows in two batches, backdating the second file like a restored backup.

    Then delete the second batch's checkpoint commit to simulate a crash, and restart the job.
    """
    rows = pq.read_table(f"{odd_dir}/{table_name}.parquet")
    input_dir = tmp_path / "inbox"

    def run_job():
        return job.catch_up(
            stream_parquet(job.spark, str(input_dir), TABLE_SCHEMAS[table_name], {})
        )

    split_index = len(rows) * 9 // 10
    for age_days, batch in ((0, rows[:split_index]), (30, rows[split_index:])):
        os.utime(
            append_parquet_file(input_dir, batch),
            (time.time() - age_days * 86_400,) * 2,
        )
        run_job()
    for file in (tmp_path / "job/checkpoint/commits").glob("*1*"):
        file.unlink()
    return run_job()


def assert_matches_sql(df, odd_dir, statement):
    expected = connect_duckdb(odd_dir).sql(statement).to_arrow_table()
    if "msg_value" in df.columns:
        df = df.withColumn("value_hex", F.hex("msg_value"))
    assert_same_table(df.select(*expected.column_names).toArrow(), expected)


@pytest.fixture(scope="module")
def restart_checks(request, spark, odd_dir, tmp_path_factory):
    def check_restart(name):
        job_class, table_name = JOBS[name]
        work_dir = tmp_path_factory.mktemp(name)
        result = run_with_interruptions(
            job_class(spark, f"{work_dir}/job"), odd_dir, table_name, work_dir
        )
        assert_matches_sql(result, odd_dir, equivalent_sql(name))

    with run_ahead(request, check_restart) as checks:
        yield checks


@pytest.mark.parametrize("name", JOBS)
def test_single_input_job_matches_sql_after_restart(restart_checks, name):
    restart_checks[name].result()


def test_backlog_is_merged_in_one_commit_after_crash_before_merge(
    spark, odd_dir, tmp_path, monkeypatch
):
    class FailingWindowCounts(windows.WindowCounts):
        def derive(self, df):
            raise ConnectionError

    monkeypatch.setattr(BucketedTable, "PARTS_PER_FOLD", 2)
    rows = pq.read_table(f"{odd_dir}/topic_messages.parquet")
    topic = CapturedTopic(spark, f"{tmp_path}/inbox", {"maxFilesPerTrigger": "1"})
    job = windows.WindowCounts(spark, f"{tmp_path}/job")
    append_parquet_file(tmp_path / "inbox", rows[:800])
    job.catch_up(topic.stream())
    for batch in (rows[800:830], rows[830:860], rows[860:]):
        append_parquet_file(tmp_path / "inbox", batch)
    with pytest.raises(ConnectionError):
        FailingWindowCounts(spark, job.folder).catch_up(topic.stream())

    assert_matches_sql(
        job.catch_up(topic.stream()), odd_dir, equivalent_sql("window_counts")
    )
    assert (len(job.facts.table.commits()), len(job.table.changes.commits())) == (4, 2)


def test_deduplicator(spark, odd_dir, tmp_path):
    job = landing.Deduplicator(
        spark, f"{tmp_path}/job", FolderTopic(spark, f"{tmp_path}/out")
    )
    result = run_with_interruptions(job, odd_dir, "topic_messages", tmp_path)
    assert_matches_sql(result, odd_dir, equivalent_sql("stream_dedup"))


def test_rule_matches(spark, odd_dir, tmp_path):
    job = detection.RuleMatches(
        spark, f"{tmp_path}/job", Dataset(spark, odd_dir).read("watch_rules")
    )
    result = run_with_interruptions(job, odd_dir, "topic_messages", tmp_path)
    assert_matches_sql(result, odd_dir, equivalent_sql("stream_rule_match"))


def test_incremental_enrichment(spark, odd_dir, tmp_path):
    job = upserts.IncrementalEnrichment(
        spark, f"{tmp_path}/job", Dataset(spark, odd_dir).read("lookup_lines")
    )
    result = run_with_interruptions(job, odd_dir, "main_lines", tmp_path)
    assert_matches_sql(
        result,
        odd_dir,
        with_shared_sql('SELECT source_file, line_no, main_count, "row" FROM enriched'),
    )


@pytest.mark.parametrize(
    "kind, on_time, late, expected",
    [
        (hosts.HostSessions, [0, 600, 901], 300, [(0, 600, 3), (901, 901, 1)]),
        (hosts.AlertIncidents, [100, 650, 700], 50, [(50, 100, 2), (650, 700, 2)]),
        (
            hosts.AlertIncidents,
            [0, 700, 1250],
            600,
            [(0, 0, 1), (600, 700, 2), (1250, 1250, 1)],
        ),
        (
            hosts.AlertIncidents,
            [0, 700, 1300],
            1299,
            [(0, 0, 1), (700, 1299, 2), (1300, 1300, 1)],
        ),
    ],
)
def test_late_alert_updates_stored_results(
    spark, tmp_path, kind, on_time, late, expected
):
    job = kind(spark, f"{tmp_path}/job")
    for event_times in (on_time, [late]):
        rows = [
            (0, seconds, make_timestamp(seconds), "ws-1", encode("3", "bad.exe"))
            for seconds in event_times
        ]
        append_parquet_file(
            tmp_path / "inbox", create_arrow_table(rows, MESSAGE_SCHEMA)
        )
        job.start(CapturedTopic(spark, f"{tmp_path}/inbox").stream()).awaitTermination()
    assert collect_rows(job.read().drop("events")) == Counter(
        ("ws-1", make_timestamp(start), make_timestamp(end), alerts)
        for start, end, alerts in expected
    )


def test_backdated_text_file_is_enriched_once(spark, tmp_path):
    job = upserts.IncrementalEnrichment(
        spark, f"{tmp_path}/job", create_lines_df(spark, {"hosts": ["h,w,x,y,z"]})
    )
    (tmp_path / "inbox").mkdir()
    for name, age_days in (("new", 0), ("restored", 30)):
        (tmp_path / "inbox" / name).write_text(f"h,{name},b,c,d")
        os.utime(tmp_path / "inbox" / name, (time.time() - age_days * 86_400,) * 2)
        job.catch_up(stream_lines(spark, f"{tmp_path}/inbox"))
    assert (
        job.catch_up(stream_lines(spark, f"{tmp_path}/inbox")).first().row
        == "h, [new,b,c,d, restored,b,c,d],w,x,y,z"
    )


SMALL_BATCH_JOBS = [
    name
    for name, (job_class, _) in JOBS.items()
    if job_class.__module__ != landing.__name__
]


@pytest.fixture(scope="module")
def small_delivery_checks(request, spark, tmp_path_factory):
    """Load 40 hosts with distinct days and hashes, then check bucket pruning for one more event from the last host."""
    read_calls = []
    original_read_parts = BucketedTable.read_parts

    def create_batch(table_name, host_numbers, first_id):
        events = [
            (first_id + n, make_timestamp(86_400 * n), f"ws-{n}", f"hash-{n}")
            for n in host_numbers
        ]
        if table_name == "topic_messages":
            return create_arrow_table(
                [
                    (0, id, time, host, encode("3", "bad.exe", md5))
                    for id, time, host, md5 in events
                ],
                MESSAGE_SCHEMA,
            )
        return create_arrow_table(
            [
                (id, host, time, time, "4", "a", md5, "k", "v")
                for id, time, host, md5 in events
            ],
            UPLOADED_EVENT_SCHEMA,
        )

    def check_bucket_pruning(name):
        job_class, table_name = JOBS[name]
        work_dir = tmp_path_factory.mktemp(name)
        for first_id, host_numbers in ((0, range(40)), (100, [39])):
            append_parquet_file(
                work_dir / "inbox", create_batch(table_name, host_numbers, first_id)
            )
            prior_call_count, stream = len(read_calls), stream_parquet(
                spark, f"{work_dir}/inbox", TABLE_SCHEMAS[table_name], {}
            )
            job_class(spark, f"{work_dir}/job").start(stream).awaitTermination()
        reads = [
            parts
            for path, parts in read_calls[prior_call_count:]
            if path.startswith(f"{work_dir}/")
        ]
        bucket_counts = {len({part.bucket for part in parts}) for parts in reads}
        assert bucket_counts == (set() if job_class.VERSION else {1})

    def spy_read_parts(table, parts, ranges=None):
        read_calls.append((table.path, parts))
        return original_read_parts(table, parts, ranges)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BucketedTable, "read_parts", spy_read_parts)
        with run_ahead(request, check_bucket_pruning) as checks:
            yield checks


@pytest.mark.parametrize("name", SMALL_BATCH_JOBS)
def test_small_batch_reads_only_affected_bucket(small_delivery_checks, name):
    small_delivery_checks[name].result()
