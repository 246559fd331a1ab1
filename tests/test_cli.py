"""End-to-end tests for the CLI."""

import json
from collections import Counter

import pytest

from fleetsift import cli
from fleetsift.schemas import EVENT_SCHEMA
from fleetsift.sources.topics import FolderTopic, KafkaTopic, open_destination
from tests.support import (
    create_arrow_table,
    append_parquet_file,
    encode,
    collect_rows,
    collect_values,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Provide a function that runs a CLI command and returns its stdout, expanding `@` to `tmp_path`."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(command):
        cli.main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_enrich_and_ingest(spark, run, tmp_path):
    (tmp_path / "lines").write_text("key,a,b,c,d\n1,a,b,c,d\nshort\n")
    expected_counts = {"lines": 3, "headers": 1, "records": 1}
    assert (
        json.loads(run("enrich --main @lines --lookup @lines --output @out"))["main"]
        == expected_counts
    )
    assert collect_values(spark.read.parquet(f"{tmp_path}/out"), "row") == Counter(
        ["1, [a,b,c,d],a,b,c,d"]
    )
    assert json.loads(run("ingest --main @lines --table @scans")) == expected_counts


def test_enrich_requires_output(run):
    with pytest.raises(SystemExit):
        run("enrich --main @lines --lookup @lines")


def test_stream_enrich_and_export(spark, run, tmp_path):
    (tmp_path / "scans").mkdir()
    (tmp_path / "scans/first").write_text("1,a,b,c,d\n")
    (tmp_path / "inventory").write_text("1,w,x,y,z\n2,w,x,y,z\n")
    with pytest.raises(SystemExit, match="needs --using"):
        run("stream enrich --source @scans --folder @job")
    run("stream enrich --source @scans --folder @job --using @inventory")
    run("export enrich --folder @job --using @inventory --output @out")
    rows = collect_values(spark.read.parquet(f"{tmp_path}/out"), "row")
    assert rows == Counter(["1, [a,b,c,d],w,x,y,z", "2, [],w,x,y,z"])


def test_publish_filter_stream_and_export(spark, run, tmp_path):
    append_parquet_file(
        tmp_path / "events",
        create_arrow_table(
            [("3", "bad.exe", "", "", ""), ("6", "", "", "", "")], EVENT_SCHEMA
        ),
    )
    assert json.loads(run("publish --events @events --to @in")) == {
        "published": 2,
        "rejected": 0,
    }
    run(
        "filter --source @in?maxFilesPerTrigger=1 --to @alerts --checkpoint @checkpoint --dead-letters @dead"
    )
    assert collect_values(
        FolderTopic(spark, f"{tmp_path}/alerts").read(), "msg_value"
    ) == {encode("3", "bad.exe"): 1}
    run("stream route --source @in --folder @router")
    run("export route --folder @router --output @routes")
    assert collect_values(spark.read.parquet(f"{tmp_path}/routes"), "route") == Counter(
        ["alerts", "heartbeats"]
    )


def test_publish_copies_for_load_testing(spark, run, tmp_path, tight_limits):
    append_parquet_file(
        tmp_path / "events",
        create_arrow_table([("3", "bad.exe", "", "", "")], EVENT_SCHEMA),
    )
    assert (
        json.loads(run("publish --events @events --to @load --copies 1000"))[
            "published"
        ]
        == 1000
    )
    messages_df = FolderTopic(spark, f"{tmp_path}/load").read()
    assert collect_values(messages_df, "msg_value") == {encode("3", "bad.exe"): 1000}
    assert len(collect_values(messages_df, "partition_id")) > 1


def test_replay_and_redrive_from_archive(spark, run, odd_dir, tmp_path):
    run(
        f"stream archive --source capture:{odd_dir}/topic_messages.parquet --folder @archive"
    )
    run(
        "replay --source capture:@archive/table --to @backfill --start 2025-03-05 --end 2025-03-07"
    )
    run(f"query topic_replay --data {odd_dir} --output @expected")
    replayed_df = (
        FolderTopic(spark, f"{tmp_path}/backfill")
        .read()
        .select("origin_partition", "origin_offset")
    )
    assert (
        collect_rows(replayed_df)
        == collect_rows(spark.read.parquet(f"{tmp_path}/expected").drop("value_hex"))
        != Counter()
    )

    run("stream dead-letters --source capture:@archive/table --folder @dead")
    run("redrive --source capture:@dead/table --to @repaired --folder @redrive")
    assert FolderTopic(spark, f"{tmp_path}/repaired").read().count() > 0


def test_parses_destination_addresses_and_starting_offsets(spark):
    topic = open_destination(spark, "kafka://a:1,b:2/events?x=y")
    assert topic == KafkaTopic(spark, "a:1,b:2", "events", {"x": "y"})
    for address in ("kafka://a:1", "capture:/data"):
        with pytest.raises(ValueError):
            open_destination(spark, address)
    assert cli.parse_starting_offsets("0:5,3:70") == {0: 5, 3: 70}
