"""Tests for small-file compaction and purging retired hosts from a store."""

import json
import math
import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetsift import cli
from fleetsift.jobs.upkeep import (
    CompactionReport,
    compact,
    purge_hosts,
    with_file_numbers,
)
from fleetsift.operators.inventory import retired_hosts
from fleetsift.operators.records import parse_records
from fleetsift.schemas import LINE_SCHEMA, MESSAGE_SCHEMA
from fleetsift.sources.folders import Folder
from fleetsift.sources.stores import FileStore, WorkingCopy, get_partition_path
from fleetsift.sources.topics import CapturedTopic
from fleetsift.streaming.landing import TopicArchive
from tests.support import (
    create_arrow_table,
    append_parquet_file,
    create_dataframe,
    make_message_rows,
    create_lines_df,
    collect_rows,
    collect_values,
)

NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def create_archive(
    spark, folder: Path, row_counts_by_date: dict[str, list[int]]
) -> FileStore:
    """Create a date-partitioned archive with the given number of messages in each file."""
    folder.mkdir(exist_ok=True)
    offset = 0
    for date, row_counts in row_counts_by_date.items():
        for row_count in row_counts:
            append_parquet_file(
                folder / f"msg_date={date}",
                create_arrow_table(
                    make_message_rows([b"x"] * row_count, offset), MESSAGE_SCHEMA
                ),
            )
            offset += row_count
    return FileStore(spark, str(folder), TopicArchive.SCHEMA)


def get_file_row_counts(store: FileStore, date: str) -> list[int]:
    files = (
        file for file in store.files() if get_partition_path(file) == f"msg_date={date}"
    )
    return [pq.read_metadata(f"{store.path}/{file}").num_rows for file in files]


def apply_retention(store: FileStore) -> None:
    for path in map(Path, store.superseded_paths()):
        (shutil.rmtree if path.is_dir() else Path.unlink)(path)


def read_lines_on_disk(store: FileStore) -> Counter:
    files = Path(store.path.removeprefix("file:")).rglob("*.parquet")
    return Counter(
        line
        for file in files
        for line in pq.ParquetFile(file).read()["line_text"].to_pylist()
    )


def crash_before_commit_marker(monkeypatch, operation) -> None:
    original_create = Folder.create

    def fail_on_commit_marker(folder):
        if folder.path.endswith("_committed"):
            raise ConnectionAbortedError
        original_create(folder)

    with monkeypatch.context() as patch, pytest.raises(ConnectionAbortedError):
        patch.setattr(Folder, "create", fail_on_commit_marker)
        operation()


def test_compaction_meets_row_and_file_limits_and_skips_well_sized_files(
    spark, tmp_path, any_limits
):
    row_counts_by_date = {
        "2025-03-03": [1, 2, 0, 1, 1, 8],
        "2025-03-04": [47],
        "2025-03-05": [9, 2],
        NULL_DATE_PARTITION: [1, 1],
    }
    store = create_archive(spark, tmp_path / "odd name+100%", row_counts_by_date)
    original_rows = collect_rows(store.read())
    assert compact(store, max_rows=10) == CompactionReport(files=8, rows=54)
    assert collect_rows(store.read()) == original_rows
    for date, row_counts in row_counts_by_date.items():
        compacted_counts = get_file_row_counts(store, date)
        assert (
            sum(compacted_counts) == sum(row_counts)
            and max(compacted_counts) <= 10
            and len(compacted_counts) <= math.ceil(2 * sum(row_counts) / 10)
        )
    file_numbers = collect_values(
        with_file_numbers(store).filter("msg_date = '2025-03-04'"), "file_no"
    )
    assert sorted(file_numbers) == list(
        range(1, len(get_file_row_counts(store, "2025-03-04")) + 1)
    )
    assert compact(store, max_rows=10) == CompactionReport(0, 0)


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    store = create_archive(spark, tmp_path, {"2025-03-03": [1, 2, 3]})
    original_rows = collect_rows(store.read())
    original_files = set(tmp_path.rglob("*.parquet"))
    crash_before_commit_marker(monkeypatch, lambda: compact(store))
    assert collect_rows(store.read()) == original_rows
    compact(store)
    assert all(file.exists() for file in original_files)
    apply_retention(store)
    assert collect_rows(store.read()) == original_rows
    assert len(list(tmp_path.rglob("*.parquet"))) == 1 and not store.superseded_paths()


def test_stream_continues_archiving_after_compaction(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = TopicArchive(spark, str(tmp_path / "archive"))
    for offset in range(3):
        append_parquet_file(
            input_dir,
            create_arrow_table(make_message_rows([b"x"], offset), MESSAGE_SCHEMA),
        )
        job.catch_up(CapturedTopic(spark, str(input_dir)).stream())
        compact(job.store)
        apply_retention(job.store)
    capture = CapturedTopic(spark, job.table_path)
    assert (
        collect_values(job.read(), "msg_offset")
        == collect_values(capture.read(), "msg_offset")
        == Counter(range(3))
    )
    assert len(job.store.files()) == 1
    with pytest.raises(ValueError, match="replaced"):
        capture.stream()


def test_host_is_retired_if_latest_patch_contains_only_tombstones(spark):
    patches = {
        "1": ["gone,a,b,c,d", "back,-,-,-,-", ",-,-,-,-"],
        "2": [
            "gone,-,-,-,-",
            "gone,-,-,-,-",
            "back,a,b,c,d",
            "mixed,-,-,-,-",
            "mixed,a,b,c,d",
            ",cut",
        ],
    }
    assert collect_values(
        retired_hosts(parse_records(create_lines_df(spark, patches))), "host_name"
    ) == {"gone": 1, "": 1}


def test_purge_deletes_exact_host_matches_and_rewrites_only_affected_files(
    spark, tmp_path, any_limits, monkeypatch
):
    for lines in (["a,1", "a,1", "A,2", " a,3"], ["a", ",4"], ["b,5"]):
        last_file = append_parquet_file(
            tmp_path,
            create_arrow_table([("scan", 1, line) for line in lines], LINE_SCHEMA),
        )
    store = FileStore(spark, str(tmp_path), LINE_SCHEMA)
    hosts = create_dataframe(spark, [("a",), ("",)], "host_name STRING")
    retained_host_counts = [("A", 0, 1), (" a", 0, 1), ("b", 0, 1)]
    crash_before_commit_marker(
        monkeypatch, lambda: purge_hosts(store, hosts.filter("host_name = ''"))
    )
    assert collect_rows(purge_hosts(store, hosts)) == Counter(
        [("a", 3, 0), ("", 1, 0), *retained_host_counts]
    )
    assert last_file.name in store.files()
    apply_retention(store)
    assert read_lines_on_disk(store) == Counter(["A,2", " a,3", "b,5"])
    assert collect_rows(purge_hosts(store, hosts)) == Counter(retained_host_counts)


def test_working_copy_purge_deletes_rows_from_disk_and_preserves_null_hosts(spark):
    store = WorkingCopy(
        create_dataframe(
            spark, [("scan", 1, line) for line in ("a,1", None, "b,2")], LINE_SCHEMA
        )
    )
    purge_report = purge_hosts(
        store, create_dataframe(spark, [("a",), (None,)], "host_name STRING")
    )
    assert collect_rows(purge_report) == Counter(
        [("a", 1, 0), (None, 0, 1), ("b", 0, 1)]
    )
    assert read_lines_on_disk(store) == Counter([None, "b,2"])


def test_compact_and_purge_cli_commands(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    store = create_archive(spark, tmp_path / "archive", {"2025-03-03": [1, 2]})
    (tmp_path / "patch").write_text("ws-1,-,-,-,-\n")
    cli.main(["compact", "--archive", store.path])
    assert json.loads(capsys.readouterr().out) == {
        "files": 2,
        "rows": 3,
        "superseded": store.superseded_paths(),
    }
    cli.main(
        f"purge archive --store {store.path} --patches {tmp_path}/patch --output {tmp_path}/account".split()
    )
    assert len(json.loads(capsys.readouterr().out)["superseded"]) == 3
    assert collect_rows(spark.read.parquet(f"{tmp_path}/account")) == Counter(
        [("ws-1", 3, 0)]
    )
    assert store.read().isEmpty()
