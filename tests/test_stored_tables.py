"""Tables that are added to or merged into, and the batch jobs that maintain them."""

import shutil
from collections import Counter

import pytest
from pyspark.sql.functions import col, raise_error, when

from fleetsift.jobs.ingest import Quarantine, ScanTable
from fleetsift.jobs.patching import EnrichedTable, LookupTable
from fleetsift.operators.enrich import enriched_row, lookup_join
from fleetsift.operators.records import LineCounts, parse_records
from fleetsift.sources.folders import Folder
from fleetsift.sources.layouts import Ranges, by_hash, by_time, single_bucket
from fleetsift.sources.tables import AppendTable, BucketedTable, KeyedTable
from fleetsift.streaming.incremental import Ledger
from tests.support import (
    make_timestamp,
    create_dataframe,
    create_lines_df,
    get_query_plan,
    collect_rows,
    collect_values,
)

SCHEMA = "name STRING, value BIGINT"

LOOKUP = {
    "inventory": [
        "kept,a,a,a,a",
        "changed,a,a,a,a",
        "changed,b,b,b,b",
        "gone,a,a,a,a",
        "back,a,a,a,a",
    ]
}
FIRST_PATCH = {
    "day-1": ["changed,c,c,c,c", "gone,c,c,c,c", "back,-,-,-,-", "added,c,c,c,c"]
}
SECOND_PATCH = {
    "day-2": [
        "changed,d,d,d,d",
        "changed,d,d,d,d",
        "changed,-,-,-,-",
        "gone,-,-,-,-",
        "back,a,a,a,a",
    ]
}
PATCHED = [
    "kept,a,a,a,a",
    "changed,d,d,d,d",
    "changed,d,d,d,d",
    "back,a,a,a,a",
    "added,c,c,c,c",
]


def records(spark, files):
    return parse_records(create_lines_df(spark, files))


def test_a_commit_is_stored_whole_and_once(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.read().count() == 0
    rows = create_dataframe(spark, [("a", 1), ("b", 2)], SCHEMA)
    failing = spark.range(4, numPartitions=4).select(
        when(col("id") < 3, "c").otherwise(raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing.toDF("name"), "first")
    table.append(rows, "first")
    table.append(rows, "first")
    assert collect_rows(table.read()) == collect_rows(rows)
    assert collect_rows(
        spark.read.parquet(str(tmp_path)).select("name", "value")
    ) == collect_rows(rows)


def test_rows_without_a_marker_stay_unseen_and_are_written_again(
    spark, tmp_path, monkeypatch
):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    rows = create_dataframe(spark, [("a", 1)], SCHEMA)
    table.append(rows, "first")
    with monkeypatch.context() as outage, pytest.raises(ZeroDivisionError):
        outage.setattr(Folder, "create", lambda folder: 1 / 0)
        table.append(rows, "second")
    assert (
        len(list(tmp_path.glob("commit=second/*/*.parquet"))) == 1
        and table.read().count() == 1
    )
    assert (
        table.last_commit().name == "first"
        and spark.read.parquet(table.committed_pattern).count() == 1
    )

    (tmp_path / "_latest").write_text("cut o")
    assert table.append(rows, "second").number == 2 and table.read().count() == 2
    assert ["commit=second" in path for path in table.superseded_paths()] == [True]


def test_an_append_after_many_commits_costs_what_the_second_does(
    spark, tmp_path, monkeypatch
):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    rows = create_dataframe(spark, [("a", 1)], SCHEMA)
    table.append(rows, "batch-1")
    calls = Counter()

    def counting(method):
        def counted(*arguments):
            result = method(*arguments)
            calls[method.__name__] += 1 + (
                len(result) if method.__name__ == "find" else 0
            )
            return result

        return counted

    for name in ("exists", "create", "find", "read_text", "write_text"):
        monkeypatch.setattr(Folder, name, counting(getattr(Folder, name)))
    table.append(rows, "batch-2")
    early = calls.copy()
    for number in range(3, 20_001):
        (tmp_path / f"commit=batch-{number}/attempt={number}-0/_committed").mkdir(
            parents=True
        )
    Folder(spark, f"{tmp_path}/_latest").write_text('[[20000, "0", "batch-20000"]]')
    calls.clear()
    assert table.append(rows, "batch-20001").number == 20_001 and calls == early


@pytest.mark.parametrize(
    "parts_per_fold, layout",
    [(100, by_hash), (2, by_hash), (2, lambda key: single_bucket())],
)
def test_a_keyed_table_shows_the_outcome_of_its_changes(
    spark, tmp_path, monkeypatch, parts_per_fold, layout
):
    monkeypatch.setattr(BucketedTable, "PARTS_PER_FOLD", parts_per_fold)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], layout("name"))
    table.insert(
        create_dataframe(
            spark, [("a", 1), ("a", 2), ("b", 1), ("c", 1), ("d", 1)], SCHEMA
        )
    )
    at_first = table.read()
    table.replace(
        create_dataframe(spark, [("a",), ("b",)], "name STRING"),
        create_dataframe(spark, [("a", 3), ("a", 3)], SCHEMA),
    )
    table.upsert(
        create_dataframe(spark, [("c", 0), ("e", 4)], SCHEMA),
        delete_where=col("value") == 0,
    )
    table.upsert(create_dataframe(spark, [("b", 5)], SCHEMA))
    table.upsert(create_dataframe(spark, [("e", 6)], SCHEMA), "last")

    superseded = table.changes.superseded_paths()
    if layout is not by_hash:
        assert (len(superseded), len(table.changes.parts())) == (7, 1)
    elif parts_per_fold == 100:
        assert not superseded
    assert at_first.count() == 5
    for path in superseded:
        shutil.rmtree(path)
    table.upsert(create_dataframe(spark, [("e", 7)], SCHEMA), "last")
    assert collect_rows(table.read()) == Counter(
        [("a", 3), ("a", 3), ("b", 5), ("d", 1), ("e", 6)]
    )


def test_a_ledger_recalls_the_right_minutes_and_folds_only_touched_days(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(BucketedTable, "PARTS_PER_FOLD", 2)
    schema = "name STRING, time TIMESTAMP_NTZ"
    ledger = Ledger(spark, str(tmp_path), schema, by_time("time"))
    rows = [
        ("yesterday", make_timestamp(-86_400)),
        ("before", make_timestamp(-1)),
        ("now", make_timestamp(0)),
        ("later", make_timestamp(9000)),
        ("never", None),
    ]
    for number, row in enumerate([*rows, ("soon", make_timestamp(59))]):
        ledger.record(create_dataframe(spark, [row], schema), f"batch-{number}")
    assert sorted(part.number for part in ledger.table.parts()) == [1, 5, 6]
    probe = create_dataframe(spark, [("x", make_timestamp(1)), ("y", None)], schema)
    assert collect_values(ledger.around(probe), "name") == Counter(
        ["now", "soon", "never"]
    )
    assert collect_values(ledger.around(probe, 60), "name") == Counter(
        ["before", "now", "soon", "never"]
    )
    assert not any("batch-0" in file for file in ledger.around(probe).inputFiles())
    assert collect_values(ledger.read(after_commit=3), "name") == Counter(
        ["later", "never", "soon"]
    )


def test_thousands_of_scattered_positions_still_prune(spark, tmp_path):
    ranges = Ranges.covering([*range(0, 6000, 3), 90_000])
    spark.range(100_000).write.parquet(f"{tmp_path}/positions")
    kept = spark.read.parquet(f"{tmp_path}/positions").filter(
        ranges.overlap(col("id"), col("id"))
    )
    assert (
        {*range(0, 6000, 3), 90_000}
        <= collect_values(kept, "id").keys()
        <= {*range(6000), 90_000}
    )
    assert "GreaterThanOrEqual(id,0)" in get_query_plan(kept, "formatted")
    assert (
        ranges.meets(89_990, 11)
        and not ranges.meets(6000, 84_000)
        and not ranges.meets(1, 2)
    )


def test_loading_a_file_again_adds_only_its_new_lines(spark, tmp_path):
    lines = [
        "key,a,b,c,d",
        "h,2025-03-04T05:06:07Z,n,m,1",
        "short",
        "h,never,n,m,1",
        "h,never,n,m,1",
    ]
    table = ScanTable(spark, str(tmp_path))
    assert table.load(create_lines_df(spark, {"a": lines[:1]})) == LineCounts(1, 1, 0)
    assert table.load(create_lines_df(spark, {"a": lines[:4]})).dropped == 2
    table.load(create_lines_df(spark, {"a": lines, "b": lines[:2]}))
    assert table.load(create_lines_df(spark, {"a": lines})) == LineCounts(5, 1, 3)
    assert collect_rows(table.read().select("source_file", "line_no")) == Counter(
        [("a", 2), ("a", 4), ("a", 5), ("b", 2)]
    )
    days = {folder.name for folder in tmp_path.glob("commit=*/attempt=*/seen_date=*")}
    assert days == {"seen_date=2025-03-04", "seen_date=__HIVE_DEFAULT_PARTITION__"}


def test_a_line_is_quarantined_once(spark, tmp_path):
    quarantine = Quarantine(spark, str(tmp_path))
    for size in (1, 2):
        lines = create_lines_df(spark, {"a": ["short"] * size})
        quarantine.add_from(lines, lines)
    assert quarantine.read().count() == 4


@pytest.mark.parametrize(
    "deliveries",
    [
        [FIRST_PATCH, SECOND_PATCH, FIRST_PATCH | SECOND_PATCH],
        [SECOND_PATCH, FIRST_PATCH],
    ],
)
def test_patches_may_come_again_or_out_of_order(spark, tmp_path, deliveries):
    table = LookupTable(spark, str(tmp_path))
    table.create(records(spark, LOOKUP))
    for files in deliveries:
        table.apply(records(spark, files))
    assert collect_rows(table.read()) == Counter(
        (*line.split(",", 1), not line.startswith("kept")) for line in PATCHED
    )


def test_a_refresh_equals_a_full_rerun_and_a_second_changes_nothing(spark, tmp_path):
    main = records(
        spark,
        {"scan": ["changed,1,1,1,1", "gone,2,2,2,2", "added,3,3,3,3", "kept,4,4,4,4"]},
    )
    rerun = collect_rows(
        lookup_join(main, records(spark, {"patched": PATCHED})).select(enriched_row())
    )
    table = EnrichedTable(spark, str(tmp_path))
    table.create(main, records(spark, LOOKUP))

    changes = collect_rows(
        table.refresh(main, records(spark, FIRST_PATCH | SECOND_PATCH))
    )
    assert ("changed, [1,1,1,1],d,d,d,d", 0, 2) in changes and (
        "gone, [2,2,2,2],a,a,a,a",
        1,
        0,
    ) in changes
    assert len(changes) == 5 and collect_rows(table.read()) == rerun
    assert table.refresh(main, records(spark, FIRST_PATCH | SECOND_PATCH)).count() == 0
    assert collect_rows(table.read()) == rerun
