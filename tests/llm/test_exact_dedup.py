from collections import Counter

import pytest
from pyspark.sql.functions import length

from fleetsift.llm.exact_dedup import (
    StreamingDeduplicator,
    drop_exact_duplicates,
    sha256,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_matches_reference_sql,
    make_documents,
    collect_preserved_rows,
    table,
    write_tables,
)
from tests.support import (
    create_arrow_table,
    append_parquet_file,
    get_query_plan,
    collect_rows,
)

ROWS = EDGE_CASE_DOCUMENTS + make_documents(
    [LONG_TEXT, LONG_TEXT + "x", "a", "A", "a ", "é", "é", *["hot"] * 60]
)


def test_sample_data_matches_reference_sql(spark, data_root):
    assert_matches_reference_sql(spark, "exact_copies", data_root / "sf0.01")


def test_edge_cases_match_reference_sql(spark, tmp_path, any_limits):
    assert_matches_reference_sql(
        spark,
        "exact_copies",
        write_tables(spark, tmp_path / "with space", documents=ROWS),
    )


def test_empty_input(spark):
    assert not collect_preserved_rows(drop_exact_duplicates(table(spark, [])))


def test_keeps_one_complete_row_per_text(spark):
    sorted_rows = sorted(ROWS, key=lambda row: (row[0] is not None, row[0] or 0))
    assert collect_preserved_rows(drop_exact_duplicates(table(spark, ROWS))) == Counter(
        {row[1] or "": row for row in sorted_rows}.values()
    )


@pytest.mark.parametrize(
    "digest",
    [sha256, lambda text: length(text).cast("string")],
    ids=["sound", "colliding"],
)
def test_streaming_dedup_handles_restarts_replays_and_hash_collisions(
    spark, tmp_path, digest
):
    def run_job():
        return StreamingDeduplicator(
            spark, f"{tmp_path}/inbox", f"{tmp_path}/job", digest
        ).catch_up()

    for rows in (
        [(5, "aa"), (1, "bb"), (2, "c"), (3, "ddd")],
        [(4, "aa"), (9, "bb"), (7, "ee"), (8, "ddd")],
    ):
        append_parquet_file(
            tmp_path / "inbox", create_arrow_table(rows, "doc_id BIGINT, text STRING")
        )
        run_job()
    for commit_file in (tmp_path / "job/state/commits").glob("*1*"):
        commit_file.unlink()
    result = run_job()
    groups_by_id = {
        5: (5, 2),
        4: (5, 2),
        1: (9, 2),
        9: (9, 2),
        3: (8, 2),
        8: (8, 2),
        2: (2, 1),
        7: (7, 1),
    }
    expected = Counter(
        (doc_id, keep_id, size, doc_id == keep_id)
        for doc_id, (keep_id, size) in groups_by_id.items()
    )
    assert (
        collect_rows(result.select("doc_id", "keep_id", "group_size", "kept"))
        == expected
    )
    assert "RocksDB" in (
        tmp_path / "job/state/offsets/0"
    ).read_text() and "Python" not in get_query_plan(result)


def test_multi_batch_backlog_is_checked_for_collisions_in_one_pass(spark, tmp_path):
    for doc_id, text in enumerate("abab"):
        append_parquet_file(
            tmp_path / "inbox",
            create_arrow_table([(doc_id, text)], "doc_id BIGINT, text STRING"),
        )
    job = StreamingDeduplicator(
        spark,
        f"{tmp_path}/inbox",
        f"{tmp_path}/job",
        lambda text: length(text).cast("string"),
    )
    result = job.catch_up(maxFilesPerTrigger="1")
    assert collect_rows(result.select("doc_id", "keep_id")) == Counter(
        [(0, 2), (1, 3), (2, 2), (3, 3)]
    )
    assert [
        len(list(tmp_path.glob(f"job/{name}/commit=*")))
        for name in ("changes", "collisions")
    ] == [4, 1]


def test_hash_match_raises_when_original_file_is_missing(spark, tmp_path):
    rows = create_arrow_table([(1, "text")], "doc_id BIGINT, text STRING")
    original_file = append_parquet_file(tmp_path / "inbox", rows)
    job = StreamingDeduplicator(spark, f"{tmp_path}/inbox", f"{tmp_path}/job")
    job.catch_up()
    append_parquet_file(tmp_path / "inbox", rows)
    original_file.unlink()
    with pytest.raises(Exception, match="are gone"):
        job.catch_up()
