"""End-to-end and operator tests for the batch enrichment job."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from fleetsift.jobs.enrichment import read_rows, run_enrichment, save_unmatched
from fleetsift.operators.enrich import (
    ListTooLongError,
    chunked_join,
    cogroup,
    enriched_row,
    lookup_join,
    pair_join,
    unpack_rows,
)
from fleetsift.operators.records import LineCounts, parse_records
from fleetsift.plans import limits
from fleetsift.queries.dataset import Dataset
from fleetsift.sources.text import HiddenInputError, read_lines
from tests.support import (
    max_partition_rows,
    create_lines_df,
    get_query_plan,
    collect_rows,
    settings,
    collect_values,
)

MAIN = """key,v1,v2,v3,v4
1,a,b,c,d
2,m,n,o,p
2,e,f,g,h
2,e,f,g,h
3,only,in,main,side
5,a,b,c,d,extra
6,a,b,c,
7,,,,z
keyboard,a,b,c,d
Key,a,b,c,d
,a,b,c,d
8,"x,y",b,c,d
9,a,b,c,,x
01,z,z,z,z

short,row
"""

LOOKUP = """key,v1,v2,v3,v4
1,A,B,C,D
2,E,F,G,H
2,I,J,K,L
3,A,B
4,A,B,C,D
4,A,B,C,D
5,A,B,C,D
6,A,B,C,D
7,A,B,C,D
keyboard,A,B,C,D
Key,A,B,C,D
,A,B,C,D
8,A,B,C,D
9,A,B,C,D
"""

ENRICHED = """, [a,b,c,d],A,B,C,D
1, [a,b,c,d],A,B,C,D
2, [e,f,g,h, e,f,g,h, m,n,o,p],E,F,G,H
2, [e,f,g,h, e,f,g,h, m,n,o,p],I,J,K,L
4, [],A,B,C,D
4, [],A,B,C,D
5, [a,b,c,d],A,B,C,D
6, [],A,B,C,D
7, [,,,z],A,B,C,D
8, ["x,y",b,c],A,B,C,D
9, [a,b,c,],A,B,C,D
Key, [a,b,c,d],A,B,C,D
"""


@pytest.fixture
def enrich(spark, tmp_path):
    def run(main, lookup, output_format="parquet", **options):
        (tmp_path / "main.txt").write_text(main)
        (tmp_path / "lookup.txt").write_text(lookup)
        paths = [f"{tmp_path}/{name}" for name in ("main*.txt", "lookup.txt", "out")]
        report = run_enrichment(spark, *paths, output_format=output_format, **options)
        return report, collect_values(read_rows(spark, paths[2], output_format), "row")

    return run


def test_parquet_output_has_single_non_nullable_column(enrich, tmp_path):
    input_text = "key,val1,val2,val3,val4\n1,a1,a2,a3,a4\n2,b1,b2,b3,b4"
    _, rows = enrich(input_text, input_text)
    assert rows == Counter(
        ["1, [a1,a2,a3,a4],a1,a2,a3,a4", "2, [b1,b2,b3,b4],b1,b2,b3,b4"]
    )
    schema = pq.read_schema(next((tmp_path / "out").glob("*.parquet")))
    assert [(field.name, str(field.type), field.nullable) for field in schema] == [
        ("row", "string", False)
    ]


def test_emits_one_row_per_lookup_record_and_reports_malformed_lines(enrich, caplog):
    report, rows = enrich(MAIN, LOOKUP)
    assert rows == Counter(ENRICHED.splitlines())
    assert (report.main, report.lookup) == (
        LineCounts(17, 2, 12),
        LineCounts(15, 2, 12),
    )
    assert "Skipped 3 malformed of 17 main lines" in caplog.text


def test_text_output_is_unquoted(enrich, tmp_path):
    _, rows = enrich(MAIN, LOOKUP, "text")
    output_lines = [
        line
        for shard in (tmp_path / "out").glob("part-*")
        for line in shard.read_text().splitlines()
    ]
    assert rows == Counter(output_lines) == Counter(ENRICHED.splitlines())


@pytest.mark.parametrize(
    "main, lookup, expected",
    [
        ("short", "1,a,b,c,d", ["1, [],a,b,c,d"]),
        ("1,a,b,c,d", "short", []),
        ("", "", []),
    ],
)
def test_reports_line_counts_for_input_without_valid_records(
    enrich, main, lookup, expected
):
    report, rows = enrich(main, lookup)
    assert rows == Counter(expected)
    assert (report.main.malformed, report.lookup.malformed) == (
        main.count("short"),
        lookup.count("short"),
    )


def test_rejects_empty_or_existing_output_path(spark, tmp_path):
    with pytest.raises(ValueError, match="output path"):
        run_enrichment(spark, "main", "lookup", "")
    with pytest.raises(FileExistsError):
        run_enrichment(spark, "main", "lookup", str(tmp_path))


def test_oversized_list_raises_unless_chunked(
    enrich, tmp_path, tight_limits, monkeypatch
):
    payloads = sorted(f"{i % 700},b,c,d" for i in range(2500))
    main = (
        "".join(
            f"{key},{payload}\n" for payload in payloads for key in ("big", "unmatched")
        )
        + "small,a,b,c,d"
    )
    lookup = "big,w,x,y,z\nsmall,w,x,y,z"
    monkeypatch.setattr(
        "fleetsift.operators.enrich.MAX_LIST_BYTES", len(", ".join(payloads)) - 1
    )
    with pytest.raises(ListTooLongError, match="big"):
        enrich(main, lookup)
    assert not (tmp_path / "out").exists()

    _, rows = enrich(main, lookup, chunk_size=1000)
    chunks = [
        f"big, [{', '.join(payloads[start : start + 1000])}],w,x,y,z"
        for start in (0, 1000, 2000)
    ]
    assert rows == Counter([*chunks, "small, [a,b,c,d],w,x,y,z"])


@pytest.mark.parametrize("broadcast_bytes", [-1, 10**6])
def test_many_unmatched_oversized_lists_do_not_affect_output(
    spark, enrich, monkeypatch, broadcast_bytes
):
    main = (
        "".join(f"h{key},a,b,c,{i}\n" for key in range(1002) for i in range(20))
        + "wanted,a,b,c,d\n" * 15
    )
    joined_payloads = ", ".join(["a,b,c,d"] * 15)
    monkeypatch.setattr(
        "fleetsift.operators.enrich.MAX_LIST_BYTES", len(joined_payloads)
    )
    with settings(
        spark,
        {
            limits.MAX_GROUP_BYTES.setting: 100,
            limits.MAX_BROADCAST_BYTES.setting: broadcast_bytes,
        },
    ):
        assert enrich(main, "wanted,w,x,y,z")[1] == Counter(
            [f"wanted, [{joined_payloads}],w,x,y,z"]
        )


def test_reports_hidden_input_files(spark, tmp_path, caplog):
    for name in ("a.txt", "_b.txt", "_SUCCESS", ".other.crc"):
        (tmp_path / name).write_text("line")
    for path in (str(tmp_path), f"{tmp_path}/*.txt", f"{tmp_path}/_b.txt"):
        with pytest.raises(HiddenInputError, match="/_b.txt$"):
            read_lines(spark, path)
    assert (
        read_lines(spark, str(tmp_path), skip_hidden=True).count() == 1
        and "_b.txt" in caplog.text
    )
    assert read_lines(spark, f"{tmp_path}/a*").count() == 1


def create_hot_key_df(spark, num_rows, payload_expr="concat(id, ',b,c,d')"):
    return spark.range(num_rows, numPartitions=1).selectExpr(
        "'hot' AS line_key", f"{payload_expr} AS payload"
    )


@pytest.mark.parametrize("join, rows_each", [(lookup_join, 1), (chunked_join, 4)])
def test_high_fanout_key_is_distributed_across_partitions(spark, join, rows_each):
    with settings(spark, {limits.MAX_GROUP_BYTES.setting: 50_000}):
        joined_df = join(
            create_hot_key_df(spark, 200), create_hot_key_df(spark, 2000, "'w,x,y,z'")
        )
    assert (
        joined_df.count() == 2000 * rows_each
        and max_partition_rows(joined_df) < 2000 * rows_each / 4
    )


def test_pair_join_distributes_skewed_lookup_key_across_partitions(spark, tight_limits):
    pairs_df = pair_join(create_hot_key_df(spark, 1), create_hot_key_df(spark, 20_000))
    assert (
        pairs_df.distinct().count() == pairs_df.count() == 20_000
        and max_partition_rows(pairs_df) < 20_000 / 4
    )


def test_main_input_is_scanned_at_most_twice_with_long_lists(spark, tight_limits):
    rows_read = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda key: rows_read.add(1) or key).asNondeterministic()
    main_df = create_hot_key_df(spark, 500).withColumn(
        "line_key", counting_udf("line_key")
    )
    assert (
        lookup_join(main_df, create_hot_key_df(spark, 3)).collect()[0].main_count == 500
    )
    assert rows_read.value == 2 * 500


def test_unpack_rows_distributes_large_row_across_partitions(spark, tight_limits):
    payloads = sorted(f"{i},b,c,d" for i in range(8500))
    items_df = unpack_rows(
        lookup_join(create_hot_key_df(spark, 8500), create_hot_key_df(spark, 1)).select(
            enriched_row()
        )
    )
    assert collect_rows(items_df.select("item_no", "main_payload")) == Counter(
        enumerate(payloads, 1)
    )
    assert max_partition_rows(items_df) <= 2000


def test_oversized_list_raises_only_when_included_in_output(
    spark, tight_limits, monkeypatch
):
    monkeypatch.setattr("fleetsift.operators.enrich.MAX_LIST_BYTES", 2000)
    main_df = parse_records(
        create_lines_df(spark, {"scan": ["big,a,b,c,d"] * 500 + ["small,a,b,c,d"]})
    )
    lookup_df = main_df.filter("line_key = 'small'")
    assert collect_values(lookup_join(main_df, lookup_df), "main_payloads") == Counter(
        ["a,b,c,d"]
    )
    with pytest.raises(ListTooLongError, match="big"):
        cogroup(main_df, lookup_df)


def test_chunked_join_distributes_hot_key_across_partitions(spark, tight_limits):
    main_df = spark.range(20_000).selectExpr(
        "'hot' AS line_key", "concat(least(id, 10000), ',b,c,d') AS payload"
    )
    chunks_df = chunked_join(
        main_df, parse_records(create_lines_df(spark, {"inventory": ["hot,w,x,y,z"]}))
    )
    assert chunks_df.count() == 400 and max_partition_rows(chunks_df) < 400 / 3


def test_saved_unmatched_records_can_be_enriched_later(spark, tmp_path):
    main_df = parse_records(
        create_lines_df(
            spark, {"a,b.txt": ["1,a,b,c,d", "9,a,b,c,,x", "\ufeff9,e,f,g,h"]}
        )
    )
    save_unmatched(main_df, main_df.filter("line_key = '1'"), f"{tmp_path}/unmatched")
    (tmp_path / "lookup").write_text("1,w,x,y,z\n9,w,x,y,z\n\ufeff9,w,x,y,z", "utf-8")
    run_enrichment(
        spark, f"{tmp_path}/unmatched", f"{tmp_path}/lookup", f"{tmp_path}/out"
    )
    assert collect_values(read_rows(spark, f"{tmp_path}/out"), "row") == Counter(
        ["1, [],w,x,y,z", "9, [a,b,c,],w,x,y,z", "\ufeff9, [e,f,g,h],w,x,y,z"]
    )


def test_unpack_rows_recovers_all_pairs_in_list_order(spark, odd_dir, any_limits):
    main_df, lookup_df = Dataset(spark, odd_dir).main_and_lookup()
    payloads_by_key = {}
    for key, payload in sorted(main_df.select("line_key", "payload").collect()):
        payloads_by_key.setdefault(key, []).append(payload)
    expected = Counter(
        (row.line_key, *item, row.payload)
        for row in lookup_df.collect()
        for item in (
            enumerate(payloads_by_key[row.line_key], 1)
            if row.line_key in payloads_by_key
            else [(0, None)]
        )
    )
    assert (
        collect_rows(
            unpack_rows(lookup_join(main_df, lookup_df).select(enriched_row()))
        )
        == expected
    )


def test_each_input_is_shuffled_at_most_once_without_skew(spark, odd_dir):
    main_df, lookup_df = Dataset(spark, odd_dir).main_and_lookup()
    for joined_df in (lookup_join(main_df, lookup_df), pair_join(main_df, lookup_df)):
        assert get_query_plan(joined_df).count(" Exchange ") <= 2


def test_unmatched_main_records_are_dropped_before_shuffle(spark, odd_dir):
    plan = get_query_plan(lookup_join(*Dataset(spark, odd_dir).main_and_lookup()))
    assert "LeftSemi" in plan[plan.index("partial_collect_list") :]
