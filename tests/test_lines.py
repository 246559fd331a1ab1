"""Tests for reading and parsing text lines, including their timestamp and size fields."""

import itertools
from collections import Counter
from datetime import datetime

from pyspark.sql.functions import col, timestamp_millis

from fleetsift.functions.lines import parse_size
from fleetsift.functions.times import (
    to_utc_ntz,
    epoch_micros,
    epoch_millis,
    parse_instant,
)
from fleetsift.operators.line_quality import rejected_lines, repair_quoted_lines
from fleetsift.operators.records import parse_records
from fleetsift.sources.text import read_lines, read_numbered_lines
from tests.support import (
    create_dataframe,
    create_lines_df,
    collect_rows,
    settings,
    collect_values,
)


def apply_column_function(spark, function, values, data_type="STRING"):
    df = create_dataframe(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", function(col("value"))).collect())


def test_parse_records_matches_python_split_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(11)
        for chars in itertools.product("\u00e9,", repeat=length)
    ]
    expected = Counter()
    for line in lines:
        tokens = line.rstrip(",").split(",")
        if len(tokens) >= 5:
            expected[tokens[0], ",".join(tokens[1:5])] += 1
    assert (
        collect_rows(
            parse_records(create_lines_df(spark, {"f": lines})).select(
                "line_key", "payload"
            )
        )
        == expected
    )


def test_rejected_lines_report_first_matching_reason(spark):
    reasons = {
        "key": "header",
        "key,a,b,c,d": "header",
        "keyboard,a,b,c,d": "key_prefix",
        "keys": "key_prefix",
    }
    reasons |= {"": "blank", "  ": "short", ",,,,,": "short", "6,a,b,c,": "short"}
    lines_df = create_lines_df(
        spark, {"f": [*reasons, "Key,a,b,c,d", " key,a,b,c,d", ",,,,x"]}
    )
    assert (
        dict(
            rejected_lines(lines_df, lines_df.limit(0))
            .select("line_text", "reason")
            .collect()
        )
        == reasons
    )


def test_parse_instant_accepts_only_valid_timestamps_in_exact_format(spark):
    valid = {
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2024-02-29T00:00:00Z": datetime(2024, 2, 29),
    }
    invalid = [
        "2025-02-29T00:00:00Z",
        "2025-03-04T24:00:00Z",
        "2025-03-04T23:59:60Z",
        "0000-01-01T00:00:00Z",
    ]
    invalid += [
        "2025-03-04T05:06:07",
        "2025-03-04 05:06:07Z",
        " 2025-03-04T05:06:07Z",
        "2025-03-04T05:06:07Z\u2028",
        "",
    ]
    assert apply_column_function(
        spark, parse_instant, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_size_accepts_only_one_to_twelve_ascii_digits(spark):
    valid = {"0": 0, "007": 7, "9" * 12: 10**12 - 1}
    invalid = ["", "1" * 13, "-1", "+1", "1.0", " 1", "1\u0085", "\u0661"]
    assert apply_column_function(
        spark, parse_size, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_epoch_conversions_round_down_and_ignore_session_time_zone(spark):
    millis = {
        datetime(1969, 12, 31, 23, 59, 59, 999500): -1,
        datetime(2025, 3, 9, 2, 30, 0, 999): 1741487400000,
    }
    assert apply_column_function(spark, epoch_millis, millis, "TIMESTAMP_NTZ") == millis
    micros = {datetime.max: 253402300799999999, datetime.min: -62135596800000000}
    assert apply_column_function(spark, epoch_micros, micros, "TIMESTAMP_NTZ") == micros
    ntz_timestamps = apply_column_function(
        spark,
        lambda value: to_utc_ntz(timestamp_millis(value)),
        [1741487400000],
        "BIGINT",
    )
    assert ntz_timestamps == {1741487400000: datetime(2025, 3, 9, 2, 30)}


def test_quoted_lines_are_parsed_as_csv(spark):
    null_fields = (None,) * 5
    cases = {
        'h,t,"a,b",m,1': ("h", "t", "a,b", "m", "1"),
        '"","""",a"b,\\",': ("", '"', 'a"b', '\\"', ""),
        'h, "a,b",m,1': ("h", ' "a', 'b"', "m", "1"),
        'h,t,"'
        + '""' * 50_000
        + '",m,1'
        + ',""' * 50_000: ("h", "t", '"' * 50_000, "m", "1"),
        'h,t,"a,b",m': null_fields,
        'h,t,"open,m,1': null_fields,
        'h,t,"a"b,m,1': null_fields,
        'h,t,n,m,1,"late fault': null_fields,
    }
    repaired_df = repair_quoted_lines(
        create_lines_df(
            spark, {"f": [*cases, "no,quote,in,this,line", 'key,"a",b,c,d']}
        )
    )
    assert collect_rows(repaired_df) == Counter(
        ("f", line_no, fields != null_fields, *fields)
        for line_no, fields in enumerate(cases.values(), 1)
    )


def test_read_lines_supports_globs_and_mixed_line_endings(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"one\r\ntwo\n\nlast")
    (tmp_path / "b.txt").write_bytes(b"one\rthree\n")
    (tmp_path / "c.log").write_bytes(b"other")
    lines_df = read_lines(spark, f"{tmp_path}/*.txt")
    assert collect_values(lines_df, "line_text") == Counter(
        ["one", "two", "", "last", "one", "three"]
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, any_limits):
    for name, num_lines in (("long", 500), ("short", 3)):
        (tmp_path / name).write_text(
            "".join(f"{name} {line_no}\n" for line_no in range(1, num_lines + 1))
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        lines = read_numbered_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 503
    assert all(
        line.line_text == f"{line.source_file.rsplit('/')[-1]} {line.line_no}"
        for line in lines
    )
