"""Data quality checks on raw input files before enrichment. Inputs are numbered lines (`LINE_SCHEMA`)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, lit, when, xxhash64

from fleetsift.functions.lines import (
    RECORD_TOKENS,
    csv_fields,
    csv_unquote,
    has_tokens,
    is_record,
    record_text,
    rejection_reason,
    has_header_prefix,
)
from fleetsift.operators.records import union_main_and_lookup, drop_headers
from fleetsift.plans.scratch import materialize
from fleetsift.plans.skew import join_dimension
from fleetsift.schemas import LINE_ID

_SCAN_FIELDS = ("line_key", "seen_text", "file_name", "file_md5", "size_text")
_FINGERPRINT_SEEDS = (1, 2, 3)


def rejected_lines(main_lines: DataFrame, lookup_lines: DataFrame) -> DataFrame:
    """Return every line that is not a valid record, with its side and rejection reason."""
    reason = rejection_reason(col("line_text")).alias("reason")
    lines = union_main_and_lookup(main_lines, lookup_lines)
    return lines.filter(~is_record(col("line_text"))).select(
        "side", *LINE_ID, reason, "line_text"
    )


def line_audit(main_lines: DataFrame, lookup_lines: DataFrame) -> DataFrame:
    """Count each file's dropped lines by reason, duplicate records, and records with extra tokens or empty keys."""
    line, record = col("line_text"), col("record")
    # All of a file's dropped lines are grouped under a null record.
    record_counts = (
        union_main_and_lookup(main_lines, lookup_lines)
        .groupBy(
            "side",
            "source_file",
            when(is_record(line), record_text(line)).alias("record"),
        )
        .agg(
            count("*").alias("lines"),
            count_if(has_header_prefix(line)).alias("prefixed"),
            count_if(has_tokens(line, RECORD_TOKENS + 1)).alias("long"),
        )
    )

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    line_count = col("lines")
    return record_counts.groupBy("side", "source_file").agg(
        F.sum(line_count).alias("line_count"),
        F.sum("prefixed").alias("dropped_prefix"),
        sum_if(line_count - col("prefixed"), record.isNull()).alias("dropped_short"),
        sum_if(line_count, record.isNotNull()).alias("records"),
        sum_if(col("long"), record.isNotNull()).alias("extra_tokens"),
        sum_if(line_count, record.startswith(",")).alias("empty_keys"),
        sum_if(line_count - 1, record.isNotNull()).alias("repeats"),
    )


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Return files that contain the same multiset of records as another file.

    A file's fingerprint is its record count plus three sums of independent 64-bit record hashes. The sums are
    order-independent and aggregated map-side, so only one row per file and task is shuffled.
    """
    line = col("line_text")
    hash_sums = [
        F.sum(xxhash64(lit(seed), record_text(line)).cast("decimal(38, 0)")).alias(
            f"sum_{seed}"
        )
        for seed in _FINGERPRINT_SEEDS
    ]
    per_file = (
        lines.filter(is_record(line))
        .groupBy("source_file")
        .agg(count("*").alias("records"), *hash_sums)
    )
    files = materialize(per_file).frame
    fingerprint_cols = files.drop("source_file").columns
    groups = files.groupBy(*fingerprint_cols).agg(
        F.min("source_file").alias("kept_file"), count("*").alias("copies")
    )
    duplicates = join_dimension(
        files, groups.filter(col("copies") > 1), fingerprint_cols
    )
    return duplicates.select("source_file", "kept_file", "copies", "records")


def repair_quoted_lines(main_lines: DataFrame) -> DataFrame:
    """Reparse main lines containing a quote as CSV. On failure, `repaired` is false and the fields are null."""
    quoted = drop_headers(main_lines).filter(col("line_text").contains('"'))
    return quoted.select(*LINE_ID, csv_fields(col("line_text")).alias("fields")).select(
        *LINE_ID,
        col("fields").isNotNull().alias("repaired"),
        *(
            csv_unquote(get("fields", index)).alias(name)
            for index, name in enumerate(_SCAN_FIELDS)
        ),
    )
