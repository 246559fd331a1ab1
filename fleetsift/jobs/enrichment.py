"""Batch enrichment: join main and lookup text files to produce one enriched row per lookup record."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    substring_index,
    url_decode,
    url_encode,
)

from fleetsift.operators.enrich import (
    chunked_join,
    enriched_row,
    lookup_join,
    wrap_rows,
)
from fleetsift.operators.key_quality import unmatched_records
from fleetsift.operators.records import LineCounter, LineCounts, parse_records
from fleetsift.plans.scratch import WIDE_ROW_OPTIONS, scratch_scope
from fleetsift.schemas import LINE_ID
from fleetsift.sources.folders import Folder
from fleetsift.sources.text import read_lines, write_lines

logger = logging.getLogger(__name__)

OUTPUT_FORMATS = ("parquet", "text")


@dataclass(frozen=True)
class EnrichmentReport:
    main: LineCounts
    lookup: LineCounts


@scratch_scope()
def run_enrichment(
    spark: SparkSession,
    main_path: str,
    lookup_path: str,
    output_path: str,
    *,
    output_format: str = "parquet",
    chunk_size: int | None = None,
    skip_hidden: bool = False,
) -> EnrichmentReport:
    """Join the main and lookup files (paths or globs) and write the result to the new directory `output_path`.

    Non-record lines are skipped and counted. Each lookup record produces one row with its key's full payload list.
    If the list is too large for one value, `ListTooLongError` is raised before any output is written. With
    `chunk_size`, each lookup record produces one row per chunk of payloads instead, which supports keys of any size.
    See `read_lines` for `skip_hidden`.
    """
    if not output_path:
        raise ValueError("An output path is required")
    if output_format not in OUTPUT_FORMATS:
        raise ValueError(f"The output format must be one of {OUTPUT_FORMATS}")
    if Folder(spark, output_path).exists():
        raise FileExistsError(output_path)

    main_counter = LineCounter(read_lines(spark, main_path, skip_hidden))
    lookup_counter = LineCounter(read_lines(spark, lookup_path, skip_hidden))
    main = parse_records(main_counter.lines)
    lookup = parse_records(lookup_counter.lines)

    joined_df = (
        lookup_join(main, lookup)
        if chunk_size is None
        else chunked_join(main, lookup, chunk_size)
    )
    write_rows(wrap_rows(joined_df, enriched_row()), output_path, output_format)

    report = EnrichmentReport(main_counter.counts(), lookup_counter.counts())
    for side, counts in (("main", report.main), ("lookup", report.lookup)):
        if counts.malformed:
            logger.warning(
                "Skipped %d malformed of %d %s lines",
                counts.malformed,
                counts.lines,
                side,
            )
    return report


def write_rows(df: DataFrame, path: str, output_format: str = "parquet") -> None:
    """Write a single-column DataFrame to a new directory as Parquet or unquoted text files."""
    if output_format == "text":
        write_lines(df, col("row"), path)
    else:
        df.write.options(**WIDE_ROW_OPTIONS).parquet(path)


def read_rows(
    spark: SparkSession, path: str, output_format: str = "parquet"
) -> DataFrame:
    return spark.read.schema("row STRING").load(path, format=output_format)


@scratch_scope()
def save_unmatched(main: DataFrame, lookup: DataFrame, path: str) -> None:
    """Write numbered main records that have no lookup match, for use as main input to a later run.

    The source file and line number are appended to each line as extra tokens, which enrichment ignores.
    """
    line = concat_ws(",", "line_key", "payload", url_encode("source_file"), "line_no")
    write_lines(unmatched_records(main, lookup), line, path)


def read_unmatched(spark: SparkSession, path: str) -> DataFrame:
    """Read the records written by `save_unmatched`, restoring their source file and line number."""
    lineage = substring_index("line_text", ",", -2)
    lines = read_lines(spark, path).withColumns(
        {
            "source_file": url_decode(substring_index(lineage, ",", 1)),
            "line_no": substring_index(lineage, ",", -1).try_cast("bigint"),
        }
    )
    return parse_records(lines).select(*LINE_ID, "line_key", "payload")
