"""Read and write text files, one row per line."""

import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    when,
)

from fleetsift.plans.scratch import materialize
from fleetsift.plans.skew import join_dimension
from fleetsift.sources.folders import Folder
from fleetsift.sources.topics import file_stream

logger = logging.getLogger(__name__)

_BYTE_ORDER_MARK = "\ufeff"

# The low 33 bits of `monotonically_increasing_id` hold the row index within a task.
_ROW_IN_TASK_MASK = 2**33 - 1

# File names that Spark ignores. Excludes `.crc` checksum files, as there may be one per data file.
_HIDDEN_FILE_GLOB = "[_.]{,?,??,???,*[!c],*[!r]c,*[!c]rc,*[!.]crc}"
# Marker and metadata files that writers and file managers create alongside the data.
_MARKER_FILE_PATTERN = re.compile(
    r"/(_SUCCESS|_metadata|_common_metadata|_(started|committed)_[^/]*|\.DS_Store)$"
)


class HiddenInputError(ValueError):
    """Raised when the input contains hidden files, which Spark would skip."""

    def __init__(self, files: list[str]):
        suffix = f" and {len(files) - 10} more" if len(files) > 10 else ""
        super().__init__(
            f"Spark skips names that start with '_' or '.': {', '.join(files[:10])}{suffix}"
        )


def read_lines(spark: SparkSession, path: str, skip_hidden: bool = False) -> DataFrame:
    """Read every line of a file, directory or glob into a `line_text` column.

    Spark can't read data files whose names start with `_` or `.`. They raise `HiddenInputError`, or are only
    logged as a warning if `skip_hidden` is set.
    """
    _report_hidden_files(spark, path, skip_hidden)
    return spark.read.text(path).withColumnRenamed("value", "line_text")


def stream_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Streaming version of `read_lines`. Hidden files only log a warning, as in-progress uploads use hidden names."""
    _report_hidden_files(spark, path, skip_hidden=True)
    return (
        file_stream(spark, options).text(path).withColumnRenamed("value", "line_text")
    )


def _report_hidden_files(spark: SparkSession, path: str, skip_hidden: bool) -> None:
    hidden = [
        file
        for file in Folder(spark, path).filled_files(_HIDDEN_FILE_GLOB)
        if not _MARKER_FILE_PATTERN.search(file)
    ]
    if hidden and not skip_hidden:
        raise HiddenInputError(hidden)
    if hidden:
        logger.warning("%s", HiddenInputError(hidden))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like `read_lines`, adding `source_file` (the full path) and a 1-based `line_no`.

    Large files are still read in parallel: each line's index within its block is offset by the line count of the
    preceding blocks. The scan is materialized first because Spark may split the files differently on a rescan.
    """
    _report_hidden_files(spark, path, skip_hidden=False)
    block_keys = ["source_file", "block_start"]
    scan = spark.read.text(path).select(
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("scan_no"),
        col("value").alias("line_text"),
    )
    lines = materialize(scan).frame
    block_stats = lines.groupBy(*block_keys).agg(
        count("*").alias("lines"), F.max("scan_no").alias("last_scan_no")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("source_file").orderBy("block_start")
    )
    block_offsets = block_stats.select(
        *block_keys, (last_line_no - col("last_scan_no")).alias("shift")
    )
    return join_dimension(lines, block_offsets, block_keys).select(
        "source_file", (col("scan_no") + col("shift")).alias("line_no"), "line_text"
    )


def write_lines(df: DataFrame, line: Column, path: str) -> None:
    """Write unquoted UTF-8 part files to a new directory, so that the lines round-trip through `read_lines`.

    Readers strip a byte order mark (BOM) from the start of a file, so an extra BOM is prepended to any part file
    whose first line starts with that character.
    """
    is_first_row = monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK) == 0
    with_bom = when(
        is_first_row & line.startswith(_BYTE_ORDER_MARK),
        concat(lit(_BYTE_ORDER_MARK), line),
    )
    df.select(with_bom.otherwise(line)).write.text(path)
