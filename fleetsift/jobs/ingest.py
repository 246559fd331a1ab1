"""Ingest raw lines into persistent tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetsift.operators.line_quality import rejected_lines
from fleetsift.operators.records import (
    LineCounter,
    LineCounts,
    parse_records,
    with_scan_fields,
)
from fleetsift.plans.scratch import scratch_scope
from fleetsift.plans.skew import join_dimension
from fleetsift.schemas import LINE_ID
from fleetsift.sources.tables import AppendTable

logger = logging.getLogger(__name__)


class ScanTable:
    """Typed table of main records, partitioned by the date of `seen_at`, with a separate partition for nulls."""

    SCHEMA = (
        "source_file STRING, line_no BIGINT, line_key STRING, seen_at TIMESTAMP_NTZ, "
        "file_name STRING, file_md5 STRING, size_bytes BIGINT, seen_date DATE"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(spark, path, self.SCHEMA, partition_by=["seen_date"])

    @scratch_scope()
    def load(self, lines: DataFrame) -> LineCounts:
        """Parse numbered lines and append the records atomically, skipping lines that are already loaded."""
        counter = LineCounter(lines)
        scans = with_scan_fields(parse_records(counter.lines))
        if self._table.exists():
            source_files = lines.select("source_file").distinct()
            loaded_ids = join_dimension(
                self._table.read().select(*LINE_ID),
                source_files,
                ["source_file"],
                "left_semi",
            )
            scans = scans.join(loaded_ids, list(LINE_ID), "left_anti")
        self._table.append(scans.withColumn("seen_date", col("seen_at").cast("date")))
        counts = counter.counts()
        if counts.dropped:
            logger.warning("Dropped %d of %d main lines", counts.dropped, counts.lines)
        return counts

    def read(self) -> DataFrame:
        return self._table.read()


class Quarantine:
    """Table of lines rejected during enrichment, each with its rejection reason."""

    SCHEMA = "side STRING, source_file STRING, line_no BIGINT, reason STRING, line_text STRING"

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(spark, path, self.SCHEMA)

    def add_from(self, main_lines: DataFrame, lookup_lines: DataFrame) -> None:
        """Append rejected lines from the numbered inputs, skipping any that are already quarantined."""
        rejected_df = rejected_lines(main_lines, lookup_lines)
        if self._table.exists():
            rejected_df = rejected_df.join(self.read(), ["side", *LINE_ID], "left_anti")
        self._table.append(rejected_df)

    def read(self) -> DataFrame:
        return self._table.read()
