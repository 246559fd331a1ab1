"""Parse raw lines into records. See `fleetsift.functions.lines` for the format."""

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, lit

from fleetsift.functions.lines import (
    RECORD_TOKENS,
    has_tokens,
    is_record,
    split_key_payload,
    parse_size,
    payload_field,
    has_header_prefix,
)
from fleetsift.functions.times import parse_instant


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop every line with a header prefix, regardless of its position in the file."""
    return lines.filter(~has_header_prefix(col("line_text")))


def drop_short_lines(lines: DataFrame) -> DataFrame:
    """Drop lines with too few tokens for a key and a payload, including blank lines."""
    return lines.filter(has_tokens(col("line_text"), RECORD_TOKENS))


def parse_records(lines: DataFrame) -> DataFrame:
    """Drop headers and short lines, and replace `line_text` with `line_key` and `payload`."""
    key, payload = split_key_payload(col("line_text"))
    records = drop_short_lines(drop_headers(lines))
    return records.withColumns({"line_key": key, "payload": payload}).drop("line_text")


def with_scan_fields(records: DataFrame) -> DataFrame:
    """Replace the payload of main records with typed columns. A malformed timestamp or size becomes null."""
    seen_at, name, md5, size = (
        payload_field(col("payload"), position) for position in (1, 2, 3, 4)
    )
    return records.withColumns(
        {
            "seen_at": parse_instant(seen_at),
            "file_name": name,
            "file_md5": md5,
            "size_bytes": parse_size(size),
        }
    ).drop("payload")


def union_main_and_lookup(main: DataFrame, lookup: DataFrame) -> DataFrame:
    """Union both inputs, with a leading `side` column that identifies each row's source."""
    return main.select(lit("main").alias("side"), "*").unionByName(
        lookup.select(lit("lookup").alias("side"), "*"), allowMissingColumns=True
    )


@dataclass(frozen=True)
class LineCounts:
    """Line counts for one input, by parsing outcome."""

    lines: int
    headers: int
    records: int

    @property
    def dropped(self) -> int:
        return self.lines - self.records

    @property
    def malformed(self) -> int:
        return self.dropped - self.headers


class LineCounter:
    """Collects line counts during the first job that reads `lines`, without an extra scan.

    Use the counts for reporting only: if Spark recomputes part of that job, those lines are counted again.
    """

    def __init__(self, lines: DataFrame):
        line = col("line_text")
        self._source = lines
        self._metrics = [
            count("*").alias("lines"),
            count_if(has_header_prefix(line)).alias("headers"),
            count_if(is_record(line)).alias("records"),
        ]
        self._observation = Observation()
        self.lines = lines.observe(self._observation, *self._metrics)

    def counts(self) -> LineCounts:
        """Return the observed counts. Call only after an action has run on `self.lines`."""
        try:
            return LineCounts(**self._observation.get)
        except Py4JJavaError:
            # With no valid records, Spark prunes the branch and its observation, so aggregate directly.
            return LineCounts(*self._source.agg(*self._metrics).first())
