"""Access to a fleet's input tables, stored in one folder as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetsift import schemas
from fleetsift.operators.records import parse_records
from fleetsift.sources.topics import CapturedTopic, stream_parquet

TABLE_SCHEMAS = {
    "topic_messages": schemas.MESSAGE_SCHEMA,
    "endpoint_events": schemas.UPLOADED_EVENT_SCHEMA,
    "main_lines": schemas.LINE_SCHEMA,
    "lookup_lines": schemas.LINE_SCHEMA,
    "lookup_patches": schemas.LINE_SCHEMA,
    "watch_rules": schemas.RULE_SCHEMA,
    "file_verdicts": schemas.VERDICT_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str, **options: str) -> DataFrame:
        return stream_parquet(
            self.spark, self.path(table), TABLE_SCHEMAS[table], options
        )

    def topic(self) -> CapturedTopic:
        return CapturedTopic(self.spark, self.path("topic_messages"))

    def records(self, table: str) -> DataFrame:
        """Parse one of the three line tables into records."""
        return parse_records(self.read(table))

    def main_and_lookup(self) -> tuple[DataFrame, DataFrame]:
        return self.records("main_lines"), self.records("lookup_lines")
