"""Topic sources and destinations: Kafka, a directory that emulates it, or a stored capture.

Every source returns messages in `MESSAGE_SCHEMA`. Every destination accepts a DataFrame with `msg_key` (string or
binary) and `msg_value`. A forwarded message may also include its `msg_time`, `origin_partition` and
`origin_offset`; see `with_origin_columns`.
"""

import json
import operator
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    from_json,
    get,
    lit,
    make_valid_utf8,
    pmod,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from fleetsift.functions.times import as_utc, to_utc_ntz, time_literal
from fleetsift.plans.scratch import materialize
from fleetsift.plans.skew import join_dimension
from fleetsift.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from fleetsift.sources.folders import Folder
from fleetsift.sources.stores import FileStore
from fleetsift.sources.tables import AppendTable

EARLIEST = "earliest"
LATEST = "latest"

# `EARLIEST`, `LATEST`, or the first offset to read for each partition.
StartingOffsets = str | Mapping[int, int]

ORIGIN_COLUMNS = {"partition_id": "origin_partition", "msg_offset": "origin_offset"}

# Per-core micro-batch limits for processing a backlog: bytes for file sources, messages for Kafka.
_BATCH_BYTES_PER_CORE = 512 * 2**20
_BATCH_MESSAGES_PER_CORE = 2_000_000

# By default a file stream silently ignores files a week older than its newest file, such as a restored archive.
_UNLIMITED_FILE_AGE = "365000d"

# Maximum number of offset ranges a replay pushes down to the Parquet reader. Beyond that, partitions share a range.
_MAX_PUSHDOWN_RANGES = 32


def with_origin_columns(messages: DataFrame) -> DataFrame:
    """Rename the current partition and offset to the origin columns, for forwarding to another topic."""
    return messages.drop(*ORIGIN_COLUMNS.values()).withColumnsRenamed(ORIGIN_COLUMNS)


def file_stream(spark: SparkSession, options: Mapping[str, str]) -> DataStreamReader:
    """Return a stream reader that ingests every new file, regardless of age, in micro-batches of bounded size."""
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    if "maxFilesPerTrigger" not in options:
        reader = reader.option(
            "maxBytesPerTrigger",
            _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    return reader.options(**options)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a Parquet directory or a single file as a `file_stream`."""
    if Folder(spark, path).is_file():
        # File streams accept only directories and globs, so turn the file name into a glob.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return file_stream(spark, options).schema(schema).parquet(path)


class OffsetsExpiredError(RuntimeError):
    """Raised when messages expired from a topic before the consumer read them."""


class Source(ABC):
    """A topic that can be read."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all currently available messages."""

    @abstractmethod
    def read_between(self, start: datetime, end: datetime) -> DataFrame:
        """Read each partition from the first message at or after `start` (inclusive) to the first at or after
        `end` (exclusive). All messages in that offset range are included, regardless of their own timestamps.
        """

    @abstractmethod
    def stream(
        self,
        starting_offsets: StartingOffsets = EARLIEST,
        checkpoint: str | None = None,
    ) -> DataFrame:
        """Stream the messages. `checkpoint` is the job's directory, used to persist the resolved `LATEST` offsets."""

    def expired_ranges(self, saved_offsets: DataFrame) -> DataFrame | None:
        """Return the partitions whose `saved_offset` has expired, each with the `earliest_offset` still available.
        Return None if the topic's reader detects data loss itself."""
        return None


class Destination(ABC):
    """A topic that can be published to."""

    @abstractmethod
    def publish(self, messages: DataFrame, batch_name: str | None = None) -> None:
        """Publish the messages and block until all are delivered. `batch_name` is the idempotency key for topics
        that can deduplicate batches."""


@dataclass(frozen=True)
class KafkaTopic(Source, Destination):
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector on the classpath.

    `options`, such as `groupIdPrefix` or `maxOffsetsPerTrigger`, are passed through to the connector. A forwarded
    message's origin metadata is stored as JSON in one record header. A stream whose saved offsets have expired
    fails, unless `skip_expired` lets it resume from the earliest available offset; the connector then logs the gap.
    """

    spark: SparkSession
    bootstrap_servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    skip_expired: bool = False

    HEADER = "forwarded"
    HEADER_SCHEMA = "msg_time STRING, origin_partition BIGINT, origin_offset BIGINT"

    def connector_options(self, **overrides: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **self.options,
            **overrides,
        }

    def read_options(
        self, starting_offsets: StartingOffsets = EARLIEST
    ) -> dict[str, str]:
        if not isinstance(starting_offsets, str):
            starting_offsets = json.dumps({self.name: dict(starting_offsets)})
        return self.connector_options(
            subscribe=self.name, includeHeaders="true", startingOffsets=starting_offsets
        )

    def stream_options(
        self, starting_offsets: StartingOffsets = EARLIEST
    ) -> dict[str, str]:
        cores = self.spark.sparkContext.defaultParallelism
        defaults = {
            "maxOffsetsPerTrigger": str(_BATCH_MESSAGES_PER_CORE * cores),
            "minPartitions": str(cores),
        }
        return {
            **defaults,
            "failOnDataLoss": str(not self.skip_expired).lower(),
            **self.read_options(starting_offsets),
        }

    def range_options(self, start: datetime, end: datetime) -> dict[str, str]:
        return self.connector_options(
            subscribe=self.name,
            includeHeaders="true",
            startingTimestamp=f"{as_utc(start).timestamp() * 1000:.0f}",
            endingTimestamp=f"{as_utc(end).timestamp() * 1000:.0f}",
            startingOffsetsByTimestampStrategy=LATEST,
        )

    def read(self) -> DataFrame:
        return self.to_messages(
            self.spark.read.load(format="kafka", **self.read_options())
        )

    def read_between(self, start: datetime, end: datetime) -> DataFrame:
        return self.to_messages(
            self.spark.read.load(format="kafka", **self.range_options(start, end))
        )

    def stream(
        self,
        starting_offsets: StartingOffsets = EARLIEST,
        checkpoint: str | None = None,
    ) -> DataFrame:
        options = self.stream_options(starting_offsets)
        return self.to_messages(self.spark.readStream.load(format="kafka", **options))

    def publish(self, messages: DataFrame, batch_name: str | None = None) -> None:
        self.to_records(messages).write.save(
            format="kafka", **self.connector_options(topic=self.name)
        )

    @classmethod
    def to_messages(cls, records: DataFrame) -> DataFrame:
        """Convert Kafka connector records to the message schema."""
        header = get(F.filter("headers", lambda entry: entry["key"] == cls.HEADER), 0)
        metadata = from_json(header["value"].cast("string"), cls.HEADER_SCHEMA)
        sent_at = when(header.isNull(), to_utc_ntz(col("timestamp")))
        return records.select(
            col("partition").cast("bigint").alias("partition_id"),
            col("offset").alias("msg_offset"),
            sent_at.otherwise(metadata["msg_time"].try_cast("timestamp_ntz")).alias(
                "msg_time"
            ),
            _key_text(),
            col("value").alias("msg_value"),
            *(metadata[name].alias(name) for name in ORIGIN_COLUMNS.values()),
        )

    @classmethod
    def to_records(cls, messages: DataFrame) -> DataFrame:
        """Convert messages to the Kafka connector's record schema."""
        if not _has_origin_columns(messages):
            return messages.select(*_key_and_value())
        metadata = struct(
            col("msg_time").cast("string").alias("msg_time"), *ORIGIN_COLUMNS.values()
        )
        header = struct(
            lit(cls.HEADER).alias("key"),
            to_json(metadata).cast("binary").alias("value"),
        )
        return messages.select(*_key_and_value(), array(header).alias("headers"))


@dataclass(frozen=True)
class CapturedTopic(Source):
    """Messages stored as Parquet in `MESSAGE_SCHEMA`, such as an archive. `options` are passed to the file stream.

    If a consumer's saved offsets have expired, `expired_ranges` raises `OffsetsExpiredError` unless `skip_expired`
    is set.
    """

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    skip_expired: bool = False

    def read(self) -> DataFrame:
        table = AppendTable(self.spark, self.path, MESSAGE_SCHEMA)
        store = (
            table
            if table.exists()
            else FileStore(self.spark, self.path, MESSAGE_SCHEMA)
        )
        return store.read().select(*MESSAGE_COLUMNS)

    def read_between(self, start: datetime, end: datetime) -> DataFrame:
        messages = self.read()
        offset = col("msg_offset")
        msg_time = col("msg_time")
        first_after_end = F.min(
            when(msg_time >= time_literal(end), offset).otherwise(2**63 - 1)
        )
        by_partition = messages.filter(msg_time >= time_literal(start)).groupBy(
            "partition_id"
        )
        bounds = materialize(
            by_partition.agg(
                F.min(offset).alias("first"), first_after_end.alias("stop")
            )
        )
        # Literal bounds enable predicate pushdown, so out-of-range row groups are skipped without reading their values.
        merged_ranges = bounds.frame.groupBy(
            pmod("partition_id", lit(_MAX_PUSHDOWN_RANGES))
        ).agg(
            F.min("partition_id"), F.max("partition_id"), F.min("first"), F.max("stop")
        )
        filters = [
            col("partition_id").between(min_partition, max_partition)
            & (offset >= start_offset)
            & (offset < end_offset)
            for _, min_partition, max_partition, start_offset, end_offset in merged_ranges.collect()
        ]
        candidates = join_dimension(
            messages.filter(reduce(operator.or_, filters, lit(False))),
            bounds,
            ["partition_id"],
        )
        return candidates.filter(
            (offset >= col("first")) & (offset < col("stop"))
        ).select(*messages.columns)

    def expired_ranges(self, saved_offsets: DataFrame) -> DataFrame:
        earliest = (
            self.read()
            .groupBy("partition_id")
            .agg(F.min("msg_offset").alias("earliest_offset"))
        )
        expired = materialize(
            saved_offsets.join(earliest, "partition_id").filter(
                "saved_offset < earliest_offset"
            )
        )
        if expired.rows and not self.skip_expired:
            raise OffsetsExpiredError(
                f"Saved offsets have expired in {expired.rows} partitions: {expired.frame.first()}"
            )
        return expired.frame

    def stream(
        self,
        starting_offsets: StartingOffsets = EARLIEST,
        checkpoint: str | None = None,
    ) -> DataFrame:
        """Stream the messages. Partitions missing from `starting_offsets`, or added later, are read from the start."""
        if FileStore(self.spark, self.path, MESSAGE_SCHEMA).is_revised():
            raise ValueError(
                f"Files of {self.path} have been replaced, which a stream can't follow; use read()"
            )
        messages = self._stream_all()
        if starting_offsets == EARLIEST:
            return messages
        first_offsets = self._first_offsets(starting_offsets, checkpoint)
        is_in_range = col("first").isNull() | (col("msg_offset") >= col("first"))
        return (
            join_dimension(messages, first_offsets, ["partition_id"], "left")
            .filter(is_in_range)
            .drop("first")
        )

    def _stream_all(self) -> DataFrame:
        table = AppendTable(self.spark, self.path, MESSAGE_SCHEMA)
        path = table.committed_pattern if table.exists() else self.path
        return stream_parquet(self.spark, path, MESSAGE_SCHEMA, self.options).select(
            *MESSAGE_COLUMNS
        )

    def _first_offsets(
        self, starting_offsets: StartingOffsets, checkpoint: str | None
    ) -> DataFrame:
        schema = "partition_id BIGINT, first BIGINT"
        if not isinstance(starting_offsets, str):
            return self.spark.createDataFrame(list(starting_offsets.items()), schema)
        if starting_offsets != LATEST:
            raise ValueError(f"Unknown starting offsets: {starting_offsets!r}")
        if not checkpoint:
            raise ValueError(
                "Starting at the latest offsets needs a checkpoint folder to remember them in"
            )
        offsets_table = AppendTable(
            self.spark, f"{checkpoint}/starting-offsets", schema
        )
        end_offsets = (
            self.read()
            .groupBy("partition_id")
            .agg((F.max("msg_offset") + 1).alias("first"))
        )
        return offsets_table.read(
            offsets_table.commits() or [offsets_table.append(end_offsets)]
        )


class FolderTopic(CapturedTopic, Destination):
    """A topic backed by a Parquet directory. Each file is a partition, and its row indexes are the offsets.

    Batches are committed atomically and duplicate batches are ignored, so publishing is exactly-once.
    """

    RECORD_SCHEMA = "key BINARY, value BINARY, msg_time TIMESTAMP_NTZ, origin_partition BIGINT, origin_offset BIGINT"

    def read(self) -> DataFrame:
        return self._to_messages(self._records().read())

    def publish(self, messages: DataFrame, batch_name: str | None = None) -> None:
        if _has_origin_columns(messages):
            metadata_columns = ["msg_time", *ORIGIN_COLUMNS.values()]
        else:
            metadata_columns = [to_utc_ntz(current_timestamp()).alias("msg_time")]
        self._records().append(
            messages.select(*_key_and_value(), *metadata_columns), batch_name
        )

    def _records(self) -> AppendTable:
        return AppendTable(self.spark, self.path, self.RECORD_SCHEMA)

    def _stream_all(self) -> DataFrame:
        reader = file_stream(self.spark, self.options).schema(self.RECORD_SCHEMA)
        return self._to_messages(reader.parquet(self._records().committed_pattern))

    @staticmethod
    def _to_messages(records: DataFrame) -> DataFrame:
        return records.select(
            shiftrightunsigned(xxhash64("_metadata.file_name"), 1).alias(
                "partition_id"
            ),
            col("_metadata.row_index").alias("msg_offset"),
            "msg_time",
            _key_text(),
            col("value").alias("msg_value"),
            *ORIGIN_COLUMNS.values(),
        )


def open_source(
    spark: SparkSession, address: str, skip_expired: bool = False
) -> Source:
    """Open the topic at `kafka://SERVERS/NAME`, `capture:PATH` or a directory path, with options as a query string."""
    location, _, query = address.partition("?")
    options = dict(parse_qsl(query))
    if location.startswith("kafka://"):
        servers, _, topic_name = location.removeprefix("kafka://").partition("/")
        if not (servers and topic_name):
            raise ValueError(f"Expected kafka://SERVERS/NAME, not {location}")
        return KafkaTopic(spark, servers, topic_name, options, skip_expired)
    if location.startswith("capture:"):
        return CapturedTopic(
            spark, location.removeprefix("capture:"), options, skip_expired
        )
    return FolderTopic(spark, location, options, skip_expired)


def open_destination(spark: SparkSession, address: str) -> Destination:
    topic = open_source(spark, address)
    if not isinstance(topic, Destination):
        raise ValueError("A capture can only be read")
    return topic


def _has_origin_columns(messages: DataFrame) -> bool:
    return "origin_offset" in messages.columns


def _key_text() -> Column:
    return make_valid_utf8(col("key").cast("string")).alias("msg_key")


def _key_and_value() -> tuple[Column, Column]:
    return col("msg_key").cast("binary").alias("key"), col("msg_value").alias("value")
