"""Jobs that store or forward a stream row by row."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    octet_length,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from fleetsift import schemas
from fleetsift.functions.indicators import DEFAULT_INDICATOR, Indicator
from fleetsift.operators.events import (
    DEFAULT_WINDOW,
    assign_windows,
    inspect_messages,
    reported_time,
    require_decodable,
    undecodable_messages,
)
from fleetsift.sources.layouts import by_time
from fleetsift.sources.stores import FileStore
from fleetsift.sources.topics import FolderTopic, KafkaTopic, with_origin_columns
from fleetsift.streaming.incremental import Ledger
from fleetsift.streaming.runner import (
    AppendJob,
    BatchwiseAppendJob,
    StreamJob,
    StreamRun,
)


@dataclass(frozen=True)
class DecodedEvents(AppendJob):
    """Ingests a topic into a typed event table and quarantines undecodable messages, in a single read and commit."""

    strict: bool = False

    SCHEMA = f"{schemas.MESSAGE_SCHEMA}, {schemas.EVENT_SCHEMA}, reason STRING, field_no INT, decoded BOOLEAN"
    PARTITION_BY = ("decoded",)

    def transform(self, df: DataFrame) -> DataFrame:
        is_decoded = col("reason").isNull()
        inspected = inspect_messages(
            require_decodable(df) if self.strict else df, diagnose=True
        )
        return inspected.withColumns(
            {"decoded": is_decoded, "msg_value": when(~is_decoded, col("msg_value"))}
        )

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .filter("decoded")
            .drop("msg_value", "reason", "field_no", "decoded")
        )

    def set_aside(self) -> DataFrame:
        """Return the undecodable messages, with the same schema as `DeadLetters`."""
        return (
            super().read().filter("NOT decoded").drop(*schemas.EVENT_FIELDS, "decoded")
        )


class DeadLetters(BatchwiseAppendJob):
    """Stores a topic's undecodable messages unchanged, each with its failure reason."""

    SCHEMA = f"{schemas.MESSAGE_SCHEMA}, reason STRING, field_no INT"

    def transform(self, df: DataFrame) -> DataFrame:
        return undecodable_messages(df)


class LandedUploads(BatchwiseAppendJob):
    """Stores uploaded events unchanged. Each delivery is committed atomically, even on object stores."""

    SCHEMA = schemas.UPLOADED_EVENT_SCHEMA

    def transform(self, df: DataFrame) -> DataFrame:
        return df

    def manifest(self) -> DataFrame:
        """Return the current row count, distinct event count and total field bytes per received date."""
        field_bytes = sum(
            zeroifnull(octet_length(name)).cast("bigint")
            for name in schemas.EVENT_FIELDS
        )
        by_date = self.read().groupBy(
            col("received_at").cast("date").alias("received_date")
        )
        return by_date.agg(
            count("*").alias("row_count"),
            count_distinct("event_id").alias("events"),
            F.sum(field_bytes).alias("field_bytes"),
        )


class TopicArchive(AppendJob):
    """Stores every message unchanged, partitioned by message date. Null timestamps get their own partition."""

    SCHEMA = f"{schemas.MESSAGE_SCHEMA}, msg_date DATE"
    PARTITION_BY = ("msg_date",)

    @property
    def store(self) -> FileStore:
        """The archive's file store, used by the maintenance jobs in `jobs.upkeep`."""
        return FileStore(self.spark, self.table_path, self.SCHEMA)

    def read(self) -> DataFrame:
        return self.store.read()

    def transform(self, df: DataFrame) -> DataFrame:
        # Without the rebalance, late messages would make every task write small files to many date partitions.
        return df.withColumn("msg_date", col("msg_time").cast("date")).hint(
            "rebalance", "msg_date"
        )

    def manifest(self) -> DataFrame:
        """Return message counts, value bytes and offset ranges per date and topic partition."""
        return (
            self.read()
            .groupBy("msg_date", "partition_id")
            .agg(
                count("*").alias("messages"),
                count_if(col("msg_key").isNull()).alias("keyless"),
                coalesce(F.sum(length("msg_value")), lit(0)).alias("value_bytes"),
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
            )
        )


@dataclass(frozen=True)
class TopicRouter(AppendJob):
    """Routes messages to one output partition per category. Each micro-batch commits to all routes atomically."""

    indicator: Indicator = DEFAULT_INDICATOR

    SCHEMA = f"{schemas.MESSAGE_SCHEMA}, route STRING"
    PARTITION_BY = ("route",)

    def transform(self, df: DataFrame) -> DataFrame:
        event_type = col("event_type")
        route = (
            when(event_type.isNull(), "dead")
            .when(self.indicator.matches(), "alerts")
            .when(event_type.isin(*schemas.FILE_TYPES), "files")
            .when(event_type.isin(*schemas.REGISTRY_TYPES), "registry")
            .when(event_type == schemas.HEARTBEAT, "heartbeats")
            .otherwise("other")
        )
        return inspect_messages(df).select(
            *schemas.MESSAGE_COLUMNS, route.alias("route")
        )


@dataclass(frozen=True)
class WindowedEvents(AppendJob):
    """Assigns each uploaded event to its tumbling window, without aggregating or dropping rows."""

    window: str = DEFAULT_WINDOW

    SCHEMA = "event_id BIGINT, event_type STRING, window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ"

    def transform(self, df: DataFrame) -> DataFrame:
        bounds = {"window_start": col("window.start"), "window_end": col("window.end")}
        return (
            assign_windows(df, reported_time(), self.window)
            .withColumns(bounds)
            .drop("window")
        )


@dataclass(frozen=True)
class Deduplicator(StreamJob):
    """Forwards each distinct message (key, timestamp and value) once, no matter how late its duplicates arrive.

    Duplicates within a micro-batch are combined before the shuffle. Earlier messages are looked up in a history
    table. A duplicate keeps the original timestamp, so the lookup reads only the minutes present in the batch.
    """

    destination: FolderTopic | KafkaTopic

    def read(self) -> DataFrame:
        return self.destination.read()

    def _start(self, stream: DataFrame, run: StreamRun) -> StreamingQuery:
        return run.for_each_batch(stream, self._forward)

    def _forward(self, batch: DataFrame, batch_name: str) -> None:
        history = Ledger(
            self.spark,
            f"{self.folder}/seen",
            schemas.MESSAGE_SCHEMA,
            by_time("msg_time"),
        )
        new_messages = history.record_unseen(
            batch, ["msg_key", "msg_time", "msg_value"], batch_name
        )
        self.destination.publish(with_origin_columns(new_messages), batch_name)
