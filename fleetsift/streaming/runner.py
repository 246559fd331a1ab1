"""Helpers and base classes for starting and awaiting streaming queries."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from fleetsift.plans.scratch import scratch_scope
from fleetsift.sources.tables import AppendTable
from fleetsift.sources.topics import Destination

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    Without an `interval`, such as '1 minute', the query processes all available input and stops.
    """

    checkpoint: str
    interval: str | None = None

    def part(self, name: str) -> "StreamRun":
        """Return the settings for one query of a multi-query job, with its own checkpoint subdirectory."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, str], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `handler` with each micro-batch and a unique batch name that is stable across replays."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                _QUERY_ID_PROPERTY
            )
            if query_id is None:
                raise RuntimeError(
                    "Naming micro-batches needs PySpark's pinned thread mode, which is the default"
                )
            with scratch_scope():
                handler(batch, f"{query_id}-{batch_id}")

        return self.start(
            stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def publish(self, messages: DataFrame, destination: Destination) -> StreamingQuery:
        return self.for_each_batch(messages, destination.publish)


def run_concurrently(query_factories: Sequence[Callable[[], StreamingQuery]]) -> None:
    """Start several queries and wait for all to terminate. If one fails, stop the others and raise its error."""
    queries = []
    try:
        for start_query in query_factories:
            queries.append(start_query())
        running = queries
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that keeps its output, state and checkpoint together in one `folder`."""

    spark: SparkSession
    folder: str

    @property
    def table_path(self) -> str:
        return f"{self.folder}/table"

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the job, resuming from its checkpoint. See `StreamRun` for `interval`."""
        return self._start(stream, self._run(interval))

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the output written so far."""
        self.start(stream).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    def _run(self, interval: str | None = None) -> StreamRun:
        return StreamRun(f"{self.folder}/checkpoint", interval)

    @abstractmethod
    def _start(self, stream: DataFrame, run: StreamRun) -> StreamingQuery: ...


class AppendJob(StreamJob):
    """A stateless job that appends to a Parquet table, exactly once, through Spark's file sink."""

    SCHEMA: ClassVar[str]
    PARTITION_BY: ClassVar[Sequence[str]] = ()

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Return the rows to append for `df`, which may be a streaming or batch DataFrame."""

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(self.table_path)

    def _start(self, stream: DataFrame, run: StreamRun) -> StreamingQuery:
        output_df = self.transform(stream).to(StructType.fromDDL(self.SCHEMA))
        writer = output_df.writeStream.format("parquet").option("path", self.table_path)
        return run.start(writer.partitionBy(*self.PARTITION_BY))


class BatchwiseAppendJob(AppendJob):
    """An append job whose `transform` is replanned for each micro-batch, so it can use any batch operation."""

    @property
    def table(self) -> AppendTable:
        return AppendTable(self.spark, self.table_path, self.SCHEMA, self.PARTITION_BY)

    def read(self) -> DataFrame:
        return self.table.read()

    def take(self, batch: DataFrame, batch_name: str) -> None:
        """Transform and append one micro-batch. Another job can call this to avoid reading the input twice."""
        self.table.append(self.transform(batch), batch_name)

    def _start(self, stream: DataFrame, run: StreamRun) -> StreamingQuery:
        return run.for_each_batch(stream, self.take)
