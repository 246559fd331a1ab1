"""Progress tracking for the streaming filter: processing metrics and per-partition offsets."""

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    sequence,
    try_divide,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from fleetsift.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    interval_seconds,
    time_literal,
)
from fleetsift.operators.events import decode_events, is_decodable, run_statement
from fleetsift.plans.skew import join_dimension
from fleetsift.sources.tables import AppendTable
from fleetsift.sources.topics import Source
from fleetsift.streaming.runner import StreamRun
from fleetsift.streaming.statements import Statement

_COUNTS = ("messages", "value_bytes", "undecodable", "matches")


@dataclass(frozen=True)
class ProgressJournal:
    """Persists the filter's metrics and offsets. Pass it to `run_filter`, using the same `folder` in every run."""

    spark: SparkSession
    folder: str

    @property
    def batches(self) -> AppendTable:
        """One row per micro-batch and partition. `matches` is null unless the statement returns `partition_id`."""
        counts_ddl = ", ".join(
            f"{name} BIGINT" for name in (*_COUNTS, "first_offset", "last_offset")
        )
        schema = f"partition_id BIGINT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, {counts_ddl}"
        return AppendTable(self.spark, f"{self.folder}/batches", schema)

    @property
    def skipped(self) -> AppendTable:
        """Offset ranges that expired unread, from `saved_offset` (inclusive) to `earliest_offset` (exclusive)."""
        schema = "partition_id BIGINT, saved_offset BIGINT, earliest_offset BIGINT"
        return AppendTable(self.spark, f"{self.folder}/skipped", schema)

    @property
    def _arrivals(self) -> AppendTable:
        schema = "partition_id BIGINT, seen_at TIMESTAMP_NTZ, arrived BIGINT"
        return AppendTable(self.spark, f"{self.folder}/arrivals", schema)

    def saved_offsets(self) -> DataFrame:
        """Return the next offset to read for each partition consumed so far."""
        return (
            self.batches.read()
            .groupBy("partition_id")
            .agg((F.max("last_offset") + 1).alias("saved_offset"))
        )

    def check_saved_offsets(self, source: Source) -> None:
        """Before a run, record offsets that expired since the last run. The source decides whether that is an error."""
        if (
            self.batches.exists()
            and (expired := source.expired_ranges(self.saved_offsets())) is not None
        ):
            self.skipped.append(expired.subtract(self.skipped.read()))

    def resumption(self, saved_offsets: DataFrame) -> DataFrame:
        """Report how each partition resumed after an outage, given the `saved_offsets` from before it.

        Each row has the `saved_offset`, the `resumed_at` offset, whether the saved offset had `expired`, and the
        total `messages` and `matches` across all runs.
        """
        first_offset = col("first_offset")
        batches = join_dimension(
            self.batches.read(), saved_offsets, ["partition_id"], "left"
        )
        totals = batches.groupBy("partition_id", "saved_offset").agg(
            F.min(
                when(
                    first_offset >= coalesce("saved_offset", first_offset), first_offset
                )
            ).alias("resumed_at"),
            *(F.sum(name).alias(name) for name in ("messages", "matches")),
        )
        gaps = (
            self.skipped.read()
            .select("partition_id", "saved_offset", lit(True).alias("expired"))
            .distinct()
        )
        report = totals.join(gaps, ["partition_id", "saved_offset"], "left").fillna(
            {"expired": False}
        )
        return report.select(
            "partition_id",
            "saved_offset",
            "resumed_at",
            "expired",
            "messages",
            "matches",
        )

    def count_arrivals(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start a separate lightweight query that only counts incoming messages, so it stays ahead of the filter."""

        def record_arrivals(batch: DataFrame, batch_name: str) -> None:
            counts = batch.groupBy("partition_id").agg(count("*").alias("arrived"))
            self._arrivals.append(counts.withColumn("seen_at", _now()), batch_name)

        return run.for_each_batch(messages.select("partition_id"), record_arrivals)

    def record(
        self,
        messages: DataFrame,
        statement: Statement | None,
        started_at: datetime,
        batch_name: str,
    ) -> None:
        """Record metrics and offsets for a just-processed micro-batch, using its cached messages."""
        timestamps = {"started_at": time_literal(started_at), "ended_at": _now()}
        counts = messages.groupBy("partition_id").agg(
            count("*").alias("messages"),
            zeroifnull(F.sum(length("msg_value"))).alias("value_bytes"),
            count_if(~is_decodable()).alias("undecodable"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        result = statement and run_statement(
            statement.table_of(decode_events(messages)), statement.sql
        )
        if result is not None and "partition_id" in result.columns:
            matches = result.groupBy("partition_id").agg(count("*").alias("matches"))
            counts = counts.join(matches, "partition_id", "left").fillna({"matches": 0})
        self.batches.append(counts.withColumns(timestamps), batch_name)

    def metrics(self, period_seconds: int = 5) -> DataFrame:
        """Return one row per partition and processing-time period in which messages arrived or were being filtered.

        A micro-batch's counts are prorated across the periods it spans. `messages_per_second` is the throughput
        during the period's `busy_seconds`. The backlog is the number of messages received minus the number processed.
        """
        window_duration = f"{period_seconds} seconds"
        arrivals = self._arrivals.read().select(
            "partition_id",
            window("seen_at", window_duration)["start"].alias("period_start"),
            "arrived",
        )
        counts = self._by_period(period_seconds).unionByName(
            arrivals, allowMissingColumns=True
        )
        sum_columns = ("arrived", *_COUNTS, "busy_seconds", "exact_messages")
        totals = counts.groupBy("period_start", "partition_id").agg(
            *(F.sum(name).alias(name) for name in sum_columns)
        )
        cumulative_window = Window.partitionBy("partition_id").orderBy("period_start")
        backlog = greatest(
            F.sum(col("arrived") - col("messages")).over(cumulative_window), lit(0)
        )
        return (
            totals.fillna(0, [name for name in sum_columns if name != "matches"])
            .withColumn("backlog", backlog)
            .withColumn("peak_backlog", col("backlog") + col("messages"))
            .withColumn(
                "messages_per_second",
                zeroifnull(try_divide("exact_messages", "busy_seconds")),
            )
            .withColumn("match_rate", try_divide("matches", "messages"))
            .drop("exact_messages")
        )

    def _by_period(self, period_seconds: int) -> DataFrame:
        started_at = col("started_at")
        ended_at = col("ended_at")
        period = interval_seconds(period_seconds)
        batches = self.batches.read().withColumn(
            "first", window(started_at, f"{period_seconds} seconds")["start"]
        )
        last_step = floor(
            micros_between(col("first"), ended_at)
            / (period_seconds * MICROS_PER_SECOND)
        )
        batch_periods = batches.withColumn("step", explode(sequence(lit(0), last_step)))
        period_start = col("first") + period * col("step")
        duration = greatest(micros_between(started_at, ended_at), lit(1))

        def compute_progress(timestamp: Column) -> Column:
            return least(
                greatest(micros_between(started_at, timestamp) / duration, lit(0)),
                lit(1),
            )

        start_frac = compute_progress(period_start)
        end_frac = compute_progress(period_start + period)

        def prorate(name: str) -> Column:
            """Prorate a count to the period. Rounding the running totals keeps the sum across periods exact."""
            return (
                (F.round(col(name) * end_frac) - F.round(col(name) * start_frac))
                .cast("bigint")
                .alias(name)
            )

        return batch_periods.select(
            *(
                "partition_id",
                period_start.alias("period_start"),
                *map(prorate, _COUNTS),
            ),
            ((end_frac - start_frac) * duration / MICROS_PER_SECOND).alias(
                "busy_seconds"
            ),
            ((end_frac - start_frac) * col("messages")).alias("exact_messages"),
        )


def _now() -> Column:
    return time_literal(datetime.now(timezone.utc))
