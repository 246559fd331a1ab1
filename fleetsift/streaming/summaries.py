"""Jobs that maintain sketches of a topic. Their state stays small regardless of hash and host cardinality."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from fleetsift.functions.text import all_non_empty
from fleetsift.operators.events import decode_events
from fleetsift.operators.sketches import sketch_merge_group
from fleetsift.schemas import MD5
from fleetsift.sources.layouts import BucketLayout, single_bucket
from fleetsift.streaming.incremental import KeyedJob
from fleetsift.streaming.runner import StreamRun


@dataclass(frozen=True)
class DailyDistinctCounts(KeyedJob):
    """Maintains daily HyperLogLog sketches of hashes and hosts. The default size has about 0.8% relative error."""

    lg_buckets: int = 14

    SCHEMA = "day DATE, events BIGINT, hashes BINARY, hosts BINARY"
    KEY = ("day",)

    @property
    def layout(self) -> BucketLayout:
        return single_bucket()

    def read(self) -> DataFrame:
        """Return the estimates for each day, plus an 'all' period computed by merging the daily sketches."""
        daily = self.table.read()
        sketch_columns = ("hashes", "hosts")
        overall = daily.agg(
            lit("all"),
            coalesce(F.sum("events"), lit(0)),
            *(hll_union_agg(name) for name in sketch_columns),
        )
        periods = daily.select(
            col("day").cast("string").alias("period"), "events", *sketch_columns
        ).union(overall)
        return periods.withColumns(
            {name: hll_sketch_estimate(name) for name in sketch_columns}
        )

    def _start(self, stream: DataFrame, run: StreamRun) -> StreamingQuery:
        # Sketches ignore empty strings. That is correct for hashes, but an empty key is a valid host, so add a prefix.
        host = concat(lit("host "), "msg_key")
        daily = (
            decode_events(stream.dropna(subset="msg_time"))
            .groupBy(col("msg_time").cast("date").alias("day"))
            .agg(
                count("*").alias("events"),
                hll_sketch_agg(MD5, self.lg_buckets).alias("hashes"),
                hll_sketch_agg(host, self.lg_buckets).alias("hosts"),
            )
        )
        return run.for_each_batch(daily, self.table.upsert, "update")


@dataclass(frozen=True)
class HeavyHitterHashes(KeyedJob):
    """Tracks the most frequent hashes in the stream with a single frequent-items sketch.

    Among events with a hash, reports every hash with a frequency of at least `share`, and none below `share / 2`.
    """

    share: float = 0.01

    # The table has one row. The struct is the state of Spark's `approx_top_k` functions.
    SCHEMA = (
        "scope STRING, total BIGINT, "
        "state STRUCT<sketch: BINARY, maxItemsTracked: INT, itemDataType: STRING, itemDataTypeDDL: STRING>"
    )
    KEY = ("scope",)

    def read(self) -> DataFrame:
        top_k = expr(f"approx_top_k_estimate(state, {math.ceil(2 / self.share)})")
        estimates = self.table.read().select("total", inline(top_k))
        heavy_hitters = estimates.filter(
            col("count") >= col("total") * self.share * 0.75
        )
        return heavy_hitters.select(
            col("item").alias(MD5), col("count").alias("events")
        )

    def _start(self, stream: DataFrame, run: StreamRun) -> StreamingQuery:
        return run.for_each_batch(
            decode_events(stream).filter(all_non_empty(MD5)).select(MD5), self._merge
        )

    def _merge(self, batch: DataFrame, batch_name: str) -> None:
        # The count error is less than 3.5 / max_items of the total, well within the margin of share / 4.
        max_items = math.ceil(40 / self.share)
        partial_sketches = (
            batch.withColumn("merge_group", sketch_merge_group())
            .groupBy("merge_group")
            .agg(
                count("*").alias("total"),
                expr(f"approx_top_k_accumulate({MD5}, {max_items})").alias("state"),
            )
            .select(lit("all").alias("scope"), "total", "state")
        )
        by_scope = partial_sketches.union(self.table.read()).groupBy("scope")
        state = expr(f"approx_top_k_combine(state, {max_items})")
        self.table.upsert(
            by_scope.agg(F.sum("total").alias("total"), state.alias("state")),
            batch_name,
        )
