"""Sum-by-key aggregation for datasets with more records than the corpus has words.

Shuffling these records as Spark rows would move several times the corpus size. Instead, each task pre-aggregates
its records and emits compressed columnar blocks, one per destination. Keys are hash-partitioned and appear at most
once per block, so hot keys do not skew their shard.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, pmod, spark_partition_id

from fleetsift.llm.arrays import hash_rows, run_starts, argsort_uint64
from fleetsift.plans.limits import Limit

BLOCK_SCHEMA = "shard int, records int, widths binary, planes binary"
_BLOCK_FIELDS = pa.schema(
    {
        "shard": pa.int32(),
        "records": pa.int32(),
        "widths": pa.binary(),
        "planes": pa.binary(),
    }
)

# Approximate number of records aggregated at a time. If shards exceed the task limit, each task processes several.
SHARD_RECORDS = Limit("spark.fleetsift.llm.shardRecords", 1_000_000)
_MOST_TASKS = 100_000

Columns = list[np.ndarray]


def shard_count(df: DataFrame, num_records: float) -> int:
    return max(1, math.ceil(num_records / SHARD_RECORDS.of(df)))


@dataclass(frozen=True)
class ShardedAggregator:
    """Sum records by key. Each record has `key_columns` keys followed by `value_columns` values, all uint64.

    Each task writes to at most `fan_out` destinations, so blocks stay large regardless of the shard count.
    With more shards than that, records pass through multiple shuffle stages and are aggregated at each.
    Blocks are sorted by the column at index `ordered_by`, which should be the one with the most repeated values.
    """

    key_columns: int
    value_columns: int
    shards: int
    ordered_by: int = 0
    fan_out: int = 1024

    def deal(self, columns: Columns) -> pa.RecordBatch:
        """Pre-aggregate one task's records and partition them into `BLOCK_SCHEMA` rows."""
        return self._cut(*self._sum(columns), self._spans()[0])

    def finish(
        self,
        blocks: DataFrame,
        shard_fn: Callable[[int, np.ndarray, Columns], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Call `shard_fn` once per shard, even if empty, with its ID, ascending key hashes and aggregated records."""
        spans = self._spans()
        for span, next_span in zip(spans, spans[1:]):
            # A block for a shard range can go to any task in that range; hash the source partition ID to pick one.
            range_size = least(lit(span), self.shards - col("shard"))
            target_shard = col("shard") + pmod(F.hash(spark_partition_id()), range_size)
            blocks = self._each_shard(
                blocks.withColumn("shard", target_shard),
                self._forward(next_span),
                BLOCK_SCHEMA,
            )
        all_shards = blocks.sparkSession.range(self.shards, numPartitions=1).selectExpr(
            "int(id) AS shard"
        )
        return self._each_shard(
            blocks.unionByName(all_shards, allowMissingColumns=True), shard_fn, schema
        )

    def _spans(self) -> list[int]:
        """Return the number of consecutive shards that share a block at each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _forward(self, span: int) -> Callable:
        return lambda _, hashes, columns: self._cut(hashes, columns, span)

    def _each_shard(
        self, blocks: DataFrame, shard_fn: Callable, schema: str
    ) -> DataFrame:
        def aggregate_shard(table):
            aggregated = self._sum(
                _decompress_columns(
                    table.drop_null(), self.key_columns + self.value_columns
                )
            )
            return pa.Table.from_batches(
                [shard_fn(table["shard"][0].as_py(), *aggregated)]
            )

        partitioned = blocks.repartitionById(min(self.shards, _MOST_TASKS), "shard")
        return partitioned.groupBy("shard").applyInArrow(aggregate_shard, schema)

    def _sum(self, columns: Columns) -> tuple[np.ndarray, Columns]:
        hashes = hash_rows(columns[: self.key_columns])
        order = argsort_uint64(hashes)
        starts = run_starts(hashes[order])
        sums = [
            np.add.reduceat(column[order], starts)
            for column in columns[self.key_columns :]
        ]
        order = order[starts]
        hashes = hashes[order]
        return hashes, [column[order] for column in columns[: self.key_columns]] + sums

    def _cut(self, hashes: np.ndarray, columns: Columns, span: int) -> pa.RecordBatch:
        destinations = assign_shards(hashes, self.shards) // span * span
        starts = run_starts(destinations).tolist()
        blocks = []
        for start, end in zip(starts, [*starts[1:], len(hashes)]):
            order = argsort_uint64(columns[self.ordered_by][start:end])
            block = _compress_columns([column[start:end][order] for column in columns])
            blocks.append({"shard": destinations[start], **block})
        return pa.RecordBatch.from_pylist(blocks, _BLOCK_FIELDS)


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map hashes to shards by equal-width hash ranges, so sorted hashes yield sorted shard IDs."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)).view(
        np.int64
    )


def _compress_columns(columns: Columns) -> dict:
    """Compress each byte plane of each column separately, omitting high-order planes that are all zero."""
    widths = bytes((int(column.max()).bit_length() + 7) // 8 for column in columns)
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        sum(widths) * len(columns[0])
    )
    chunks = [
        stream.compress(column.view(np.uint8)[byte_idx::8].tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for column, width in zip(columns, widths)
        for byte_idx in range(width)
    ]
    return {
        "records": len(columns[0]),
        "widths": widths,
        "planes": b"".join(chunks) + stream.flush(),
    }


def _decompress_columns(blocks: pa.Table, num_columns: int) -> Columns:
    columns = np.zeros((num_columns, sum(blocks["records"].to_pylist()), 8), np.uint8)
    start = 0
    for block in blocks.to_pylist():
        end = start + block["records"]
        planes = iter(
            np.frombuffer(zstandard.decompress(block["planes"]), np.uint8).reshape(
                -1, block["records"]
            )
        )
        for column, width in zip(columns, block["widths"]):
            for byte_idx in range(width):
                column[start:end, byte_idx] = next(planes)
        start = end
    return list(columns.view(np.uint64)[:, :, 0])
