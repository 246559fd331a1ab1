"""Bucketing layouts that let a small batch find related rows without a full table scan."""

import bisect
import math
import operator
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from fleetsift.functions.times import floor_div, period_number

# Session settings that a table reads once, at its first commit. Aim for buckets of a few gigabytes.
BUCKET_MINUTES_CONF = "spark.fleetsift.bucketMinutes"
HASH_BUCKETS_CONF = "spark.fleetsift.hashBuckets"

_HASH_POSITIONS = 2**16
_NULL_TIME_POSITION = -(2**40)
_MAX_RANGES = 64


@dataclass(frozen=True)
class Ranges:
    """Sorted, disjoint position ranges with inclusive bounds."""

    bounds: list[tuple[int, int]]

    @classmethod
    def covering(cls, positions: Iterable[int], padding: int = 0) -> "Ranges":
        bounds = []
        for position in sorted(positions):
            extends_previous = bounds and position - padding <= bounds[-1][1] + 1
            bounds.append(
                (
                    bounds.pop()[0] if extends_previous else position - padding,
                    position + padding,
                )
            )
        return cls(bounds)

    def onwards(self) -> "Ranges":
        """Return an open-ended range starting at the first position, if there is one."""
        return Ranges([(start, 2**62) for start, _ in self.bounds[:1]])

    def meets(self, start: int, count: int) -> bool:
        """Return whether `[start, start + count)` overlaps any range."""
        index = bisect.bisect_left(self.bounds, start, key=lambda bounds: bounds[1])
        return index < len(self.bounds) and self.bounds[index][0] < start + count

    def overlap(self, start: Column, end: Column) -> Column:
        """Build a Parquet pushdown predicate that is true whenever `[start, end]` overlaps a range.

        Above `_MAX_RANGES`, ranges are merged across their narrowest gaps. This keeps the predicate short and
        still selective, but allows false positives.
        """
        if not self.bounds:
            return lit(False)
        gaps = [
            (left[1], right[0]) for left, right in zip(self.bounds, self.bounds[1:])
        ]
        widest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
        )
        edges = [
            self.bounds[0][0],
            *(edge for gap in widest_gaps for edge in gap),
            self.bounds[-1][1],
        ]
        return reduce(
            operator.or_,
            (
                (end >= low) & (start <= high)
                for low, high in zip(edges[::2], edges[1::2])
            ),
        )


@dataclass(frozen=True)
class BucketLayout:
    """A bucketing scheme: a non-null numeric `position` per row, and the positions per bucket (`span`) of new tables."""

    position: Column
    span: Callable[[SparkSession], int]

    def ranges_of(self, df: DataFrame, padding_seconds: int = 0) -> Ranges:
        """Return the position ranges covering `df`, widened by `padding_seconds` for a time-based layout.

        Collects one value per distinct minute to the driver, or at most 65,536 values for a hash-based layout.
        """
        positions = df.select(self.position).distinct().collect()
        return Ranges.covering(
            (position for (position,) in positions), math.ceil(padding_seconds / 60)
        )


def by_time(column: str) -> BucketLayout:
    """Position rows by the minute of a timestamp column. Null timestamps get a sentinel position."""
    return BucketLayout(
        coalesce(period_number(col(column), 60), lit(_NULL_TIME_POSITION)),
        _minutes_per_bucket,
    )


def by_period(column: str, period_seconds: int) -> BucketLayout:
    """Like `by_time`, for a column that holds a `period_number`."""
    return BucketLayout(
        floor_div(col(column) * period_seconds, 60), _minutes_per_bucket
    )


def by_hash(*columns: str) -> BucketLayout:
    return BucketLayout(
        pmod(xxhash64(*columns), lit(_HASH_POSITIONS)), _hashes_per_bucket
    )


def single_bucket() -> BucketLayout:
    """Put all rows in one bucket, for tables that stay small."""
    return BucketLayout(lit(0), lambda spark: 1)


def _minutes_per_bucket(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKET_MINUTES_CONF, "1440"))


def _hashes_per_bucket(spark: SparkSession) -> int:
    """Return the number of hash positions per bucket.

    Defaults to one bucket per core, capped at 64 because a commit may write a folder per bucket.
    """
    num_buckets = spark.conf.get(
        HASH_BUCKETS_CONF, str(min(spark.sparkContext.defaultParallelism, 64))
    )
    return math.ceil(_HASH_POSITIONS / int(num_buckets))
