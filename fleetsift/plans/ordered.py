"""Running aggregates over ordered groups of any size.

A plain window function processes a whole group in one task. Here, large groups are split into consecutive *slices*.
Each slice is windowed separately, then combined with the totals of the preceding slices (one row per slice).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    zeroifnull,
)

from fleetsift.plans.scratch import materialize
from fleetsift.plans.skew import find_skewed_keys, target_task_count

SLICE_COLUMN = "_slice"

# Slices are later hash-partitioned across tasks, which would be uneven with only a few.
_MIN_SLICES = 48


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results over two row ranges can be combined. An empty range has a null result."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Build an aggregate for the sum of preceding values, or 0 if there are none."""
    return RunningAggregate(value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def running_max(value: Column) -> RunningAggregate:
    """Build an aggregate for the maximum of preceding values, or null if there are none."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """Build an aggregate for the minimum of preceding values, or null if there are none."""
    return RunningAggregate(value, F.min, least)


def assign_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by `order_by` into evenly sized slices, numbered in `SLICE_COLUMN`.

    Range boundaries are sampled, so the result must be materialized if it is read more than once.
    """
    num_slices = max(target_task_count(df), _MIN_SLICES)
    return df.repartitionByRange(num_slices, *order_by).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )


def slice_skewed_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Split groups that are too large for one task into slices. Return `df` unchanged if there are none."""
    skewed_keys = find_skewed_keys(df, keys)
    if not skewed_keys:
        return df
    non_skewed_df, skewed_df = skewed_keys.split(df)
    sliced_df = materialize(assign_range_slices(skewed_df, [*keys, *order_by])).frame
    return non_skewed_df.withColumn(SLICE_COLUMN, lit(0)).unionByName(sliced_df)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
    backwards: bool = False,
) -> DataFrame:
    """Add aggregates over the preceding rows in each row's group, or the following rows if `backwards`.

    Keys must not be null. If `df` has `SLICE_COLUMN`, it must be non-decreasing along `order_by`.
    """

    def build_window(
        partition_keys: Sequence[str], sort_keys: Sequence[str]
    ) -> WindowSpec:
        direction = desc if backwards else asc
        window = Window.partitionBy(*partition_keys).orderBy(*map(direction, sort_keys))
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def aggregate_within(
        agg: RunningAggregate, partition_keys: Sequence[str]
    ) -> Column:
        return agg.aggregate(agg.value).over(build_window(partition_keys, order_by))

    if SLICE_COLUMN not in df.columns:
        return df.withColumns(
            {
                name: agg.combine(aggregate_within(agg, keys), lit(None))
                for name, agg in aggregates.items()
            }
        )

    slice_keys = [*keys, SLICE_COLUMN]
    carry_columns = {name: f"_carried_{name}" for name in aggregates}
    slice_totals = df.groupBy(*slice_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    preceding_totals = slice_totals.select(
        *slice_keys,
        *(
            agg.aggregate(col(name))
            .over(build_window(keys, [SLICE_COLUMN]))
            .alias(carry_columns[name])
            for name, agg in aggregates.items()
        ),
    )
    return (
        df.withColumns(
            {
                name: aggregate_within(agg, slice_keys)
                for name, agg in aggregates.items()
            }
        )
        .join(preceding_totals, slice_keys)
        .withColumns(
            {
                name: agg.combine(col(name), col(carry_columns[name]))
                for name, agg in aggregates.items()
            }
        )
        .drop(*carry_columns.values())
    )
