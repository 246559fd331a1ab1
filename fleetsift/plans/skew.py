"""Skewed key detection, and joins that distribute skewed keys across tasks."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from fleetsift.plans.limits import MAX_GROUP_ROWS
from fleetsift.plans.scratch import MeasuredTable, materialize

WEIGHT_COLUMN = "_weight"
_SALT_COLUMN = "_salt"

# Salt buckets are hash-partitioned across tasks, which is balanced only with many small buckets.
SALT_BUCKETS_PER_LIMIT = 4
_SALT_BUCKETS_PER_TASK = 16


@dataclass(frozen=True)
class SkewedKeys:
    """A materialized `table` of the `keys` whose `WEIGHT_COLUMN` exceeds `limit`. Falsy if there are none."""

    keys: Sequence[str]
    limit: float
    table: MeasuredTable

    def __bool__(self) -> bool:
        return self.table.rows > 0

    def weigh(self, df: DataFrame) -> DataFrame:
        """Add the table's non-key columns with a null-safe left join. They are null for non-skewed keys."""
        key_aliases = {key: f"_heavy_{key}" for key in self.keys}
        weights = self.table.frame.withColumnsRenamed(key_aliases)
        join_condition = [
            col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
        ]
        # If there are too many skewed keys to broadcast, adaptive execution splits the skewed partitions.
        hinted_df = weights.hint("broadcast" if self.table.fits_broadcast else "merge")
        return df.join(hinted_df, join_condition, "left").drop(*key_aliases.values())

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows with non-skewed keys and rows with skewed keys."""
        weighted_df = self.weigh(df)
        is_non_skewed = col(WEIGHT_COLUMN).isNull()
        return weighted_df.filter(is_non_skewed).select(
            *df.columns
        ), weighted_df.filter(~is_non_skewed).select(*df.columns)

    def pieces(self) -> Column:
        """Return a key's salt bucket count, sized to keep buckets well below the limit. Use on the output of `weigh`."""
        target_buckets = (
            SALT_BUCKETS_PER_LIMIT
            * zeroifnull(WEIGHT_COLUMN).cast("double")
            / max(self.limit, 1)
        )
        return ceil(
            greatest(
                least(
                    target_buckets,
                    lit(_SALT_BUCKETS_PER_TASK * target_task_count(self.table.frame)),
                ),
                lit(1),
            )
        )


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], limit: float | None = None
) -> SkewedKeys:
    """Find the keys with more than `limit` rows in a single pass with partial aggregation."""
    limit = MAX_GROUP_ROWS.of(df) if limit is None else limit
    return filter_skewed_keys(
        df.groupBy(*keys).agg(count("*").alias(WEIGHT_COLUMN)), keys, limit
    )


def filter_skewed_keys(
    weights: DataFrame, keys: Sequence[str], limit: float
) -> SkewedKeys:
    """Return the keys whose precomputed `WEIGHT_COLUMN` exceeds `limit`."""
    return SkewedKeys(
        keys, limit, materialize(weights.filter(col(WEIGHT_COLUMN) > limit))
    )


def target_task_count(df: DataFrame) -> int:
    """Return the shuffle partition count, taken as the number of tasks needed to keep the cluster busy."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    skewed_keys: SkewedKeys,
    how: str = "inner",
    part_copies: bool = False,
) -> DataFrame:
    """Join on `skewed_keys.keys`, salting each skewed key's left rows and replicating its right rows to every bucket.

    `how` must be a join type that emits no unmatched right rows. Duplicate left rows in an input partition get the
    same salt unless `part_copies` is set, which adds a sort but pays off when each row has a high fan-out.
    """
    if not skewed_keys:
        return left.join(right, list(skewed_keys.keys), how)
    salted_left = _with_salt_seed(skewed_keys.weigh(left), part_copies).select(
        *left.columns, _assign_salt(skewed_keys.pieces()).alias(_SALT_COLUMN)
    )
    replicated_right = skewed_keys.weigh(right).select(
        *right.columns, _explode_salts(skewed_keys.pieces()).alias(_SALT_COLUMN)
    )
    return _join_with_fixed_partitions(
        salted_left, replicated_right, [*skewed_keys.keys, _SALT_COLUMN], how
    ).drop(_SALT_COLUMN)


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner-join two DataFrames whose keys may be skewed on either or both sides.

    A key with too many row pairs is salted over a 2D grid proportional to its two sides. Each left row is replicated
    across one grid row and each right row across one grid column, so every pair matches in exactly one cell.
    """
    tagged_keys = left.select(*on, lit(True).alias("_is_left")).union(
        right.select(*on, lit(False))
    )
    left_count = count_if("_is_left").cast("double")
    right_count = count_if(~col("_is_left"))
    pair_counts = tagged_keys.groupBy(*on).agg(
        (left_count * right_count).alias(WEIGHT_COLUMN),
        try_divide(left_count, right_count).alias("_shape"),
    )
    skewed_keys = filter_skewed_keys(pair_counts, on, MAX_GROUP_ROWS.of(left))
    if not skewed_keys:
        return left.join(right, list(on))
    ideal_height = ceil(sqrt(skewed_keys.pieces() * coalesce("_shape", lit(1))))
    height = least(ideal_height, skewed_keys.pieces())
    width = ceil(skewed_keys.pieces() / height)
    salted_left = _with_salt_seed(skewed_keys.weigh(left), True).select(
        *left.columns, _assign_salt(height), _explode_salts(width)
    )
    salted_right = _with_salt_seed(skewed_keys.weigh(right), True).select(
        *right.columns, _explode_salts(height), _assign_salt(width)
    )
    salt_columns = ["_grid_row", "_grid_column"]
    joined_df = _join_with_fixed_partitions(
        salted_left.toDF(*left.columns, *salt_columns),
        salted_right.toDF(*right.columns, *salt_columns),
        [*on, *salt_columns],
        "inner",
    )
    return joined_df.drop(*salt_columns)


def _with_salt_seed(df: DataFrame, part_copies: bool) -> DataFrame:
    """Add a per-row salt seed. It is independent of input row order, so a retried task assigns the same salts."""
    if part_copies:
        salt_seed = monotonically_increasing_id() + F.hash(spark_partition_id())
        return df.sortWithinPartitions(*df.columns).withColumn("_lot", salt_seed)
    return df.withColumn("_lot", xxhash64(spark_partition_id(), *df.columns))


def _assign_salt(num_buckets: Column) -> Column:
    return pmod("_lot", num_buckets)


def _explode_salts(num_buckets: Column) -> Column:
    return explode(sequence(lit(0), num_buckets - 1))


def _join_with_fixed_partitions(
    left: DataFrame, right: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Join with a fixed partition count, so Spark doesn't coalesce small partitions whose join output is large.

    Spark preserves the partitioning only if it joins on exactly the same columns, and it optimizes away constant
    keys, so the keys are packed into one struct. Nulls inside structs would match each other, so right rows with
    null keys are filtered out.
    """
    join_key = (
        struct(*on)
        .cast(left.select(*on).union(right.select(*on)).schema.toNullable())
        .alias("_piece")
    )
    left = left.select(
        *on, *(name for name in left.columns if name not in on), join_key
    )
    right = (
        right.filter(reduce(operator.and_, map(isnotnull, on)))
        .select("*", join_key)
        .drop(*on)
    )
    return (
        left.repartition(target_task_count(left), "_piece")
        .join(right.hint("merge"), "_piece", how)
        .drop("_piece")
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame | MeasuredTable,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join possibly skewed facts to a dimension table with few rows per key.

    The dimension is materialized and measured. If it is small, it is broadcast to avoid shuffling the facts;
    otherwise skewed fact keys are salted. A stream's keys can't be counted in advance, so if its dimension
    may be large, join each micro-batch with `look_up` instead.
    """
    dimension_table = (
        dimension if isinstance(dimension, MeasuredTable) else materialize(dimension)
    )
    if dimension_table.fits_broadcast:
        return facts.join(broadcast(dimension_table.frame), list(on), how)
    # Force a sort-merge join, as Spark might otherwise broadcast the dimension based on its compressed size.
    hinted_df = dimension_table.frame.hint("merge")
    if facts.isStreaming:
        return facts.join(hinted_df, list(on), how)
    return salted_join(facts, hinted_df, find_skewed_keys(facts, on), how)


def look_up(
    batch: DataFrame, dimension: MeasuredTable, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `join_dimension` for a batch with few keys: filter a large dimension to those keys to avoid a full shuffle."""
    if dimension.fits_broadcast:
        return join_dimension(batch, dimension, on, how)
    materialized_batch = materialize(batch).frame
    filtered_dimension = join_dimension(
        dimension.frame, materialized_batch.select(*on).distinct(), on, "left_semi"
    )
    return join_dimension(materialized_batch, filtered_dimension, on, how)


def explode_range(
    df: DataFrame, first: Column, last: Column, output_column: str
) -> DataFrame:
    """Explode each row into one row per integer from `first` to `last` inclusive. Requires `last` >= `first`.

    Ranges are split into blocks and repartitioned across the cluster, so a single row can expand to billions.
    """
    block_size = MAX_GROUP_ROWS.of(df)
    block_start = col("_block")
    return (
        df.withColumn(
            "_block", explode(sequence(first.cast("bigint"), last, lit(block_size)))
        )
        .repartition(target_task_count(df))
        .withColumn(
            output_column,
            explode(sequence(block_start, least(block_start + (block_size - 1), last))),
        )
        .drop("_block")
    )
