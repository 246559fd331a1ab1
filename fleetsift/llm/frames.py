"""DataFrame helpers shared by operators: row keys, applying verdicts, sampling and broadcasting models."""

from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from fleetsift.plans.scratch import (
    MeasuredTable,
    materialize,
    scratch_folder,
    scratch_scope,
)
from fleetsift.plans.skew import join_dimension

Model = TypeVar("Model")

_MAX_MODEL_BYTES = 256 * 2**20


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return the full text with invalid UTF-8 replaced by U+FFFD, so it is safe to decode."""
    return make_valid_utf8(text_or_empty())


def row_key(*extra_columns: str) -> Column:
    """Build a compact, non-null document key. Rows with equal `doc_id`, `text` and `extra_columns` share a key."""
    return concat_ws(
        ":",
        col("doc_id").cast("string"),
        F.hex(xxhash64(text_or_empty(), *extra_columns)),
    )


def drop_rejected_rows(
    documents: DataFrame, find_rejected: Callable[[], DataFrame]
) -> DataFrame:
    """Drop documents whose `row_key` is returned by `find_rejected`, preserving all columns."""
    rejected = _materialize_and_clean_up(
        documents.sparkSession, lambda: find_rejected().select("row_key").distinct()
    )
    keyed = documents.select(row_key().alias("row_key"), struct("*").alias("row"))
    return join_dimension(keyed, rejected, ["row_key"], "left_anti").select("row.*")


def with_verdicts(
    documents: DataFrame, key: Column, find_verdicts: Callable[[], DataFrame]
) -> DataFrame:
    """Wrap each document in a `row` struct and left join its verdict columns, which are null if it has no verdict.

    There is one verdict per `row_key`. Keys flagged `repeated` may match several documents and are deduplicated to
    one. Only those rows are shuffled for deduplication, and the row kept depends only on content.
    """
    verdicts = _materialize_and_clean_up(documents.sparkSession, find_verdicts)
    keyed = documents.select(key.alias("row_key"), struct("*").alias("row"))
    joined = join_dimension(keyed, verdicts, ["row_key"], "left")
    is_repeated = col("repeated").eqNullSafe(True)
    if verdicts.frame.filter(is_repeated).isEmpty():
        return joined
    survivor = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    return joined.filter(~is_repeated).unionByName(
        joined.filter(is_repeated).groupBy(*verdicts.frame.columns).agg(survivor)
    )


def deduplicate_groups(
    documents: DataFrame, find_members: Callable[[], DataFrame]
) -> DataFrame:
    """Drop duplicate group members (matched on `row_key`) that are not flagged `kept`, preserving all columns.

    A kept member appears once, even if several rows share its key. Rows outside any group pass through unchanged.
    """

    def find_verdicts() -> DataFrame:
        members = find_members().groupBy("row_key").agg(bool_or("kept").alias("kept"))
        return members.withColumn("repeated", col("kept"))

    return (
        with_verdicts(documents, row_key(), find_verdicts)
        .filter("kept IS NOT FALSE")
        .select("row.*")
    )


def _materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> MeasuredTable:
    """Materialize a result and delete its intermediate scratch tables, which can be as large as the corpus."""
    path = f"{scratch_folder(spark)}/rows"
    with scratch_scope():
        return materialize(compute(), path)


def collect_training_sample(
    examples: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect a stratified sample of distinct, untruncated examples (`label`, `text` and any other columns).

    The row and byte limits are split equally across labels. Examples are sampled by a hash of their text, so the
    result doesn't depend on partitioning or row order.
    """
    hashed = examples.withColumn("draw", pmod(xxhash64("text"), lit(2**62)))
    label_counts = materialize(
        hashed.groupBy("label").agg(approx_count_distinct("draw").alias("available"))
    )
    if label_counts.rows > max_rows:
        raise ValueError(
            f"A sample of {max_rows} rows can't cover {label_counts.rows} labels"
        )
    rows_per_label = max_rows // max(label_counts.rows, 1)
    bytes_per_label = max_bytes // max(label_counts.rows, 1)
    # Downsample first so each label's window partition is close to its row limit.
    downsampled = join_dimension(hashed, label_counts, ["label"]).filter(
        (col("draw") / 2**62 * col("available") < 1.25 * rows_per_label + 8)
        & (octet_length("text") <= bytes_per_label)
    )
    running_window = (
        Window.partitionBy("label")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_limits = (count("*").over(running_window) <= rows_per_label) & (
        F.sum(octet_length("text")).over(running_window) <= bytes_per_label
    )
    sample = (
        downsampled.distinct()
        .withColumn("fits", within_limits)
        .filter("fits")
        .drop("fits")
        .toArrow()
    )
    return sample.sort_by([("draw", "ascending"), ("label", "ascending")]).drop_columns(
        "draw"
    )


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a model and return a loader for tasks to call. Model size depends on its settings, not the corpus."""
    pickled = cloudpickle.dumps(model)
    if len(pickled) > _MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of {len(pickled)} bytes is too large to send to every executor"
        )
    broadcast = spark.sparkContext.broadcast(pickled)
    return lambda: cloudpickle.loads(broadcast.value)
