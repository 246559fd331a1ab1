"""Profile the join keys of the main and lookup inputs to predict dropped records and fan-out in enrichment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    ltrim,
    octet_length,
    row_number,
    shiftrightunsigned,
    trim,
    when,
    xxhash64,
)

from fleetsift.functions.text import ascii_lower
from fleetsift.operators.enrich import LIST_CLOSER, LIST_OPENER, LIST_SEPARATOR
from fleetsift.operators.records import union_main_and_lookup
from fleetsift.plans.scratch import materialize
from fleetsift.plans.skew import join_dimension, join_many_to_many


def key_profile(main: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return one row per key in either input, with each side's record count and payload bytes."""
    aggregates = []
    for side in ("main", "lookup"):
        on_side = col("side") == side
        aggregates.append(count_if(on_side).alias(f"{side}_records"))
        aggregates.append(
            F.sum(when(on_side, octet_length("payload")).otherwise(0)).alias(
                f"{side}_bytes"
            )
        )
    return union_main_and_lookup(main, lookup).groupBy("line_key").agg(*aggregates)


def join_coverage(main: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count keys, records and joined pairs by join cardinality: none, one or many records on each side."""

    def classify_cardinality(side: str) -> Column:
        record_count = col(f"{side}_records")
        return (
            when(record_count == 0, "none")
            .when(record_count == 1, "one")
            .otherwise("many")
            .alias(f"{side}_class")
        )

    return (
        key_profile(main, lookup)
        .groupBy(classify_cardinality("main"), classify_cardinality("lookup"))
        .agg(
            count("*").alias("key_count"),
            F.sum("main_records").alias("main_records"),
            F.sum("lookup_records").alias("lookup_records"),
            F.sum(col("main_records") * col("lookup_records")).alias("pairs"),
        )
    )


def hot_keys(main: DataFrame, lookup: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top keys by enriched output bytes, computed from input sizes without building the output."""
    separator_bytes = greatest(col("main_records") - 1, lit(0)) * len(LIST_SEPARATOR)
    shared_bytes = (
        col("main_bytes")
        + separator_bytes
        + octet_length("line_key")
        + len(LIST_OPENER + LIST_CLOSER)
    )
    sort_order = [desc("output_bytes"), asc("line_key")]
    top_keys = (
        key_profile(main, lookup)
        .filter(col("lookup_records") > 0)
        .withColumn(
            "output_bytes", shared_bytes * col("lookup_records") + col("lookup_bytes")
        )
        .orderBy(*sort_order)
        .limit(top_n)
    )
    rank = row_number().over(Window.orderBy(*sort_order)).alias("place")
    return top_keys.select(
        "line_key", rank, "main_records", "lookup_records", "output_bytes"
    )


def unmatched_records(main: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the main records whose key has no lookup record."""
    lookup_keys = lookup.select("line_key").distinct()
    return join_dimension(main, lookup_keys, ["line_key"], "left_anti").select(
        *main.columns
    )


def near_miss_keys(main: DataFrame, lookup: DataFrame) -> DataFrame:
    """Pair each unmatched main key with the lookup keys that differ only in padding, case or leading zeros."""
    normalized_key = ltrim(ascii_lower(trim("line_key")), lit("0")).alias("loose")
    profile = key_profile(main, lookup).select(
        normalized_key, "line_key", "main_records", "lookup_records"
    )
    keys = materialize(profile).frame.filter(col("loose") != "")
    in_lookup = col("lookup_records") > 0
    lookup_keys = keys.filter(in_lookup).select(
        "loose", col("line_key").alias("lookup_key"), "lookup_records"
    )
    unmatched_keys = keys.filter(~in_lookup).select(
        "loose", col("line_key").alias("main_key"), "main_records"
    )
    pairs = join_many_to_many(unmatched_keys, lookup_keys, ["loose"])
    return pairs.select("main_key", "lookup_key", "main_records", "lookup_records")


def sample_keys(
    main: DataFrame, lookup: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample about `fraction` of the keys and return all their records from both inputs.

    Sampling is deterministic: it depends only on the key and the seed.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("The share must lie between 0 and 1")
    hash_bits = 32
    key_hash = shiftrightunsigned(xxhash64(lit(seed), "line_key"), 64 - hash_bits)
    return union_main_and_lookup(main, lookup).filter(
        key_hash < int(fraction * 2**hash_bits)
    )
