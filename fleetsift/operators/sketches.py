"""Approximate aggregations using mergeable sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    pmod,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from fleetsift.functions.times import micros_between
from fleetsift.operators.records import union_main_and_lookup

# 2^14 entries give a theta sketch a standard error of 0.8%.
_THETA_LG_ENTRIES = 14

# A KLL sketch of this size has a rank error of about 0.06%.
_KLL_SIZE = 4096

_MERGE_GROUPS = 256


def sketch_merge_group() -> Column:
    """Return the grouping key for a two-stage merge, so no task receives a sketch from every input partition."""
    return pmod(spark_partition_id(), lit(_MERGE_GROUPS))


def delay_quantiles(
    events: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Estimate arrival delay percentiles of distinct events, in microseconds, per received date."""
    delays = events.dropna(subset="event_time").select(
        "event_id",
        col("received_at").cast("date").alias("received_date"),
        micros_between(col("event_time"), col("received_at")).alias("delay"),
    )
    daily_sketches = (
        delays.distinct()
        .withColumn("merge_group", sketch_merge_group())
        .groupBy("received_date", "merge_group")
        .agg(
            count("*").alias("events"),
            kll_sketch_agg_bigint("delay", _KLL_SIZE).alias("sketch"),
        )
        .groupBy("received_date")
        .agg(
            F.sum("events").alias("events"),
            kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"),
        )
    )
    quantiles = [
        kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100)).alias(
            f"p{percentile}_us"
        )
        for percentile in percentiles
    ]
    return daily_sketches.select("received_date", "events", *quantiles)


def key_overlap(main: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return one row with each side's exact record count and estimated key count, plus the estimated overlap.

    Only sketches and counts are shuffled, never the keys.
    """
    partial_aggs, merge_aggs = [], []
    for side in ("main", "lookup"):
        on_side = col("side") == side
        # Hash the keys first: the sketch ignores the empty string, which is a valid key.
        key_hash = when(on_side, xxhash64("line_key"))
        partial_aggs += [
            count_if(on_side).alias(f"{side}_records"),
            theta_sketch_agg(key_hash, _THETA_LG_ENTRIES).alias(side),
        ]
        merge_aggs += [
            coalesce(F.sum(f"{side}_records"), lit(0)).alias(f"{side}_records"),
            theta_union_agg(side, _THETA_LG_ENTRIES).alias(side),
        ]
    records = union_main_and_lookup(main, lookup).withColumn(
        "merge_group", sketch_merge_group()
    )
    main_keys = theta_sketch_estimate("main")
    lookup_keys = theta_sketch_estimate("lookup")
    shared_keys = theta_sketch_estimate(theta_intersection("main", "lookup"))
    return (
        records.groupBy("merge_group")
        .agg(*partial_aggs)
        .agg(*merge_aggs)
        .select(
            "main_records",
            "lookup_records",
            main_keys.alias("main_keys"),
            lookup_keys.alias("lookup_keys"),
            least(shared_keys, main_keys, lookup_keys).alias("shared_keys"),
        )
    )
