"""As-of join: match each fact to the version of its key that was in effect at the fact's timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_prepend,
    col,
    collect_list,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
)

from fleetsift.plans.limits import MAX_KEY_VERSIONS
from fleetsift.plans.ordered import (
    running_max,
    slice_skewed_groups,
    with_running_aggregates,
)
from fleetsift.plans.scratch import materialize
from fleetsift.plans.skew import find_skewed_keys, join_dimension


def as_of_join(
    facts: DataFrame, versions: DataFrame, key: str, time: str, since: str
) -> DataFrame:
    """Join each fact to the latest version of its key with `since` at or before the fact's `time`.

    `versions` must be unique on (`key`, `since`), with no nulls in either, and share only the key column with
    `facts`. Each fact is returned exactly once; the added columns are null where no version applies.
    """
    version_columns = [
        since,
        *(name for name in versions.columns if name not in (key, since)),
    ]
    version_structs = materialize(
        versions.select(key, struct(*version_columns).alias("_version"))
    ).frame
    skewed_keys = find_skewed_keys(
        version_structs, [key], MAX_KEY_VERSIONS.of(version_structs)
    )
    if skewed_keys:
        (non_skewed_facts, skewed_facts), (non_skewed_versions, skewed_versions) = (
            skewed_keys.split(facts),
            skewed_keys.split(version_structs),
        )
        joined_df = _as_of_by_range_join(
            non_skewed_facts, non_skewed_versions, key, time, since
        ).unionByName(
            _as_of_by_forward_fill(skewed_facts, skewed_versions, key, time, since)
        )
    else:
        joined_df = _as_of_by_range_join(facts, version_structs, key, time, since)
    return joined_df.select(*facts.columns, "_version.*")


def _as_of_by_range_join(
    facts: DataFrame, versions: DataFrame, key: str, time: str, since: str
) -> DataFrame:
    """Join each fact to its key's validity intervals and keep the one containing its time. Suits short histories.

    A leading interval with a null version matches facts that predate the first version or have a null time.
    """
    histories = versions.groupBy(key).agg(
        sort_array(collect_list("_version")).alias("_history")
    )
    intervals = histories.select(
        "*", posexplode(array_prepend("_history", None)).alias("_index", "_version")
    ).select(key, "_version", get("_history", "_index")[since].alias("_until"))
    has_started = col("_version").isNull() | (col("_version")[since] <= col(time))
    has_ended = (col("_until") <= col(time)).eqNullSafe(True)
    return (
        join_dimension(facts, intervals, [key], "left")
        .filter(has_started & ~has_ended)
        .drop("_until")
    )


def _as_of_by_forward_fill(
    facts: DataFrame, versions: DataFrame, key: str, time: str, since: str
) -> DataFrame:
    """Sort versions and distinct fact times together, then forward-fill the versions. Suits long histories."""
    version_starts = versions.withColumns(
        {time: col("_version")[since], "_is_fact": lit(False)}
    )
    fact_times = (
        facts.select(key, time).dropna().distinct().withColumn("_is_fact", lit(True))
    )
    order_by = [time, "_is_fact"]
    timeline = materialize(
        version_starts.unionByName(fact_times, allowMissingColumns=True)
    ).frame
    filled_df = with_running_aggregates(
        slice_skewed_groups(timeline, [key], order_by),
        [key],
        order_by,
        {"_latest": running_max(col("_version"))},
    )
    version_lookup = filled_df.filter("_is_fact").select(
        key, time, col("_latest").alias("_version")
    )
    return join_dimension(facts, version_lookup, [key, time], "left")
