"""Host inventory built from the lookup input. A record's payload is `site,os,team,since`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from fleetsift.functions.lines import DELETION_PAYLOAD, payload_field
from fleetsift.functions.times import parse_instant
from fleetsift.operators.records import with_scan_fields
from fleetsift.plans.as_of import as_of_join
from fleetsift.plans.ordered import (
    running_max,
    running_min,
    slice_skewed_groups,
    with_running_aggregates,
)
from fleetsift.plans.skew import join_dimension
from fleetsift.schemas import HOST

INVENTORY_ATTRIBUTES = ("site", "os", "team")


def _inventory_attribute_columns(payload: Column) -> list[Column]:
    return [
        payload_field(payload, position).alias(name)
        for position, name in enumerate(INVENTORY_ATTRIBUTES, 1)
    ]


def _parse_valid_from() -> Column:
    return parse_instant(payload_field(col("payload"), 4)).alias("valid_from")


def current_inventory(lookup: DataFrame) -> DataFrame:
    """Return the latest attributes for each key by `since`, breaking ties by greatest payload.

    A malformed `since` ranks lowest.
    """
    latest = lookup.groupBy("line_key").agg(
        F.max(struct(_parse_valid_from(), "payload")).alias("latest")
    )
    return latest.select(
        "line_key", *_inventory_attribute_columns(col("latest.payload"))
    )


def retired_hosts(patches: DataFrame) -> DataFrame:
    """Return the `host_name` of each key that has only deletions in the latest patch file containing it."""
    is_active = (col("payload") != DELETION_PAYLOAD).alias("lives_on")
    latest = patches.groupBy(col("line_key").alias(HOST)).agg(
        F.max(struct("source_file", is_active)).alias("last")
    )
    return latest.filter(~col("last.lives_on")).select(HOST)


def inventory_versions(lookup: DataFrame) -> DataFrame:
    """Return one row per key and well-formed `since` (`valid_from`), breaking ties by greatest payload."""
    deduplicated = lookup.groupBy("line_key", _parse_valid_from()).agg(
        F.max("payload").alias("payload")
    )
    return deduplicated.dropna(subset="valid_from").select(
        "line_key", "valid_from", *_inventory_attribute_columns(col("payload"))
    )


def inventory_history(lookup: DataFrame) -> DataFrame:
    """Build each key's SCD Type 2 history of site, os and team.

    Validity periods are contiguous, and the latest has a null `valid_to`.
    """
    key_cols = ["line_key"]
    order_cols = ["valid_from"]
    versions = slice_skewed_groups(inventory_versions(lookup), key_cols, order_cols)
    attributes = struct(*INVENTORY_ATTRIBUTES)
    previous = running_max(struct("valid_from", attributes.alias("placement")))
    changes = with_running_aggregates(
        versions, key_cols, order_cols, {"previous": previous}
    ).filter(~col("previous.placement").eqNullSafe(attributes))
    periods = with_running_aggregates(
        changes.drop("previous"),
        key_cols,
        order_cols,
        {"valid_to": running_min(col("valid_from"))},
        backwards=True,
    )
    return periods.select("line_key", "valid_from", "valid_to", *INVENTORY_ATTRIBUTES)


def inventory_conflicts(lookup: DataFrame) -> DataFrame:
    """Return keys with multiple records, which cause fan-out in the enrichment join.

    The `finding` is 'repeat' if all records are identical, 'conflict' if two differ but have the same raw
    `since` string, and 'versions' otherwise.
    """
    version_counts = lookup.groupBy("line_key", payload_field(col("payload"), 4)).agg(
        count("*").alias("records"), count_distinct("payload").alias("payloads")
    )
    finding = (
        when(F.sum("payloads") == 1, "repeat")
        .when(F.max("payloads") > 1, "conflict")
        .otherwise("versions")
    )
    return (
        version_counts.groupBy("line_key")
        .agg(
            F.sum("records").alias("records"),
            F.sum("payloads").alias("payloads"),
            finding.alias("finding"),
        )
        .filter(col("records") > 1)
    )


def enrich_as_of(main: DataFrame, lookup: DataFrame) -> DataFrame:
    """Replace each main record's payload with the inventory version valid as of its scan time."""
    scans = main.withColumn(
        "seen_at", parse_instant(payload_field(col("payload"), 1))
    ).drop("payload")
    joined = as_of_join(
        scans, inventory_versions(lookup), "line_key", "seen_at", "valid_from"
    )
    return joined.select(
        *scans.drop("seen_at").columns, *INVENTORY_ATTRIBUTES, "valid_from"
    )


def site_daily_rollup(main: DataFrame, lookup: DataFrame) -> DataFrame:
    """Aggregate scan records, hosts and bytes by current site and day. An unknown site or day is null."""
    # Pre-aggregating by host keeps the join small and unskewed, and turns the distinct host count into a row count.
    daily_host_totals = (
        with_scan_fields(main)
        .groupBy("line_key", col("seen_at").cast("date").alias("scan_date"))
        .agg(count("*").alias("records"), F.sum("size_bytes").alias("size_bytes"))
    )
    return (
        daily_host_totals.join(current_inventory(lookup), "line_key", "left")
        .groupBy("site", "scan_date")
        .agg(
            F.sum("records").alias("records"),
            count("*").alias("hosts"),
            coalesce(F.sum("size_bytes"), lit(0)).alias("size_bytes"),
        )
    )


def get_latest_patches(patches: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each key's replacement records, taken from the latest patch file containing the key.

    File names sort in delivery order. `applied` holds the source `patch_file`, or null, of each stored
    `line_key`; a key is only patched by a later file. Output columns: `line_key`, `patch_file`, `payload`.
    """
    patches = patches.select(
        "line_key", col("source_file").alias("patch_file"), "payload"
    )
    key_versions = patches.select(
        "line_key", "patch_file", lit(False).alias("applied")
    ).union(
        applied.filter(col("patch_file").isNotNull()).select(
            "line_key", "patch_file", lit(True)
        )
    )
    latest = key_versions.groupBy("line_key").agg(
        F.max(struct("patch_file", "applied")).alias("last")
    )
    pending = latest.filter(~col("last.applied")).select("line_key", "last.patch_file")
    return join_dimension(patches, pending, ["line_key", "patch_file"], "left_semi")
