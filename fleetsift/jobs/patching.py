"""Merge inventory patches into persistent tables.

All records for a key are replaced by those in the latest patch file containing that key. Each stored row tracks
its `patch_file`, and deleted keys are retained as tombstones, so patches are idempotent and can safely be
applied out of order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from fleetsift.functions.lines import DELETION_PAYLOAD
from fleetsift.operators.enrich import enriched_row, lookup_join
from fleetsift.operators.inventory import get_latest_patches
from fleetsift.plans.scratch import materialize, scratch_scope
from fleetsift.plans.skew import join_dimension
from fleetsift.sources.tables import KeyedTable

_MERGE_KEY = ["line_key"]


class LookupTable:
    """Table of lookup records, updated by merging patches."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark,
            path,
            "line_key STRING, payload STRING, patch_file STRING",
            _MERGE_KEY,
        )

    def create(self, lookup: DataFrame) -> None:
        """Load the initial records if the table does not exist."""
        if not self._table.exists():
            self._table.insert(lookup)

    @scratch_scope()
    def apply(self, patches: DataFrame) -> None:
        """Merge patch records, which must include a `source_file` column."""
        changes = materialize(_get_effective_patches(patches, self._table))
        if changes.rows:
            self._table.replace(
                changes.frame.select(*_MERGE_KEY).distinct(), changes.frame
            )

    def read(self) -> DataFrame:
        is_patched = col("patch_file").isNotNull()
        active_df = self._table.read().filter(
            ~(is_patched & (col("payload") == DELETION_PAYLOAD))
        )
        return active_df.select("line_key", "payload", is_patched.alias("patched"))


class EnrichedTable:
    """Materialized enrichment result, refreshed incrementally by recomputing only the patched keys."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, "line_key STRING, row STRING, patch_file STRING", _MERGE_KEY
        )

    def create(self, main: DataFrame, lookup: DataFrame) -> None:
        """Load the initial enrichment result if the table does not exist."""
        if not self._table.exists():
            self._table.insert(
                lookup_join(main, lookup).select(*_MERGE_KEY, enriched_row())
            )

    def refresh(self, main: DataFrame, patches: DataFrame) -> DataFrame:
        """Merge patch records and return each `row` whose count changed, with its old and new counts."""
        changes = materialize(_get_effective_patches(patches, self._table)).frame
        keys = materialize(changes.select(*_MERGE_KEY).distinct())
        ranges = self._table.layout.ranges_of(keys.frame)

        def filter_to_patched_keys(df: DataFrame) -> DataFrame:
            return join_dimension(df, keys, _MERGE_KEY, "left_semi")

        old_df = self._table.read(filter_to_patched_keys, ranges).withColumn(
            "is_new", lit(False)
        )
        if keys.rows:
            row = when(col("lookup_payload") != DELETION_PAYLOAD, enriched_row())
            self._table.replace(
                keys.frame,
                lookup_join(filter_to_patched_keys(main), changes).withColumn(
                    "row", row
                ),
            )
        new_df = self._table.read(filter_to_patched_keys, ranges).withColumn(
            "is_new", lit(True)
        )
        return (
            old_df.union(new_df)
            .dropna(subset="row")
            .groupBy("row")
            .agg(
                count_if(~col("is_new")).alias("old_copies"),
                count_if("is_new").alias("new_copies"),
            )
            .filter(col("old_copies") != col("new_copies"))
        )

    def read(self) -> DataFrame:
        return self._table.read().select("row").dropna()


def _get_effective_patches(patches: DataFrame, table: KeyedTable) -> DataFrame:
    return get_latest_patches(
        patches, table.read(ranges=table.layout.ranges_of(patches))
    )
