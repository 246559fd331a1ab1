"""Exact deduplication of a stream of Parquet files, using only built-in operations.

Spark's RocksDB state store keeps one entry per digest, with no expiry: the ID to retain, the row count, and the
anchor, a locator (file and row) of the first text with that digest. No text is held in state. When a later row
matches an entry, both texts are fetched by locator and compared in full, so a hash collision never causes a false
duplicate.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    sha2,
    struct,
    xxhash64,
)

from fleetsift.llm.frames import deduplicate_groups, row_key, text_or_empty
from fleetsift.plans.scratch import materialize, scratch_folder, scratch_scope
from fleetsift.plans.skew import join_dimension
from fleetsift.session import ROCKSDB_STATE_SETTINGS, session_settings
from fleetsift.sources.tables import AppendTable
from fleetsift.sources.topics import stream_parquet
from fleetsift.streaming.runner import StreamRun

_LOCATOR = "STRUCT<file STRING, row BIGINT>"
# Input rows populate the first four columns; state updates populate `digest` and the last three.
_CHANGE_SCHEMA = (
    f"digest STRING, doc_id BIGINT, row_key STRING, locator {_LOCATOR}, "
    f"keeper STRUCT<doc_id BIGINT, locator {_LOCATOR}>, group_size BIGINT, anchor {_LOCATOR}"
)


def sha256(text: Column) -> Column:
    return sha2(text, 256)


class StreamingDeduplicator:
    """Deduplicates the documents (`doc_id`, `text`) under `source`, storing its state and results in `folder`.

    Source files must not change once read, because locators reference them. Texts are compared byte for byte at any
    length, with null treated as empty. Among duplicates the largest `doc_id` is retained, with null IDs sorting
    lowest. If several duplicates share that ID, exactly one of them is retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._source = source
        self._folder = folder
        self._digest = digest
        self._schema = spark.read.parquet(source).select("doc_id", "text").schema
        self._changes = AppendTable(spark, f"{folder}/changes", _CHANGE_SCHEMA)
        self._collisions = AppendTable(
            spark,
            f"{folder}/collisions",
            f"digest STRING, locator {_LOCATOR}, text BINARY",
        )

    def catch_up(self, **reader_options: str) -> DataFrame:
        """Process files added since the last call and return the deduplication result for every row read so far.

        One row per document: `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `row_key`.
        """
        hashed_rows = self._sightings(
            stream_parquet(
                self._spark, self._source, self._schema.toDDL(), reader_options
            )
        )
        state_updates = hashed_rows.groupBy("digest").agg(
            *_group_aggregates(),
            F.min(struct("arrived", "locator"))["locator"].alias("anchor"),
        )
        changes = state_updates.unionByName(
            hashed_rows.drop("arrived"), allowMissingColumns=True
        )
        with session_settings(self._spark, ROCKSDB_STATE_SETTINGS):
            query = StreamRun(f"{self._folder}/state").for_each_batch(
                changes, self._changes.append, "update"
            )
        query.awaitTermination()
        self._check_new_hits()
        return self._verdicts()

    def _sightings(self, documents: DataFrame) -> DataFrame:
        return documents.select(
            "doc_id",
            row_key().alias("row_key"),
            self._digest(text_or_empty()).alias("digest"),
            _locator(),
            current_timestamp().alias("arrived"),
        )

    @scratch_scope()
    def _check_new_hits(self) -> None:
        """Check all pending micro-batches for hash collisions in one pass, so a backlog reads each file only once.

        Each check's commit is named after the last batch it covers, so an interrupted check is redone on the next run.
        """
        last_check = self._collisions.last_commit()
        last_checked_batch = int(last_check.name) if last_check else 0
        if pending := [
            commit
            for commit in self._changes.commits()
            if commit.number > last_checked_batch
        ]:
            self._collisions.append(
                self._false_hits(self._changes.read(pending)), str(pending[-1].number)
            )

    def _false_hits(self, changes: DataFrame) -> DataFrame:
        """Return hash collisions: `digest`, `locator` and `text` of new rows whose text differs from their anchor's."""
        matched_digests = (
            changes.filter("group_size > 1").select("digest", "anchor").distinct()
        )
        candidates = join_dimension(
            changes.filter("locator IS NOT NULL").select("digest", "locator"),
            matched_digests,
            ["digest"],
        )
        to_verify = candidates.filter("locator != anchor").select(
            "digest", "locator", lit(False).alias("is_anchor")
        )
        texts = self._fetch(
            to_verify.union(matched_digests.withColumn("is_anchor", lit(True)))
        )
        anchors = texts.filter("is_anchor").select(
            "digest", col("text").alias("first_text")
        )
        # Both sides are reshuffled, so adaptive query execution can split a skewed digest with many duplicates.
        joined = texts.filter("NOT is_anchor").join(anchors.hint("merge"), "digest")
        return joined.filter("text != first_text").select("digest", "locator", "text")

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Add the text bytes for each `locator`, reading only the referenced files."""
        requested = materialize(locators)
        # Collects one hash per file, which is less than the stream's own file listing already holds.
        file_hashes = [
            str(file_hash)
            for (file_hash,) in requested.frame.select(xxhash64("locator.file"))
            .distinct()
            .collect()
        ]
        rows = self._spark.read.schema(self._schema).parquet(self._source)
        rows = rows.filter(
            f"xxhash64(_metadata.file_path) IN ({', '.join(file_hashes) or 'NULL'})"
        )
        source_texts = rows.select(
            _locator(), text_or_empty().cast("binary").alias("text")
        )
        fetched = materialize(join_dimension(source_texts, requested, ["locator"]))
        if fetched.rows != requested.rows:
            raise FileNotFoundError(
                f"{requested.rows - fetched.rows} texts that were read from {self._source} are gone"
            )
        return fetched.frame

    def _verdicts(self) -> DataFrame:
        changes = self._changes.read()
        collisions = self._collisions.read()
        rows = changes.filter("locator IS NOT NULL").select(
            "doc_id", "row_key", "digest", "locator"
        )
        # State values never decrease, so the max is the latest version. Rows without duplicates need no state entry.
        state_updates = changes.filter("group_size > 1").groupBy("digest")
        groups = state_updates.agg(
            F.max("keeper").alias("keeper"), F.max("group_size").alias("group_size")
        )
        join_keys = ["digest"]
        if not collisions.isEmpty():
            rows, groups = _split_collisions(rows, groups, collisions)
            join_keys.append("variant")
        survivor = coalesce("keeper", struct("doc_id", "locator"))
        return join_dimension(rows, groups, join_keys, "left").select(
            "doc_id",
            survivor["doc_id"].alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (survivor["locator"] == col("locator")).alias("kept"),
            *("digest", "row_key"),
        )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one row per distinct text, preserving all columns. See `StreamingDeduplicator` for which row is kept."""

    def find_duplicates() -> DataFrame:
        folder = scratch_folder(documents.sparkSession)
        # Stage to Parquet, because locators reference files and the DataFrame may not be file-backed.
        documents.select(
            col("doc_id").cast("long"), text_or_empty().alias("text")
        ).write.parquet(f"{folder}/texts")
        deduplicator = StreamingDeduplicator(
            documents.sparkSession, f"{folder}/texts", f"{folder}/findings"
        )
        return deduplicator.catch_up().filter("group_size > 1")

    return deduplicate_groups(documents, find_duplicates)


def _locator() -> Column:
    return (
        struct("_metadata.file_path", "_metadata.row_index")
        .cast(_LOCATOR)
        .alias("locator")
    )


def _group_aggregates() -> tuple[Column, Column]:
    return F.max(struct("doc_id", "locator")).alias("keeper"), count("*").alias(
        "group_size"
    )


def _split_collisions(
    rows: DataFrame, groups: DataFrame, collisions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Regroup colliding digests by text. `variant` holds the text, or a null text for the digest's anchor text."""
    rows = join_dimension(
        rows, collisions.drop("digest"), ["locator"], "left"
    ).withColumn("variant", struct("text"))
    colliding_digests = materialize(collisions.select("digest").distinct())
    regrouped = (
        join_dimension(rows, colliding_digests, ["digest"])
        .groupBy("digest", "variant")
        .agg(*_group_aggregates())
    )
    unaffected_groups = join_dimension(
        groups, colliding_digests, ["digest"], "left_anti"
    )
    return rows, regrouped.unionByName(
        unaffected_groups.withColumn(
            "variant", struct(lit(None).cast("binary").alias("text"))
        )
    )
