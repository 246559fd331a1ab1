"""Incremental jobs that produce exact results over streams with arbitrarily late data.

A watermark would drop late rows, and without one the state store would grow without bound. These jobs
store their history as pre-aggregated Parquet instead, and recompute only what each micro-batch affects.
"""

from abc import abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.streaming import StreamingQuery

from fleetsift.plans.scratch import materialize, scratch_scope
from fleetsift.plans.skew import join_dimension
from fleetsift.sources.layouts import BucketLayout, by_hash, by_time
from fleetsift.sources.tables import COMMIT_NUMBER_COLUMN, BucketedTable, KeyedTable
from fleetsift.streaming.runner import StreamJob, StreamRun


class Ledger:
    """Rows persisted from earlier micro-batches, bucketed so that a new batch reads only the relevant ranges."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, layout: BucketLayout
    ):
        self.table = BucketedTable(spark, path, schema, layout)

    def record(self, df: DataFrame, batch_name: str) -> DataFrame:
        """Append a batch idempotently and return its rows as stored."""
        return self.table.read([self.table.append(df, batch_name)]).select(
            *self.table.columns
        )

    def record_unseen(
        self, df: DataFrame, key_columns: Sequence[str], batch_name: str
    ) -> DataFrame:
        """Deduplicate on `key_columns` and `record` the rows whose key is not stored yet, using null-safe equality.

        Rows with equal keys must have equal positions in the layout.
        """
        unseen = df.dropDuplicates(list(key_columns))
        if self.table.exists():
            unseen = materialize(unseen).frame
            seen = self._possible_copies(unseen, key_columns)
            unseen = unseen.join(
                seen,
                [unseen[name].eqNullSafe(seen[name]) for name in key_columns],
                "left_anti",
            )
        return self.record(unseen, batch_name)

    def read(self, after_commit: int = 0) -> DataFrame:
        """Return the rows written after commit number `after_commit`, or all rows by default."""
        df = self.table.read_parts(
            [part for part in self.table.parts() if part.number > after_commit]
        )
        return df.filter(col(COMMIT_NUMBER_COLUMN) > after_commit).select(
            *self.table.columns
        )

    def around(
        self, df: DataFrame, margin_seconds: int = 0, after_commit: int = 0
    ) -> DataFrame:
        """Return a superset of the stored rows at the layout positions in `df`, or within `margin_seconds` of them."""
        ranges = self.table.layout.ranges_of(df, margin_seconds)
        candidates = self.table.read_parts(self.table.parts(ranges), ranges)
        return candidates.filter(col(COMMIT_NUMBER_COLUMN) > after_commit).select(
            *self.table.columns
        )

    def _possible_copies(self, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Return a superset of the stored rows that share a key with a row in `df`.

        The key hashes of a small batch are broadcast, so the history table is scanned without a shuffle.
        """
        key_hash = xxhash64(*key_columns).alias("_key_hash")
        batch_hashes = materialize(df.select(key_hash))
        candidates = self.around(df)
        if not batch_hashes.fits_broadcast:
            return candidates
        return join_dimension(
            candidates.select("*", key_hash), batch_hashes, ["_key_hash"], "left_semi"
        )


class KeyedJob(StreamJob):
    """A job that merges each micro-batch into a keyed table."""

    SCHEMA: ClassVar[str]
    KEY: ClassVar[Sequence[str]]

    # Timestamp column in `KEY` to bucket the table by. If unset, the table is bucketed by a hash of the key.
    TIME: ClassVar[str | None] = None

    # Ordering columns that determine the latest row for a key. If empty, arrival order is used.
    VERSION: ClassVar[Sequence[str]] = ()

    @property
    def layout(self) -> BucketLayout:
        return by_time(self.TIME) if self.TIME else by_hash(*self.KEY)

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            self.table_path,
            self.SCHEMA,
            self.KEY,
            self.layout,
            self.VERSION,
        )

    def stored_under(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in `df`, reading only the matching buckets."""
        keys = materialize(df.select(*self.KEY).distinct())
        ranges = self.layout.ranges_of(keys.frame)
        return self.table.read(
            lambda stored: join_dimension(stored, keys, self.KEY, "left_semi"), ranges
        )

    def read(self) -> DataFrame:
        return self.table.read()


class RecomputingJob(KeyedJob):
    """A job whose output rows for each key are a function of that key's *facts*.

    Each micro-batch is summarized into facts, which are appended to a fact table. The affected keys are then
    recomputed from all their facts, so the output table always equals `derive(place(summarize(all input)))`.
    """

    FACT_SCHEMA: ClassVar[str]

    # Timestamp column to bucket the facts by. Facts that share a key must be at most `reach_seconds` apart.
    # If unset, the facts use the output table's layout.
    FACT_TIME: ClassVar[str | None] = None

    # Whether `derive` reads its input more than once. If so, the input is materialized to avoid repeated scans.
    REREADS_FACTS: ClassVar[bool] = False

    @property
    def reach_seconds(self) -> int:
        return 0

    @property
    def facts(self) -> Ledger:
        layout = by_time(self.FACT_TIME) if self.FACT_TIME else self.layout
        return Ledger(self.spark, f"{self.folder}/facts", self.FACT_SCHEMA, layout)

    @abstractmethod
    def summarize(self, batch: DataFrame) -> DataFrame:
        """Summarize one micro-batch into facts."""

    def place(self, facts: DataFrame) -> DataFrame:
        """Return one row per fact and key it contributes to. By default, each fact already contains its only key."""
        return facts

    @abstractmethod
    def derive(self, keyed_facts: DataFrame) -> DataFrame:
        """Compute the output rows for a set of keys from all of their facts."""

    def affected_by(self, new_facts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the keys invalidated by `new_facts`, and all keyed facts needed to recompute their rows."""
        affected_keys = materialize(self.place(new_facts).select(*self.KEY).distinct())
        candidates = self.place(self.facts.around(new_facts, self.reach_seconds))
        return affected_keys.frame, join_dimension(
            candidates, affected_keys, self.KEY, "left_semi"
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process the backlog with a single table refresh, since its micro-batches repeatedly affect the same keys."""
        self._run().for_each_batch(stream, self._record).awaitTermination()
        self._refresh()
        return self.read()

    def _start(self, stream: DataFrame, run: StreamRun) -> StreamingQuery:
        def record_and_refresh(batch: DataFrame, name: str) -> None:
            self._record(batch, name)
            self._refresh()

        return run.for_each_batch(stream, record_and_refresh)

    def _record(self, batch: DataFrame, name: str) -> None:
        self.facts.record(self.summarize(batch), name)

    @scratch_scope()
    def _refresh(self) -> None:
        """Apply new facts to the output table. Each output commit is named after the latest fact commit's number."""
        history, table = self.facts, self.table
        last_fact_commit = history.table.last_commit()
        last_refresh = table.changes.last_commit()
        applied_commit_number = int(last_refresh.name) if last_refresh else 0
        if last_fact_commit is None or last_fact_commit.number == applied_commit_number:
            return
        new_facts = history.read(after_commit=applied_commit_number)
        name = str(last_fact_commit.number)
        if last_refresh:
            stale_keys, facts = self.affected_by(new_facts)
            table.replace(
                stale_keys,
                self.derive(materialize(facts).frame if self.REREADS_FACTS else facts),
                name,
            )
        else:
            table.insert(self.derive(self.place(new_facts)), name)
