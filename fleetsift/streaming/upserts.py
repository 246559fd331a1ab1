"""Streaming jobs that incrementally upsert uploaded events or incoming files into a stored table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetsift.functions.text import all_non_empty
from fleetsift.operators.enrich import enriched_row, lookup_join
from fleetsift.operators.records import parse_records
from fleetsift.plans.scratch import materialize
from fleetsift.plans.skew import join_dimension
from fleetsift.schemas import LINE_ID, MD5, REGISTRY_TYPES, REGISTRY_WRITTEN
from fleetsift.sources.layouts import by_hash, by_time
from fleetsift.streaming.incremental import KeyedJob, Ledger, RecomputingJob
from fleetsift.streaming.runner import StreamRun


class RegistryState(KeyedJob):
    """Maintain each host's registry state from the latest event per key, breaking ties by highest event ID.

    Deletions are stored as tombstones, so a late-arriving older write cannot restore a deleted key.
    The table resolves versions itself, so a micro-batch never has to read existing rows.
    """

    SCHEMA = (
        "host_name STRING, action_register_key_name STRING, action_register_data STRING, "
        "written_at TIMESTAMP_NTZ, event_id BIGINT, event_type STRING"
    )
    KEY = ("host_name", "action_register_key_name")
    VERSION = ("written_at", "event_id")

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .filter(col("event_type") == REGISTRY_WRITTEN)
            .drop("event_type")
        )

    def _start(self, stream: DataFrame, run: StreamRun) -> StreamingQuery:
        events = (
            stream.filter(
                col("event_type").isin(*REGISTRY_TYPES)
                & all_non_empty("action_register_key_name")
            )
            .dropna(subset=["host_name", "event_time"])
            .withColumnRenamed("event_time", "written_at")
        )
        return run.for_each_batch(
            events.to(StructType.fromDDL(self.SCHEMA)), self._merge
        )

    def _merge(self, batch: DataFrame, name: str) -> None:
        event = struct(*self.VERSION, "event_type", "action_register_data")
        self.table.upsert(
            batch.groupBy(*self.KEY)
            .agg(F.max(event).alias("event"))
            .select(*self.KEY, "event.*"),
            name,
        )


class FileCatalog(KeyedJob):
    """Maintain the event count, distinct host count, and first and last seen times for each file hash.

    Each micro-batch increments the stored totals instead of recomputing them, so a frequent hash costs no more
    than a rare one. Two history tables deduplicate events and (hash, host) pairs across micro-batches.
    """

    SCHEMA = (
        "action_file_md5 STRING, events BIGINT, hosts BIGINT, first_seen TIMESTAMP_NTZ, "
        "last_seen TIMESTAMP_NTZ, first_name STRING, first_event_id BIGINT"
    )
    KEY = (MD5,)

    _SIGHTING_SCHEMA = (
        "event_id BIGINT, received_at TIMESTAMP_NTZ, event_time TIMESTAMP_NTZ, host_name STRING, "
        "action_file_name STRING, action_file_md5 STRING"
    )

    def read(self) -> DataFrame:
        return self.table.read().drop("first_event_id")

    def _start(self, stream: DataFrame, run: StreamRun) -> StreamingQuery:
        file_events = stream.filter(all_non_empty(MD5)).to(
            StructType.fromDDL(self._SIGHTING_SCHEMA)
        )
        return run.for_each_batch(file_events, self._merge)

    def _merge(self, batch: DataFrame, name: str) -> None:
        table = self.table
        seen_events = Ledger(
            self.spark,
            f"{self.folder}/events",
            self._SIGHTING_SCHEMA,
            by_time("received_at"),
        )
        host_key = [MD5, "host_name"]
        seen_hosts = Ledger(
            self.spark,
            f"{self.folder}/hosts",
            f"{MD5} STRING, host_name STRING",
            by_hash(*host_key),
        )
        new_events = seen_events.record_unseen(batch, ["event_id"], name)
        new_hosts = seen_hosts.record_unseen(
            new_events.select(*host_key).dropna(), host_key, name
        )
        partial_totals = new_events.select(
            MD5,
            lit(1).alias("events"),
            lit(0).alias("hosts"),
            col("event_time").alias("first_seen"),
            col("event_time").alias("last_seen"),
            col("action_file_name").alias("first_name"),
            col("event_id").alias("first_event_id"),
        ).unionByName(
            new_hosts.select(MD5, lit(1).alias("hosts")), allowMissingColumns=True
        )
        if table.exists():
            partial_totals = partial_totals.unionByName(self.stored_under(new_events))
        table.upsert(self._add_up(partial_totals), name)

    @staticmethod
    def _add_up(partial_totals: DataFrame) -> DataFrame:
        sort_key = struct(
            col("first_seen").isNull(), "first_seen", "first_event_id", "first_name"
        )
        totals = partial_totals.groupBy(MD5).agg(
            F.sum("events").alias("events"),
            F.sum("hosts").alias("hosts"),
            F.max("last_seen").alias("last_seen"),
            F.min(when(col("first_event_id").isNotNull(), sort_key)).alias("first"),
        )
        return totals.select("*", "first.*")


@dataclass(frozen=True)
class IncrementalEnrichment(RecomputingJob):
    """Update the enriched table as main input lines arrive, rewriting only the affected keys.

    The numbered `lookup_lines` are snapshotted on the job's first run and are never refreshed.
    """

    lookup_lines: DataFrame

    SCHEMA = "line_key STRING, source_file STRING, line_no BIGINT, main_count BIGINT, row STRING"
    KEY = ("line_key",)
    FACT_SCHEMA = "line_key STRING, payload STRING"
    REREADS_FACTS = True

    def summarize(self, batch: DataFrame) -> DataFrame:
        return parse_records(batch)

    def derive(self, facts: DataFrame) -> DataFrame:
        keys = materialize(facts.select(*self.KEY).distinct())
        matched_lookup = join_dimension(
            self._lookup().around(keys.frame), keys, self.KEY, "left_semi"
        )
        return lookup_join(facts, matched_lookup).select("*", enriched_row())

    def read(self) -> DataFrame:
        return self.table.read().select(*LINE_ID, "main_count", "row")

    def _refresh(self) -> None:
        if not self.table.exists():
            # Before any facts arrive, seed the table with one row per lookup record and an empty payload list.
            defaults = {
                "main_count": lit(0),
                "main_payloads": lit(""),
                "lookup_payload": col("payload"),
            }
            lookup = self._lookup().record(parse_records(self.lookup_lines), "first")
            self.table.insert(
                lookup.withColumns(defaults).select("*", enriched_row()), name="0"
            )
        super()._refresh()

    def _lookup(self) -> Ledger:
        schema = "source_file STRING, line_no BIGINT, line_key STRING, payload STRING"
        return Ledger(self.spark, f"{self.folder}/lookup", schema, self.layout)
