"""Hot reloading of match rules and conditions in a running stream."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from fleetsift.operators.events import decode_events
from fleetsift.operators.rules import RuleIndex
from fleetsift.plans.scratch import ScratchSpace
from fleetsift.schemas import ENVELOPE_SCHEMA, EVENT_SCHEMA, RULE_SCHEMA
from fleetsift.sources.tables import AppendTable, Commit
from fleetsift.streaming.runner import BatchwiseAppendJob


class Watchlist:
    """Versioned match criteria, where each version is either a rule table or a SQL condition.

    Versions are published atomically and retained, so every match can be traced to its rule or condition.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = AppendTable(spark, path, f"{RULE_SCHEMA}, condition STRING")
        self._space = ScratchSpace()
        self._prepared: tuple[Commit, Callable[[DataFrame], DataFrame]] | None = None

    def publish_rules(self, rules: DataFrame) -> int:
        """Publish `rules` as the active version and return its version number."""
        return self._versions.append(
            rules.select(*StructType.fromDDL(RULE_SCHEMA).names)
        ).number

    def publish_condition(self, condition: str) -> int:
        """Publish a SQL condition on decoded events as the active version. A condition that fails Spark's
        analysis is rejected here, so it cannot fail the running stream."""
        self._spark.createDataFrame([], f"{ENVELOPE_SCHEMA}, {EVENT_SCHEMA}").filter(
            condition
        )
        return self._versions.append(
            self._spark.range(1).select(lit(condition).alias("condition"))
        ).number

    def match(self, events: DataFrame) -> DataFrame:
        """Match `events` against the latest version, adding its number as the `version` column.

        Each version is prepared once and cached, so the result must be consumed before the next call.
        """
        if not (latest_commit := self._versions.last_commit()):
            raise ValueError("The watchlist has no version yet")
        if not self._prepared or self._prepared[0] != latest_commit:
            self._space.clear()
            with self._space.in_use():
                self._prepared = latest_commit, self._prepare(
                    self._versions.read([latest_commit])
                )
        return self._prepared[1](events).withColumn(
            "version", lit(latest_commit.number)
        )

    @staticmethod
    def _prepare(version_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
        if condition_row := version_df.select("condition").dropna().first():
            return lambda events: events.filter(condition_row[0]).withColumn(
                "matched_on", lit("condition")
            )
        index = RuleIndex(version_df.drop("condition"))
        return lambda events: index.match(events, time="msg_time")


@dataclass(frozen=True)
class LiveMatches(BatchwiseAppendJob):
    """Matches each micro-batch against the latest watchlist version.

    Writes are atomic and idempotent, so each message's results come from exactly one version, even after a crash.
    """

    watchlist: Watchlist

    SCHEMA = "partition_id BIGINT, msg_offset BIGINT, version BIGINT, rule_id BIGINT, matched_on STRING"

    def transform(self, df: DataFrame) -> DataFrame:
        return self.watchlist.match(decode_events(df))
