"""Streaming jobs that check each message against static data: rules, the inventory, a hash screen or a model.

The static side is prepared once at job startup, not for every micro-batch.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from fleetsift.functions.indicators import DEFAULT_INDICATOR, Indicator
from fleetsift.learning.hash_screen import HashScreen
from fleetsift.learning.name_model import NameModel
from fleetsift.operators.events import decode_alerts, decode_events
from fleetsift.operators.inventory import current_inventory
from fleetsift.operators.rules import RuleIndex
from fleetsift.plans.scratch import MeasuredTable, ScratchSpace, materialize
from fleetsift.plans.skew import look_up
from fleetsift.schemas import MD5, MESSAGE_ID, NAME
from fleetsift.streaming.runner import AppendJob, BatchwiseAppendJob


@dataclass(frozen=True)
class RuleMatches(AppendJob):
    """Emits one row per message and matching rule that was active at the message's timestamp."""

    rules: DataFrame

    SCHEMA = "partition_id BIGINT, msg_offset BIGINT, rule_id BIGINT, matched_on STRING"

    def transform(self, messages: DataFrame) -> DataFrame:
        return RuleIndex(self.rules).match(decode_events(messages), time="msg_time")


@dataclass(frozen=True)
class EnrichedAlerts(BatchwiseAppendJob):
    """Emits one row per alert, enriched with its host's current site, OS and team from `lookup`, if available."""

    lookup: DataFrame
    indicator: Indicator = DEFAULT_INDICATOR

    SCHEMA = (
        "partition_id BIGINT, msg_offset BIGINT, msg_key STRING, action_file_name STRING, "
        "action_file_md5 STRING, site STRING, os STRING, team STRING"
    )

    def transform(self, messages: DataFrame) -> DataFrame:
        return look_up(
            decode_alerts(messages, self.indicator), self._hosts, ["msg_key"], "left"
        )

    @cached_property
    def _hosts(self) -> MeasuredTable:
        with ScratchSpace().in_use():
            return materialize(
                current_inventory(self.lookup).withColumnRenamed("line_key", "msg_key")
            )


@dataclass(frozen=True)
class ScreenedMessages(BatchwiseAppendJob):
    """Emits the messages whose file hash passes the `HashScreen`."""

    screen: HashScreen

    SCHEMA = "partition_id BIGINT, msg_offset BIGINT, action_file_md5 STRING"

    def transform(self, messages: DataFrame) -> DataFrame:
        return self.screen.keep_passing(
            decode_events(messages).select(*MESSAGE_ID, MD5)
        )


@dataclass(frozen=True)
class ScoredNames(BatchwiseAppendJob):
    """Emits the messages whose file name was not seen in training, each with a randomness score for that name."""

    model: NameModel

    SCHEMA = "partition_id BIGINT, msg_offset BIGINT, action_file_name STRING, surprise DOUBLE"

    def transform(self, messages: DataFrame) -> DataFrame:
        return self.model.score_unseen(
            decode_events(messages).select(*MESSAGE_ID, NAME)
        )
