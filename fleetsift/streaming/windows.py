"""Message counts windowed by sender timestamp. Late-arriving messages update the windows they belong to."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, row_number

from fleetsift.functions.indicators import DEFAULT_INDICATOR, Indicator
from fleetsift.functions.text import all_non_empty
from fleetsift.operators.events import DEFAULT_WINDOW, decode_alerts, decode_events
from fleetsift.schemas import PROGRAM_STARTED
from fleetsift.streaming.incremental import RecomputingJob


def _window_start(duration: str) -> Column:
    return F.window("msg_time", duration)["start"].alias("window_start")


@dataclass(frozen=True)
class WindowCounts(RecomputingJob):
    """Count events, alerts and distinct hosts per window and event type."""

    window: str = DEFAULT_WINDOW
    indicator: Indicator = DEFAULT_INDICATOR

    SCHEMA = "window_start TIMESTAMP_NTZ, event_type STRING, events BIGINT, alerts BIGINT, hosts BIGINT"
    KEY = ("window_start",)
    TIME = "window_start"
    FACT_SCHEMA = "window_start TIMESTAMP_NTZ, event_type STRING, msg_key STRING, events BIGINT, alerts BIGINT"

    def summarize(self, batch: DataFrame) -> DataFrame:
        return (
            decode_events(batch.dropna(subset="msg_time"))
            .groupBy(_window_start(self.window), "event_type", "msg_key")
            .agg(
                count("*").alias("events"),
                count_if(self.indicator.matches()).alias("alerts"),
            )
        )

    def derive(self, facts: DataFrame) -> DataFrame:
        return facts.groupBy("window_start", "event_type").agg(
            F.sum("events").alias("events"),
            F.sum("alerts").alias("alerts"),
            count_distinct("msg_key").alias("hosts"),
        )


@dataclass(frozen=True)
class TopPrograms(RecomputingJob):
    """Rank the top programs in each window by start count, breaking ties by ascending name."""

    window: str = "10 minutes"
    top: int = 3

    SCHEMA = (
        "window_start TIMESTAMP_NTZ, place INT, action_file_name STRING, starts BIGINT"
    )
    KEY = ("window_start",)
    TIME = "window_start"
    FACT_SCHEMA = "window_start TIMESTAMP_NTZ, action_file_name STRING, starts BIGINT"

    def summarize(self, batch: DataFrame) -> DataFrame:
        return (
            decode_events(batch.dropna(subset="msg_time"))
            .filter(
                (col("event_type") == PROGRAM_STARTED)
                & all_non_empty("action_file_name")
            )
            .groupBy(_window_start(self.window), "action_file_name")
            .agg(count("*").alias("starts"))
        )

    def derive(self, facts: DataFrame) -> DataFrame:
        totals = facts.groupBy("window_start", "action_file_name").agg(
            F.sum("starts").alias("starts")
        )
        rank_window = Window.partitionBy("window_start").orderBy(
            desc("starts"), "action_file_name"
        )
        # Spark pushes the limit below the shuffle, so each task shuffles only its top rows, even for a large window.
        return totals.withColumn("place", row_number().over(rank_window)).filter(
            col("place") <= self.top
        )


@dataclass(frozen=True)
class AlertBursts(RecomputingJob):
    """Find sliding windows where a host raises at least `threshold` alerts. Overlapping windows are not merged."""

    window_seconds: int = 60
    slide_seconds: int = 5
    threshold: int = 3
    indicator: Indicator = DEFAULT_INDICATOR

    SCHEMA = "msg_key STRING, window_start TIMESTAMP_NTZ, alerts BIGINT, hashes BIGINT"
    KEY = ("msg_key", "window_start")
    TIME = "window_start"
    FACT_SCHEMA = "msg_key STRING, step_start TIMESTAMP_NTZ, action_file_md5 STRING, alerts BIGINT"
    FACT_TIME = "step_start"

    def __post_init__(self) -> None:
        if self.window_seconds % self.slide_seconds:
            raise ValueError("The window must be a multiple of the slide")

    @property
    def reach_seconds(self) -> int:
        return self.window_seconds

    def summarize(self, batch: DataFrame) -> DataFrame:
        """Pre-aggregate alerts per slide interval, so only the counts are replicated across windows."""
        step_start = _window_start(f"{self.slide_seconds} seconds").alias("step_start")
        alerts = decode_alerts(
            batch.dropna(subset=["msg_key", "msg_time"]), self.indicator
        )
        return alerts.groupBy("msg_key", step_start, "action_file_md5").agg(
            count("*").alias("alerts")
        )

    def place(self, facts: DataFrame) -> DataFrame:
        window = F.window(
            "step_start",
            f"{self.window_seconds} seconds",
            f"{self.slide_seconds} seconds",
        )
        return facts.withColumn("window_start", window["start"])

    def derive(self, facts: DataFrame) -> DataFrame:
        return (
            facts.groupBy(*self.KEY)
            .agg(
                F.sum("alerts").alias("alerts"),
                count_distinct("action_file_md5").alias("hashes"),
            )
            .filter(col("alerts") >= self.threshold)
        )
