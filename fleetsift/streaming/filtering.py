"""Streaming filter that reads a topic, applies a SQL statement and publishes the results to another topic."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from fleetsift.functions.indicators import DEFAULT_STATEMENT
from fleetsift.operators.events import DEFAULT_WINDOW, decode_events, locate_fields
from fleetsift.plans.scratch import materialize, scratch_scope
from fleetsift.plans.skew import join_dimension
from fleetsift.sources.folders import Folder
from fleetsift.sources.layouts import by_time
from fleetsift.sources.topics import EARLIEST, Destination, Source, StartingOffsets
from fleetsift.streaming.incremental import Ledger
from fleetsift.streaming.journal import ProgressJournal
from fleetsift.streaming.landing import DeadLetters
from fleetsift.streaming.runner import StreamRun, run_concurrently
from fleetsift.streaming.statements import WINDOWED_EVENT_SCHEMA, Statement


def run_filter(
    source: Source,
    destination: Destination,
    run: StreamRun,
    *,
    statement: str = DEFAULT_STATEMENT,
    window: str = DEFAULT_WINDOW,
    time_column: str | None = None,
    starting_offsets: StartingOffsets = EARLIEST,
    dead_letters: DeadLetters | None = None,
    strict: bool = False,
    journal: ProgressJournal | None = None,
) -> None:
    """Run the filter until all available input is processed or, if `run` has a trigger interval, until stopped.

    See `Statement` for the SQL and windowing semantics, and `WindowFeed` for windowed aggregations. A statement that
    can't be completed is rejected before any data is read. `starting_offsets` applies only to the first run; later
    runs resume from the checkpoint. Undecodable messages go to `dead_letters`, by default `dead-letters` under the
    checkpoint directory; with `strict`, the first one fails the job instead. Progress is recorded in `journal`, if
    given. Each micro-batch is fetched and parsed once for all these outputs.
    """
    messages = source.stream(starting_offsets, run.checkpoint)
    spark = messages.sparkSession
    query = Statement(statement, window, time_column)
    is_grouped = query.needs_whole_windows(messages)
    feed = (
        WindowFeed(spark, f"{run.checkpoint}/windows", query, destination)
        if is_grouped
        else None
    )
    dead_letters = dead_letters or DeadLetters(spark, f"{run.checkpoint}/dead-letters")

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        started_at = datetime.now(timezone.utc)
        parsed_df = locate_fields(batch_df).persist()
        try:
            events = query.table_of(decode_events(parsed_df, strict))
            if feed:
                feed.record(events, batch_name, publish=bool(run.interval))
            else:
                destination.publish(query.messages(events), batch_name)
            if not strict:
                dead_letters.take(parsed_df, batch_name)
            if journal:
                journal.record(
                    parsed_df, None if feed else query, started_at, batch_name
                )
        finally:
            parsed_df.unpersist()

    query_starters = [
        lambda: run.part("filter").for_each_batch(messages, process_batch)
    ]
    if journal:
        journal.check_saved_offsets(source)
        query_starters.insert(
            0, lambda: journal.count_arrivals(messages, run.part("arrivals"))
        )
    run_concurrently(query_starters)
    if feed:
        feed.publish_changes()


class WindowFeed:
    """Publishes the results of a windowed aggregation without dropping any window or late event.

    Events are stored in a history table bucketed by window. The statement is then recomputed over all events in the
    changed windows: once at the end of a bounded run, or after each micro-batch of an unbounded one. A window that
    receives more events later is therefore republished in full, and its latest messages supersede earlier ones.
    Processing-time windows close when their run ends.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        statement: Statement,
        destination: Destination,
    ):
        self._statement = statement
        self._destination = destination
        self._events = Ledger(
            spark, f"{folder}/events", WINDOWED_EVENT_SCHEMA, by_time("window.start")
        )
        self._mark = Folder(spark, f"{folder}/published")
        self._published = int(self._mark.exists() and self._mark.read_text() or 0)
        self._closed = 0 if statement.time_column else self._published

    def record(self, events: DataFrame, batch_name: str, publish: bool) -> None:
        self._events.record(events, batch_name)
        if publish:
            self.publish_changes()

    @scratch_scope()
    def publish_changes(self) -> None:
        last_commit = self._events.table.last_commit()
        if last_commit is None or last_commit.number == self._published:
            return
        events = self._events.read(after_commit=self._published)
        if self._published > self._closed:
            # Wrap the window in a struct to make the join key null-safe.
            join_key = "struct(window) AS changed"
            changed_windows = materialize(events.selectExpr(join_key).distinct())
            candidates = self._events.around(
                events, after_commit=self._closed
            ).selectExpr("*", join_key)
            events = join_dimension(
                candidates, changed_windows, ["changed"], "left_semi"
            ).drop("changed")
        self._destination.publish(self._statement.messages(events), last_commit.name)
        self._mark.write_text(str(last_commit.number))
        self._published = last_commit.number
