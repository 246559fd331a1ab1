"""User-supplied SQL over the event stream, with plan analysis to determine whether it runs per row or per window."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, timestamp_millis, when

from fleetsift.functions.times import to_utc_ntz
from fleetsift.operators.events import (
    DEFAULT_WINDOW,
    clock_key,
    encode_events,
    require_event_fields,
    run_statement,
)
from fleetsift.schemas import EVENT_FIELDS, EVENT_SCHEMA

WINDOWED_EVENT_SCHEMA = f"{EVENT_SCHEMA}, partition_id BIGINT, window STRUCT<start TIMESTAMP_NTZ, end TIMESTAMP_NTZ>"

# Logical plan operators that process each row independently.
_ROW_WISE_OPERATORS = {
    "Project",
    "Filter",
    "Generate",
    "Expand",
    "Sort",
    "Repartition",
    "RepartitionByExpression",
}
_ROW_WISE_OPERATORS |= {"RebalancePartitions", "BatchEvalPython", "ArrowEvalPython"}
# Stream-static join types that are row-wise with the stream on the left and on the right, respectively.
_LOOKUP_JOINS = (
    {"INNER", "CROSS", "LEFT OUTER", "LEFT SEMI", "LEFT ANTI"},
    {"INNER", "CROSS", "RIGHT OUTER"},
)


@dataclass(frozen=True)
class Statement:
    """A SQL query on the `events` table, which has the five event fields, `partition_id` and `window` (start, end).

    The `window` attribute sets the window duration. Windows use processing time, or the messages' `time_column`
    if set; null timestamps get a null window. The query must return the five event fields. Other columns are ignored.
    """

    sql: str
    window: str = DEFAULT_WINDOW
    time_column: str | None = None

    def table_of(self, events: DataFrame) -> DataFrame:
        """Build the statement's input table from decoded messages."""
        timestamped = events.select(
            *EVENT_FIELDS, "partition_id", self._time().alias("time")
        )
        non_null_time = coalesce("time", F.expr("TIMESTAMP_NTZ '1970-01-01'"))
        windowed = timestamped.withColumn(
            "window", F.window(non_null_time, self.window)
        )
        return windowed.withColumn(
            "window", when(col("time").isNotNull(), col("window"))
        ).drop("time")

    def messages(self, table: DataFrame) -> DataFrame:
        """Run the statement and encode its result as messages keyed by wall-clock time."""
        return encode_events(run_statement(table, self.sql), clock_key())

    def needs_whole_windows(self, messages: DataFrame) -> bool:
        """Return whether a result row depends on all events in a window rather than on a single event.

        Raises ValueError if it depends on more than one window, as it would never be final on an unbounded stream.
        """
        if (
            self.time_column
            and dict(messages.dtypes).get(self.time_column) != "timestamp_ntz"
        ):
            raise ValueError(f"The messages have no time column {self.time_column!r}")
        empty_events = messages.sparkSession.read.schema(
            WINDOWED_EVENT_SCHEMA
        ).parquet()
        result = run_statement(empty_events, self.sql)
        require_event_fields(result)
        lineage = _WindowLineage()
        plan = result.select(*EVENT_FIELDS)._jdf.queryExecution().optimizedPlan()
        if lineage.windows_in(plan) is None and not result.isEmpty():
            raise ValueError(
                "The statement doesn't read the events, so every micro-batch would repeat its result"
            )
        return lineage.is_grouped

    def _time(self) -> Column:
        if self.time_column:
            return col(self.time_column)
        # Read the clock per row, so a long-running micro-batch is split across the windows it actually spans.
        return to_utc_ntz(timestamp_millis(clock_key().cast("bigint")))


class _WindowLineage:
    """Traces the window column through a logical plan and checks that every operator combining rows is keyed by it."""

    def __init__(self):
        self.is_grouped = False

    def windows_in(self, plan) -> set[int] | None:
        """Return the expression IDs of the columns identifying a row's window, or None if `plan` reads no events."""
        if any(
            self.windows_in(subquery) is not None
            for subquery in _seq_to_list(plan.subqueries())
        ):
            raise _unbounded_operation_error("a subquery")
        ids_by_child = [
            self.windows_in(child) for child in _seq_to_list(plan.children())
        ]
        operator = plan.nodeName()
        if _is_events_relation(plan):
            return {
                column.exprId().id()
                for column in _seq_to_list(plan.output())
                if column.name() == "window"
            }
        stream_sides = [
            side
            for side, window_ids in enumerate(ids_by_child)
            if window_ids is not None
        ]
        if not stream_sides:
            return None
        window_ids = ids_by_child[stream_sides[0]]
        if operator in ("Aggregate", "Window", "WindowGroupLimit"):
            keys = (
                plan.groupingExpressions()
                if operator == "Aggregate"
                else plan.partitionSpec()
            )
            if not any(
                _is_window_reference(key, window_ids) for key in _seq_to_list(keys)
            ):
                raise _unbounded_operation_error("a grouping without `window`")
            self.is_grouped = True
        elif operator == "Union" and len(stream_sides) == len(ids_by_child):
            return _union_window_ids(plan, ids_by_child)
        elif operator == "Join":
            if (
                len(stream_sides) > 1
                or plan.joinType().sql() not in _LOOKUP_JOINS[stream_sides[0]]
            ):
                raise _unbounded_operation_error(
                    "a join that is no lookup in a fixed table"
                )
        elif operator not in _ROW_WISE_OPERATORS:
            raise _unbounded_operation_error(f"a {operator}")
        aliases = (
            expr
            for expr in _seq_to_list(plan.expressions())
            if expr.nodeName() == "Alias"
        )
        return window_ids | {
            alias.exprId().id()
            for alias in aliases
            if _is_window_reference(alias, window_ids)
        }


def _is_events_relation(plan) -> bool:
    """Return whether `plan` is the events placeholder, which is the only Parquet relation without a path."""
    is_parquet = (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )
    return is_parquet and plan.relation().location().rootPaths().isEmpty()


def _union_window_ids(union, ids_by_child: list[set[int]]) -> set[int]:
    ids = [
        [column.exprId().id() for column in _seq_to_list(child.output())]
        for child in _seq_to_list(union.children())
    ]
    return {
        column[0]
        for column in zip(*ids)
        if all(
            expr_id in window_ids for expr_id, window_ids in zip(column, ids_by_child)
        )
    }


def _is_window_reference(expression, window_ids: set[int]) -> bool:
    while expression.nodeName() in ("Alias", "GetStructField"):
        expression = expression.child()
    return (
        expression.nodeName() == "AttributeReference"
        and expression.exprId().id() in window_ids
    )


def _seq_to_list(sequence) -> list:
    return [sequence.apply(index) for index in range(sequence.size())]


def _unbounded_operation_error(cause: str) -> ValueError:
    return ValueError(
        f"The statement's result could never be completed: it has {cause} over the whole stream"
    )
