"""Match events against an arbitrarily large table of indicator rules (`RULE_SCHEMA`).

To avoid a cross join, each pattern is indexed by an *anchor*: its full text if it has no wildcard, otherwise
a literal prefix or suffix that any match must share. Events are equi-joined to the index on their name and
hash, and on the prefixes and suffixes of both; only the resulting candidate rules are fully evaluated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    contains,
    count,
    count_distinct,
    create_map,
    element_at,
    explode,
    greatest,
    left,
    lit,
    right,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetsift.functions.text import matches_pattern
from fleetsift.operators.verdicts import labeled_hashes
from fleetsift.plans.scratch import materialize
from fleetsift.plans.skew import join_dimension
from fleetsift.schemas import CLEAN, MALICIOUS, MD5, NAME

# Maps each matchable field to its event column. The corresponding rule column is `<field>_pattern`.
_FIELDS = {"name": NAME, "md5": MD5}

# Literal prefixes and suffixes are truncated to one of these lengths, which bounds the lookups per event.
_ANCHOR_LENGTHS = (8, 4, 2, 0)

_WHOLE, _START, _END = "whole", "start", "end"


def _anchor_hash(field: Column, side: Column, length: Column, text: Column) -> Column:
    anchor_text = (
        when(side == _START, left(text, length))
        .when(side == _END, right(text, length))
        .otherwise(text)
    )
    return xxhash64(xxhash64(field, side, length), anchor_text)


def _split_literals(pattern: Column) -> Column:
    return split(pattern, "[%_]")


def _longest_literal(pattern: Column) -> Column:
    with_lengths = transform(
        _split_literals(pattern),
        lambda text: struct(F.length(text), text.alias("text")),
    )
    return array_max(with_lengths)["text"]


def _matches_pattern(field: str) -> Column:
    """Check the field against the rule's pattern, compiling it only if cheaper checks are inconclusive."""
    text = col(_FIELDS[field])
    pattern = col(f"{field}_pattern")
    literal = col(f"{field}_literal")
    wildcard_match = contains(text, literal) & matches_pattern(text, pattern)
    return coalesce(
        when(pattern == literal, text == pattern).otherwise(wildcard_match), lit(False)
    )


class RuleIndex:
    """A rule table indexed by anchor, built once and reusable across batch and streaming DataFrames."""

    def __init__(self, rules: DataFrame):
        patterns = create_map(
            *(part for name in _FIELDS for part in (lit(name), col(f"{name}_pattern")))
        )
        literals = _split_literals(col("pattern"))
        prefix_length = F.length(element_at(literals, 1))
        suffix_length = F.length(element_at(literals, -1))
        anchor_length = coalesce(
            *(
                when(greatest(prefix_length, suffix_length) >= n, n)
                for n in _ANCHOR_LENGTHS
            )
        )
        is_literal = size(literals) == 1
        entries = (
            rules.withColumnRenamed("event_type", "rule_type")
            .withColumns(
                {
                    f"{name}_literal": _longest_literal(col(f"{name}_pattern"))
                    for name in _FIELDS
                }
            )
            .select("*", explode(patterns).alias("field", "pattern"))
            .dropna(subset="pattern")
            .withColumn("length", when(is_literal, 0).otherwise(anchor_length))
            .withColumn(
                "side",
                when(is_literal, _WHOLE)
                .when(prefix_length >= anchor_length, _START)
                .otherwise(_END),
            )
            .withColumn(
                "anchor",
                _anchor_hash(*map(col, ("field", "side", "length", "pattern"))),
            )
        )
        self._entries = materialize(entries.drop("pattern"))
        # Safe to collect: at most one row per field, side and anchor length, regardless of the rule count.
        self._shapes = (
            self._entries.frame.select("field", "side", "length").distinct().collect()
        )

    def match(self, events: DataFrame, time: str | None = None) -> DataFrame:
        """Return one row per event and matching rule, adding `rule_id` and `matched_on` ('name', 'md5' or 'both').

        If `time` names a column, the rule must also be active at that time. A null time only matches rules
        with no time bounds.
        """
        anchors = [
            _anchor_hash(*map(lit, spec), col(_FIELDS[spec.field]))
            for spec in self._shapes
        ]
        event_anchors = events.withColumn(
            "anchor", explode(array(*anchors).cast("array<bigint>"))
        )
        rule_applies = col("rule_type").isNull() | (
            col("rule_type") == col("event_type")
        )
        if time is not None:
            rule_applies &= col("active_from").isNull() | (
                col(time) >= col("active_from")
            )
            rule_applies &= col("active_to").isNull() | (col(time) < col("active_to"))
        name_matches = _matches_pattern("name")
        md5_matches = _matches_pattern("md5")
        # A rule that matches both fields joins on both anchors; keep only its name entry to avoid duplicates.
        should_emit = when(col("field") == "name", name_matches).otherwise(
            md5_matches & ~name_matches
        )
        matched_on = when((col("field") == "name") & md5_matches, "both").otherwise(
            col("field")
        )
        return (
            join_dimension(event_anchors, self._entries, ["anchor"])
            .filter(rule_applies & should_emit)
            .select(*events.columns, "rule_id", matched_on.alias("matched_on"))
        )


def backtest_rules(
    rules: DataFrame, events: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Count each rule's hits, hosts, hits by verdict and hits unique to it, ignoring its active period.

    Rules are evaluated once per distinct type, name and hash rather than once per event.
    """
    # Wrapping the three fields in a struct makes the join key null-safe.
    keyed_events = events.select(
        "event_id",
        "host_name",
        struct("event_type", *_FIELDS.values()).alias("subject"),
    )
    distinct_keys = (
        keyed_events.select("subject").distinct().select("subject", "subject.*")
    )
    matches = materialize(
        RuleIndex(rules).match(distinct_keys).select("subject", "rule_id")
    )
    matched_keys = (
        matches.frame.groupBy("subject")
        .agg(count("*").alias("rules"))
        .select("*", f"subject.{MD5}")
    )
    labeled_keys = join_dimension(
        matched_keys, labeled_hashes(verdicts), [MD5], "left"
    ).drop(MD5)

    matched_events = join_dimension(keyed_events, labeled_keys, ["subject"]).distinct()
    per_host = matched_events.groupBy("subject", "host_name", "verdict", "rules").agg(
        count("*").alias("events")
    )

    def count_hits(condition: Column) -> Column:
        return F.sum(when(condition, col("events")))

    totals = (
        join_dimension(per_host, matches, ["subject"])
        .groupBy("rule_id")
        .agg(
            F.sum("events").alias("hits"),
            count_distinct("host_name").alias("hosts"),
            count_hits(col("verdict") == MALICIOUS).alias("malicious_hits"),
            count_hits(col("verdict") == CLEAN).alias("clean_hits"),
            count_hits(col("rules") == 1).alias("sole_hits"),
        )
    )
    return rules.select("rule_id").join(totals, "rule_id", "left").fillna(0)
