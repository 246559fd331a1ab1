"""Threat-hunting queries over stored events, for activity the regular alert filter misses.

Uploads can contain duplicates. Rows with the same `event_id` are identical, and every query counts them once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    btrim,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    least,
    left,
    length,
    levenshtein,
    lit,
    ltrim,
    right,
    sequence,
    struct,
    substring_index,
    xxhash64,
)

from fleetsift.functions.indicators import DEFAULT_INDICATOR, Indicator
from fleetsift.functions.text import all_non_empty, ascii_lower
from fleetsift.operators.events import decode_events
from fleetsift.operators.inventory import current_inventory
from fleetsift.operators.records import with_scan_fields
from fleetsift.operators.verdicts import malicious_hashes, verdict_history
from fleetsift.plans.as_of import as_of_join
from fleetsift.plans.scratch import materialize
from fleetsift.plans.skew import join_dimension
from fleetsift.schemas import MALICIOUS, MD5, NAME, PROGRAM_STARTED

# Longer names get wider gaps instead of more gaps, which covers the whole name at a cost linear in its length.
_MAX_EDIT_POSITIONS = 256


def retro_hunt(events: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return events whose hash is now malicious but had a different verdict, or none, at event time."""
    malicious = materialize(malicious_hashes(verdicts))
    timestamped = events.dropna(subset="event_time").select(
        "event_id", "host_name", MD5, "event_time"
    )
    history = join_dimension(
        verdict_history(verdicts), malicious, [MD5], "left_semi"
    ).withColumnsRenamed({"decided_at": "since", "verdict": "verdict_then"})
    return (
        as_of_join(
            join_dimension(timestamped, malicious, [MD5]),
            history,
            MD5,
            "event_time",
            "since",
        )
        .filter(~col("verdict_then").eqNullSafe(MALICIOUS))
        .select("event_id", "host_name", MD5, "verdict_then", "decided_at")
        .distinct()
    )


def indicator_near_misses(
    events: DataFrame, indicator: Indicator = DEFAULT_INDICATOR
) -> DataFrame:
    """Return events that match only after normalizing whitespace, leading zeros, and the name's path and case."""
    event_type, name, md5 = (
        btrim(field, lit(" \t\r\n")) for field in ("event_type", NAME, MD5)
    )
    base_name = substring_index(substring_index(name, "/", -1), "\\", -1)
    matches_normalized = indicator.fits(
        ltrim(event_type, lit("0")), ascii_lower(base_name), md5
    )
    near_misses = events.filter(
        matches_normalized & ~indicator.matches().eqNullSafe(True)
    )
    return near_misses.select(
        "event_id", "host_name", "event_type", NAME, MD5
    ).distinct()


def masquerading_files(events: DataFrame, ratio: int = 10) -> DataFrame:
    """Return hashes that use a name on at most 1/`ratio` as many hosts as that name's most prevalent hash."""
    host_counts = materialize(
        events.filter(all_non_empty("host_name", NAME, MD5))
        .groupBy(NAME, ascii_lower(col(MD5)).alias(MD5))
        .agg(count_distinct("host_name").alias("hosts"))
    ).frame
    most_prevalent = F.min(struct(-col("hosts"), MD5))
    baseline = (
        host_counts.filter(col("hosts") >= ratio)
        .groupBy(NAME)
        .agg(
            most_prevalent[MD5].alias("usual_md5"), F.max("hosts").alias("usual_hosts")
        )
    )
    return join_dimension(host_counts, baseline, [NAME]).filter(
        col("hosts") * ratio <= col("usual_hosts")
    )


def lookalike_names(events: DataFrame, ratio: int = 10) -> DataFrame:
    """Return name pairs at edit distance 1 where one is on at least `ratio` times as many hosts as the other.

    Two names are one edit apart if and only if they share the text before and after some *gap* of one code
    point (empty in the shorter name). Using the text around each gap as a blocking key therefore finds every
    pair, with almost no false positives and no all-pairs comparison.
    """
    host_counts = materialize(
        events.filter(all_non_empty("host_name", NAME))
        .groupBy(col(NAME).alias("name"))
        .agg(count_distinct("host_name").alias("hosts"))
    ).frame
    common_names = _explode_edit_positions(
        host_counts.filter(col("hosts") >= ratio), "common"
    )
    return (
        join_dimension(
            _explode_edit_positions(host_counts, "rare"), common_names, ["gap"]
        )
        .filter(col("rare_hosts") * ratio <= col("common_hosts"))
        .filter(levenshtein("rare_name", "common_name", 1) == 1)
        .select("rare_name", "common_name", "rare_hosts", "common_hosts")
        .distinct()
    )


def _explode_edit_positions(host_counts: DataFrame, col_prefix: str) -> DataFrame:
    """Return one blocking key per name, possible length of the pair's `longer` name, and gap at that length."""
    name, longer_length, gap_count, gap_number = map(
        col, ("name", "longer", "gaps", "number")
    )
    start, end = (
        floor(boundary * longer_length / gap_count).cast("int")
        for boundary in (gap_number - 1, gap_number)
    )
    return (
        host_counts.withColumn("longer", explode(array(length(name), length(name) + 1)))
        .withColumn(
            "gaps", least(longer_length, lit(_MAX_EDIT_POSITIONS)).cast("bigint")
        )
        .withColumn("number", explode(sequence(lit(1), gap_count)))
        .select(
            name.alias(f"{col_prefix}_name"),
            col("hosts").alias(f"{col_prefix}_hosts"),
            xxhash64(
                longer_length, left(name, start), right(name, longer_length - end)
            ).alias("gap"),
        )
    )


def site_exposure(
    lookup: DataFrame, main: DataFrame, messages: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Count the hosts per site that have a malicious file (from scans) or have run one (from topic messages)."""
    scanned_files = with_scan_fields(main).select(
        "line_key", col("file_md5").alias(MD5), lit(False).alias("started")
    )
    executed_files = (
        decode_events(messages.dropna(subset="msg_key"))
        .filter(col("event_type") == PROGRAM_STARTED)
        .select("msg_key", MD5, lit(True))
    )
    exposed_hosts = (
        join_dimension(
            scanned_files.union(executed_files),
            malicious_hashes(verdicts),
            [MD5],
            "left_semi",
        )
        .groupBy("line_key")
        .agg(bool_or(~col("started")).alias("holds"), bool_or("started").alias("runs"))
    )
    return (
        current_inventory(lookup)
        .join(exposed_hosts, "line_key", "left")
        .groupBy("site")
        .agg(
            count("*").alias("hosts"),
            count_if("holds").alias("holding"),
            count_if("runs").alias("running"),
            count("holds").alias("exposed"),
        )
    )
