"""Enrich each lookup record with the main records that share its join key.

All functions take records (see `parse_records`). A key's *payload list* contains its payloads, including
duplicates, sorted by code point and separated by a comma and a space.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    greatest,
    least,
    length,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    zeroifnull,
)

from fleetsift.functions.lines import RECORD_TOKENS, first_token
from fleetsift.functions.times import floor_div
from fleetsift.plans.limits import MAX_GROUP_BYTES
from fleetsift.plans.ordered import (
    SLICE_COLUMN,
    assign_range_slices,
    running_sum,
    with_running_aggregates,
)
from fleetsift.plans.scratch import materialize, measure
from fleetsift.plans.skew import (
    SALT_BUCKETS_PER_LIMIT,
    WEIGHT_COLUMN,
    SkewedKeys,
    explode_range,
    join_dimension,
    join_many_to_many,
    filter_skewed_keys,
    salted_join,
    target_task_count,
)

# An enriched row has the format `key, [main, main],lookup`.
LIST_OPENER = ", ["
LIST_SEPARATOR = ", "
LIST_CLOSER = "],"

CHUNK_SIZE = 50

# Spark and Parquet values must be under 2 GiB. Leave headroom for the rest of the row.
MAX_LIST_BYTES = 2**31 - 2**16

_JOIN_KEY = ["line_key"]
_ITEMS_PER_PIECE = 1000


class ListTooLongError(ValueError):
    """Raised when a key's payload list is too large for a single value."""

    def __init__(self, key: str):
        super().__init__(
            f"The payload list of key {key!r} is too long for one row; it has to be written in chunks"
        )


@dataclass(frozen=True)
class _Lists:
    """Records split by whether a single task can sort their key's list. `sizes` holds the sizes of the `long` lists."""

    short: DataFrame
    long: DataFrame | None = None
    sizes: DataFrame | None = None

    @classmethod
    def of(cls, records: DataFrame, skewed_keys: SkewedKeys) -> "_Lists":
        if not skewed_keys:
            return cls(records)
        # Materialize so that the short and long branches don't each re-parse the input.
        materialized = materialize(
            skewed_keys.weigh(records.select(*_JOIN_KEY, "payload"))
        ).frame
        is_short = col(WEIGHT_COLUMN).isNull()
        return cls(
            materialized.filter(is_short),
            materialized.filter(~is_short),
            skewed_keys.table.frame,
        )

    def whole(self) -> DataFrame:
        """Build each key's full list. Long lists are built in parallel by range; only the final merge uses one task."""
        lists = self.short.groupBy(*_JOIN_KEY).agg(
            count("*").alias("payload_count"),
            _concat_payloads(_sorted_payloads()).alias("payloads"),
        )
        if self.long is None:
            return lists
        if oversized := self.sizes.filter(col(WEIGHT_COLUMN) > MAX_LIST_BYTES).first():
            raise ListTooLongError(oversized.line_key)
        sliced = assign_range_slices(
            _count_duplicates(self.long), [*_JOIN_KEY, "payload"]
        )
        partial_lists = _concat_in_order(
            _as_text_runs(sliced, col("copies")), [*_JOIN_KEY, SLICE_COLUMN], "payload"
        )
        return lists.unionByName(
            _concat_in_order(partial_lists, _JOIN_KEY, SLICE_COLUMN)
        )


def collect_by_key(records: DataFrame) -> DataFrame:
    """Return one row per key with its `payload_count` and its payload list, `payloads`.

    A list over `MAX_LIST_BYTES` raises `ListTooLongError` and is never truncated; `chunked_join` has no such limit.
    """
    sizes = records.groupBy(*_JOIN_KEY).agg(_list_bytes().alias(WEIGHT_COLUMN))
    return _Lists.of(
        records, filter_skewed_keys(sizes, _JOIN_KEY, MAX_GROUP_BYTES.of(records))
    ).whole()


def cogroup(main: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return one row per key in either input, with each side's count and payload list. A missing side is empty."""
    joined = _prefix_side_columns(collect_by_key(main), "main").join(
        _prefix_side_columns(collect_by_key(lookup), "lookup"), _JOIN_KEY, "full"
    )
    return (
        joined.select(
            *_JOIN_KEY, "main_count", "lookup_count", "main_payloads", "lookup_payloads"
        )
        .fillna(0)
        .fillna("")
    )


def lookup_join(main: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return each lookup record with its columns, `lookup_payload`, and its key's `main_count` and `main_payloads`.

    This is a left join from `lookup`: unmatched lookup records get an empty list, and unmatched main records
    are dropped. Only keys present in `lookup` can raise `ListTooLongError`.
    """
    lists, keys_to_salt = _plan_skew_join(main, lookup)
    joined = _join_to_lookup(
        lookup, _prefix_side_columns(lists.whole(), "main"), keys_to_salt
    )
    return joined.fillna({"main_count": 0, "main_payloads": ""})


def chunked_join(
    main: DataFrame, lookup: DataFrame, size: int = CHUNK_SIZE
) -> DataFrame:
    """Like `lookup_join`, but split each list into chunks of `size` payloads, with one row per 1-based `chunk_no`.

    No task ever holds an entire long list, so this works for keys of any size.
    """
    if size < 1:
        raise ValueError("A chunk must hold at least one payload")
    unmatched_defaults = {"chunk_no": 1, "main_payloads": ""}
    lists, keys_to_salt = _plan_skew_join(main, lookup)
    short_chunks = _chunk_short_lists(lists.short, size)
    if lists.long is None:
        return _join_to_lookup(lookup, short_chunks, keys_to_salt).fillna(
            unmatched_defaults
        )

    long_chunks = materialize(_chunk_long_lists(lists.long, size)).frame
    is_first = col("chunk_no") == 1
    # The outer join shuffles all of a key's chunks to one task, so pass it only the first chunk of each long list.
    outer_joined = _join_to_lookup(
        lookup, short_chunks.union(long_chunks.filter(is_first)), keys_to_salt
    )
    inner_joined = join_many_to_many(
        long_chunks.filter(~is_first), _rename_lookup_payload(lookup), _JOIN_KEY
    )
    return outer_joined.fillna(unmatched_defaults).unionByName(inner_joined)


def pair_join(main: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return one row for each pair of main and lookup records with the same key."""
    main = main.select(*_JOIN_KEY, col("payload").alias("main_payload"))
    return join_many_to_many(
        main, _rename_lookup_payload(lookup.select(*_JOIN_KEY, "payload")), _JOIN_KEY
    )


def enriched_row() -> Column:
    """Format a `lookup_join` row as a single string column named `row`."""
    parts = [
        "line_key",
        lit(LIST_OPENER),
        "main_payloads",
        lit(LIST_CLOSER),
        "lookup_payload",
    ]
    return concat(*parts).alias("row")


def wrap_rows(df: DataFrame, text: Column) -> DataFrame:
    """Select `text` as the only output column, `row`, made non-nullable so that Parquet marks it required."""
    return df.select(coalesce(text, lit("")).alias("row"))


def unpack_rows(df: DataFrame) -> DataFrame:
    """Parse `enriched_row` output into one row per main payload, or one row with `item_no` 0 for an empty list.

    Brackets and spaces can appear in the data, so parsing relies on commas: a key has none and a payload exactly three.
    """
    payload_tokens = RECORD_TOKENS - 1
    parsed = df.select(
        "row",
        first_token(col("row")).alias("line_key"),
        substring_index("row", ",", -payload_tokens).alias("lookup_payload"),
    )
    prefix_length = length("line_key") + len(LIST_OPENER)
    suffix_length = length("lookup_payload") + len(LIST_CLOSER)
    list_text = substring(
        "row", prefix_length + 1, length("row") - prefix_length - suffix_length
    )
    item_pattern = ",".join(["[^,]*+"] * payload_tokens)
    lists = parsed.select(
        *_JOIN_KEY,
        "lookup_payload",
        concat(list_text, lit(LIST_SEPARATOR)).alias("items"),
    )
    is_long = octet_length("items") > max(MAX_GROUP_BYTES.of(df), len(LIST_SEPARATOR))
    # Split long rows into chunks and repartition, so that the task reading a row doesn't have to parse all of it.
    chunk_array = regexp_extract_all(
        "items", lit(f"(?:{item_pattern}{LIST_SEPARATOR}){{1,{_ITEMS_PER_PIECE}}}+"), 0
    )
    chunks = lists.filter(is_long).select(
        *_JOIN_KEY, "lookup_payload", posexplode(chunk_array).alias("piece", "items")
    )
    chunks = chunks.repartition(target_task_count(df)).unionByName(
        lists.filter(~is_long).withColumn("piece", lit(0))
    )
    items = regexp_extract_all("items", lit(f"({item_pattern}){LIST_SEPARATOR}"), 1)
    return chunks.select(
        "*", posexplode_outer(items).alias("index", "main_payload")
    ).select(
        *_JOIN_KEY,
        zeroifnull(
            col("piece").cast("bigint") * _ITEMS_PER_PIECE + col("index") + 1
        ).alias("item_no"),
        "main_payload",
        "lookup_payload",
    )


def _plan_skew_join(main: DataFrame, lookup: DataFrame) -> tuple[_Lists, SkewedKeys]:
    """Return the main records that may appear in the output, and the skewed keys with too much output for one task.

    Each input is read once. If the lookup keys fit in a broadcast, unmatched main records are dropped before any
    shuffle.
    """
    max_bytes = MAX_GROUP_BYTES.of(main)
    lookup_stats = materialize(
        lookup.groupBy(*_JOIN_KEY).agg(
            count("*").alias("rows"), _list_bytes().alias("own_bytes")
        )
    )
    if lookup_stats.fits_broadcast:
        main = join_dimension(main, lookup_stats, _JOIN_KEY, "left_semi")
    main_stats = main.groupBy(*_JOIN_KEY).agg(_list_bytes().alias("list_bytes"))
    output_bytes = greatest("rows", lit(1)).cast("double") * zeroifnull(
        "list_bytes"
    ) + zeroifnull("own_bytes")
    skewed_keys = filter_skewed_keys(
        main_stats.join(lookup_stats.frame, _JOIN_KEY, "full").withColumn(
            WEIGHT_COLUMN, output_bytes
        ),
        _JOIN_KEY,
        max_bytes,
    )
    if not skewed_keys:
        return _Lists(main), skewed_keys

    def select_skewed_keys(condition: Column, weight: Column) -> SkewedKeys:
        return replace(
            skewed_keys,
            table=measure(
                skewed_keys.table.frame.filter(condition).select(
                    *_JOIN_KEY, weight.alias(WEIGHT_COLUMN)
                )
            ),
        )

    is_in_lookup = col("rows").isNotNull()
    list_bytes = col("list_bytes")
    if unmatched_keys := select_skewed_keys(~is_in_lookup, list_bytes):
        main, _ = unmatched_keys.split(main)
    # A key's list is replicated to each of its salt buckets, so cap the bucket count at its number of lookup rows.
    keys_to_salt = select_skewed_keys(
        col("rows") > 1,
        least(WEIGHT_COLUMN, col("rows") * (max_bytes / SALT_BUCKETS_PER_LIMIT)),
    )
    return (
        _Lists.of(
            main,
            select_skewed_keys(is_in_lookup & (list_bytes > max_bytes), list_bytes),
        ),
        keys_to_salt,
    )


def _list_bytes() -> Column:
    return F.sum(octet_length("payload") + len(LIST_SEPARATOR)) - len(LIST_SEPARATOR)


def _prefix_side_columns(df: DataFrame, side: str) -> DataFrame:
    return df.withColumnsRenamed(
        {"payload_count": f"{side}_count", "payloads": f"{side}_payloads"}
    )


def _rename_lookup_payload(lookup: DataFrame) -> DataFrame:
    return lookup.withColumnRenamed("payload", "lookup_payload")


def _join_to_lookup(
    lookup: DataFrame, main_lists: DataFrame, keys_to_salt: SkewedKeys
) -> DataFrame:
    # Never broadcast the lists: they are as large as the main input, even if its compressed files look small.
    return salted_join(
        _rename_lookup_payload(lookup),
        main_lists.hint("merge"),
        keys_to_salt,
        "left",
        part_copies=True,
    )


def _chunk_short_lists(records: DataFrame, size: int) -> DataFrame:
    lists = records.groupBy(*_JOIN_KEY).agg(_sorted_payloads().alias("list"))
    chunk_array = transform(
        sequence(lit(1), F.size("list"), lit(size)),
        lambda start: _concat_payloads(F.slice("list", start, size)),
    )
    return _as_chunks(
        lists.select(*_JOIN_KEY, posexplode(chunk_array).alias("chunk", "payloads"))
    )


def _chunk_long_lists(records: DataFrame, size: int) -> DataFrame:
    """Compute each distinct payload's offset in its list, then assign its occurrences to the chunks they span."""
    sliced = materialize(
        assign_range_slices(_count_duplicates(records), [*_JOIN_KEY, "payload"])
    ).frame
    with_offsets = with_running_aggregates(
        sliced, _JOIN_KEY, ["payload"], {"start": running_sum(col("copies"))}
    )
    start = col("start")
    end = col("start") + col("copies")
    exploded = explode_range(
        with_offsets, floor_div(start, size), floor_div(end - 1, size), "chunk"
    )
    chunk_start = col("chunk") * size
    copies_in_chunk = least(end, chunk_start + size) - greatest(start, chunk_start)
    return _as_chunks(
        _concat_in_order(
            _as_text_runs(exploded, copies_in_chunk), [*_JOIN_KEY, "chunk"], "payload"
        )
    )


def _as_chunks(df: DataFrame) -> DataFrame:
    chunk_no = col("chunk").cast("bigint") + 1
    return df.select(
        *_JOIN_KEY, chunk_no.alias("chunk_no"), col("payloads").alias("main_payloads")
    )


def _count_duplicates(records: DataFrame) -> DataFrame:
    return records.groupBy(*_JOIN_KEY, "payload").agg(count("*").alias("copies"))


def _as_text_runs(df: DataFrame, repeat_count: Column) -> DataFrame:
    text = _concat_payloads(array_repeat("payload", repeat_count.cast("int")))
    return df.withColumns({"payload_count": repeat_count, "payloads": text})


def _concat_in_order(
    df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    ordered = sort_array(collect_list(struct(order_col, "payloads")))
    return df.groupBy(*group_cols).agg(
        F.sum("payload_count").alias("payload_count"),
        _concat_payloads(ordered["payloads"]).alias("payloads"),
    )


def _sorted_payloads() -> Column:
    return sort_array(collect_list("payload"))


def _concat_payloads(payloads: Column) -> Column:
    return array_join(payloads, LIST_SEPARATOR)
