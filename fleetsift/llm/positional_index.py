"""A positional inverted index of a corpus, for exact phrase and proximity search.

The index is partitioned by document. A *segment* is a few megabytes of concatenated texts, with one posting list per
distinct term. No posting list is longer than its segment, however frequent the term, and each segment is searched
independently within one task. A search reads only the postings of its query terms.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetsift.llm.arrays import (
    to_binary_array,
    from_binary_array,
    distinct,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    run_starts,
)
from fleetsift.llm.frames import row_key, broadcast_model
from fleetsift.llm.words import NOT_ALPHANUMERIC, Words, split_batches_by_text_bytes
from fleetsift.plans.limits import Limit
from fleetsift.plans.scratch import materialize, scratch_folder
from fleetsift.plans.skew import target_task_count

# Approximate bytes of text per segment, and of query items per search block.
SEGMENT_BYTES = Limit("spark.fleetsift.llm.segmentBytes", 16 * 2**20)
SEARCH_BYTES = Limit("spark.fleetsift.llm.searchBytes", 4 * 2**20)

_CANDIDATE_BATCH_SIZE = 2**21
# A term or window ID and a position are bit-packed into one sortable integer.
_POSITION_BITS = 33
_POSITION_MASK = 2**_POSITION_BITS - 1

# A row holds either a term's positions, delta-encoded as 32-bit gaps, or a document's location in its segment.
_INDEX_FIELDS = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.binary(),
        "gaps": pa.binary(),
        "doc_id": pa.int64(),
        "row_key": pa.string(),
        "ordinal": pa.int64(),
        "n_words": pa.int64(),
    }
)
_MATCH = pa.struct({"item_id": pa.string(), "start": pa.int64(), "end": pa.int64()})
_RESULT_FIELDS = pa.schema(
    {
        "doc_id": pa.int64(),
        "row_key": pa.string(),
        "n_words": pa.int64(),
        "segment": pa.int64(),
        "ordinal": pa.int64(),
    }
).append(pa.field("matches", pa.list_(_MATCH)))


@dataclass(frozen=True)
class PositionalIndex:
    """An index stored as Parquet at `path`. Words are runs of ASCII letters, digits and any non-ASCII
    characters, with A-Z lowercased. They are stored and compared as bytes, not as hashes.
    """

    spark: SparkSession
    path: str

    @classmethod
    def build(cls, documents: DataFrame, path: str) -> "PositionalIndex":
        """Index every word of every row, in one pass without a shuffle. `path` must not exist."""
        segment_bytes = SEGMENT_BYTES.of(documents)

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segment_ids = count(TaskContext.get().partitionId() << 32)
            for batch in split_batches_by_text_bytes(batches, segment_bytes):
                yield from _invert_segment(next(segment_ids), batch)

        rows = documents.select(
            col("doc_id").cast("long"), row_key().alias("row_key"), "text"
        )
        index = rows.mapInArrow(index_partition, from_arrow_schema(_INDEX_FIELDS))
        index.write.options(
            compression="zstd", **{"parquet.enable.dictionary": "false"}
        ).parquet(path)
        return cls(documents.sparkSession, path)

    def search(self, items: DataFrame, window: int, slop: int = 0) -> DataFrame:
        """Search for every n-gram of `window` words in the items (`item_id`, `text`); a shorter item is one n-gram.

        An n-gram occurs where its words appear in order with at most `slop` other words among them. The result has
        one row per indexed row: `doc_id`, `row_key`, `n_words` and `matches`, an array of `item_id` as a string and the
        word positions `start` and `end` (exclusive). Overlapping or adjacent occurrences of an item are merged.
        Items without words match nothing; a null `item_id` is treated as the empty string.
        """
        if window < 1 or slop < 0:
            raise ValueError("A window needs a word, and the slop can't be negative")
        item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
        materialized = materialize(items.select(item_id, col("text").cast("string")))
        num_blocks = materialized.bytes // SEARCH_BYTES.of(items) + 1
        if num_blocks == 1:
            return self._search_block(materialized.frame, window, slop).drop(
                "segment", "ordinal"
            )
        results_path = f"{scratch_folder(self.spark)}/found"
        for block in range(num_blocks):
            block_items = materialized.frame.where(
                pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
            ).distinct()
            result = self._search_block(block_items, window, slop)
            (result.where(size("matches") > 0) if block else result).write.parquet(
                f"{results_path}/{block}"
            )
        by_row = self.spark.read.parquet(f"{results_path}/*").groupBy(
            *_RESULT_FIELDS.names[:-1]
        )
        return by_row.agg(flatten(collect_list("matches")).alias("matches")).drop(
            "segment", "ordinal"
        )

    def _search_block(self, items: DataFrame, window: int, slop: int) -> DataFrame:
        windows = _Windows.of(items.toArrow(), window)
        load_windows = broadcast_model(self.spark, windows)
        # The block size bounds the broadcast vocabulary. The empty term is a sentinel that selects the document rows.
        terms = pa.table(
            {"term": pa.array([b"", *windows.terms.to_pylist()], pa.binary())}
        )
        index = self.spark.read.schema(from_arrow_schema(_INDEX_FIELDS)).parquet(
            self.path
        )
        filtered_index = index.join(
            broadcast(self.spark.createDataFrame(terms)), "term", "left_semi"
        )
        by_segment = filtered_index.repartition(
            target_task_count(filtered_index), "segment"
        ).groupBy("segment")
        return by_segment.applyInArrow(
            lambda rows: _search_segment(rows, load_windows(), slop),
            from_arrow_schema(_RESULT_FIELDS),
        )


def _invert_segment(segment_id: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    def build_batch(num_rows: int, **columns: Sequence) -> pa.RecordBatch:
        nulls = {field.name: pa.nulls(num_rows, field.type) for field in _INDEX_FIELDS}
        return pa.record_batch(
            {**nulls, "segment": np.full(num_rows, segment_id), **columns}
        ).cast(_INDEX_FIELDS)

    words = Words.split(batch["text"], NOT_ALPHANUMERIC)
    doc_metadata = {
        "doc_id": batch["doc_id"],
        "row_key": batch["row_key"],
        "ordinal": np.arange(len(batch)),
    }
    yield build_batch(
        len(batch), term=[b""] * len(batch), n_words=words.counts, **doc_metadata
    )

    encoded = words.spellings().dictionary_encode()
    keys = np.sort(
        encoded.indices.to_numpy().astype(np.int64) << _POSITION_BITS
        | np.arange(len(encoded))
    )
    positions = keys & _POSITION_MASK
    term_starts = run_starts(keys >> _POSITION_BITS)
    gaps = np.diff(positions, prepend=0)
    gaps[term_starts] = positions[term_starts]
    posting_lists = to_binary_array(
        gaps.astype("<u4"), 4 * np.append(term_starts, len(keys))
    )
    yield build_batch(len(term_starts), term=encoded.dictionary, gaps=posting_lists)


@dataclass(frozen=True)
class _Windows:
    """The distinct windows (word n-grams) of the query items, grouped by length.

    Each group has one row per window: an index into `item_ids`, followed by its words as indices into `terms`.
    """

    item_ids: pa.Array
    terms: pa.Array
    groups: list[np.ndarray]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Windows":
        words = Words.split(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        terms = words.spellings().dictionary_encode()
        item_ids = items["item_id"].combine_chunks().dictionary_encode()
        lengths = np.minimum(words.counts, window)
        groups = []
        for length in distinct(lengths[lengths > 0]):
            item_rows = np.flatnonzero(lengths == length)
            window_counts = words.counts[item_rows] - length + 1
            phrases = terms.indices.to_numpy()[
                concat_ranges(words.offsets[item_rows], window_counts)[:, None]
                + np.arange(length)
            ]
            item_indices = np.repeat(
                item_ids.indices.to_numpy()[item_rows], window_counts
            )
            groups.append(np.unique(np.column_stack([item_indices, phrases]), axis=0))
        return cls(item_ids.dictionary, terms.dictionary.cast(pa.binary()), groups)


class _Postings:
    """One segment's postings for the query terms, as a single sorted array of packed (term ID, position) keys."""

    def __init__(self, rows: pa.Table, terms: pa.Array):
        rows = rows.append_column("word", pc.index_in(rows["term"], terms)).sort_by(
            "word"
        )
        data, offsets = from_binary_array(rows["gaps"].combine_chunks())
        term_ids = rows["word"].to_numpy().astype(np.int64)
        lengths = np.diff(offsets) // 4
        prefix_sums = lengths_to_offsets(data.view("<u4"))
        keys = prefix_sums[1:] + np.repeat(
            (term_ids << _POSITION_BITS) - prefix_sums[offsets[:-1] // 4], lengths
        )
        self.keys = np.append(keys, np.iinfo(np.int64).max)
        self.frequency = np.zeros(len(terms), np.int64)
        self.frequency[term_ids] = lengths
        self._starts = lengths_to_offsets(self.frequency)

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        return (
            self.keys[concat_ranges(self._starts[term_ids], self.frequency[term_ids])]
            & _POSITION_MASK
        )

    def next_position(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value past any segment if there is none."""
        base = term_ids << _POSITION_BITS
        return self.keys[np.searchsorted(self.keys, base + positions)] - base


def _find_phrase_matches(
    postings: _Postings, phrases: np.ndarray, slop: int
) -> Iterator[np.ndarray]:
    """Yield arrays of (phrase index, start, end) matches for phrases of equal length.

    Candidate starts come from the rarest term's positions minus its offset. The other terms, rarest first, prune
    candidates where they do not occur within `slop` of their expected position.
    """
    by_rarity = np.argsort(postings.frequency[phrases], axis=1)
    rarest_terms = np.take_along_axis(phrases, by_rarity[:, :1], axis=1)[:, 0]
    candidate_counts = postings.frequency[rarest_terms]
    for batch in slice_by_size(candidate_counts * (slop + 1), _CANDIDATE_BATCH_SIZE):
        phrase_idx = np.repeat(
            np.arange(batch.start, batch.stop), candidate_counts[batch]
        )
        starts = (postings.positions(rarest_terms[batch]) - by_rarity[phrase_idx, 0])[
            :, None
        ] - np.arange(slop + 1)
        candidates = distinct(
            ((phrase_idx[:, None] << _POSITION_BITS) + starts)[starts >= 0]
        )
        phrase_idx = candidates >> _POSITION_BITS
        start = candidates & _POSITION_MASK
        for offsets in by_rarity.T[1:]:
            offset = offsets[phrase_idx]
            within_slop = (
                postings.next_position(phrases[phrase_idx, offset], start + offset)
                <= start + offset + slop
            )
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
        # Each term is near its expected position. Matching them in order gives the shortest occurrence from each start.
        end = start
        for offset, term_ids in enumerate(phrases.T):
            position = postings.next_position(term_ids[phrase_idx], end)
            is_match = position <= start + offset + (slop if offset else 0)
            phrase_idx = phrase_idx[is_match]
            start = start[is_match]
            end = position[is_match] + 1
        yield np.stack([phrase_idx, start, end])


def _search_segment(rows: pa.Table, windows: _Windows, slop: int) -> pa.Table:
    documents = rows.filter(pc.field("gaps").is_null()).sort_by("ordinal")
    postings = _Postings(rows.select(["term", "gaps"]).drop_null(), windows.terms)
    doc_offsets = lengths_to_offsets(documents["n_words"].to_numpy())
    match_batches = [np.empty((3, 0), np.int64)]
    for group in (raw_group.astype(np.int64) for raw_group in windows.groups):
        for phrase_idx, start, end in _find_phrase_matches(
            postings, group[:, 1:], slop
        ):
            match_batches.append(
                _merge_by_document(group[phrase_idx, 0], start, end, doc_offsets)
            )
    item_idx, start, end = _merge_by_document(*np.hstack(match_batches), doc_offsets)
    doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
    columns = [
        windows.item_ids.take(item_idx),
        start - doc_offsets[doc_idx],
        end - doc_offsets[doc_idx],
    ]
    match_offsets = pa.array(
        np.searchsorted(doc_idx, np.arange(len(doc_offsets))), pa.int32()
    )
    matches = pa.ListArray.from_arrays(
        match_offsets, pa.StructArray.from_arrays(columns, fields=list(_MATCH))
    )
    return (
        documents.select(_RESULT_FIELDS.names[:-1])
        .append_column("matches", matches)
        .cast(_RESULT_FIELDS)
    )


def _merge_by_document(
    item_idx: np.ndarray, start: np.ndarray, end: np.ndarray, doc_offsets: np.ndarray
) -> np.ndarray:
    """Drop matches that cross a document boundary, and merge each item's overlapping or adjacent matches."""
    doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
    in_bounds = np.flatnonzero(end <= doc_offsets[doc_idx + 1])
    order = in_bounds[
        np.lexsort((start[in_bounds], item_idx[in_bounds], doc_idx[in_bounds]))
    ]
    doc_idx = doc_idx[order]
    item_idx = item_idx[order]
    start = start[order]
    end = end[order]
    # Offset each (document, item) group past all earlier ones so a single running maximum works for every group.
    group_offset = (
        np.cumsum(np.diff((doc_idx << _POSITION_BITS) + item_idx, prepend=-1) != 0)
        << _POSITION_BITS
    )
    prev_max_end = np.maximum.accumulate(np.append(0, end + group_offset))[:-1]
    merge_starts = np.flatnonzero(start + group_offset > prev_max_end)
    return np.stack(
        [
            item_idx[merge_starts],
            start[merge_starts],
            np.maximum.reduceat(end, merge_starts),
        ]
    )
