"""Exact near-duplicate detection by Jaccard similarity of word shingle sets.

Matching pairs come from the pivot-based similarity join in `metric_join`. Pivots can't partition disjoint sets,
which are equidistant from every pivot and make up most of a corpus. Two lossless filters therefore run first:
documents with too many exclusive shingles are pruned, and the rest are partitioned into initial regions so that no
matching pair spans two regions. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from fleetsift.llm.arrays import (
    distinct,
    hash_rows,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from fleetsift.llm.frames import deduplicate_groups, row_key, text_or_empty
from fleetsift.llm.metric_join import join_regions
from fleetsift.llm.tally import BLOCK_SCHEMA, Columns, ShardedAggregator, shard_count
from fleetsift.llm.words import Words, split_batches_by_text_bytes
from fleetsift.plans.graphs import connected_components
from fleetsift.plans.scratch import materialize
from fleetsift.plans.skew import join_dimension
from fleetsift.session import session_settings

_BATCH_BYTES, _HASHING_BYTES = 8 * 2**20, 2**19
# Keep Arrow batches small: each has several off-heap copies, and the joins here already fill the heap.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "6m"}
_BYTES_PER_WORD = 6
# Oversampling factor, relative to the fraction of shingles needed to prove that a fully unique text has no match.
_PRUNING_MARGIN = 1.6
# Floating-point tolerance, so that a set exactly on a bound isn't pruned.
_EPSILON = 1e-9


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return one row per document: `doc_id`, `n_shingles`, `component_id`, `n_links`, `group` and `row_key`.

    Text is split on whitespace, with A-Z lowercased. A shingle set contains the distinct sequences of
    `shingle_words` words, or the whole text if it is shorter. Two rows match if the Jaccard similarity of their sets
    is at least `threshold`. `n_links` counts the other rows that a row matches, including exact duplicates.
    `component_id` is the smallest non-null id in the connected component; `group` identifies the same component even
    if ids are null or duplicated, and may be null for an unmatched row. A null or wordless text matches nothing.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = documents.select(
        col("doc_id").cast("long"),
        row_key().alias("row_key"),
        xxhash64(text_or_empty()).alias("owner"),
        "text",
    )
    with session_settings(documents.sparkSession, _SMALL_BATCH_CONF):
        profiles = materialize(
            _profile_shingle_sets(texts, shingle_words, exact_threshold)
        ).frame
        points = materialize(_deduplicate_sets(profiles)).frame
        region_points = materialize(
            _assign_initial_regions(points, exact_threshold)
        ).frame
        matches = materialize(
            join_regions(_assign_roles(region_points), exact_threshold)
        ).frame

    # A set that the join never compares with itself still matches its exact duplicates.
    self_matches = region_points.filter("NOT may_be_smaller").select("node", "weight")
    degrees = (
        matches.select("node", "linked")
        .union(self_matches)
        .groupBy("node")
        .agg(F.sum("linked").alias("linked"))
    )
    nodes = (
        points.drop("elements")
        .join(degrees, "node", "left")
        .join(connected_components(matches), "node", "left")
    )
    nodes = materialize(
        nodes.select(
            *("digest", "least_id"),
            (coalesce("linked", "weight") - 1).alias("n_links"),
            coalesce("component", "node").alias("group"),
        )
    ).frame
    groups = nodes.groupBy("group").agg(F.min("least_id").alias("component_id"))
    group_assignments = join_dimension(nodes, groups, ["group"])
    return join_dimension(
        profiles.drop("elements"), group_assignments, ["digest"], "left"
    ).select(
        *("doc_id", "n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
        *("group", "row_key"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep one row with the smallest id per group from `find_near_duplicate_groups`, with all columns unchanged."""

    def find_group_members() -> DataFrame:
        matched = find_near_duplicate_groups(
            documents, shingle_words, threshold
        ).filter("n_links > 0")
        first_row_key = F.min(struct(col("doc_id").isNull(), "doc_id", "row_key"))[
            "row_key"
        ].alias("first")
        members = join_dimension(
            matched, matched.groupBy("group").agg(first_row_key), ["group"]
        )
        return members.withColumn("kept", col("row_key") == col("first"))

    return deduplicate_groups(documents, find_group_members)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    # Hashing needs about 20 times the text size in memory, so process small chunks.
    chunks = split_batches_by_text_bytes(
        [pa.record_batch({"text": texts})], _HASHING_BYTES
    )
    return [
        hashes
        for chunk in chunks
        for hashes in _hash_shingles(Words.split(chunk["text"]), shingle_words)
    ]


def _hash_shingles(words: Words, shingle_words: int) -> list[np.ndarray]:
    word_counts = words.counts
    # Zero-pad each text so that a short one still yields one full shingle.
    offsets = lengths_to_offsets(word_counts + shingle_words)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = words.hashes()
    hashes = hash_rows(
        [
            padded[shift : len(padded) - shingle_words + shift]
            for shift in range(shingle_words)
        ]
    )
    sizes = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    return [
        distinct(hashes.view(np.int64)[start : start + n])
        for start, n in zip(offsets.tolist(), sizes.tolist())
    ]


def _count_exclusive_shingles(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return, per `owner`, a lower bound `own` on the number of its shingles that occur in no other row.

    Only a fixed range of hash values is counted, across all documents. A wider range would only prune more rows.
    """
    sample_fraction = min(1.0, _PRUNING_MARGIN * float(1 - threshold) + 0.01)
    max_hash = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63
    num_rows, text_bytes = texts.agg(
        count("*"), zeroifnull(F.sum(octet_length("text")))
    ).first()
    estimated_records = sample_fraction * text_bytes / _BYTES_PER_WORD
    shingle_agg = ShardedAggregator(
        1, 2, shard_count(texts, estimated_records), ordered_by=2
    )
    owner_agg = ShardedAggregator(
        1, 1, shard_count(texts, min(estimated_records, num_rows * shingle_agg.shards))
    )

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_bytes(batches, _BATCH_BYTES):
            sampled = [
                hashes[hashes <= max_hash]
                for hashes in build_shingle_sets(batch["text"], shingle_words)
            ]
            shingles = np.concatenate(sampled).view(np.uint64)
            owners = np.repeat(
                batch["owner"].to_numpy().view(np.uint64),
                [len(hashes) for hashes in sampled],
            )
            yield shingle_agg.deal([shingles, np.ones_like(shingles), owners])

    def emit_exclusive(
        shard: int, hashes: np.ndarray, columns: Columns
    ) -> pa.RecordBatch:
        # For a shingle with document frequency 1, the sum of its owners is its only owner.
        _, doc_freqs, owners = columns
        return owner_agg.deal([owners[doc_freqs == 1], doc_freqs[doc_freqs == 1]])

    def emit_totals(shard: int, hashes: np.ndarray, columns: Columns) -> pa.RecordBatch:
        return pa.record_batch(
            [column.view(np.int64) for column in columns], ["owner", "own"]
        )

    blocks = shingle_agg.finish(
        texts.select("owner", "text").mapInArrow(emit_shingles, BLOCK_SCHEMA),
        emit_exclusive,
        BLOCK_SCHEMA,
    )
    return owner_agg.finish(blocks, emit_totals, "owner long, own long")


def _profile_shingle_sets(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute each row's `n_shingles` and set `digest`, populating `elements` only for match candidates.

    A match must share at least `threshold` of a set, so sets that are over `1 - threshold` exclusive are pruned.
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_bytes(batches, _BATCH_BYTES):
            sets = build_shingle_sets(batch["text"], shingle_words)
            sizes = np.array([len(s) for s in sets], np.int64)
            max_overlap = sizes - batch["own"].fill_null(0).to_numpy()
            is_candidate = (
                max_overlap * threshold.denominator >= sizes * threshold.numerator
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "n_shingles": sizes,
                    "digest": [xxhash.xxh3_128_digest(s) for s in sets],
                    "elements": list_array(
                        [s if keep else s[:0] for s, keep in zip(sets, is_candidate)],
                        np.int64,
                    ),
                }
            )

    with_counts = join_dimension(
        texts,
        _count_exclusive_shingles(texts, shingle_words, threshold),
        ["owner"],
        "left",
    )
    schema = "doc_id long, row_key string, n_shingles long, digest binary, elements array<long>"
    return with_counts.mapInArrow(profile_batches, schema)


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Collapse rows with identical shingle sets into one `node`, with the row count as its `weight`."""
    by_digest = profiles.filter(size("elements") > 0).groupBy("digest")
    distinct_sets = by_digest.agg(
        count("*").alias("weight"),
        F.min("doc_id").alias("least_id"),
        first("elements").alias("elements"),
    )
    return distinct_sets.withColumn("node", monotonically_increasing_id())


def _assign_initial_regions(points: DataFrame, threshold: Fraction) -> DataFrame:
    """Select candidate points by prefix filtering, and assign each a `region` that all of its matches share.

    With shingles ordered by ascending frequency, the prefixes of two similar sets both contain their rarest shared
    shingle. Each node gets an edge to the smallest node containing each of its prefix shingles, and the connected
    components form the regions. Common passages sort last, so they only connect texts that contain little else.
    """
    postings = points.select(
        "node", size("elements").alias("size"), explode("elements").alias("shingle")
    )
    frequencies = postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("node").alias("neighbour")
    )
    # Both sides are reshuffled, so AQE can split partitions skewed by very frequent shingles.
    shared = postings.join(
        materialize(frequencies.filter("holders > 1")).frame.hint("shuffle_hash"),
        "shingle",
    )
    # Shingles with the same frequency and smallest node are adjacent in sort order, so they can be grouped.
    runs = shared.groupBy("node", "size", "holders", "neighbour").agg(
        count("*").alias("length")
    )
    suffix_length = expr(
        "sum(length) OVER (PARTITION BY node ORDER BY holders DESC, neighbour DESC)"
    )
    suffix_ratio = col("from_here_on") / col("size") + _EPSILON
    edges = materialize(
        runs.withColumn("from_here_on", suffix_length).filter(
            suffix_ratio >= float(threshold)
        )
    ).frame
    signatures = edges.groupBy("node").agg(
        expr(
            "transform(sort_array(collect_list(struct(holders, neighbour))), run -> xxhash64(run)) AS signatures"
        ),
        (F.max(suffix_ratio) >= float(2 * threshold / (1 + threshold))).alias(
            "may_be_smaller"
        ),
    )
    regions = signatures.join(
        connected_components(edges).withColumnRenamed("component", "region"), "node"
    )
    return join_dimension(
        points.select("node", "weight", "elements"), regions, ["node"]
    )


def _assign_roles(region_points: DataFrame) -> DataFrame:
    """Assign join roles so that two sets are compared only if one could be the smaller set of a matching pair.

    At threshold t, the smaller set must share 2t / (1 + t) of its shingles. This avoids pairwise comparisons among
    pages whose similarity is just below the threshold.
    """
    may_be_smaller = col("may_be_smaller")
    side = col("side")
    roles = {"home": may_be_smaller == side, "offered": may_be_smaller | side}
    replicated = region_points.withColumn(
        "side", explode(lit([True, False]))
    ).withColumns(roles)
    return replicated.withColumn("region", concat_ws("/", "region", side.cast("int")))
