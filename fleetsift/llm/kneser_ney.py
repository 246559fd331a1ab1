"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) trained on a full corpus.

Words are first counted and assigned token ids. The highest-order n-grams are counted from the texts; each lower order
is derived from the distinct n-grams of the order above, each of which adds to the continuation count of its suffix
and to the statistics of its context. Nothing is pruned. Each order is stored as sorted arrays of hashes, one file per
hash range, which workers memory-map to score texts without a shuffle.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, zeroifnull

from fleetsift.llm.arrays import lengths_to_offsets, concat_ranges, run_sums
from fleetsift.llm.hash_table import HashTable
from fleetsift.llm.tally import BLOCK_SCHEMA, Columns, ShardedAggregator, shard_count
from fleetsift.llm.words import Words, split_batches_by_text_bytes
from fleetsift.sources.folders import Folder

# Large batches pre-aggregate more repeated n-grams when counting; small ones fit in the CPU cache when scoring.
_BATCH_BYTES = 8 * 2**20
_SCORING_BYTES = 4 * 2**20
# Approximate bytes of input text per vocabulary record that a task emits.
_BYTES_PER_NEW_WORD = 24

# Hash of the end-of-text token.
_END_HASH = 0
# Token id 0 is reserved for out-of-vocabulary words, and 1 for start-of-text padding.
_START, _FIRST_WORD = 1, 2

# Values per n-gram: its count and, as a context, its successors' total count and how many have counts 1, 2 and 3+.
_NUM_VALUE_COLUMNS = 5
# Used for an order whose counts of counts give no valid discounts, as in a tiny corpus.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class CountSummary:
    """A table's number of `entries` with a positive count, their `total` count, and counts of counts for 1 to 4."""

    entries: int = 0
    total: int = 0
    once: int = 0
    twice: int = 0
    thrice: int = 0
    four_times: int = 0

    @property
    def discounts(self) -> np.ndarray:
        """The discounts for counts of 1, 2 and 3+."""
        count_freqs = (self.once, self.twice, self.thrice, self.four_times)
        if all(count_freqs):
            ratio = self.once / (self.once + 2 * self.twice)
            estimates = [
                k - (k + 1) * ratio * count_freqs[k] / count_freqs[k - 1]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array(estimates)
        return np.array(_FALLBACK_DISCOUNTS)


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model: `vocabulary` maps word hashes to count and token id; `grams[k]` holds n-grams of order `k + 1`.

    Tokens are whitespace-separated words, with A-Z lowercased, plus one end token per text, so a null or empty text
    is one token long. All out-of-vocabulary words share one additional vocabulary entry.
    """

    vocabulary: HashTable
    words: CountSummary
    grams: list[HashTable] = field(default_factory=list)
    summaries: list[CountSummary] = field(default_factory=list)

    def score(self, documents: DataFrame) -> DataFrame:
        """Score the full text of every row, including duplicates. Return `doc_id`, `n_tokens`, `n_known` (seen in
        training), `unigram_score` (log10 unigram probability with add-0.5 smoothing), `score` (log10 probability
        under the model) and `perplexity`."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(
                self._score_batch, split_batches_by_text_bytes(batches, _SCORING_BYTES)
            )

        texts = documents.select(col("doc_id").cast("long"), "text")
        schema = "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
        scored = texts.mapInArrow(score_batches, schema)
        return scored.withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )

    def _score_batch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, offsets = _hash_tokens(batch["text"])
        counts, token_ids = self.vocabulary.look_up([hashes])
        unigram_probs = (counts + 0.5) / (
            self.words.total + 0.5 * (self.words.entries + 1)
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": run_sums(counts > 0, offsets, np.int64),
                "unigram_score": run_sums(np.log10(unigram_probs), offsets, np.float64),
                "score": run_sums(
                    np.log10(self._probabilities(token_ids, offsets)),
                    offsets,
                    np.float64,
                ),
            }
        )

    def _probabilities(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute token probabilities, starting from uniform and interpolating each order whose context was seen."""
        padded, positions = _pad_tokens(token_ids, offsets, len(self.grams))
        probs = np.full(len(token_ids), 1 / (self.words.entries + 1))
        unigrams = self.summaries[0]
        context_total = np.full(len(token_ids), unigrams.total)
        successor_counts = [
            unigrams.once,
            unigrams.twice,
            unigrams.entries - unigrams.once - unigrams.twice,
        ]
        for order, (table, summary) in enumerate(zip(self.grams, self.summaries), 1):
            counts, *context_stats = table.look_up(
                [np.roll(padded, lag) for lag in reversed(range(order))]
            )
            count = counts[positions].view(np.int64)
            discounted_count = (
                count - np.append(0, summary.discounts)[np.minimum(count, 3)]
            )
            backoff_mass = sum(
                discount * n for discount, n in zip(summary.discounts, successor_counts)
            )
            np.divide(
                discounted_count + backoff_mass * probs,
                context_total,
                out=probs,
                where=context_total > 0,
            )
            if context_stats:
                context_total, *successor_counts = (
                    column[positions - 1] for column in context_stats
                )
        return probs


def train_kneser_ney(
    documents: DataFrame, folder: str, order: int = 3
) -> KneserNeyModel:
    """Count all n-grams up to `order` in each row's full `text`, and write the model to a new `folder`.

    Duplicate rows are counted each time. With empty input, every token is out of vocabulary and has probability 1.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    spark = documents.sparkSession
    texts = documents.select("text")
    folder = Folder(spark, folder).create_new()
    vocabulary = _count_words(texts, folder)
    model = KneserNeyModel(vocabulary, *_summarize_counts(spark, [vocabulary]))
    ngram_tables = _count_grams(texts, model, folder, order)
    return replace(
        model, grams=ngram_tables, summaries=_summarize_counts(spark, ngram_tables)
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens and the offset of each text."""
    words = Words.split(texts)
    return np.insert(words.hashes(), words.offsets[1:], _END_HASH), lengths_to_offsets(
        words.counts + 1
    )


def _pad_tokens(
    token_ids: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with `order - 1` start tokens. Return the padded ids and the original tokens' positions."""
    positions = concat_ranges(
        offsets[:-1] + (order - 1) * np.arange(1, len(offsets)), np.diff(offsets)
    )
    padded = np.full(positions[-1] + 1, _START, np.uint64)
    padded[positions] = token_ids
    return padded, positions


def _count_words(texts: DataFrame, folder: str) -> HashTable:
    (text_bytes,) = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()
    aggregator = ShardedAggregator(
        1, 1, shard_count(texts, text_bytes / _BYTES_PER_NEW_WORD)
    )
    table = HashTable.new(
        folder, "words", aggregator.shards, value_columns=2, hash_bytes=8
    )

    def emit_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_bytes(batches, _BATCH_BYTES):
            hashes, _ = _hash_tokens(batch["text"])
            yield aggregator.deal([hashes, np.ones_like(hashes)])

    def assign_ids_and_write(
        shard: int, hashes: np.ndarray, columns: Columns
    ) -> pa.RecordBatch:
        # Interleave ids across shards so frequent words get small ids, which compress well, without a global sort.
        _, counts = columns
        ranks = np.empty_like(counts)
        ranks[np.argsort(~counts, kind="stable")] = np.arange(len(counts))
        table.write_shard(
            shard, hashes, [counts, ranks * aggregator.shards + shard + _FIRST_WORD]
        )
        return pa.record_batch({"shard": [shard]})

    _run(
        aggregator.finish(
            texts.mapInArrow(emit_words, BLOCK_SCHEMA),
            assign_ids_and_write,
            "shard long",
        )
    )
    table.distribute(texts.sparkSession)
    return table


def _count_grams(
    texts: DataFrame, model: KneserNeyModel, folder: str, order: int
) -> list[HashTable]:
    num_shards = shard_count(texts, model.words.total)
    aggs = [
        ShardedAggregator(n, 1 if n == order else _NUM_VALUE_COLUMNS, num_shards)
        for n in range(1, order + 1)
    ]
    aggs[0] = replace(aggs[0], shards=model.vocabulary.shards)
    tables = [
        HashTable.new(
            folder, f"{agg.key_columns}-grams", agg.shards, agg.value_columns, 4
        )
        for agg in aggs
    ]

    def emit_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_bytes(batches, _BATCH_BYTES):
            hashes, offsets = _hash_tokens(batch["text"])
            _, token_ids = model.vocabulary.look_up([hashes])
            padded, positions = _pad_tokens(token_ids, offsets, order)
            yield aggs[-1].deal(
                [
                    *(padded[positions - lag] for lag in reversed(range(order))),
                    np.ones_like(token_ids),
                ]
            )

    def make_shard_writer(
        table: HashTable, lower_agg: ShardedAggregator | None
    ) -> Callable:
        def write_and_emit_lower_order(
            shard: int, hashes: np.ndarray, columns: Columns
        ) -> pa.RecordBatch:
            words = columns[: -table.value_columns]
            values = columns[-table.value_columns :]
            table.write_shard(shard, hashes, values)
            return (
                lower_agg.deal(_emit_lower_order_records(words, values[0]))
                if lower_agg
                else pa.record_batch({"shard": [shard]})
            )

        return write_and_emit_lower_order

    blocks = texts.mapInArrow(emit_ngrams, BLOCK_SCHEMA)
    for agg, table, lower_agg in reversed(list(zip(aggs, tables, [None, *aggs]))):
        blocks = agg.finish(
            blocks,
            make_shard_writer(table, lower_agg),
            BLOCK_SCHEMA if lower_agg else "shard long",
        )
    _run(blocks)
    for table in tables:
        table.distribute(texts.sparkSession)
    return tables


def _emit_lower_order_records(words: Columns, counts: np.ndarray) -> Columns:
    """Return two (n-1)-gram records per observed n-gram: a suffix continuation count and its context statistics."""
    is_observed = counts > 0
    words, counts = [column[is_observed] for column in words], counts[is_observed]
    zeros = np.zeros_like(counts)
    suffixes = [*words[1:], np.ones_like(counts), zeros, zeros, zeros, zeros]
    contexts = [*words[:-1], zeros, counts, counts == 1, counts == 2, counts > 2]
    return [np.concatenate(pair, dtype=np.uint64) for pair in zip(suffixes, contexts)]


def _summarize_counts(
    spark: SparkSession, tables: list[HashTable]
) -> list[CountSummary]:
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for index, table in enumerate(tables):
                if shard < table.shards:
                    counts = table.column_of(shard, 0).view(np.int64)
                    sums = [
                        np.count_nonzero(counts),
                        counts.sum(),
                        *np.bincount(counts[counts < 5], minlength=5)[1:],
                    ]
                    yield pa.record_batch(
                        {
                            "table": [index] * len(sums),
                            "field": range(len(sums)),
                            "sum": sums,
                        }
                    )

    num_shards = max(table.shards for table in tables)
    shard_ids = spark.range(
        num_shards, numPartitions=min(num_shards, spark.sparkContext.defaultParallelism)
    )
    sums = (
        shard_ids.mapInArrow(summarize, "table long, field long, sum long")
        .groupBy("table", "field")
        .sum("sum")
    )
    rows = sorted(sums.collect())
    return [
        CountSummary(*(value for table, _, value in rows if table == index))
        for index in range(len(tables))
    ]


def _run(df: DataFrame) -> None:
    df.write.save(format="noop", mode="append")
