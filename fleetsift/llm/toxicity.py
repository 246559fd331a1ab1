"""Toxicity scoring with a convolutional network over hashed word embeddings (Kim, 2014), implemented in NumPy.

Filters of width one, two and three words are convolved over the full text and max-pooled, so an insult contributes
the same regardless of document length. Filters specialise in different parts of the vocabulary, so several insults
score higher than one ambiguous word. The network's confidence varies by language, so the decision threshold is
calibrated separately for each language, as detected from the text itself.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    struct,
    zeroifnull,
)

from fleetsift.llm.arrays import slice_by_size, sigmoid
from fleetsift.llm.frames import (
    valid_utf8_text,
    broadcast_model,
    collect_training_sample,
)
from fleetsift.llm.language import LanguageIdentifier
from fleetsift.llm.words import NOT_ALPHANUMERIC, Words
from fleetsift.plans.scratch import materialize
from fleetsift.plans.skew import join_dimension

_BUCKET_BITS = 24
# Embed both the full word and its byte prefixes, so rare inflections share the weights learned for their stem.
_STEM_BYTES = (None, 5, 7)
_DIMENSIONS = 4
# Each word is also hashed into one of a few evidence groups, so even out-of-vocabulary words have a group embedding.
_EVIDENCE_GROUP_DIRECTIONS = np.vstack(
    [np.eye(_DIMENSIONS), -np.eye(_DIMENSIONS)]
).astype(np.float32)
_NUM_EVIDENCE_GROUPS = len(_EVIDENCE_GROUP_DIRECTIONS)
# Magnitude of a group filter's initial negative bias, large enough that no word's evidence alone can offset it.
_EVIDENCE_GROUP_THRESHOLD = 8.0
_EMBEDDINGS_PER_WORD = len(_STEM_BYTES) + 1
_WORD_VECTOR_SIZE = _EMBEDDINGS_PER_WORD * _DIMENSIONS
_WIDTHS, _FILTERS_PER_WIDTH = (1, 2, 3), 8
# Mask each filter's inputs to its width. The last filters have width one, and there is one per evidence group.
_FILTER_WIDTHS = np.append(
    np.repeat(_WIDTHS, _FILTERS_PER_WIDTH), [1] * _NUM_EVIDENCE_GROUPS
)
_FILTER_MASK = (
    np.arange(max(_WIDTHS) * _WORD_VECTOR_SIZE)
    < _FILTER_WIDTHS[:, None] * _WORD_VECTOR_SIZE
)

# For the initial evidence: the cap on a bucket's count per text, and the z-score of the Wilson interval.
_MOST_USES, _CERTAINTY = 6, 3.0

_WORD_BATCH_SIZE = 2**16
_BATCH_BYTES = 2**21
# Thresholds are grid-searched in steps of 0.1, between plus and minus this logit.
_STEPS_PER_UNIT, _GREATEST_LOGIT = 10, 12


def word_buckets(texts: pa.Array) -> list[np.ndarray]:
    """Return the hash buckets of each text's words, as one array of shape (words, stems) per text."""
    words = Words.split(pc.utf8_lower(texts), NOT_ALPHANUMERIC)
    hashes = [
        words.hashes(length) * np.uint64(2 * i + 1)
        for i, length in enumerate(_STEM_BYTES)
    ]
    buckets = [
        (stem_hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32)
        for stem_hashes in hashes
    ]
    return np.split(np.stack(buckets, axis=1), words.offsets[1:-1])


def _iter_word_buckets(texts: pa.Array) -> Iterator[np.ndarray]:
    for batch_slice in slice_by_size(
        pc.binary_length(texts).to_numpy() + 1, _BATCH_BYTES
    ):
        yield from word_buckets(texts[batch_slice])


@dataclass(frozen=True)
class ToxicityNetwork:
    """A CNN with embeddings for the `buckets` seen in multiple training texts. Other buckets map to the all-zero row 0.

    The evidence group embeddings occupy the last rows and are frozen.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls, texts: Sequence[np.ndarray], labels: np.ndarray, steps: int
    ) -> "ToxicityNetwork":
        """Train the network by stochastic gradient descent on the cross-entropy loss.

        Max pooling propagates gradient to only one position per filter, so a randomly initialised network would rarely
        find the few informative words in a long text. One dimension of each embedding is therefore initialised from
        the bucket's toxicity evidence. One filter of each width is initialised to read that dimension. One filter per
        evidence group reads it for that group's words only, since words from other groups don't offset its bias.
        """
        rng = np.random.default_rng(0)
        buckets, evidence = _compute_bucket_evidence(texts, labels)
        embeddings = np.zeros((len(buckets) + 1, _DIMENSIONS), np.float32)
        embeddings[1:, 0] = 3 * evidence
        embeddings = np.vstack([embeddings, _EVIDENCE_GROUP_DIRECTIONS])
        filters = 0.1 * rng.standard_normal(_FILTER_MASK.shape, np.float32)
        output = 0.1 * rng.standard_normal(len(filters), np.float32)
        bias = np.zeros(len(filters), np.float32)
        filter_view = filters.reshape(
            len(filters), max(_WIDTHS), _EMBEDDINGS_PER_WORD, _DIMENSIONS
        )
        general_idx = slice(0, -_NUM_EVIDENCE_GROUPS, _FILTERS_PER_WIDTH)
        group_idx = slice(-_NUM_EVIDENCE_GROUPS, None)
        filter_view[general_idx, :, :-1, 0] = filter_view[group_idx, :, :-1, 0] = 0.7
        filter_view[group_idx, 0, -1], bias[group_idx] = (
            _EVIDENCE_GROUP_THRESHOLD * _EVIDENCE_GROUP_DIRECTIONS,
            -_EVIDENCE_GROUP_THRESHOLD,
        )
        output[general_idx] = output[group_idx] = 0.5
        network = cls(
            buckets, embeddings, filters * _FILTER_MASK, bias, output, np.float32([-3])
        )
        for step, text_idx in enumerate(
            rng.integers(len(texts), size=steps).tolist() if texts else ()
        ):
            network._learn(
                network._rows(texts[text_idx]),
                labels[text_idx],
                rate=0.02 * (1 - step / steps),
            )
        # Return a copy without the large cached bucket-to-row lookup table; each worker rebuilds it.
        return replace(network)

    def logit(self, buckets: np.ndarray) -> float:
        """Return the log-odds that a full text is toxic."""
        pooled, _ = self._pool(self._rows(buckets))
        return float(self.output @ pooled + self.output_bias[0])

    @cached_property
    def _row_of_bucket(self) -> np.ndarray:
        row_indices = np.zeros(2**_BUCKET_BITS, np.int32)
        row_indices[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return row_indices

    def _rows(self, buckets: np.ndarray) -> np.ndarray:
        """Return embedding row indices, padded so that every word starts a window and an empty text has one window."""
        row_indices = np.zeros(
            (max(len(buckets), 1) + max(_WIDTHS) - 1, _EMBEDDINGS_PER_WORD), np.int32
        )
        row_indices[: len(buckets), :-1] = self._row_of_bucket.take(buckets)
        row_indices[: len(buckets), -1] = (
            len(self.buckets) + 1 + buckets[:, 0] % _NUM_EVIDENCE_GROUPS
        )
        return row_indices

    def _pool(self, row_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum ReLU activation and the word position at which that window starts."""
        pooled = np.zeros(len(self.filters), np.float32)
        positions = np.zeros(len(self.filters), np.int64)
        for start in range(0, len(row_indices) - max(_WIDTHS) + 1, _WORD_BATCH_SIZE):
            vectors = self.embeddings.take(
                row_indices[start : start + _WORD_BATCH_SIZE + max(_WIDTHS) - 1], axis=0
            )
            shape = (len(vectors) - max(_WIDTHS) + 1, self.filters.shape[1])
            windows = np.ndarray(
                shape,
                vectors.dtype,
                vectors,
                strides=(vectors.strides[0], vectors.itemsize),
            )
            feature_maps = self.filters @ windows.copy().T
            max_idx = feature_maps.argmax(axis=1)
            batch_max = (
                feature_maps[np.arange(len(max_idx)), max_idx] + self.filter_bias
            )
            positions = np.where(batch_max > pooled, start + max_idx, positions)
            pooled = np.maximum(batch_max, pooled)
        return pooled, positions

    def _learn(self, row_indices: np.ndarray, label: bool, rate: float) -> None:
        pooled, positions = self._pool(row_indices)
        output_delta = rate * (
            sigmoid(self.output @ pooled + self.output_bias[0]) - label
        )
        filter_delta = (output_delta * self.output * (pooled > 0))[:, None]
        window_rows = row_indices[positions[:, None] + np.arange(max(_WIDTHS))]
        windows = self.embeddings[window_rows].reshape(self.filters.shape)
        # Use a lower learning rate for embeddings so that rare words don't overfit the texts they occur in.
        np.subtract.at(
            self.embeddings,
            window_rows,
            0.1
            * (filter_delta * self.filters).reshape(*window_rows.shape, _DIMENSIONS),
        )
        self.embeddings[0], self.embeddings[-_NUM_EVIDENCE_GROUPS:] = (
            0,
            _EVIDENCE_GROUP_DIRECTIONS,
        )
        self.filters[:] -= filter_delta * windows * _FILTER_MASK
        self.filter_bias[:] -= filter_delta[:, 0]
        self.output[:] -= output_delta * pooled
        self.output_bias[:] -= output_delta


def _compute_bucket_evidence(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that occur in at least two texts, and an evidence score from 0 to 1 for each: how far the
    Wilson lower bound of the bucket's toxic rate exceeds the base rate.

    A bucket is counted once per distinct word in a text, up to a cap, so repeating a word adds no evidence.
    """
    if not texts:
        return np.empty(0, np.int32), np.empty(0)
    per_text = [
        np.unique(text[np.unique(text[:, 0], return_index=True)[1]], return_counts=True)
        for text in texts
    ]
    bucket_ids, counts = map(
        np.concatenate,
        zip(
            *((ids, np.minimum(n, _MOST_USES).astype(np.uint8)) for ids, n in per_text)
        ),
    )
    is_toxic = np.repeat(labels, [len(ids) for ids, _ in per_text])
    buckets, doc_freq = np.unique(bucket_ids, return_counts=True)
    buckets = buckets[doc_freq > 1]

    def sum_by_bucket(weights: np.ndarray) -> np.ndarray:
        sorted_ids = np.sort(np.repeat(bucket_ids, weights))
        return np.searchsorted(sorted_ids, buckets, "right") - np.searchsorted(
            sorted_ids, buckets
        )

    total_counts = sum_by_bucket(counts)
    toxic_counts = sum_by_bucket(counts * is_toxic)
    margin = _CERTAINTY * np.sqrt(
        toxic_counts * (total_counts - toxic_counts) / total_counts + _CERTAINTY**2 / 4
    )
    lower_bound = (toxic_counts + _CERTAINTY**2 / 2 - margin) / (
        total_counts + _CERTAINTY**2
    )
    base_rate = toxic_counts.sum() / (total_counts.sum() + 1)
    return buckets, np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)


def train_network(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 8000,
    sample_bytes: int = 32 * 2**20,
    steps: int = 12_000,
) -> ToxicityNetwork:
    """Train on a class-balanced sample of full labelled texts, capped at `sample_rows` and `sample_bytes` in total.

    `labels` has the columns `doc_id` and `toxic`. Rows with a null in either are ignored, and a document with
    conflicting labels is treated as toxic. If there is no labelled text, every text gets the same low score.
    """
    texts = documents.select("doc_id", valid_utf8_text().alias("text"))
    labelled = join_dimension(texts, _deduplicate_labels(labels), ["doc_id"]).select(
        "label", "text"
    )
    sample = collect_training_sample(labelled, sample_rows, sample_bytes)
    buckets = list(_iter_word_buckets(sample["text"].combine_chunks()))
    return ToxicityNetwork.fit(buckets, sample["label"].to_numpy(), steps)


def predict_toxicity_logits(
    documents: DataFrame, network: ToxicityNetwork, identifier: LanguageIdentifier
) -> DataFrame:
    """Materialize `doc_id`, the network's `logit` and `lang_pred` for each document, including duplicates.

    Both predictions depend only on the full text. A null text is treated as empty and gets the language `und`.
    """
    load_models = broadcast_model(documents.sparkSession, (network, identifier))

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_network, local_identifier = load_models()
        for batch in batches:
            logits = list(map(local_network.logit, _iter_word_buckets(batch["text"])))
            languages = [
                local_identifier.identify(text.as_py())["lang_pred"]
                for text in batch["text"]
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "logit": logits, "lang_pred": languages}
            )

    texts = documents.select(
        col("doc_id").cast("long"), valid_utf8_text().alias("text")
    )
    return materialize(
        texts.mapInArrow(predict_batches, "doc_id long, logit double, lang_pred string")
    ).frame


def calibrate_thresholds(
    predictions: DataFrame, labels: DataFrame, cutoff: float
) -> DataFrame:
    """For each `lang_pred`, find the logit `threshold` that minimises the cost over all its labelled documents.

    A false positive costs `cutoff` and a false negative `1 - cutoff`. A penalty of 1 per unit of distance from the
    network's default threshold keeps languages with few labels near the default and breaks ties towards it.
    """
    max_step = _GREATEST_LOGIT * _STEPS_PER_UNIT
    step = greatest(
        least(floor(col("logit") * _STEPS_PER_UNIT), lit(max_step)), lit(-max_step)
    )
    by_step = join_dimension(
        predictions, _deduplicate_labels(labels), ["doc_id"]
    ).groupBy("lang_pred", step.alias("step"))
    # Raising the threshold past a step makes its toxic documents false negatives and its clean ones true negatives.
    cost_deltas = materialize(
        by_step.agg((count_if("label") - cutoff * count("*")).alias("change"))
    ).frame
    languages = cost_deltas.select("lang_pred").distinct()
    grid = languages.withColumn(
        "step", explode(sequence(lit(-max_step), lit(max_step)))
    )
    preceding_window = (
        Window.partitionBy("lang_pred")
        .orderBy("step")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    threshold = col("step") / _STEPS_PER_UNIT
    cost = zeroifnull(F.sum("change").over(preceding_window)) + F.abs(
        threshold - _log_odds(cutoff)
    )
    candidates = grid.join(cost_deltas, ["lang_pred", "step"], "left").withColumn(
        "cost", cost
    )
    return candidates.groupBy("lang_pred").agg(
        min_by(threshold, struct("cost", "step")).alias("threshold")
    )


def score_toxicity(
    predictions: DataFrame, thresholds: DataFrame, cutoff: float
) -> DataFrame:
    """Return `doc_id`, `score` from 0 to 1, `predicted` (1 if `score >= cutoff`), `lang_pred` and `threshold`.

    Each language's logits are shifted so that its threshold maps to a score of `cutoff`. Languages without labels
    keep the network's uncalibrated scores.
    """
    joined = join_dimension(predictions, thresholds, ["lang_pred"], "left").fillna(
        {"threshold": _log_odds(cutoff)}
    )
    score = 1 / (1 + exp(col("threshold") - col("logit") - _log_odds(cutoff)))
    predicted = (score >= cutoff).cast("int").alias("predicted")
    return joined.select(
        "doc_id", score.alias("score"), predicted, "lang_pred", "threshold"
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    return valid_labels.groupBy("doc_id").agg(bool_or("toxic").alias("label"))


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
