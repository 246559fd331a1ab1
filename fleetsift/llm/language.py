"""Two-stage language identification: predict the family, then the language within it.

Both stages use voting among one-versus-one linear support vector machines (SVMs) over hashed byte n-grams. An SVM for
two closely related languages is trained on only those two, so its weights focus on the features that distinguish them.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct

from fleetsift.llm.arrays import sigmoid
from fleetsift.llm.frames import (
    valid_utf8_text,
    broadcast_model,
    collect_training_sample,
)

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_BUCKET_BITS = 14
_MAX_NGRAM_LENGTH = 4
_PIECE_BYTES = 2**20
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)
_EXCERPT_WORDS = (2, 6)
# Sigmoid slope that maps a margin to a confidence: 0.5 on the hyperplane, 0.98 at the margin boundary.
_CONFIDENCE_SLOPE = 4.0

Features = tuple[np.ndarray, np.ndarray]


def gram_features(text: str) -> Features:
    """Return the full text's byte n-gram buckets and the square roots of their relative frequencies (unit L2 norm)."""
    data = np.frombuffer(
        f" {text.lower()} ".encode().translate(_LETTERS_ONLY), np.uint8
    )
    counts = np.zeros(2**_BUCKET_BITS, np.int64)
    for start in range(0, len(data), _PIECE_BYTES):
        chunk = data[start : start + _PIECE_BYTES + _MAX_NGRAM_LENGTH - 1].astype(
            np.uint32
        )
        ngrams = [chunk]
        for length in range(1, _MAX_NGRAM_LENGTH):
            ngrams.append(ngrams[-1][:-1] << 8 | chunk[length:])
        hashes = np.concatenate([ngram[:_PIECE_BYTES] for ngram in ngrams]) * np.uint32(
            0x9E3779B1
        )
        counts += np.bincount(hashes >> (32 - _BUCKET_BITS), minlength=len(counts))
    buckets = np.flatnonzero(counts > 0)
    nonzero_counts = counts[buckets].astype(np.float32)
    return buckets, np.sqrt(nonzero_counts / nonzero_counts.sum())


def fit_svm(
    examples: Sequence[Features],
    signs: Sequence[int],
    cost: float = 1.0,
    epochs: int = 6,
) -> np.ndarray:
    """Fit a hinge-loss linear SVM by dual coordinate descent (Hsieh et al., 2008) and return its weights."""
    weights = np.zeros(2**_BUCKET_BITS, np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for index in rng.permutation(len(examples)).tolist():
            buckets, values = examples[index]
            dual = min(
                max(
                    duals[index] + 1 - signs[index] * float(weights[buckets] @ values),
                    0.0,
                ),
                cost,
            )
            if dual != duals[index]:
                weights[buckets] += (dual - duals[index]) * signs[index] * values
                duals[index] = dual
    return weights


@dataclass(frozen=True)
class OneVersusOne:
    """A multiclass classifier with one SVM per label pair; a positive margin votes for the pair's first label."""

    labels: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[tuple[str, Features]]) -> "OneVersusOne":
        labels = sorted({label for label, _ in examples})
        svm_weights = []
        for pair in combinations(labels, 2):
            pair_data = [
                (features, 1 if label == pair[0] else -1)
                for label, features in examples
                if label in pair
            ]
            svm_weights.append(fit_svm(*zip(*pair_data)))
        return cls(
            labels, np.array(svm_weights, np.float32).reshape(-1, 2**_BUCKET_BITS)
        )

    def choose(self, features: Features) -> tuple[str, float]:
        """Return the most-voted label, breaking ties by largest minimum margin, and that margin's confidence."""
        buckets, values = features
        margins = {label: [] for label in self.labels}
        pair_margins = (self.weights.take(buckets, axis=1) @ values).tolist()
        for (first, second), margin in zip(combinations(self.labels, 2), pair_margins):
            margins[first].append(margin)
            margins[second].append(-margin)
        min_margins = {
            label: min(label_margins, default=np.inf)
            for label, label_margins in margins.items()
        }
        best_label = max(
            self.labels,
            key=lambda label: (sum(m > 0 for m in margins[label]), min_margins[label]),
        )
        return best_label, float(sigmoid(_CONFIDENCE_SLOPE * min_margins[best_label]))


@dataclass(frozen=True)
class LanguageIdentifier:
    """A family classifier plus one language classifier per family. Each SVM takes 64 KiB."""

    families: OneVersusOne
    languages: dict[str, OneVersusOne]

    def identify(self, text: str) -> dict:
        if not (self.languages and any(map(str.isalpha, text))):
            return {"lang_pred": UNDETERMINED, "score": 0.0, "family": UNDETERMINED}
        features = gram_features(text)
        family, family_confidence = self.families.choose(features)
        language, confidence = self.languages[family].choose(features)
        return {
            "lang_pred": language,
            "score": family_confidence * confidence,
            "family": family,
        }


def train_identifier(
    labelled: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    sample_rows: int = 4000,
    sample_bytes: int = 16 * 2**20,
) -> LanguageIdentifier:
    """Train on `text` and `lang`, sampling at most `sample_rows` full texts and `sample_bytes` in total.

    Rows with a null `lang` or no letters are skipped, and duplicates count once. Each text is augmented with
    two short excerpts, so that the margins generalize to texts of only a few words.
    """
    examples = labelled.select(
        col("lang").cast("string").alias("label"), valid_utf8_text().alias("text")
    )
    sample = collect_training_sample(
        examples.dropna().filter(col("text").rlike(r"\p{L}")), sample_rows, sample_bytes
    )
    language_to_family = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    by_family: dict[str, list[tuple[str, Features]]] = {}
    for language, text in zip(sample["label"].to_pylist(), map(str, sample["text"])):
        words = text.split()
        excerpts = [
            " ".join(words[len(words) // size :][:size]) for size in _EXCERPT_WORDS
        ]
        examples = by_family.setdefault(language_to_family.get(language, language), [])
        for buckets, values in map(gram_features, (text, *excerpts)):
            examples.append((language, (buckets.astype(np.uint16), values)))
    return LanguageIdentifier(
        OneVersusOne.fit(
            [
                (family, features)
                for family, group in by_family.items()
                for _, features in group
            ]
        ),
        {family: OneVersusOne.fit(group) for family, group in by_family.items()},
    )


def _predict_language(spark: SparkSession, identifier: LanguageIdentifier) -> Column:
    """Return a struct column of `lang_pred`, `score` and `family`, predicted from the `text` column."""
    load_model = broadcast_model(spark, identifier)
    prediction_type = pa.struct(
        {"lang_pred": pa.string(), "score": pa.float64(), "family": pa.string()}
    )

    @arrow_udf("lang_pred string, score double, family string")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for texts in batches:
            yield pa.array(
                [model.identify(text.as_py()) for text in texts], prediction_type
            )

    # Mark the UDF nondeterministic so that filtering on its result doesn't make Spark evaluate it twice.
    return identify.asNondeterministic()(valid_utf8_text())


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Return one row per document, including duplicates: `doc_id`, `lang_pred`, `score` from 0 to 1, and `family`.

    Prediction uses only the text, without truncation. A text that is null or has no letters gets `und` with score 0,
    as does every text if the identifier had no training data. Exact ties are broken by language code order.
    """
    prediction = _predict_language(documents.sparkSession, identifier)
    return documents.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def keep_identified(
    documents: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Keep documents whose language is identified with a score of at least `min_score`, with all columns unchanged."""
    prediction = _predict_language(documents.sparkSession, identifier)
    scored = documents.select(struct("*").alias("row"), prediction.alias("verdict"))
    is_identified = (col("verdict.lang_pred") != UNDETERMINED) & (
        col("verdict.score") >= min_score
    )
    return scored.filter(is_identified).select("row.*")
