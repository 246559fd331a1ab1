import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetsift.llm import queries
from fleetsift.llm.kneser_ney import train_kneser_ney
from fleetsift.llm.tally import SHARD_RECORDS
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    generate_text,
    table,
    write_tables,
)
from tests.support import settings


def tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(token for text in texts for token in tokenize(text))
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.kept = {}
        self.freed = defaultdict(float)
        self.total = Counter()
        for _ in range(order):
            n = Counter(counts.values())
            estimates = all(n[c] for c in (1, 2, 3, 4)) and [
                c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c]
                for c in (1, 2, 3)
            ]
            discounts = estimates if estimates and min(estimates) > 0 else [0.5, 1, 1.5]
            for ngram, count in counts.items():
                self.kept[ngram] = count - discounts[min(count, 3) - 1]
                self.freed[ngram[:-1]] += discounts[min(count, 3) - 1]
                self.total[ngram[:-1]] += count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        padded = ["start"] * (self.order - 1) + tokenize(text)
        return zip(*(padded[offset:] for offset in range(self.order)))

    def probability(self, ngram):
        backoff_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.words) + 1)
        )
        total = self.total[ngram[:-1]]
        return (
            (self.kept.get(ngram, 0) + self.freed[ngram[:-1]] * backoff_prob) / total
            if total
            else backoff_prob
        )

    def scores(self, text):
        counts = [self.words[token] for token in tokenize(text)]
        smoothed_total = self.words.total() + (len(self.words) + 1) / 2
        unigram_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in counts
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            unigram_score,
            sum(math.log10(self.probability(ngram)) for ngram in self.grams(text)),
        )


@pytest.mark.parametrize("order", [1, 2, 5])
def test_scores_match_reference_model_and_probabilities_sum_to_one(
    spark, tmp_path, order
):
    train_texts = [generate_text(i % 70, 5 + i % 50) for i in range(200)]
    texts = [
        train_texts[3],
        generate_text("unseen", 50),
        "wholly new words",
        train_texts[7] + " new " + train_texts[9],
    ]
    with settings(spark, {SHARD_RECORDS.setting: 1500}):
        model = train_kneser_ney(
            table(spark, make_documents(train_texts)), f"{tmp_path}/model", order
        )
    reference = ReferenceModel(train_texts, order)
    for row in model.score(table(spark, make_documents(texts))).collect():
        assert row[1:5] == pytest.approx(reference.scores(texts[row.doc_id]), rel=1e-9)
    for ngram in list(reference.grams(train_texts[3]))[:6]:
        assert sum(
            reference.probability((*ngram[:-1], word))
            for word in [*reference.words, "unknown"]
        ) == pytest.approx(1)


def test_edge_cases_match_reference_model(spark, tmp_path):
    rows = EDGE_CASE_DOCUMENTS + make_documents(
        generate_text(i, 30).title() for i in range(40)
    )
    held_out = [
        doc_id is not None and zlib.crc32(b"%d" % doc_id) % 5 == 1
        for doc_id, *_ in rows
    ]
    reference = ReferenceModel(
        [row[1] for row, is_held_out in zip(rows, held_out) if not is_held_out], 3
    )
    result = queries.perplexity(
        spark, write_tables(spark, tmp_path, documents=rows)
    ).collect()
    assert {row.train_tokens for row in result} == {reference.words.total()}
    actual = sorted(
        (
            row.doc_id or 0,
            row.held_out,
            row.n_tokens,
            row.n_known,
            row.base_score,
            row.score,
        )
        for row in result
    )
    expected = sorted(
        (row[0] or 0, is_held_out, *reference.scores(row[1]))
        for row, is_held_out in zip(rows, held_out)
    )
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-9)


def test_held_out_likelihood_exceeds_unigram_baseline(spark, data_root):
    scored = queries.perplexity(spark, str(data_root / "sf0.01")).filter("held_out")
    model_score, unigram_score = scored.groupBy().sum("score", "base_score").first()
    assert unigram_score < model_score < 0


def test_model_on_unmounted_storage_is_copied_to_executors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("fleetsift.llm.hash_table.is_mounted", lambda folder: False)
    documents = table(spark, make_documents(["a b a c"]))
    (row,) = train_kneser_ney(documents, f"{tmp_path}/model").score(documents).collect()
    assert row[1:5] == pytest.approx(ReferenceModel(["a b a c"], 3).scores("a b a c"))


def test_empty_input(spark, tmp_path):
    model = train_kneser_ney(table(spark, []), f"{tmp_path}/model")
    assert model.score(table(spark, [])).count() == 0
    assert model.score(table(spark, make_documents(["two words"]))).collect() == [
        (0, 3, 0, 0, 0, 1)
    ]
