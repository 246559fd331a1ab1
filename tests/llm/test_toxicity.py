"""The insults in this module are synthetic nonsense words."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetsift.llm import queries, toxicity
from fleetsift.llm.language import train_identifier
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents,
    generate_text,
    table,
    write_tables,
)
from tests.support import create_dataframe, collect_rows

INSULTS = {"en": ["zork", "blurp"], "de": ["quaxx", "mompf"]}


def example(number):
    lang = [*INSULTS][number % 2]
    is_toxic = number % 5 == 0
    insult = random.Random(number).choice(INSULTS[lang]) * is_toxic
    return (
        number,
        f"{generate_text(number, 25, lang)} {insult} {generate_text(-number, 25, lang)}",
        lang,
        "web",
    ), (number, int(is_toxic))


DOCUMENTS, LABELS = map(list, zip(*map(example, range(400))))


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion = collect_rows(scored_df.filter("held_out").select("toxic", "predicted"))
    assert (
        confusion[1, 1] > 9 * confusion[1, 0] and confusion[1, 1] > 9 * confusion[0, 1]
    )


def test_scores_edge_cases_and_long_text_without_held_out_leakage(spark, tmp_path):
    documents = (
        DOCUMENTS + EDGE_CASE_DOCUMENTS + make_documents([f"{LONG_TEXT} ZORK!"], 500)
    )
    labels = LABELS + [(None, 1), (9001, None), (0, 0), (0, 1), (777, 1)]
    scored_df = queries.toxicity_scores(
        spark,
        write_tables(spark, tmp_path / "honest", documents=documents, labels=labels),
    )
    rows = scored_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(row[0] for row in documents)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert {row.doc_id for row in rows if row.predicted} == {*range(0, 400, 5), 500}

    held_out_ids = {row.doc_id for row in rows if row.held_out}
    labels = [
        (doc_id, 1 if doc_id in held_out_ids else toxic) for doc_id, toxic in labels
    ]
    documents = [
        (doc_id, text, "xx" if doc_id in held_out_ids else lang, "x")
        for doc_id, text, lang, _ in documents
    ]
    modified_dir = write_tables(
        spark, tmp_path / "forged", documents=documents, labels=labels
    )
    assert collect_rows(queries.toxicity_scores(spark, modified_dir)) == collect_rows(
        scored_df
    )


def test_scattered_distinct_insults_score_higher_than_one_repeated_insult():
    insults = [f"zork{letter}" for letter in "abcdefghijkl"]

    def make_text(seed, words):
        return " ".join(
            f"{generate_text((seed, index), 8)} {word}"
            for index, word in enumerate([*words, ""])
        )

    labels = np.arange(600) % 4 == 0
    insult_counts = np.where(labels, 4, np.arange(600) % 10 == 1)
    texts = [
        make_text(seed, random.Random(seed).sample(insults, count))
        for seed, count in enumerate(insult_counts.tolist())
    ]
    network = toxicity.ToxicityNetwork.fit(
        toxicity.word_buckets(pa.array(texts)), labels, steps=6000
    )
    eval_texts = [
        make_text("several", insults[:6]),
        *(make_text("one", [insult] * 6) for insult in insults),
    ]
    distinct_logit, *repeated_logits = map(
        network.logit, toxicity.word_buckets(pa.array(eval_texts))
    )
    assert distinct_logit > 0 > max(repeated_logits)


def test_calibrates_threshold_per_language(spark):
    logits_by_lang = {"harsh": (1.0, 4.0), "mild": (-6.0, -3.0)}
    rows = [
        (n, logits_by_lang[lang][n % 4 // 2], lang)
        for n, lang in enumerate([*logits_by_lang] * 100)
    ] + [(999, 0.0, "unlabelled")]
    logits_df = create_dataframe(
        spark, rows, "doc_id BIGINT, logit DOUBLE, lang_pred STRING"
    )
    labels = [(n, n % 4 // 2) for n in range(200)]
    scored_df = toxicity.score_toxicity(
        logits_df,
        toxicity.calibrate_thresholds(logits_df, table(spark, labels, "labels"), 0.3),
        0.3,
    )
    assert collect_rows(scored_df.select("doc_id", "predicted")) == Counter(
        [*labels, (999, 1)]
    )
    assert scored_df.filter("doc_id = 999").first().score == pytest.approx(0.5)


@pytest.mark.parametrize("rows", [[], DOCUMENTS[:3]], ids=["no documents", "no labels"])
def test_predicts_non_toxic_without_training_data(spark, rows):
    documents_df = table(spark, rows)
    labels_df = table(spark, [], "labels")
    logits_df = toxicity.predict_toxicity_logits(
        documents_df,
        toxicity.train_network(documents_df, labels_df),
        train_identifier(documents_df),
    )
    scored_df = toxicity.score_toxicity(
        logits_df, toxicity.calibrate_thresholds(logits_df, labels_df, 0.3), 0.3
    )
    assert collect_rows(scored_df.select("predicted")) == Counter([(0,)] * len(rows))
