from collections import Counter

import numpy as np
import pytest

from fleetsift.llm import language, queries
from fleetsift.llm.language import identify_languages, keep_identified, train_identifier
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    collect_preserved_rows,
    generate_text,
    table,
    write_tables,
)
from tests.support import collect_rows

LABELLED_DOCUMENTS = [
    (n, generate_text(n, 40, lang), lang, "web")
    for n, lang in enumerate([*SYLLABLES] * 20)
]


@pytest.fixture(scope="module")
def identifier(spark):
    return train_identifier(table(spark, LABELLED_DOCUMENTS + EDGE_CASE_DOCUMENTS))


def test_held_out_accuracy(spark, data_root):
    folder = str(data_root / "sf0.01")
    predictions = queries.language_id(spark, folder).join(
        queries.read_table(spark, folder, "documents"), "doc_id"
    )
    correct = [
        row.lang == row.lang_pred
        for row in predictions.filter("held_out").select("lang", "lang_pred").collect()
    ]
    assert len(correct) > 200 and np.mean(correct) > 0.98


def test_distinguishes_languages_within_a_family(identifier):
    assert identifier.families.labels == ["germanic", "romance"]
    assert {
        family: classifier.labels for family, classifier in identifier.languages.items()
    } == {"germanic": ["de", "en"], "romance": ["es", "fr"]}
    assert [
        identifier.identify(generate_text("new", 5, lang))["lang_pred"]
        for lang in SYLLABLES
    ] == list(SYLLABLES)


def test_three_language_family_uses_voting_and_unlisted_language_gets_own_family(spark):
    identifier = train_identifier(
        table(spark, LABELLED_DOCUMENTS), families={"western": ["en", "fr", "es"]}
    )
    assert (
        identifier.families.labels == ["de", "western"]
        and len(identifier.languages["western"].weights) == 3
    )
    assert [
        identifier.identify(generate_text("new", 9, lang))["lang_pred"]
        for lang in SYLLABLES
    ] == list(SYLLABLES)


def test_handles_edge_case_documents(spark, identifier):
    rows = identify_languages(table(spark, EDGE_CASE_DOCUMENTS), identifier).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_DOCUMENTS
    )
    assert {row.doc_id for row in rows if (row.lang_pred, row.score) == ("und", 0)} == {
        9001,
        9002,
        9003,
        9004,
        None,
    }
    assert all(
        0 <= row.score <= 1 and (row.doc_id != 9005 or row.lang_pred == "en")
        for row in rows
    )
    rows_with_letters = [
        row for row in EDGE_CASE_DOCUMENTS if any(map(str.isalpha, row[1] or ""))
    ]
    assert collect_preserved_rows(
        keep_identified(table(spark, EDGE_CASE_DOCUMENTS), identifier)
    ) == Counter(rows_with_letters)


def test_chunking_long_text_preserves_ngram_features(monkeypatch):
    text = generate_text("pieces", 500, "de")
    expected = language.gram_features(text)
    monkeypatch.setattr(language, "_PIECE_BYTES", 101)
    assert all(map(np.array_equal, expected, language.gram_features(text)))


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    baseline = queries.language_id(
        spark, write_tables(spark, tmp_path / "honest", documents=LABELLED_DOCUMENTS)
    )
    held_out_ids = {row.doc_id for row in baseline.filter("held_out").collect()}
    mislabelled = [
        (n, text, "xx" if n in held_out_ids else lang, lang)
        for n, text, lang, _ in LABELLED_DOCUMENTS
    ]
    assert held_out_ids and collect_rows(baseline) == collect_rows(
        queries.language_id(spark, write_tables(spark, tmp_path, documents=mislabelled))
    )


def test_empty_training_set_predicts_undetermined(spark):
    identifier = train_identifier(table(spark, []))
    assert identify_languages(table(spark, []), identifier).count() == 0
    assert collect_rows(
        identify_languages(table(spark, LABELLED_DOCUMENTS[:1]), identifier)
    ) == Counter([(0, "und", 0, "und")])
