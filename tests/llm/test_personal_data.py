"""All addresses, card numbers and phone numbers in this module are synthetic."""

import hashlib
import itertools
import random
import re
from collections import Counter
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from fleetsift.llm import personal_data, queries
from fleetsift.llm.personal_data import (
    PII_TYPES,
    find_personal_data,
    is_valid,
    mask_personal_data,
    find_regex_spans,
    train_tagger,
)
from fleetsift.llm.tagger import PADDING, Tagger
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents,
    collect_preserved_rows,
    generate_text,
    table,
    write_tables,
)


def reference_spans(text):
    """Return the validated PII spans using simple, unoptimized reference regexes."""

    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(value):
        return (
            sum(
                d if index % 2 == 0 else 2 * d - 9 * (d > 4)
                for index, d in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, validate) in rules.items()
        for m in re.finditer(pattern, text)
        if validate(m[0])
    ]


def generate_pii_value(kind, rng):
    return {
        "email": f"{generate_text(rng.random(), 1)}.{rng.randrange(99)}@mail{rng.randrange(9)}.example.com",
        "ip": ".".join(str(rng.randrange(256)) for _ in range(4)),
        "card": str(rng.randrange(10**15, 10**16)),
        "phone": f"+1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}",
    }[kind]


def make_text_with_pii(seed, words_before):
    """Return a text containing one PII value, along with that value's span."""
    prefix = generate_text(seed, words_before) + " "
    kind = PII_TYPES[seed % 4]
    pii_value = generate_pii_value(kind, random.Random(seed))
    return f"{prefix}{pii_value} {generate_text(-seed, 30)}. Version 2.0.", (
        kind,
        len(prefix),
        len(prefix) + len(pii_value),
    )


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(
        table(
            spark,
            make_documents(make_text_with_pii(seed, 20)[0] for seed in range(200)),
        )
    )


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.- +(é",
                "0",
                "1.2",
                "256",
                "4111",
                "1111",
                "b@c.d",
                "4111111111111111",
            ]
        ),
        max_size=25,
    )
)
def test_linear_time_regexes_match_reference(fragments):
    text = "".join(fragments)
    assert [
        span
        for span in find_regex_spans(text)
        if is_valid(span[0], text[span[1] : span[2]])
    ] == reference_spans(text)


def test_long_runs_take_linear_time():
    assert not list(
        find_regex_spans("a" * 10**6 + " @ " + "1" * 10**6 + " @b.c" * 10**5)
    )
    assert is_valid("ip", "0" * 5000 + "1.2.3.4") and not is_valid(
        "ip", "9" * 5000 + ".2.3.4"
    )


def test_detects_held_out_spans_across_window_boundaries(tagger):
    texts, spans = zip(*(make_text_with_pii(1000 + i, 55 + i % 23) for i in range(200)))
    assert sum(start < 448 < end for _, start, end in spans) > 10
    exact_matches = [
        predicted == [(PII_TYPES.index(kind) + 1, start, end)]
        for predicted, (kind, start, end) in zip(tagger.tag(texts), spans)
    ]
    assert np.mean(exact_matches) > 0.95
    assert tagger.tag(texts[:20]) == [tagger.tag([text])[0] for text in texts[:20]]


def test_tagger_supplements_regexes_without_false_positives(spark, tagger):
    pii_values = [
        "4111111111111111",
        "4111111111111112",
        "(212) 555-0187",
        "thing.4 [at] mail2.example.com",
    ]
    clean_texts = [
        "and in 1999 the 2024-05-17 at 12:30 was 3.14 or 1,2500 ly",
        *(generate_text(seed, 200, "fr") for seed in range(30)),
    ]
    texts = [f"the ing {value} ander ly" for value in pii_values] + clean_texts
    spans_by_doc = {
        row.doc_id: row.spans
        for row in find_personal_data(
            table(spark, make_documents(texts)), tagger
        ).collect()
    }
    kinds = [("card", True), ("card", False), ("phone", False), ("email", False)]
    expected = [
        [(kind, 8, 8 + len(value), verified)]
        for value, (kind, verified) in zip(pii_values, kinds)
    ]
    assert [spans_by_doc[doc_id] for doc_id in range(len(texts))] == expected + [
        []
    ] * len(clean_texts)


def test_prefilter_skips_texts_without_candidate_spans(spark):
    def fake_tag(texts):
        assert texts == ["call 212 555 0187"]
        return [[(PII_TYPES.index("phone") + 1, 5, 17)]]

    texts = [
        "call 212 555 0187",
        None,
        "",
        "meet at noon",
        "version 2.0.1 was out on 2024-05-17",
        generate_text(1, 200),
    ]
    result = find_personal_data(
        table(spark, make_documents(texts)), SimpleNamespace(tag=fake_tag)
    ).collect()
    assert [row.spans for row in sorted(result)] == [
        [("phone", 5, 17, False)],
        [],
        [],
        [],
        [],
        [],
    ]


@pytest.mark.parametrize("kind", PII_TYPES)
@settings(database=None, deadline=None, max_examples=200)
@given(st.data())
def test_prefilter_never_drops_candidate_spans(kind, data):
    text = data.draw(st.from_regex(personal_data._CANDIDATE_PATTERNS[kind]))
    predicted_spans = [(PII_TYPES.index(kind) + 1, 0, len(text))]
    result = personal_data._detect_spans(
        pa.array([text]), SimpleNamespace(tag=lambda texts: [predicted_spans])
    )
    assert result == [personal_data._reconcile_spans(text, predicted_spans)]


def test_spans_match_tagging_without_prefilter(spark, tagger):
    pii_values = [
        "(212) 555-0187",
        "212\n555–0187",
        "thing.4 (at) mail2.example.com",
        "10[.]0[.]0[.]1",
        "@",
    ]
    rows = EDGE_CASE_DOCUMENTS + make_documents(
        f"the ing {value} ander ly" for value in pii_values
    )
    rows += [
        (doc_id, make_text_with_pii(seed, 70)[0], None, None)
        for seed in range(8)
        for doc_id in (None, 9007, 9007)
    ]
    texts = [row[1] or "" for row in rows]
    expected = map(tuple, map(personal_data._reconcile_spans, texts, tagger.tag(texts)))
    result = find_personal_data(table(spark, rows), tagger).collect()
    assert Counter((row.doc_id, tuple(row.spans)) for row in result) == Counter(
        zip((row[0] for row in rows), expected)
    )
    assert any(not span.verified for row in result for span in row.spans)


def test_masking_replaces_all_spans_and_preserves_other_text(spark, tagger):
    masked_by_text = {
        "\U0001f600 a@b.example and 10.0.0.1@a.example ly": "\U0001f600 [EMAIL] and [EMAIL] ly",
        "the ing (212) 555-0187 ander ly": "the ing [PHONE] ander ly",
    }
    result_df = mask_personal_data(
        table(spark, EDGE_CASE_DOCUMENTS + make_documents(masked_by_text)), tagger
    )
    assert collect_preserved_rows(result_df) == Counter(
        EDGE_CASE_DOCUMENTS + make_documents(masked_by_text.values())
    )
    assert not collect_preserved_rows(mask_personal_data(table(spark, []), None))


def test_edge_case_rows_match_reference(spark, tmp_path):
    rows = EDGE_CASE_DOCUMENTS + make_documents(
        [
            f"{LONG_TEXT} \U0001f600 a@b.example",
            "+1 212 555 0187, 10.0.0.1@a.example 1.2.3.400",
        ]
    )
    result = queries.personal_data_spans(
        spark, write_tables(spark, tmp_path, documents=rows)
    ).collect()

    def build_expected_row(doc_id, text):
        spans = reference_spans(text or "")
        digest = hashlib.sha256(
            ",".join("%s:%d:%d" % span for span in spans).encode()
        ).hexdigest()
        return (
            doc_id,
            *(sum(span[0] == kind for span in spans) for kind in PII_TYPES),
            digest,
        )

    assert Counter(row[:6] for row in result) == Counter(
        build_expected_row(*row[:2]) for row in rows
    )
    assert {row.doc_id for row in result if row.spans} == {0, 1}


def test_falls_back_to_regexes_without_labelled_spans(spark):
    documents_df = table(spark, make_documents(["write to a@b.example"]))
    assert train_tagger(table(spark, [])) is None
    assert (
        train_tagger(
            documents_df,
            spans=lit(None).cast("array<struct<kind string, start int, end int>>"),
        )
        is None
    )
    assert find_personal_data(documents_df, None).first().spans == [
        ("email", 9, 20, True)
    ]
    assert find_personal_data(table(spark, []), None).count() == 0


def random_batch(rng):
    return rng.choice(np.uint8([*b"a1@ ", PADDING]), (6, 3)), rng.integers(
        3, size=(6, 3)
    )


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(1)
    model = Tagger.fit(random_batch, tags=3, steps=3)
    batch = random_batch(rng)
    for (name, weights), gradient in zip(
        vars(model).items(), model.loss_and_gradients(*batch)[1]
    ):
        delta = 0.003 * rng.standard_normal(weights.shape, np.float32)
        loss_plus, loss_minus = (
            replace(model, **{name: weights + step}).loss_and_gradients(*batch)[0]
            for step in (delta, -delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=0.02, abs=1e-5
        ), name


def test_best_path_matches_brute_force_search():
    rng = np.random.default_rng(2)
    model = Tagger.fit(random_batch, tags=3, steps=0)
    for _ in range(40):
        transitions, scores = rng.uniform(-1, 1, (3, 3)), 3 * rng.standard_normal(
            (3, 6)
        ) + [[2], [0], [0]]
        paths = itertools.product(range(3), repeat=6)
        expected = max(
            paths,
            key=lambda path: scores[path, range(6)].sum()
            + transitions[(0, *path), (*path, 0)].sum(),
        )
        assert (
            tuple(replace(model, transitions=transitions).best_path(scores)) == expected
        )
