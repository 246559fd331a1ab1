import random
from collections import Counter

import pytest

from fleetsift.llm.decontamination import drop_contaminated, find_contamination
from fleetsift.llm.positional_index import SEARCH_BYTES, SEGMENT_BYTES, PositionalIndex
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_matches_reference_sql,
    make_documents,
    collect_preserved_rows,
    table,
    write_tables,
)
from tests.support import settings

QUESTION_TOKENS = [f"q{i}" for i in range(25)]
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION_TOKENS)),
    (9, " ".join(QUESTION_TOKENS[5:17])),
    *[(2, "Short, item!")] * 2,
    (3, None),
    (4, "?!"),
    (None, "çà"),
]
CONTAMINATED_DOCUMENTS = make_documents(
    [
        f"{LONG_TEXT} {'-'.join(QUESTION_TOKENS[3:18]).upper()}",
        " ".join(QUESTION_TOKENS[:10] + ["gap"] + QUESTION_TOKENS[12:]),
        "a short item, short_item",
        "çà",
    ]
)
CLEAN_DOCUMENTS = EDGE_CASE_DOCUMENTS + make_documents(
    [
        " ".join(QUESTION_TOKENS[:9]),
        " ".join(QUESTION_TOKENS[9:18]),
        "short",
        "item",
        "ÇÀ",
    ],
    100,
)


def test_sample_data_matches_reference_sql(spark, data_root):
    assert_matches_reference_sql(spark, "benchmark_overlap", data_root / "sf0.01")


@pytest.mark.parametrize(
    "limits",
    [{}, {SEGMENT_BYTES.setting: 300, SEARCH_BYTES.setting: 200}],
    ids=["usual", "in blocks"],
)
def test_edge_cases_match_reference_sql(spark, tmp_path, limits):
    with settings(spark, limits):
        assert_matches_reference_sql(
            spark,
            "benchmark_overlap",
            write_tables(
                spark,
                tmp_path,
                documents=CONTAMINATED_DOCUMENTS * 2 + CLEAN_DOCUMENTS,
                benchmark=BENCHMARK_ITEMS,
            ),
        )


def test_drops_only_contaminated_rows(spark):
    clean_with_same_id = [(0, "innocent", "en", "web")]
    result = drop_contaminated(
        table(spark, CONTAMINATED_DOCUMENTS + CLEAN_DOCUMENTS + clean_with_same_id),
        table(spark, BENCHMARK_ITEMS, "benchmark"),
    )
    assert collect_preserved_rows(result) == Counter(
        CLEAN_DOCUMENTS + clean_with_same_id
    )


@pytest.mark.parametrize(
    "documents, items",
    [
        ([], BENCHMARK_ITEMS),
        (CONTAMINATED_DOCUMENTS[1:], []),
        (EDGE_CASE_DOCUMENTS[:3], BENCHMARK_ITEMS),
    ],
)
def test_empty_documents_or_benchmark_yield_no_matches(spark, documents, items):
    result = find_contamination(
        table(spark, documents), table(spark, items, "benchmark")
    ).collect()
    assert [(row.n_hit, row.item_ids) for row in result] == [(0, [])] * len(documents)


def reference_hit_positions(words, item, window, slop):
    """Return the token positions covered by the shortest match of each item n-gram from each start position."""
    covered = set()
    for offset in range(max(len(item) - window, 0) + 1):
        phrase = item[offset : offset + window]
        for start in (start for start, word in enumerate(words) if word == phrase[0]):
            remaining = iter(
                enumerate(words[start : start + len(phrase) + slop], start)
            )
            positions = [
                next((pos for pos, word in remaining if word == term), None)
                for term in phrase
            ]
            if None not in positions:
                covered.update(range(start, positions[-1] + 1))
    return covered


def test_same_index_supports_phrase_and_proximity_search(spark, tmp_path):
    rng = random.Random(5)
    texts = [
        rng.choices("abcdef", [9, 6, 3, 2, 1, 1], k=rng.randrange(40))
        for _ in range(150)
    ]
    items = [rng.choices("abcdef", k=rng.randint(2, 7)) for _ in range(25)]
    index = PositionalIndex.build(
        table(spark, make_documents(map(" ".join, texts))), f"{tmp_path}/index"
    )
    for slop in (0, 1, 3):
        result = index.search(
            table(spark, enumerate(map(" ".join, items)), "benchmark"),
            window=4,
            slop=slop,
        ).collect()
        covered = Counter(
            (row.doc_id, int(m.item_id), pos)
            for row in result
            for m in row.matches
            for pos in range(m.start, m.end)
        )
        assert covered and covered == Counter(
            (doc_id, item_id, pos)
            for doc_id, words in enumerate(texts)
            for item_id, item in enumerate(items)
            for pos in reference_hit_positions(words, item, 4, slop)
        )
