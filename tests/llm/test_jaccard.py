import random
from collections import Counter
from fractions import Fraction

import pytest

from fleetsift.llm import metric_join
from fleetsift.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from fleetsift.llm.metric_join import MAX_TILE_LOAD, join_regions
from fleetsift.llm.tally import SHARD_RECORDS
from fleetsift.plans.graphs import connected_components
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_matches_reference_sql,
    make_documents,
    collect_preserved_rows,
    generate_text,
    table,
    write_tables,
)
from tests.support import create_dataframe, collect_rows, settings


def make_word_sequence(start, count):
    return " ".join(f"w{i}" for i in range(start, start + count))


def generate_variants(seed, num_words, num_variants, edit_counts):
    rng = random.Random(seed)
    base_words = generate_text(seed, num_words).split()
    for i in range(num_variants):
        edit_positions = rng.sample(range(num_words), rng.choice(edit_counts))
        yield " ".join(
            f"x{i}" if pos in edit_positions else word
            for pos, word in enumerate(base_words)
        )


TEXTS = [
    # Pairs exactly at the similarity threshold and just below it.
    *(
        make_word_sequence(0, 4 + 75),
        make_word_sequence(0, 4 + 100),
        make_word_sequence(200, 4 + 74),
        make_word_sequence(200, 4 + 99),
    ),
    # A transitive chain of near-duplicates whose first and last texts do not overlap.
    *(make_word_sequence(1000 + 5 * step, 44) for step in range(12)),
    # Different texts with identical shingle sets, and short texts.
    *("a b c d e a b c d e a", "A  b c d e a b c d\n", "a b", "a B", "a b c", "É", "é"),
    *generate_variants("loose", 80, 60, range(5)),
    *(
        f"{generate_text('shared passage', 70)} {generate_text(i, i % 30)}"
        for i in range(60)
    ),
    LONG_TEXT + " and more",
]


def test_sample_data_matches_reference_sql(spark, data_root):
    assert_matches_reference_sql(spark, "near_copies", data_root / "sf0.01")


def test_edge_cases_match_reference_sql(spark, tmp_path):
    with settings(
        spark, {SHARD_RECORDS.setting: 50_000, MAX_TILE_LOAD.setting: 12_000}
    ):
        assert_matches_reference_sql(
            spark,
            "near_copies",
            write_tables(
                spark, tmp_path, documents=EDGE_CASE_DOCUMENTS + make_documents(TEXTS)
            ),
        )


def test_empty_input(spark):
    assert find_near_duplicate_groups(table(spark, [])).count() == 0


def test_keeps_one_complete_row_per_group(spark):
    expected = [
        (1, make_word_sequence(0, 50), "en", "web"),
        (2, make_word_sequence(100, 50), None, None),
        (3, "", "en", "web"),
        (4, None, "en", "web"),
    ]
    duplicates = [
        (None, make_word_sequence(0, 51), "en", "web"),
        (7, make_word_sequence(1, 50), "en", "web"),
        expected[1],
    ]
    assert collect_preserved_rows(
        drop_near_duplicates(table(spark, expected + duplicates))
    ) == Counter(expected)


def make_points(spark, sets):
    """Build points in a single region, using the smallest `n // 4 + 1` of each set's `n` elements as signatures."""
    rows = [
        (0, node, 1 + node % 3, elements, elements[: len(elements) // 4 + 1])
        for node, elements in enumerate(map(sorted, sets))
    ]
    schema = "region BIGINT, node BIGINT, weight BIGINT, elements ARRAY<BIGINT>, signatures ARRAY<BIGINT>"
    return create_dataframe(spark, rows, schema).selectExpr(
        "*", "true AS home", "true AS offered"
    )


@pytest.fixture
def pairs_compared(monkeypatch):
    """Record the pair count of each region that reaches tiled comparison."""
    pair_counts = []
    original_compare = metric_join._compare_in_tiles

    def compare_spy(rows, regions, threshold):
        pair_counts.extend(row.pairs for row in regions.collect())
        return original_compare(rows, regions, threshold)

    monkeypatch.setattr(metric_join, "_compare_in_tiles", compare_spy)
    return pair_counts


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(9, 10)])
def test_recursive_splits_count_each_edge_exactly_once(spark, monkeypatch, threshold):
    rng = random.Random(3)
    split_calls = []
    original_split = metric_join._split
    starts = [rng.randrange(1500) for _ in range(500)]
    sets = [set(range(start, start + rng.randint(40, 50))) for start in starts]
    monkeypatch.setattr(
        metric_join,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    with settings(spark, {MAX_TILE_LOAD.setting: 25_000}):
        matches = join_regions(make_points(spark, sets), threshold)
    assert len(split_calls) > 1

    adjacency = [
        [
            b
            for b, right in enumerate(sets)
            if len(left & right) >= threshold * len(left | right)
        ]
        for left in sets
    ]
    assert dict(matches.groupBy("node").sum("linked").collect()) == {
        a: sum(1 + b % 3 for b in neighbours) for a, neighbours in enumerate(adjacency)
    }
    labels = list(range(len(sets)))
    while labels != (
        labels := [min(labels[b] for b in neighbours) for neighbours in adjacency]
    ):
        continue
    components = dict(connected_components(matches).collect())
    label_pairs = {
        (label, components.get(node, node)) for node, label in enumerate(labels)
    }
    assert (
        len(label_pairs)
        == len(set(labels))
        == len({component for _, component in label_pairs})
    )


def test_large_near_duplicate_group_is_counted_without_pairwise_comparison(
    spark, pairs_compared
):
    sets = [set(range(100)) - {node % 100} | {1000 + node} for node in range(3000)]
    matches = join_regions(make_points(spark, sets), Fraction(3, 4))
    assert (
        collect_rows(matches.select("neighbour", "linked")) == {(0, 6000): 3000}
        and not pairs_compared
    )


def test_large_region_of_dissimilar_sets_avoids_all_pairs_comparison(
    spark, pairs_compared
):
    sets = [
        set(range(node // 2 * 100 + node % 2, node // 2 * 100 + 30))
        for node in range(3000)
    ]
    matches = join_regions(make_points(spark, sets), Fraction(3, 4))
    linked_weights = dict(matches.groupBy("node").sum("linked").collect())
    assert (
        linked_weights == {node: 2 + node % 3 + (node ^ 1) % 3 for node in range(3000)}
        and sum(pairs_compared) < 10_000
    )


def test_prunes_document_pairs_just_below_similarity_threshold(spark, pairs_compared):
    texts = [
        make_word_sequence(0, 84),
        *(
            f"{make_word_sequence(0, 84)} {make_word_sequence(100 * i, 20)}"
            for i in range(1, 2001)
        ),
    ]
    groups = find_near_duplicate_groups(table(spark, make_documents(texts)))
    assert collect_rows(groups.select("component_id", "n_links")) == {
        (0, 2000): 1,
        (0, 1): 2000,
    }
    assert sum(pairs_compared) < 10_000
