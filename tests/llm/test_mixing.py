from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from fleetsift.llm.mixing import MixConfig, mix_documents, plan_mix
from fleetsift.llm.queries import MIX_CONFIG
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_preserved_rows,
    generate_text,
    table,
)
from tests.support import collect_rows

SOURCES = ["web"] * 6 + ["Zine", "é", "src10", "src2", "src2", None]
ROWS = [
    (n, generate_text(n, 1 + n % 40), "en", SOURCES[n % len(SOURCES)])
    for n in range(600)
]


def reference_targets(sizes, weights, budget):
    """Allocate the budget by weight, capping each source at two epochs and redistributing the excess."""
    capped = set()
    while True:
        remaining = budget - sum(2 * sizes[source] for source in capped)
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: (
                2 * sizes[source]
                if source in capped
                else remaining * weights[source] / uncapped_weight
            )
            for source in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 2 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


@pytest.mark.parametrize(
    "rows", [ROWS, ROWS + EDGE_CASE_DOCUMENTS], ids=["plain", "odd"]
)
def test_sampled_size_per_source_is_within_half_a_document_of_target(spark, rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").encode().split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, dict(zip(sorted_sources, (3, 1, 2) * 9)), 1.5 * sizes.total()
    )

    plan = plan_mix(table(spark, rows), MIX_CONFIG).collect()
    assert Counter(row.doc_id for row in plan) == Counter(row[0] for row in rows)
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sizes[source]
        } and source_rows[0].target == pytest.approx(target)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = target // sizes[source] if sizes[source] else 0
        assert all(
            row.taken == row.copies * row.size
            and epochs <= row.copies <= min(epochs + 1, 2)
            for row in source_rows
        )


def test_mix_is_deterministic_and_matches_plan(spark):
    documents = table(spark, ROWS + EDGE_CASE_DOCUMENTS + [ROWS[1]] * 300)
    plan = collect_rows(
        plan_mix(documents, MIX_CONFIG).select("doc_id", "source", "copies")
    )
    mix = mix_documents(
        documents.repartition(7).withColumn("epoch", lit("old")), MIX_CONFIG
    )
    expected = Counter(row[:2] for row in plan.elements() for _ in range(row[2]))
    assert (
        Counter(
            (row[0], row[3])
            for row in collect_preserved_rows(mix.drop("epoch")).elements()
        )
        == expected
    )
    assert (
        max(collect_rows(mix.select("doc_id", "text", "source", "epoch")).values()) == 1
    )


def test_partial_epoch_uses_quality_weighted_sampling(spark):
    documents = spark.range(8000).selectExpr(
        "id AS doc_id", "'word' AS text", "if(id < 6000, 'kept', 'other') AS source"
    )
    quality = when(col("doc_id") % 2 == 0, 3).otherwise(1)
    sampled = plan_mix(documents, MixConfig({"kept": 1}, volume=0.3), quality).filter(
        "copies > 0"
    )
    counts = collect_rows(sampled.select("source", "quality"))
    assert counts.total() == 2400 and len(counts) == 2
    # With exponential sampling keys, tripling the weight cubes the probability of not being selected.
    assert 1 - counts["kept", 3] / 3000 == pytest.approx(
        (1 - counts["kept", 1] / 3000) ** 3, abs=0.05
    )


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_DOCUMENTS[:3]], ids=["no rows", "no words"]
)
def test_empty_or_blank_input_samples_nothing(spark, rows):
    assert collect_rows(
        plan_mix(table(spark, rows), MIX_CONFIG).select("target", "taken")
    ) == Counter([(0, 0)] * len(rows))
