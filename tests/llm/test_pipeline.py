from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    collect_preserved_rows,
    generate_text,
    write_tables,
)

CLEAN_DOCUMENTS = [
    (n, generate_text(n, 60, lang), lang, f"source{n % 3}")
    for n, lang in enumerate([*SYLLABLES] * 15, 100)
]
EXACT_DUPLICATE = (1, *CLEAN_DOCUMENTS[0][1:])
NEAR_DUPLICATE = (900, CLEAN_DOCUMENTS[1][1] + " ung", *CLEAN_DOCUMENTS[1][2:])
CONTAMINATED_DOCUMENT = (
    901,
    f"{generate_text('before', 30)} {generate_text('question', 15)}",
    "en",
    "source0",
)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    rows = [
        *CLEAN_DOCUMENTS,
        EXACT_DUPLICATE,
        NEAR_DUPLICATE,
        CONTAMINATED_DOCUMENT,
        *EDGE_CASE_DOCUMENTS,
    ]
    data_dir = write_tables(
        spark, tmp_path, documents=rows, benchmark=[(1, generate_text("question", 25))]
    )
    mix_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/stages")

    rows_without_letters = [
        row for row in EDGE_CASE_DOCUMENTS if not any(map(str.isalpha, row[1] or ""))
    ]
    duplicate_row, _ = (row for row in EDGE_CASE_DOCUMENTS if row[0] == 9006)
    remaining_rows = Counter(rows)
    for (stage_name, _), dropped_rows in zip(
        corpus_pipeline.STAGES,
        [
            rows_without_letters,
            [EXACT_DUPLICATE, duplicate_row],
            [NEAR_DUPLICATE],
            [CONTAMINATED_DOCUMENT],
        ],
    ):
        remaining_rows -= Counter(dropped_rows)
        assert (
            collect_preserved_rows(
                spark.read.parquet(f"{tmp_path}/stages/{stage_name}")
            )
            == remaining_rows
        ), stage_name
    mix_rows = collect_preserved_rows(mix_df.drop("epoch"))
    assert (
        set(CLEAN_DOCUMENTS) <= mix_rows.keys() <= remaining_rows.keys()
        and max(mix_rows.values()) == 2
    )


def test_no_documents(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, documents=[], benchmark=[])
        ).count()
        == 0
    )
