"""Small synthetic corpora and related test helpers."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetsift.llm import queries
from tests.support import assert_same_table, create_dataframe

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, toxic INT",
}

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = "row row_key verdict score size copies repeated group digest label draw host page held_out odd.name".split()

SYLLABLES = {
    "en": "th ing er wh and ou tion ly sh ea".split(),
    "de": "sch ung ei keit ü ß ver en pf ach".split(),
    "fr": "eau é oi que ment è ç ai eux le".split(),
    "es": "ción ñ ue ll ado os í rr que ja".split(),
}


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents(texts: Iterable[str | None], first_id: int = 0) -> list[tuple]:
    return [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts, first_id)]


LONG_TEXT = generate_text("long", 160_000)

# Covers nulls in every column, blank texts, a very long text, a duplicate row, and two texts sharing an ID.
EDGE_CASE_DOCUMENTS = [
    (9001, None, "en", "web"),
    (9002, "", None, "web"),
    (9003, " \t\n", "de", None),
    (9004, "12 + 34 = 46", "fr", ""),
    (None, generate_text("no id", 30), "en", "web"),
    (None, None, None, None),
    (9005, LONG_TEXT, "en", "books"),
    *[(9006, generate_text("twice", 40), "en", "web")] * 2,
    (9007, generate_text("one", 20), "en", "web"),
    (9007, generate_text("other", 20), "en", "books"),
    (-5, "Ünï côdé \U0001f600 nul\0byte İ", "fr", "web"),
]


def table(
    spark: SparkSession, rows: Iterable[tuple], name: str = "documents"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    colliding_columns = [
        lit(f"own {column}").alias(column) for column in COLLIDING_COLUMN_NAMES
    ]
    return (
        create_dataframe(spark, rows, SCHEMAS[name])
        .repartition(3)
        .select("*", *colliding_columns)
    )


def collect_preserved_rows(df: DataFrame) -> Counter:
    """Assert that a filter preserved the columns created by `table`, then return the remaining document rows."""
    assert df.columns == ["doc_id", "text", "lang", "source", *COLLIDING_COLUMN_NAMES]
    rows = df.collect()
    assert all(
        row[4:] == tuple(f"own {column}" for column in COLLIDING_COLUMN_NAMES)
        for row in rows
    )
    return Counter(row[:4] for row in rows)


def write_tables(spark: SparkSession, folder: Path, **tables: Iterable[tuple]) -> str:
    for name, rows in tables.items():
        table(spark, rows, name).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def assert_matches_reference_sql(
    spark: SparkSession, query_name: str, folder: str | Path
) -> None:
    db = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        db.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    actual = getattr(queries, query_name)(spark, str(folder)).toArrow()
    assert_same_table(
        actual, db.sql(queries.equivalent_sql(query_name)).to_arrow_table()
    )
