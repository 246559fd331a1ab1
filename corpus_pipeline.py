"""Build a training mix from raw documents: language identification, deduplication, decontamination, source mixing.

Each stage takes the session, the previous stage's output, and the input table directory. All stages but the last
filter rows and preserve the schema. The last returns one row per sampled occurrence of a document, with an `epoch`
column. See each operator for its handling of nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetsift.llm.decontamination import drop_contaminated
from fleetsift.llm.exact_dedup import drop_exact_duplicates
from fleetsift.llm.jaccard import drop_near_duplicates
from fleetsift.llm.language import keep_identified, train_identifier
from fleetsift.llm.mixing import mix_documents
from fleetsift.llm.queries import MIX_CONFIG, read_table
from fleetsift.plans.scratch import scratch_folder, scratch_scope


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or an ambiguous language. The identifier is trained on the `lang` column."""
    return keep_identified(docs, train_identifier(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source's documents to meet its target."""
    return mix_documents(docs, MIX_CONFIG)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the training mix.

    Each stage is written as Parquet under `output_dir` (a scratch directory by default) and read back for the next.
    """
    output_dir = output_dir or scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
