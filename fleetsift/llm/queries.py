"""Queries that run each operator with its production settings on the full tables in a folder.

The folder contains `documents`, `pages`, `benchmark` and `labels`, each as `<name>.parquet`. One fold of the
documents is excluded from training and flagged as `held_out` so that model accuracy can be measured.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from fleetsift.llm import (
    decontamination,
    jaccard,
    language,
    mixing,
    personal_data,
    templates,
    toxicity,
    warc,
)
from fleetsift.llm.exact_dedup import StreamingDeduplicator
from fleetsift.llm.kneser_ney import train_kneser_ney
from fleetsift.plans.scratch import scratch_folder

MIX_CONFIG = mixing.MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
TOXICITY_CUTOFF = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def equivalent_sql(name: str) -> str:
    """Return the DuckDB SQL that produces the same result as the named query."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Flag documents in the given fold. Null IDs belong to no fold, so they stay in the training set."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _joined_digest(values: Column) -> Column:
    return sha2(array_join(values, ","), 256)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and language family from its text alone."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(2, 4)
    predictions = language.identify_languages(
        documents, language.train_identifier(documents.filter(~held_out))
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score", "family")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's verified PII span counts by kind, a digest of those spans, and all its spans as
    `kind:start:end`."""
    documents = read_table(spark, folder, "documents")
    detections = personal_data.find_personal_data(
        documents, personal_data.train_tagger(documents)
    )
    verified_spans = F.filter("spans", lambda span: span["verified"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(verified_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )

    return detections.select(
        "doc_id",
        *map(count_spans, personal_data.PII_TYPES),
        _joined_digest(format_spans(verified_spans)).alias("base_sha256"),
        array_join(format_spans(col("spans")), ",").alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    plan = mixing.plan_mix(read_table(spark, folder, "documents"), MIX_CONFIG)
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "quality",
    )


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article text from each page."""
    pages = read_table(spark, folder, "pages")
    extracted = templates.extract_main_text(pages, templates.infer_templates(pages))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, calibrated so that a single cutoff works for every language."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(2, 4)
    labels = read_table(spark, folder, "labels").filter(~held_out)
    identifier = language.train_identifier(documents.filter(~held_out))
    logits = toxicity.predict_toxicity_logits(
        documents, toxicity.train_network(documents, labels), identifier
    )
    scored = toxicity.score_toxicity(
        logits,
        toxicity.calibrate_thresholds(logits, labels, TOXICITY_CUTOFF),
        TOXICITY_CUTOFF,
    )
    return scored.select(
        "doc_id", held_out, "score", "predicted", "lang_pred", "threshold"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return, for each document, which row is kept from its group of exact duplicates."""
    dedup_results = StreamingDeduplicator(
        spark, f"{folder}/documents.parquet", scratch_folder(spark)
    ).catch_up()
    return dedup_results.select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and link count (Jaccard threshold 0.75 on five-word shingles)."""
    groups = jaccard.find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark and summarize the matching items."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark).select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        _joined_digest(col("item_ids")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability under a trigram model of the corpus and a unigram baseline."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(1, 5)
    model = train_kneser_ney(
        documents.filter(~held_out), f"{scratch_folder(spark)}/model"
    )
    return model.score(documents).select(
        *("doc_id", held_out, "n_tokens", "n_known"),
        lit(model.words.total).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        *("score", "perplexity"),
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives and read each page's record back."""
    archive_dir = f"{scratch_folder(spark)}/archives"
    warc.write_archives(read_table(spark, folder, "pages"), archive_dir)
    records = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, payloads=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
