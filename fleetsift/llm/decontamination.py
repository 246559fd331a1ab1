"""Benchmark decontamination: find and drop training documents that overlap a benchmark, using a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
)

from fleetsift.llm.frames import drop_rejected_rows
from fleetsift.llm.positional_index import PositionalIndex
from fleetsift.plans.scratch import scratch_folder


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return one row per document, including duplicates: `doc_id`, `n_words`, `n_hit` (words covered by any match),
    `item_ids` (distinct, sorted as strings), `matches` and `row_key`. See `PositionalIndex.search` for matching rules.

    Null or empty text has no words, and long texts are indexed without truncation. Duplicate items count once, and an
    empty benchmark matches nothing. To check several benchmarks, build a `PositionalIndex` once and call `summarize`
    on each search result.
    """
    index = PositionalIndex.build(
        documents, f"{scratch_folder(documents.sparkSession)}/index"
    )
    return summarize(index.search(benchmark, window, slop))


def summarize(search_results: DataFrame) -> DataFrame:
    """Add `n_hit` and `item_ids` to the result of a search."""

    def accumulate_coverage(acc, span):
        new_words = greatest(span["end"] - greatest(span["start"], acc["end"]), lit(0))
        return struct(
            (acc["words"] + new_words).alias("words"),
            greatest(span["end"], acc["end"]).alias("end"),
        )

    spans = sort_array(transform("matches", lambda match: match.dropFields("item_id")))
    initial_value = struct(lit(0), lit(0)).cast("struct<words bigint, end bigint>")
    return search_results.select(
        *("doc_id", "n_words"),
        aggregate(spans, initial_value, accumulate_coverage)["words"].alias("n_hit"),
        sort_array(array_distinct("matches.item_id")).alias("item_ids"),
        *("matches", "row_key"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that match any window of the benchmark, preserving all columns."""
    return drop_rejected_rows(
        documents,
        lambda: find_contamination(documents, benchmark, window, slop).filter(
            "n_hit > 0"
        ),
    )
