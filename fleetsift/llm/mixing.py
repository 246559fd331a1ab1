"""Mix sources to target weights using Efraimidis-Spirakis sampling.

Each source gets a word budget and is first repeated for as many full epochs as the budget allows. To fill the
remainder, each document draws an exponential key divided by its quality, and documents are selected in key order until
the budget is reached. This is weighted sampling without replacement, which favours higher-quality documents.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    nanvl,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from fleetsift.llm.arrays import distinct
from fleetsift.llm.frames import row_key, with_verdicts
from fleetsift.llm.words import Words, split_batches_by_text_bytes
from fleetsift.plans.ordered import (
    SLICE_COLUMN,
    RunningAggregate,
    assign_range_slices,
    running_sum,
    with_running_aggregates,
)
from fleetsift.plans.scratch import materialize
from fleetsift.plans.skew import join_dimension

_BATCH_BYTES = 2**21
_MIN_QUALITY = 0.05


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    `weights` is either a mapping from source to weight, which excludes unlisted sources, or a sequence that is cycled
    over the sources in code point order, nulls last. The target size is `volume` times the corpus word count. No
    source is repeated more than `max_epochs` times; its excess budget is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative"
            )


def plan_mix(
    documents: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Return the sampling plan, one row per document: `doc_id`, `source`, `size` in words, `source_size`, the source's
    `target`, `copies` in the mix, `taken` (words contributed), `quality` and `row_key`.

    `quality` is a document's sampling weight in the final, partial epoch; null or less than 0.05 is treated as 0.05.
    It defaults to the fraction of distinct words in the text, which is low for spam and repeated lines.
    A source's sampled word count is within half a document of its target. Null sources form one source, null or
    empty text has size 0, and duplicate rows are separate documents. Sampling keys depend only on the seed and the
    row, so the result is deterministic regardless of partitioning or row order.
    """
    doc_stats = materialize(_measure_documents(documents, quality)).frame
    uniform = (
        shiftrightunsigned(xxhash64("row_key", lit(config.seed)), 12) + 0.5
    ) / 2**52
    keyed = doc_stats.withColumn("key", -log(uniform) / col("quality"))
    cumulative = _with_prefix_sums(
        keyed,
        ["group"],
        ["key", "row_key", "tie"],
        {"before": running_sum(col("size"))},
    )

    full_epochs = floor(zeroifnull(try_divide("target", "source_size")))
    remaining_budget = col("target") - full_epochs * col("source_size")
    copies = full_epochs + (col("before") + col("size") / 2 < remaining_budget).cast(
        "int"
    )
    return join_dimension(
        cumulative, _compute_source_targets(doc_stats, config), ["group"]
    ).select(
        *("doc_id", "source", "size", "source_size", "target"),
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
        *("quality", "row_key"),
    )


def mix_documents(
    documents: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Repeat each document as many times as `plan_mix` specifies, numbering the copies from 0 in `epoch`.

    An existing `epoch` column is replaced. Rows with the same id, text and source are numbered as one document.
    """

    def count_copies() -> DataFrame:
        plan = plan_mix(documents, config, quality).groupBy("row_key")
        return plan.agg(
            F.sum("copies").alias("copies"), (count("*") > 1).alias("repeated")
        ).filter("copies > 0")

    sampled = with_verdicts(
        documents.drop("epoch"), row_key("source"), count_copies
    ).filter("copies > 0")
    return sampled.select(
        "row.*", explode(sequence(lit(0), col("copies") - 1)).alias("epoch")
    )


def _measure_documents(documents: DataFrame, quality: Column | None) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_bytes(batches, _BATCH_BYTES):
            words = Words.split(batch["text"])
            distinct_ratios = [
                len(distinct(hashes)) / max(len(hashes), 1)
                for hashes in np.split(words.hashes(), words.offsets[1:-1])
            ]
            with_size = batch.drop_columns("text").append_column(
                "size", pa.array(words.counts)
            )
            yield with_size.append_column("variety", pa.array(distinct_ratios))

    custom_quality = (
        (lit(None) if quality is None else quality).cast("double").alias("given")
    )
    rows = documents.select(
        "doc_id",
        col("source").cast("string"),
        row_key("source").alias("row_key"),
        custom_quality,
        "text",
    )
    word_stats = rows.mapInArrow(
        count_words, f"{rows.drop('text').schema.toDDL()}, size long, variety double"
    )
    weight = nanvl("variety" if quality is None else "given", lit(0))
    return word_stats.select(
        *("doc_id", "source", "row_key", "size"),
        greatest(weight, lit(_MIN_QUALITY)).alias("quality"),
        # Non-null join key that sorts like `source`, nulls last.
        coalesce(concat(lit("0"), "source"), lit("1")).alias("group"),
        # Tiebreaker that lets a range boundary fall between duplicate rows, which are interchangeable.
        monotonically_increasing_id().alias("tie"),
    )


def _compute_source_targets(doc_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `source_size` and `target`: its weight times a common scale factor, limited to its cap.

    This is water-filling: sources reach their caps in order of cap / weight. For each source, assuming that only the
    preceding ones are capped gives a lower bound on the scale factor, and the largest bound is the exact value.
    """
    sources = doc_stats.groupBy("group", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = _assign_source_weights(sources, config.weights).withColumn(
        "cap", col("source_size") * float(config.max_epochs)
    )
    total_words, total_weight = sources.agg(
        zeroifnull(F.sum("source_size")), zeroifnull(F.sum("weight"))
    ).first()
    included = sources.filter("weight > 0").withColumn(
        "capped_at", col("cap") / col("weight")
    )
    prefix_sums = {
        "caps": running_sum(col("cap")),
        "weights": running_sum(col("weight")),
    }
    lower_bounds = (config.volume * total_words - col("caps")) / greatest(
        total_weight - col("weights"), "weight"
    )
    (scale,) = (
        _with_prefix_sums(included, [], ["capped_at", "group"], prefix_sums)
        .agg(zeroifnull(F.max(lower_bounds)))
        .first()
    )
    return sources.select(
        "group", "source_size", least("cap", col("weight") * scale).alias("target")
    )


def _assign_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return materialize(
            sources.withColumn("weight", coalesce(*cases, lit(0.0)))
        ).frame
    ranked = _with_prefix_sums(sources, [], ["group"], {"rank": running_sum(lit(1))})
    weight = lit([float(weight) for weight in weights])[
        (col("rank") % len(weights)).cast("int")
    ]
    return materialize(ranked.withColumn("weight", weight)).frame


def _with_prefix_sums(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    sums: dict[str, RunningAggregate],
) -> DataFrame:
    """Add per-group prefix sums, distributing the work across all tasks regardless of group size."""
    return with_running_aggregates(
        materialize(assign_range_slices(df, [*keys, *order_by])).frame,
        keys,
        order_by,
        sums,
    ).drop(SLICE_COLUMN)
