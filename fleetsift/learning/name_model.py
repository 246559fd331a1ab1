"""A bigram language model over the code points of file names, with add-one smoothing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    arrays_zip,
    avg,
    count,
    inline,
    log2,
    split,
    transform,
    zeroifnull,
)

from fleetsift.functions.text import all_non_empty
from fleetsift.plans.scratch import MeasuredTable, materialize, measure
from fleetsift.plans.skew import join_dimension
from fleetsift.schemas import NAME

# Start and end sentinels. They are negative so they cannot collide with a code point.
_START, _END = -1, -2

_MODEL_TABLE_SCHEMAS = {
    "names": f"{NAME} STRING",
    "pairs": "before INT, after INT, pair_count BIGINT",
    "contexts": "before INT, before_count BIGINT",
}


def _extract_bigrams(names: DataFrame) -> DataFrame:
    """Explode each name into one row per bigram (`before`, `after`), including the start and end sentinels."""
    code_points = transform(split(NAME, ""), lambda character: F.ascii(character))
    bigrams = arrays_zip(
        array_prepend("points", _START).alias("before"),
        array_append("points", _END).alias("after"),
    )
    return names.withColumn("points", code_points).select(
        NAME, inline(bigrams).alias("before", "after")
    )


@dataclass(frozen=True)
class NameModel:
    """The file names seen in training, with their bigram counts and context (preceding symbol) counts."""

    names: MeasuredTable
    pairs: MeasuredTable
    contexts: MeasuredTable

    @classmethod
    def train(cls, events: DataFrame, path: str) -> "NameModel":
        """Train on the events' distinct file names and save the model to a new directory."""
        spark = events.sparkSession
        events.filter(all_non_empty(NAME)).select(NAME).distinct().write.parquet(
            f"{path}/names"
        )
        bigrams = _extract_bigrams(_read_model_table(spark, path, "names")).groupBy(
            "before", "after"
        )
        bigrams.agg(count("*").alias("pair_count")).write.parquet(f"{path}/pairs")
        contexts = _read_model_table(spark, path, "pairs").groupBy("before")
        contexts.agg(F.sum("pair_count").alias("before_count")).write.parquet(
            f"{path}/contexts"
        )
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NameModel":
        return cls(
            **{
                table: measure(_read_model_table(spark, path, table))
                for table in _MODEL_TABLE_SCHEMAS
            }
        )

    def score_unseen(self, events: DataFrame) -> DataFrame:
        """Return events whose name was not seen in training, adding `surprise` (mean surprisal in bits per bigram).

        Each distinct name is scored once, regardless of how many events share it.
        """
        named = events.filter(all_non_empty(NAME))
        unseen = materialize(
            join_dimension(named, self.names, [NAME], "left_anti")
        ).frame
        return join_dimension(
            unseen, self._surprises(unseen.select(NAME).distinct()), [NAME]
        )

    def _surprises(self, names: DataFrame) -> DataFrame:
        # The contexts cover every training code point and the start sentinel. Add one for the end sentinel.
        vocab_size = max(self.contexts.rows, 1) + 1
        with_counts = join_dimension(
            _extract_bigrams(names), self.pairs, ["before", "after"], "left"
        )
        with_counts = join_dimension(with_counts, self.contexts, ["before"], "left")
        probability = (zeroifnull("pair_count") + 1) / (
            zeroifnull("before_count") + vocab_size
        )
        return with_counts.groupBy(NAME).agg(avg(-log2(probability)).alias("surprise"))


def _read_model_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(_MODEL_TABLE_SCHEMAS[table]).parquet(f"{path}/{table}")
