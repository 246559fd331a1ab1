"""A blocked Bloom filter for very large hash lists, stored as a table of pages.

All bits for a hash fall in one 64-bit word of one page, so building is an aggregation and probing is an equi-join.
It uses under three bytes per hash, has no false negatives, and has a false positive rate of about 0.15%.
"""

import math
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from fleetsift.plans.scratch import MeasuredTable, materialize, measure, scratch_scope
from fleetsift.plans.skew import join_dimension, look_up
from fleetsift.schemas import MD5

_SCHEMA = "page_no BIGINT, words ARRAY<BIGINT>, page_count BIGINT"
_WORDS_PER_PAGE = 64
_HASHES_PER_WORD = 3
_BITS_PER_HASH = 7


def _hash_bucket(name: str, num_buckets: int) -> Column:
    """Map the hash to a bucket in [0, `num_buckets`). `name` is the salt, so different names are independent."""
    return pmod(xxhash64(lit(name), MD5), lit(num_buckets)).alias(name)


def _bloom_mask() -> Column:
    hash_bits = xxhash64(lit("bits"), MD5)
    bit_positions = (
        shiftright(hash_bits, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BITS_PER_HASH)
    )
    return reduce(
        Column.bitwiseOR,
        (
            call_function("shiftleft", expr("1L"), position)
            for position in bit_positions
        ),
    )


@dataclass(frozen=True)
class HashScreen:
    """A blocked Bloom filter stored at `path`."""

    spark: SparkSession
    path: str

    @classmethod
    @scratch_scope()
    def build(cls, hashes: DataFrame, path: str) -> "HashScreen":
        """Build a Bloom filter for the distinct `action_file_md5` values and write it to a new directory."""
        materialized = materialize(hashes.select(MD5))
        page_count = max(
            1, math.ceil(materialized.rows / (_HASHES_PER_WORD * _WORDS_PER_PAGE))
        )
        word_indices = sequence(lit(0), lit(_WORDS_PER_PAGE - 1))
        pages = (
            materialized.frame.groupBy(
                _hash_bucket("page_no", page_count),
                _hash_bucket("word_no", _WORDS_PER_PAGE),
            )
            .agg(bit_or(_bloom_mask()).alias("word"))
            .groupBy("page_no")
            .agg(
                map_from_entries(collect_list(struct("word_no", "word"))).alias(
                    "filled"
                )
            )
            .select(
                "page_no",
                transform(
                    word_indices, lambda index: coalesce(col("filled")[index], lit(0))
                ).alias("words"),
                lit(page_count).cast("bigint").alias("page_count"),
            )
        )
        pages.write.parquet(path)
        return cls(hashes.sparkSession, path)

    def keep_passing(self, events: DataFrame) -> DataFrame:
        """Return the events whose hash may be in the filter.

        A filter too large to broadcast is probed once per distinct hash.
        """
        if self._pages.fits_broadcast:
            return self._probe(events)
        materialized = materialize(events).frame
        candidate_hashes = self._probe(materialized.select(MD5).distinct())
        return join_dimension(
            materialized, candidate_hashes, [MD5], "left_semi"
        ).select(*events.columns)

    @cached_property
    def _pages(self) -> MeasuredTable:
        return measure(self.spark.read.schema(_SCHEMA).parquet(self.path))

    @cached_property
    def _page_count(self) -> int:
        return (
            self._pages.frame.select("page_count").first().page_count
            if self._pages.rows
            else 1
        )

    def _probe(self, df: DataFrame) -> DataFrame:
        joined = look_up(
            df.select("*", _hash_bucket("page_no", self._page_count)),
            self._pages,
            ["page_no"],
        )
        word = get("words", _hash_bucket("word_no", _WORDS_PER_PAGE).cast("int"))
        return joined.filter(_bloom_mask().bitwiseAND(bitwise_not(word)) == 0).select(
            *df.columns
        )
