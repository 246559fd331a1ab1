"""Tests for tokenization, sharded aggregation, hash tables and training data sampling."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetsift.llm.arrays import hash_rows
from fleetsift.llm.frames import collect_training_sample
from fleetsift.llm.hash_table import HashTable
from fleetsift.llm.tally import BLOCK_SCHEMA, ShardedAggregator, assign_shards
from fleetsift.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, Words
from tests.support import collect_rows


@pytest.mark.parametrize(
    "separators, word",
    [(WHITE_SPACE, rb"[^ \t-\r]+"), (NOT_ALPHANUMERIC, rb"[0-9a-z\x80-\xff]+")],
)
@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text("aAb\0é\U0001f600 \n.", max_size=60), max_size=8))
def test_tokens_and_hashes_match_regex_tokenization(separators, word, texts):
    expected = [re.findall(word, (text or "").encode().lower()) for text in texts]
    words = Words.split(pa.array(["sliced off", *texts], pa.string())[1:], separators)
    tokens = words.spellings().to_pylist()
    hashes = words.hashes().tolist()
    assert tokens == sum(expected, []) and words.counts.tolist() == list(
        map(len, expected)
    )
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


@pytest.mark.parametrize("fan_out", [1024, 2])
def test_aggregator_sums_by_key_with_single_or_multistage_shuffle(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr("fleetsift.llm.tally._MOST_TASKS", 4)
    aggregator = ShardedAggregator(
        key_columns=2, value_columns=1, shards=7, fan_out=fan_out
    )
    records = spark.range(6000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS a", "id % 2 AS b", "id AS n"
    )

    def shard_batches(batches):
        return (
            aggregator.deal([col.to_numpy().astype(np.uint64) for col in batch.columns])
            for batch in batches
        )

    def emit(shard, hashes, columns):
        names = ["a", "b", "n", "in_place"]
        return pa.record_batch(
            [
                *(col.view(np.int64) for col in columns),
                assign_shards(hashes, 7) == shard,
            ],
            names,
        )

    totals = aggregator.finish(
        records.mapInArrow(shard_batches, BLOCK_SCHEMA),
        emit,
        "a long, b long, n long, in_place boolean",
    )
    assert collect_rows(totals) == collect_rows(
        records.groupBy("a", "b").sum("n").selectExpr("*", "true")
    )


@pytest.mark.parametrize("hash_bytes", [4, 8])
@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_hash_table_returns_stored_values_and_zeros_for_missing_keys(
    tmp_path, hash_bytes, size
):
    table = HashTable.new(
        f"file:{tmp_path}", "numbers", shards=5, value_columns=2, hash_bytes=hash_bytes
    )
    keys = np.arange(size, dtype=np.uint64)
    for shard in range(5):
        shard_keys = keys[assign_shards(hash_rows([keys]), 5) == shard]
        table.write_shard(
            shard, hash_rows([shard_keys]), [shard_keys % 300 + 1, shard_keys % 7]
        )
    lookup_keys = np.tile(np.arange(2 * size + 9, dtype=np.uint64), 2)
    first, second = table.look_up([lookup_keys])
    assert (first == (lookup_keys % 300 + 1) * (lookup_keys < size)).all() and (
        second == lookup_keys % 7 * (lookup_keys < size)
    ).all()


def test_training_sample_is_bounded_balanced_and_deterministic(spark):
    examples = spark.range(9000).selectExpr(
        "id % 100 = 0 AS label", "if(id % 3 = 1, 'copy', lpad(id, 10, '0')) AS text"
    )
    sample = collect_training_sample(examples, max_rows=100, max_bytes=10**6)
    assert Counter(sample["label"].to_pylist()) == {True: 50, False: 50}
    assert sample == collect_training_sample(
        examples.repartition(5), max_rows=100, max_bytes=10**6
    )
    assert (
        300
        < sum(
            map(
                len,
                collect_training_sample(examples, max_rows=100, max_bytes=400)[
                    "text"
                ].to_pylist(),
            )
        )
        <= 400
    )
