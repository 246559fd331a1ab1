"""Tests that skew-handling utilities return exact results and distribute hot keys across tasks."""

import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, floor, lit, when

from fleetsift.plans import graphs
from fleetsift.plans.as_of import as_of_join
from fleetsift.plans.graphs import connected_components, nearest_sources
from fleetsift.plans.ordered import (
    SLICE_COLUMN,
    running_min,
    running_sum,
    slice_skewed_groups,
    with_running_aggregates,
)
from fleetsift.plans.scratch import materialize, scratch_scope, get_scratch_root
from fleetsift.plans.skew import (
    explode_range,
    find_skewed_keys,
    join_dimension,
    join_many_to_many,
    look_up,
)
from fleetsift.queries.audits import offset_gaps
from fleetsift.queries.messaging import indicator_filter
from tests.support import (
    create_dataframe,
    max_partition_rows,
    get_query_plan,
    collect_rows,
    settings,
    collect_values,
)

SIZE = 3000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 has a third of the rows and every other key has at most two."""
    key = when(col("id") % 3 == 0, 0).otherwise(floor(col("id") / 3) + 1)
    return spark.range(SIZE, numPartitions=4).withColumn("key", key)


def test_small_dimension_is_broadcast_without_shuffling_facts(spark, skewed):
    plan = get_query_plan(join_dimension(skewed, spark.range(500).toDF("key"), ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_dimension_join_distributes_hot_key(spark, skewed, tight_limits, how):
    dimension = spark.range(500).selectExpr("id AS key", "-id AS value")
    joined = join_dimension(skewed, dimension, ["key"], how)
    assert "Broadcast" not in get_query_plan(joined)
    assert collect_rows(joined) == collect_rows(skewed.join(dimension, "key", how))
    assert max_partition_rows(joined) < SIZE / 6


def test_explode_range_distributes_long_range_across_partitions(spark, tight_limits):
    ranges = create_dataframe(spark, [(1, SIZE), (0, 0)], "first BIGINT, last BIGINT")
    numbers = explode_range(ranges, col("first"), col("last"), "number")
    assert collect_values(numbers, "number") == Counter(range(SIZE + 1))
    assert max_partition_rows(numbers) < SIZE / 6


def test_running_aggregates_carry_across_slices(spark, skewed, tight_limits):
    sliced = slice_skewed_groups(skewed, ["key"], ["id"])
    assert max(collect_rows(sliced.select("key", SLICE_COLUMN)).values()) < SIZE / 6
    with_counts = with_running_aggregates(
        sliced, ["key"], ["id"], {"before": running_sum(lit(1))}
    )
    result = with_running_aggregates(
        with_counts, ["key"], ["id"], {"next": running_min(col("id"))}, backwards=True
    )

    ids_by_key = {}
    for row in skewed.collect():
        ids_by_key.setdefault(row.key, []).append(row.id)
    expected = Counter(
        row
        for ids in ids_by_key.values()
        for row in zip(ids, range(SIZE), [*ids[1:], None])
    )
    assert collect_rows(result.select("id", "before", "next")) == expected


def test_skew_split_handles_many_skewed_keys(spark, any_limits):
    df = spark.range(9000).selectExpr("nullif(if(id < 6000, id div 3, id), 7) AS key")
    non_skewed_df, skewed_df = find_skewed_keys(df, ["key"], limit=2).split(df)
    assert collect_values(non_skewed_df, "key") == Counter(range(6000, 9000))
    assert collect_values(skewed_df, "key") == {
        None if key == 7 else key: 3 for key in range(2000)
    }


@pytest.mark.parametrize("lefts, rights", [(1, 6000), (6000, 1), (80, 75)])
def test_many_to_many_join_handles_skew_on_either_side(
    spark, tight_limits, lefts, rights
):
    def create_join_input(hot_key_rows, column_name):
        return spark.range(hot_key_rows + 5, numPartitions=1).selectExpr(
            f"greatest(id - {hot_key_rows - 1}, 0) AS key", f"'same' AS {column_name}"
        )

    left = create_join_input(lefts, "left")
    right = create_join_input(rights, "right")
    joined = join_many_to_many(left, right, ["key"])
    assert collect_rows(joined) == collect_rows(left.join(right, "key"))
    assert max_partition_rows(joined) < 6000 / 4


def test_small_batch_lookup_avoids_shuffling_large_dimension(spark):
    dimension = materialize(spark.range(50_000).selectExpr("id AS key", "-id AS value"))
    with settings(spark, {"spark.fleetsift.broadcastBytes": 10_000}):
        result = look_up(
            create_dataframe(spark, [(3,), (3,), (None,), (-1,)], "key BIGINT"),
            dimension,
            ["key"],
            "left",
        )
    assert collect_rows(result) == Counter([(3, -3), (3, -3), (None, None), (-1, None)])
    assert "hashpartitioning" not in get_query_plan(result)


def test_nearest_sources_traverses_long_chain_with_few_materializations(
    spark, monkeypatch
):
    materialize_calls = []
    monkeypatch.setattr(
        graphs,
        "materialize",
        lambda *args: materialize_calls.append(1) or materialize(*args),
    )
    edges = [
        edge for node in range(400) for edge in ((node, node + 1), (node + 1, node))
    ] + [(900, 901), (901, 900)]
    sources = create_dataframe(spark, [(0,), (400,), (800,)], "node BIGINT")
    result = nearest_sources(
        create_dataframe(spark, edges, "node BIGINT, neighbour BIGINT"), sources
    )
    expected = [
        (node, node, 0) if node <= 200 else (node, 400 - node, 400)
        for node in range(401)
    ]
    assert collect_rows(result) == Counter([*expected, (800, 0, 800)])
    assert len(materialize_calls) < 30


def test_as_of_join_matches_brute_force_search(spark):
    rng = random.Random(7)
    versions = [
        ("long", since, rng.choice(["x", "y", None])) for since in range(10, 400, 3)
    ]
    versions += [("short", 50, "x"), ("short", 60, None)]
    facts = [
        (key, time)
        for key in ("long", "short", "none", None)
        for time in [None, 50, 50, *range(0, 420, 7)]
    ]

    def get_version_as_of(key, time):
        candidates = [
            version[1:]
            for version in versions
            if version[0] == key and time is not None and version[1] <= time
        ]
        return max(candidates, default=(None, None))

    joined = as_of_join(
        create_dataframe(spark, facts, "key STRING, time BIGINT"),
        create_dataframe(spark, versions, "key STRING, since BIGINT, value STRING"),
        key="key",
        time="time",
        since="since",
    )
    assert collect_rows(joined) == Counter(
        (*fact, *get_version_as_of(*fact)) for fact in facts
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    chain, star = range(1000), range(2000, 2500)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        (5000, 5001),
        (5001, 5000),
        (7000, 7000),
    ]
    nodes_by_component = {}
    for node, component in connected_components(
        create_dataframe(spark, edges, "node BIGINT, neighbour BIGINT")
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(chain),
        list(star),
        [5000, 5001],
    ]


def test_large_star_graph_converges_in_one_iteration(spark):
    components = connected_components(
        spark.range(1, 20_000).selectExpr("id AS node", "0L AS neighbour")
    )
    assert list(collect_values(components, "component").values()) == [20_000]
    assert "Join" not in get_query_plan(components)


def test_scratch_tables_use_scratch_root_and_are_deleted_on_scope_exit(spark):
    outer_table = materialize(spark.range(3))
    with scratch_scope():
        scoped_table = materialize(
            spark.range(3).selectExpr("repeat('a', 1000) AS text")
        )
        assert scoped_table.rows == 3 and scoped_table.bytes > 3000
        file = Path(urlparse(scoped_table.frame.inputFiles()[0]).path)
        assert (
            file.is_relative_to(urlparse(get_scratch_root(spark)).path)
            and file.exists()
        )
    assert not file.exists() and outer_table.frame.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)


def test_local_session_creates_and_reuses_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert get_scratch_root(session) == get_scratch_root(session)
    assert Path(checkpoint_dirs[-1]).parent == tmp_path


def test_queries_use_predicate_pushdown_and_column_pruning(spark, odd_dir):
    assert "EqualTo(action_file_name,bad.exe)" in get_query_plan(
        indicator_filter(spark, odd_dir), "formatted"
    )
    assert "msg_value" not in get_query_plan(offset_gaps(spark, odd_dir), "formatted")
