"""Graph algorithms. Each iteration is materialized to shared storage, so losing an executor costs at most one."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from fleetsift.plans.limits import MAX_GROUP_ROWS
from fleetsift.plans.scratch import MeasuredTable, materialize, scratch_folder
from fleetsift.plans.skew import join_dimension, join_many_to_many
from fleetsift.sources.layouts import by_hash
from fleetsift.sources.tables import BucketedTable

_EDGE_COLUMNS = ("node", "neighbour")

# Iterations between attempts to double the search stride, and the shortcut budget as a multiple of the original edges.
_STEPS_PER_STRIDE = 3
_SHORTCUT_GROWTH = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components from (`node`, `neighbour`) edges. Each `node` with an edge to another node
    is labeled with its `component`, identified by one representative member.

    Each iteration ranks the nodes by a new hash and contracts every node into a leader at most two hops away. A star
    collapses immediately and a chain shrinks by a constant factor, so the number of iterations is logarithmic.
    """
    leader_mappings: list[MeasuredTable] = []
    remaining_edges = _materialize_simple_graph(edges)
    while remaining_edges.rows:
        leaders = _choose_leaders(remaining_edges.frame, seed=len(leader_mappings))
        leader_mappings.append(leaders)
        remaining_edges = _materialize_simple_graph(
            _replace_with_leaders(
                _replace_with_leaders(remaining_edges.frame, "node", leaders),
                "neighbour",
                leaders,
            )
        )

    if not leader_mappings:
        return remaining_edges.frame.withColumnRenamed("neighbour", "component")
    components = leader_mappings.pop().frame.toDF("node", "component")
    for mapping in reversed(leader_mappings):
        # Both sides are reshuffled, so adaptive execution can split the partition of a leader with many members.
        joined_df = mapping.frame.withColumnRenamed("leader", "node").join(
            components, "node", "left"
        )
        components = joined_df.select(
            col("member").alias("node"),
            coalesce("component", "node").alias("component"),
        )
    return components


def _materialize_simple_graph(edges: DataFrame) -> MeasuredTable:
    non_loop_edges = edges.filter(col("node") != col("neighbour"))
    return materialize(
        non_loop_edges.select(least(*_EDGE_COLUMNS), greatest(*_EDGE_COLUMNS))
        .toDF(*_EDGE_COLUMNS)
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> MeasuredTable:
    """Map each `member` to a `leader`: its lowest-hash neighbour or that node's, whichever has the lower hash."""

    def rank_by_hash(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("rank"), col(column).alias("name")
        )

    symmetric_edges = edges.select(
        stack(lit(2), *_EDGE_COLUMNS, *reversed(_EDGE_COLUMNS)).alias(
            "member", "neighbour"
        )
    )
    min_neighbours = materialize(
        symmetric_edges.groupBy("member").agg(
            F.min(rank_by_hash("neighbour"))["name"].alias("near")
        )
    )
    candidates = _replace_with_leaders(
        min_neighbours.frame.withColumn("far", col("near")), "far", min_neighbours
    )
    return materialize(
        candidates.select(
            "member",
            least(rank_by_hash("near"), rank_by_hash("far"))["name"].alias("leader"),
        )
    )


def _replace_with_leaders(
    frame: DataFrame, column: str, leaders: MeasuredTable
) -> DataFrame:
    """Replace the nodes in `column` with their leaders."""
    leader_lookup = replace(leaders, frame=leaders.frame.toDF(column, "_leader"))
    return (
        join_dimension(frame, leader_lookup, [column])
        .withColumn(column, col("_leader"))
        .select(*frame.columns)
    )


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each `node` reachable from `sources` with its minimum `hops` and the smallest `origin` at that distance.

    `edges` must list every (`node`, `neighbour`) in both directions. Edges are bucketed by node, so each iteration
    of the breadth-first search reads only its frontier's buckets. A deep search implies long, sparse paths, which
    are cheap to shortcut: each round of shortcut edges doubles the hops covered per iteration (the stride).
    """
    spark = edges.sparkSession
    layout = by_hash("node")
    folder = scratch_folder(spark)

    def write_edge_table(paths: DataFrame) -> BucketedTable:
        shortest_paths = (
            paths.filter("node != neighbour")
            .groupBy(*_EDGE_COLUMNS)
            .agg(F.min("length").alias("length"))
        )
        table = BucketedTable(
            spark,
            scratch_folder(spark),
            shortest_paths.schema.toNullable().toDDL(),
            layout,
        )
        table.append(shortest_paths)
        return table

    edge_table = write_edge_table(edges.withColumn("length", lit(1)))
    stride = 1
    shortcut_budget = None
    source_layer = sources.select(
        "node", lit(0).alias("hops"), col("node").alias("origin")
    ).distinct()
    layers = [materialize(source_layer, f"{folder}/0")]
    depth = 0
    while (
        ranges := layout.ranges_of(
            frontier := layers[-1].frame.filter(col("hops") == depth)
        )
    ).bounds:
        if len(layers) % _STEPS_PER_STRIDE == 0 and shortcut_budget != 0:
            edge_count, two_hop_count = _count_paths(edge_table.read())
            shortcut_budget = shortcut_budget or max(
                _SHORTCUT_GROWTH * edge_count, MAX_GROUP_ROWS.of(edges)
            )
            if two_hop_count <= shortcut_budget:
                edge_table = write_edge_table(_add_two_hop_paths(edge_table.read()))
                stride = 2 * stride
            else:
                shortcut_budget = 0
        candidate_edges = edge_table.read_parts(edge_table.parts(ranges), ranges)
        reached = join_dimension(
            candidate_edges, replace(layers[-1], frame=frontier), ["node"]
        ).select(
            col("neighbour").alias("node"),
            (depth + col("length")).alias("hops"),
            "origin",
        )
        # The stride at most doubles, so visited nodes within one stride of the frontier are in the last three layers.
        for visited in layers[-3:]:
            reached = reached.unionByName(visited.frame)
        nearest = (
            reached.groupBy("node")
            .agg(F.min(struct("hops", "origin")).alias("best"))
            .select("node", "best.*")
        )
        layers.append(
            materialize(nearest.filter(col("hops") > depth), f"{folder}/{len(layers)}")
        )
        depth += stride
    return spark.read.schema(source_layer.schema).parquet(f"{folder}/*")


def _count_paths(edges: DataFrame) -> tuple[int, float]:
    degree = col("count")
    return tuple(
        edges.groupBy("node")
        .count()
        .agg(F.sum(degree), F.sum(degree.cast("double") * degree))
        .first()
    )


def _add_two_hop_paths(edges: DataFrame) -> DataFrame:
    """Return the edges plus a shortcut edge for every two-hop path."""
    incoming = edges.select(
        "node", col("neighbour").alias("via"), col("length").alias("before")
    )
    outgoing = edges.select(col("node").alias("via"), "neighbour", "length")
    paths = join_many_to_many(incoming, outgoing, ["via"]).select(
        *_EDGE_COLUMNS, col("before") + col("length")
    )
    return edges.select(*_EDGE_COLUMNS, "length").union(paths)
