"""An exact similarity self-join of sets in the metric space of the Jaccard distance.

A *region* is a sub-problem: match its query sets (`home`) against its candidate sets (`offered`). It is partitioned
around pivots. Each query is assigned to the Voronoi cell of its nearest pivot, and each candidate is replicated to all
cells where it could have a match. With `radius` the maximum match distance, the triangle inequality gives three rules:

* A set can have a match in a cell only if that cell's pivot is at most 2 * radius further away than its nearest one.
* Sets within radius / 2 of a pivot, its *core*, all match each other. They are counted without enumerating pairs, so
  the cost of a large group of near-duplicates is linear in its size.
* No set more than 3 * radius / 2 from a pivot matches a set in its core.

A cell's core and the rest of the cell each become a new region. Large regions are split recursively while that reduces
the work enough; the rest are compared exactly, in tiles of bounded size. A set is a query in only one region at a
time, so each of its matches is counted once.

The Jaccard distance is at most 1, so the first rule prunes nothing for an *outlier* far from all pivots. Outliers form
a separate region. If it is large, it is first partitioned by signature, and the partitions are then split by pivots.
"""

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_union,
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    element_at,
    explode,
    flatten,
    floor,
    inline_outer,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetsift.llm.arrays import list_array, list_views, lengths_to_offsets, run_starts
from fleetsift.plans.limits import Limit
from fleetsift.plans.scratch import materialize
from fleetsift.plans.skew import join_dimension, join_many_to_many, target_task_count

# Approximate number of elements per tile side. Each set adds `_SET_LOAD` of overhead, which also bounds the pair count.
MAX_TILE_LOAD = Limit("spark.fleetsift.llm.tileLoad", 500_000)
_SET_LOAD = 500

_PIVOT_SAMPLE_SIZE = 12
_OUTLIERS = "strays"
_POINT_COLUMNS = ("node", "weight", "elements", "signatures")
_COLUMN_BATCH_SIZE = 1024
# Floating-point tolerance. It widens replication bounds and shrinks cores, which only adds exact comparisons.
_EPSILON = 1e-9


def join_regions(points: DataFrame, threshold: Fraction) -> DataFrame:
    """Match each region's query sets to its candidate sets with a Jaccard similarity of at least `threshold`.

    `points` has `region`, the flags `home` (query) and `offered` (candidate), a `node` that is a query only once, its
    `weight`, its `elements` (distinct, non-empty) and its `signatures`: numbers ordered from rare to common, of which
    any two matching sets share at least one. Returns rows of `node`, `neighbour` and `linked`. As edges, they have the
    same connected components as the matches. A node's `linked` values sum to the weight of all candidates it matches.
    """
    radius = float(1 - threshold)
    tile_load = MAX_TILE_LOAD.of(points)
    rows = points.select(
        col("region").cast("string"), *_POINT_COLUMNS, "home", "offered"
    )
    rows = rows.withColumns({"in_core": lit(False), "parent_pairs": lit(float("inf"))})
    children = _split(_with_pivots(rows, _summarize_regions(rows), radius), radius)
    results = []
    while True:
        rows = materialize(children).frame
        regions = materialize(_summarize_regions(rows)).frame
        # Tiling is linear in the larger side if the other fits in one tile. Otherwise, split while that halves the work.
        is_outlier_region = col("region").endswith(_OUTLIERS)
        pairs_halved = 2 * col("pairs") <= col("parent_pairs")
        should_split = (least("home_load", "offered_load") > tile_load) & (
            pairs_halved | is_outlier_region
        )
        results.append(_count_core_links(rows, regions))
        results.append(
            _compare_in_tiles(
                rows, regions.filter((col("pairs") > 0) & ~should_split), threshold
            )
        )
        regions = regions.filter(should_split)
        if regions.isEmpty():
            return reduce(DataFrame.unionByName, results)
        children = _split(
            _with_pivots(rows, regions.filter(~is_outlier_region), radius), radius
        )
        children = children.unionByName(
            _group_outliers(rows, regions.filter(is_outlier_region))
        )


def _summarize_regions(rows: DataFrame) -> DataFrame:
    def sum_if(value: Column, flag: str) -> Column:
        return F.sum(when(col(flag), value).otherwise(0))

    load = size("elements") + _SET_LOAD
    summary = rows.groupBy("region", "parent_pairs").agg(
        count_if("home").alias("homes"),
        F.min(when(col("home"), col("node"))).alias("first_home"),
        (count_if("home").cast("double") * count_if("offered")).alias("pairs"),
        sum_if(load, "home").alias("home_load"),
        sum_if(load, "offered").alias("offered_load"),
        sum_if(col("weight"), "in_core").alias("core_weight"),
    )
    return summary.filter("homes > 0")


def _with_pivots(rows: DataFrame, regions: DataFrame, radius: float) -> DataFrame:
    """Return the rows of `regions` with each region's `pairs` and its `pivots`, computed from about a dozen queries.

    A small region is collected into one task that computes its pivots. A large one stays distributed and is sampled.
    """

    @arrow_udf("array<array<bigint>>")
    def compute_pivots(samples: pa.Array) -> pa.Array:
        centroids = [
            _compute_centroids(list_views(sample.values), 2 * radius)
            for sample in samples
        ]
        offsets = pa.array(
            lengths_to_offsets(np.array([len(group) for group in centroids])),
            pa.int32(),
        )
        return pa.ListArray.from_arrays(
            offsets,
            list_array([pivot for group in centroids for pivot in group], np.int64),
        )

    is_small = (col("home_load") + col("offered_load") <= MAX_TILE_LOAD.of(rows)).alias(
        "small"
    )
    region_stats = regions.select("region", "homes", "first_home", "pairs", is_small)
    members = join_dimension(rows.filter("home OR offered"), region_stats, ["region"])
    in_hash_sample = pmod(xxhash64("region", "node"), col("homes")) < _PIVOT_SAMPLE_SIZE
    is_sampled = col("home") & (in_hash_sample | (col("node") == col("first_home")))
    pivots = compute_pivots(
        sort_array(collect_list(when(is_sampled, col("elements"))))
    ).alias("pivots")

    small = (
        members.filter("small")
        .repartition(target_task_count(rows), "region")
        .groupBy("region")
    )
    small = small.agg(pivots, collect_list(struct(*members.columns)).alias("members"))
    large = members.filter("NOT small")
    large_with_pivots = join_dimension(
        large, large.filter(is_sampled).groupBy("region").agg(pivots), ["region"]
    )
    return small.select("pivots", inline_outer("members")).unionByName(
        large_with_pivots
    )


def _compute_centroids(
    sample: list[np.ndarray], max_distance: float
) -> list[np.ndarray]:
    """Cluster the sample greedily, in order, and return for each cluster the elements found in most of its sets.

    A centroid need not be any document's set, but is closer to a group of variants than they are to each other.
    """
    intersection, union = _compute_overlap_sizes(sample, slice(None), slice(None))
    is_near = intersection >= (1 - max_distance) * union
    unassigned = np.ones(len(sample), bool)
    centroids = []
    while unassigned.any():
        members = np.flatnonzero(unassigned & is_near[unassigned.argmax()])
        unassigned[members] = False
        elements, counts = np.unique(
            np.concatenate([sample[member] for member in members]), return_counts=True
        )
        centroids.append(elements[2 * counts > len(members)])
    return centroids


def _split(rows: DataFrame, radius: float) -> DataFrame:
    """Assign rows to child regions by distance to their `pivots`: each cell's core and remainder, and the outliers."""
    is_query = col("home")
    is_candidate = col("offered")
    min_distance = col("nearest.distance")
    outlier_cutoff = max(1 - 2 * radius, radius)

    def distance_to(pivot: Column) -> Column:
        return 2 - (size("elements") + size(pivot)) / size(
            array_union("elements", pivot)
        )

    def cell_sort_key(distance: Column, cell: Column) -> Column:
        return struct(
            distance.alias("distance"),
            xxhash64("region", "node", cell),
            cell.alias("cell"),
        )

    def assign(
        suffix: Column, as_query: Column, as_candidate: Column, in_core: Column
    ) -> Column:
        region = concat_ws("/", "region", suffix).alias("region")
        return struct(
            region,
            as_query.alias("home"),
            as_candidate.alias("offered"),
            in_core.alias("in_core"),
        )

    def assign_to_cell(distance: Column, cell: Column) -> Column:
        is_cell_query = (
            is_query & (cell == col("nearest.cell")) & (min_distance <= outlier_cutoff)
        )
        in_core = distance <= radius / 2 - _EPSILON
        near_core = distance <= 1.5 * radius + _EPSILON
        in_range = (
            distance
            <= least(min_distance + 2 * radius, lit(outlier_cutoff + radius)) + _EPSILON
        )
        return array(
            assign(
                concat(cell, lit("c")),
                is_cell_query & in_core,
                is_candidate & near_core & ~in_core,
                is_candidate & in_core,
            ),
            assign(cell, is_cell_query & ~in_core, is_candidate & in_range, lit(False)),
        )

    near_outliers = min_distance > outlier_cutoff - radius - _EPSILON
    outliers = assign(
        lit(_OUTLIERS),
        is_query & (min_distance > outlier_cutoff),
        is_candidate & near_outliers,
        lit(False),
    )
    assignments = concat(
        flatten(transform("distances", assign_to_cell)), array(outliers)
    )
    return (
        rows.withColumn("distances", transform("pivots", distance_to))
        .withColumn("nearest", array_min(transform("distances", cell_sort_key)))
        .select(
            *_POINT_COLUMNS,
            col("pairs").alias("parent_pairs"),
            inline_outer(assignments),
        )
        .filter("home OR offered OR in_core")
    )


def _group_outliers(rows: DataFrame, regions: DataFrame) -> DataFrame:
    """Group queries by their most common signature, and replicate candidates to groups they share a signature with."""
    outliers = join_dimension(rows, regions.select("region", "pairs"), ["region"])
    queries = outliers.filter("home").withColumn("cell", element_at("signatures", -1))
    candidates = outliers.filter("offered")
    signature = explode("signatures").alias("signature")
    cell_signatures = queries.select("region", "cell", signature).distinct()
    assignments = join_many_to_many(
        candidates.select("region", "node", signature),
        cell_signatures,
        ["region", "signature"],
    )
    replicas = candidates.join(
        assignments.select("region", "node", "cell").distinct().hint("merge"),
        ["region", "node"],
    )
    combined = queries.withColumn("offered", lit(False)).unionByName(
        replicas.withColumn("home", lit(False))
    )
    region = concat_ws("/", "region", "cell").alias("region")
    return combined.select(
        *_POINT_COLUMNS,
        col("pairs").alias("parent_pairs"),
        region,
        "home",
        "offered",
        "in_core",
    )


def _count_core_links(rows: DataFrame, regions: DataFrame) -> DataFrame:
    cores = regions.filter("core_weight > 0").select(
        "region", "first_home", "core_weight"
    )
    members = join_dimension(
        rows.filter("home OR in_core").select("region", "node", "home"),
        cores,
        ["region"],
    )
    linked_weight = col("home").cast("int") * col("core_weight")
    return members.select(
        "node", col("first_home").alias("neighbour"), linked_weight.alias("linked")
    )


def _compare_in_tiles(
    rows: DataFrame, regions: DataFrame, threshold: Fraction
) -> DataFrame:
    """Hash queries to the rows of a grid and candidates to its columns, so each pair is compared in exactly one tile."""
    edge_type = pa.struct(
        {"node": pa.int64(), "neighbour": pa.int64(), "linked": pa.int64()}
    )

    @arrow_udf("array<struct<node bigint, neighbour bigint, linked bigint>>")
    def compare_tiles(tiles: pa.Array) -> pa.Array:
        tile_edges = [_compare_tile(tile.values, threshold) for tile in tiles]
        offsets = pa.array(
            lengths_to_offsets(np.array([edges.shape[1] for edges in tile_edges])),
            pa.int32(),
        )
        return pa.ListArray.from_arrays(
            offsets,
            pa.StructArray.from_arrays(np.hstack(tile_edges), fields=list(edge_type)),
        )

    dimensions = (
        ceil(col(load) / MAX_TILE_LOAD.of(rows))
        for load in ("home_load", "offered_load")
    )
    grids = regions.select("region", *dimensions).toDF("region", "high", "wide")
    height = col("high")
    width = col("wide")
    tile = col("tile")
    row = pmod(xxhash64("node"), height)
    column = pmod(xxhash64("node"), width)
    row_tiles = when(
        col("home"), sequence(row * width, row * width + width - 1)
    ).otherwise(array())
    column_tiles = when(
        col("offered"), sequence(column, height * width - 1, width)
    ).otherwise(array())
    member = struct(
        *("node", "weight", "elements"),
        (col("home") & (floor(tile / width) == row)).alias("home"),
        (col("offered") & (tile % width == column)).alias("offered"),
    )
    replicas = join_dimension(rows, grids, ["region"]).withColumn(
        "tile", explode(array_union(row_tiles, column_tiles))
    )
    by_tile = replicas.select("region", "tile", member.alias("member")).repartition(
        target_task_count(rows), "region", "tile"
    )
    compared = by_tile.groupBy("region", "tile").agg(
        compare_tiles(collect_list("member")).alias("found")
    )
    return compared.select(inline_outer("found")).filter("node IS NOT NULL")


def _compare_tile(members: pa.StructArray, threshold: Fraction) -> np.ndarray:
    """Return arrays of node, neighbour and linked weight, with one entry per matched member rather than per pair."""
    node, weight, is_query, is_candidate = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("node", "weight", "home", "offered")
    )
    intersection, union = _compute_overlap_sizes(
        list_views(members.field("elements")), is_query, is_candidate
    )
    matches = np.zeros((len(node), len(node)), bool)
    matches[np.ix_(is_query, is_candidate)] = (
        intersection * threshold.denominator >= union * threshold.numerator
    )
    adjacency = matches | matches.T
    neighbour = node.copy()
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            neighbour[frontier], unvisited[frontier] = node[root], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return np.stack([node, neighbour, np.einsum("ij,j", matches, weight)])[
        :, adjacency.any(axis=1)
    ]


def _compute_overlap_sizes(
    sets: list[np.ndarray], left: np.ndarray | slice, right: np.ndarray | slice
) -> tuple[np.ndarray, ...]:
    """Compute exact pairwise intersection and union sizes between two selections of `sets`, using matrix products."""
    set_ids = np.arange(len(sets))
    sizes = np.array([len(values) for values in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    counts = np.diff(run_starts(elements[order]), append=len(order))
    # An element that occurs in only one set contributes only to that set's intersection with itself.
    row_indices = np.repeat(set_ids, sizes)[order][np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    offsets = lengths_to_offsets(counts)
    intersection = np.zeros((len(set_ids[left]), len(set_ids[right])), np.int64)
    for start in range(0, len(counts), _COLUMN_BATCH_SIZE):
        batch = counts[start : start + _COLUMN_BATCH_SIZE]
        incidence = np.zeros((len(sets), len(batch)), np.float32)
        incidence[
            row_indices[offsets[start] : offsets[start + len(batch)]],
            np.repeat(np.arange(len(batch)), batch),
        ] = 1
        intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
    intersection = np.where(
        set_ids[left, None] == set_ids[right], sizes[right], intersection
    )
    return intersection, sizes[left, None] + sizes[right] - intersection
