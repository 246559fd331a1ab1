"""Multi-hop graph analysis of the links between files and hosts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    lit,
    row_number,
    size,
)

from fleetsift.functions.indicators import DEFAULT_INDICATOR, Indicator
from fleetsift.functions.text import all_non_empty
from fleetsift.operators.events import filter_alerts
from fleetsift.operators.verdicts import labeled_hashes
from fleetsift.plans.graphs import connected_components, nearest_sources
from fleetsift.plans.scratch import materialize
from fleetsift.plans.skew import find_skewed_keys, join_dimension, salted_join
from fleetsift.schemas import HOST, MALICIOUS, MD5, NAME

_ITERATIONS_PER_CHECKPOINT = 5


def file_families(events: DataFrame) -> DataFrame:
    """Assign each hash to a family: its connected component over shared names, identified by the minimum hash."""
    pairs = materialize(
        events.filter(all_non_empty(NAME, MD5)).select(NAME, MD5).distinct()
    ).frame
    # Linking each hash to its name's minimum hash connects them all with at most one edge per (name, hash) pair.
    min_hash_by_name = materialize(
        pairs.groupBy(NAME).agg(F.min(MD5).alias("neighbour"))
    )
    edges = join_dimension(pairs, min_hash_by_name, [NAME]).withColumnRenamed(
        MD5, "node"
    )
    # Count each name only at its minimum hash, so it is counted once in its family.
    hashes = edges.groupBy("node").agg(
        count_if(col("node") == col("neighbour")).alias("names")
    )
    members = materialize(
        hashes.join(connected_components(edges), "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    ).frame
    families = members.groupBy("component").agg(
        F.min("node").alias("family"),
        count("*").alias("family_hashes"),
        F.sum("names").alias("family_names"),
    )
    return join_dimension(members, families, ["component"]).select(
        col("node").alias(MD5), "family", "family_hashes", "family_names"
    )


def expand_indicator(
    events: DataFrame, indicator: Indicator = DEFAULT_INDICATOR, max_hosts: int = 5
) -> DataFrame:
    """Return the hosts reachable from an alerting host through hashes seen on at most `max_hosts` hosts.

    `hops` is the shortest distance and `origin` is the nearest alerting host, with ties broken by lowest name.
    """
    events = events.dropna(subset=HOST)
    hash_hosts = events.filter(all_non_empty(MD5)).select(MD5, HOST).distinct()
    # `max_hosts` + 1 hosts are enough to rule out a common hash, which avoids shuffling the rest of its hosts.
    host_rank = row_number().over(Window.partitionBy(MD5).orderBy(HOST))
    host_groups = (
        hash_hosts.withColumn("place", host_rank)
        .filter(col("place") <= max_hosts + 1)
        .groupBy(MD5)
        .agg(collect_list(HOST).alias("neighbours"))
        .filter(size("neighbours").between(2, max_hosts))
    )
    members = host_groups.withColumn("node", explode("neighbours"))
    edges = members.select("node", explode("neighbours").alias("neighbour"))
    alerting_hosts = filter_alerts(events, indicator).select(col(HOST).alias("node"))
    return nearest_sources(edges, alerting_hosts).withColumnRenamed("node", HOST)


def propagate_risk(
    events: DataFrame, verdicts: DataFrame, iterations: int = 10
) -> DataFrame:
    """Compute a risk score from 0 to 1 for every host and every unlabeled hash (neither malicious nor clean).

    Malicious hashes are fixed at 1 and clean hashes at 0; unlabeled hashes start at 0. Each iteration sets every
    host to the mean risk of its hashes, then every unlabeled hash to the mean risk of its hosts.
    """
    if iterations < 1:
        raise ValueError("It takes at least one iteration")
    pairs = events.filter(all_non_empty(HOST, MD5)).select(HOST, MD5).distinct()
    edges = materialize(
        join_dimension(pairs, labeled_hashes(verdicts), [MD5], "left")
    ).frame
    # Labeled hashes have fixed risk, so pre-aggregate to two counts per host and join those to its unlabeled edges.
    host_stats = materialize(
        edges.groupBy(HOST).agg(
            count("*").alias("hashes"),
            count_if(col("verdict") == MALICIOUS).alias("malicious"),
        )
    )
    unlabeled_pairs = edges.filter(col("verdict").isNull()).drop("verdict")
    unlabeled_edges = materialize(
        join_dimension(unlabeled_pairs, host_stats, [HOST])
    ).frame
    skewed_hosts = find_skewed_keys(unlabeled_edges, [HOST])
    skewed_hashes = find_skewed_keys(unlabeled_edges, [MD5])

    def compute_hash_risk(host_risk: DataFrame) -> DataFrame:
        joined = salted_join(unlabeled_edges.select(HOST, MD5), host_risk, skewed_hosts)
        return joined.groupBy(MD5).agg(avg("risk").alias("risk"))

    def compute_host_risk(hash_risk: DataFrame) -> DataFrame:
        risk = (first("malicious") + F.sum("risk")) / first("hashes")
        return (
            salted_join(unlabeled_edges, hash_risk, skewed_hashes)
            .groupBy(HOST)
            .agg(risk.alias("risk"))
        )

    malicious_fraction = col("malicious") / col("hashes")
    host_risk = host_stats.frame.select(HOST, malicious_fraction.alias("risk"))
    for iteration in range(2, iterations + 1):
        host_risk = compute_host_risk(compute_hash_risk(host_risk))
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            host_risk = materialize(host_risk).frame

    all_hosts = host_stats.frame.join(host_risk, HOST, "left").select(
        lit("host").alias("node_kind"),
        col(HOST).alias("node"),
        coalesce("risk", malicious_fraction).alias("risk"),
    )
    return all_hosts.union(
        compute_hash_risk(host_risk).select(lit("hash"), MD5, "risk")
    )
