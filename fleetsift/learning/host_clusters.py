"""Clustering of hosts into peer groups by event type distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, lit, sqrt

from fleetsift.plans.scratch import materialize
from fleetsift.plans.skew import join_dimension
from fleetsift.schemas import EVENT_TYPES

_SHARE_COLUMNS = [f"share_{event_type}" for event_type in EVENT_TYPES]


def build_host_profiles(events: DataFrame, min_events: int = 10) -> DataFrame:
    """Return the `events` count and per-type shares for each `msg_key` with at least `min_events` of known types."""
    event_type = col("event_type")
    shares = [
        (count_if(event_type == value) / count("*")).alias(name)
        for value, name in zip(EVENT_TYPES, _SHARE_COLUMNS)
    ]
    return (
        events.filter(col("msg_key").isNotNull() & event_type.isin(*EVENT_TYPES))
        .groupBy("msg_key")
        .agg(count("*").alias("events"), *shares)
        .filter(col("events") >= min_events)
    )


def cluster_hosts(
    profiles: DataFrame, num_clusters: int = 4, restarts: int = 3
) -> DataFrame:
    """Cluster profiles with k-means and return each host's `cluster_id` and `distance` from its centroid.

    K-means can converge to a poor local optimum, so it is run with several fixed seeds and the best model is used.
    """
    materialized = materialize(profiles)
    points = materialized.frame.withColumn(
        "features", array_to_vector(array(*_SHARE_COLUMNS))
    )
    if materialized.rows:
        models = [
            KMeans(
                k=num_clusters,
                seed=seed,
                initSteps=4,
                maxIter=50,
                predictionCol="cluster_id",
            ).fit(points)
            for seed in range(restarts)
        ]
        best_model = min(
            models,
            key=lambda model: (
                -len(model.clusterCenters()),
                model.summary.trainingCost,
            ),
        )
        assigned = best_model.transform(points)
    else:
        assigned = points.withColumn("cluster_id", lit(0))

    centroids = assigned.groupBy("cluster_id").agg(
        *(avg(name).alias(f"mean_{name}") for name in _SHARE_COLUMNS)
    )
    distance = sqrt(
        sum((col(name) - col(f"mean_{name}")) ** 2 for name in _SHARE_COLUMNS)
    )
    return join_dimension(assigned, centroids, ["cluster_id"]).select(
        "msg_key", "events", "cluster_id", distance.alias("distance")
    )
