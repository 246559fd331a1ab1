"""Evaluate the ML models against held-out verdicts and a k-means baseline with random restarts."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from fleetsift.learning import verdict_model
from fleetsift.learning.host_clusters import cluster_hosts, build_host_profiles
from fleetsift.plans.scratch import materialize
from fleetsift.queries import hunting, with_shared_sql
from fleetsift.queries.dataset import Dataset
from tests.support import connect_duckdb, create_dataframe, collect_values


def holdout_auc(scored_pdf):
    holdout_pdf = scored_pdf[scored_pdf.held_out]
    malicious, clean = (
        holdout_pdf.score[holdout_pdf.label == label].to_numpy()
        for label in ("malicious", "clean")
    )
    return (np.sign(malicious[:, None] - clean).mean() + 1) / 2


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_kmeans_cost(points, num_restarts=50):
    rng = np.random.default_rng(0)
    costs = []
    for _ in range(num_restarts):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(30):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def test_verdict_model_meets_holdout_auc_threshold(spark, data_root):
    data_dir = data_root / "sf0.1"
    scored_pdf = hunting.file_verdict_model(spark, str(data_dir)).toPandas()
    hashes = connect_duckdb(data_dir).sql(
        "SELECT DISTINCT action_file_md5 FROM endpoint_events WHERE action_file_md5 <> ''"
    )
    assert sorted(scored_pdf.action_file_md5) == sorted(
        md5 for (md5,) in hashes.fetchall()
    )
    assert scored_pdf.score.between(0, 1).all()
    assert holdout_auc(scored_pdf) >= 0.82


def test_holdout_labels_do_not_leak_and_single_class_gives_neutral_scores(
    spark, data_root, tmp_path
):
    dataset = Dataset(spark, str(data_root / "sf0.001"))
    features_df = materialize(
        verdict_model.build_file_features(dataset.read("endpoint_events"))
    ).frame
    verdicts_df = dataset.read("file_verdicts")

    def train_and_score(name, verdict_col):
        verdict_model.train_verdict_model(
            features_df,
            verdicts_df.withColumn("verdict", verdict_col),
            f"{tmp_path}/{name}",
        )
        return dict(
            verdict_model.score_files(features_df, f"{tmp_path}/{name}").collect()
        )

    relabeled_col = when(col("file_md5").rlike(r"[0-3]\z"), "malicious").otherwise(
        col("verdict")
    )
    assert train_and_score("overruled", relabeled_col) == pytest.approx(
        train_and_score("original", col("verdict")), abs=1e-9
    )
    assert set(train_and_score("one-class", lit("clean")).values()) == {0.5}


def test_host_clusters_converge_with_cost_near_kmeans_baseline(spark, data_root):
    data_dir = data_root / "sf0.01"
    hosts_pdf = (
        hunting.host_behavior_clusters(spark, str(data_dir))
        .orderBy("msg_key")
        .toPandas()
    )
    proportions_sql = ", ".join(
        f"avg((event_type = '{event_type}')::INT)" for event_type in range(1, 7)
    )
    statement = f"""
        SELECT msg_key, count(*), {proportions_sql} FROM topic_events
        WHERE msg_key IS NOT NULL AND event_type IN ('1', '2', '3', '4', '5', '6') GROUP BY ALL HAVING count(*) >= 10"""
    profiles = sorted(
        connect_duckdb(data_dir).sql(with_shared_sql(statement)).fetchall()
    )
    assert list(zip(hosts_pdf.msg_key, hosts_pdf.events)) == [
        profile[:2] for profile in profiles
    ]

    points = np.array([profile[2:] for profile in profiles])
    labels = hosts_pdf.cluster_id.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    sq_distances = squared_distances(
        points, np.array([points[labels == label].mean(axis=0) for label in range(4)])
    )
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert hosts_pdf.distance.to_numpy() == pytest.approx(
        np.sqrt(assigned_sq_distances)
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 1.5 * best_kmeans_cost(points)


@pytest.mark.parametrize("profiles", [0, 2, 4])
def test_cluster_count_is_capped_by_distinct_profiles(spark, profiles):
    events = [
        (f"ws-{profile_id}-{host_id}", str(profile_id + 1))
        for profile_id in range(profiles)
        for host_id in range(1 + 30 * profile_id)
    ] * 10
    clustered_df = cluster_hosts(
        build_host_profiles(
            create_dataframe(spark, events, "msg_key STRING, event_type STRING")
        )
    )
    assert len(collect_values(clustered_df, "cluster_id")) == profiles
