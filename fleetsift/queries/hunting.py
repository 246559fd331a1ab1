"""Threat hunting, link analysis and machine learning queries over the stored data."""

from pyspark.sql import DataFrame, SparkSession

from fleetsift.learning import host_clusters, verdict_model
from fleetsift.operators import hunting, rules, spread
from fleetsift.operators.events import decode_events
from fleetsift.plans.scratch import materialize, scratch_folder
from fleetsift.queries.dataset import Dataset


def retro_hunt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past events for files that are now known to be malicious but weren't at the time."""
    dataset = Dataset(spark, data_dir)
    return hunting.retro_hunt(
        dataset.read("endpoint_events"), dataset.read("file_verdicts")
    )


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each watch rule on the uploaded events for noise, accuracy and redundancy."""
    dataset = Dataset(spark, data_dir)
    return rules.backtest_rules(
        dataset.read("watch_rules"),
        dataset.read("endpoint_events"),
        dataset.read("file_verdicts"),
    )


def indicator_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that evade the indicator filter only because of case, padding, a path or a leading zero."""
    return hunting.indicator_near_misses(
        Dataset(spark, data_dir).read("endpoint_events")
    )


def masquerading_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare hashes that run under the name of a common file."""
    return hunting.masquerading_files(Dataset(spark, data_dir).read("endpoint_events"))


def lookalike_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare file names that are one edit away from a far more common name."""
    return hunting.lookalike_names(Dataset(spark, data_dir).read("endpoint_events"))


def site_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hosts per site that store or have executed a malicious file."""
    dataset = Dataset(spark, data_dir)
    main_df, lookup_df = dataset.main_and_lookup()
    return hunting.site_exposure(
        lookup_df, main_df, dataset.topic().read(), dataset.read("file_verdicts")
    )


def file_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hashes into families: connected components linked by shared file names."""
    return spread.file_families(Dataset(spark, data_dir).read("endpoint_events"))


def indicator_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all hosts reachable from alerting hosts through shared rare files."""
    return spread.expand_indicator(Dataset(spark, data_dir).read("endpoint_events"))


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk scores from known verdicts to hosts and unlabeled files."""
    dataset = Dataset(spark, data_dir)
    return spread.propagate_risk(
        dataset.read("endpoint_events"), dataset.read("file_verdicts")
    )


def file_verdict_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the verdicts, save and reload it, then score every hash."""
    dataset = Dataset(spark, data_dir)
    verdicts_df = dataset.read("file_verdicts")
    features_df = materialize(
        verdict_model.build_file_features(dataset.read("endpoint_events"))
    ).frame
    model_path = f"{scratch_folder(spark)}/model"
    verdict_model.train_verdict_model(features_df, verdicts_df, model_path)
    return verdict_model.with_labels(
        verdict_model.score_files(features_df, model_path), verdicts_df
    )


def host_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hosts into four peer groups by event type distribution."""
    events_df = decode_events(Dataset(spark, data_dir).topic().read())
    return host_clusters.cluster_hosts(host_clusters.build_host_profiles(events_df))
