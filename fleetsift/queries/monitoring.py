"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from fleetsift.learning.hash_screen import HashScreen
from fleetsift.learning.name_model import NameModel
from fleetsift.operators.verdicts import malicious_hashes
from fleetsift.plans.scratch import scratch_folder
from fleetsift.queries.dataset import Dataset
from fleetsift.streaming import detection, hosts, summaries, upserts, windows
from fleetsift.streaming.runner import StreamJob


def window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, alerts and hosts per 5-second window and event type."""
    return _run_job_on_topic(
        windows.WindowCounts(spark, scratch_folder(spark)), data_dir
    )


def window_top_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequently started programs in each 10-minute window."""
    return _run_job_on_topic(
        windows.TopPrograms(spark, scratch_folder(spark)), data_dir
    )


def sliding_alert_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-minute sliding windows in which a host raises three or more alerts."""
    return _run_job_on_topic(
        windows.AlertBursts(spark, scratch_folder(spark)), data_dir
    )


def host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each host's activity and report the events and alerts per session."""
    return _run_job_on_topic(hosts.HostSessions(spark, scratch_folder(spark)), data_dir)


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle alerts to at most one incident per host every ten minutes."""
    return _run_job_on_topic(
        hosts.AlertIncidents(spark, scratch_folder(spark)), data_dir
    )


def alert_then_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts followed within a minute by a registry write on the same host."""
    return _run_job_on_topic(
        hosts.AlertFollowUps(spark, scratch_folder(spark)), data_dir
    )


def approx_distinct_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct hash and host counts, per day and overall."""
    return _run_job_on_topic(
        summaries.DailyDistinctCounts(spark, scratch_folder(spark)), data_dir
    )


def approx_heavy_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter hashes (about 1% of the stream or more) as candidates for suppression."""
    return _run_job_on_topic(
        summaries.HeavyHitterHashes(spark, scratch_folder(spark)), data_dir
    )


def stream_rule_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each message with every matching watch rule that was active at the time."""
    rules_df = Dataset(spark, data_dir).read("watch_rules")
    return _run_job_on_topic(
        detection.RuleMatches(spark, scratch_folder(spark), rules_df), data_dir
    )


def stream_alert_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with its host's site, OS and team."""
    lookup_df = Dataset(spark, data_dir).records("lookup_lines")
    return _run_job_on_topic(
        detection.EnrichedAlerts(spark, scratch_folder(spark), lookup_df), data_dir
    )


def approx_hash_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages matching a compact filter of malicious hashes (no false negatives, few false positives)."""
    malicious_df = malicious_hashes(Dataset(spark, data_dir).read("file_verdicts"))
    screen = HashScreen.build(malicious_df, f"{scratch_folder(spark)}/screen")
    return _run_job_on_topic(
        detection.ScreenedMessages(spark, scratch_folder(spark), screen), data_dir
    )


def stream_name_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages whose file name is absent from the uploaded events, scored by name randomness."""
    model = NameModel.train(
        Dataset(spark, data_dir).read("endpoint_events"), scratch_folder(spark)
    )
    return _run_job_on_topic(
        detection.ScoredNames(spark, scratch_folder(spark), model), data_dir
    )


def file_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every uploaded hash into a catalog with its prevalence and first-seen and last-seen times."""
    job = upserts.FileCatalog(spark, scratch_folder(spark))
    return job.catch_up(Dataset(spark, data_dir).stream("endpoint_events"))


def registry_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's current registry state."""
    job = upserts.RegistryState(spark, scratch_folder(spark))
    return job.catch_up(Dataset(spark, data_dir).stream("endpoint_events"))


def _run_job_on_topic(job: StreamJob, data_dir: str) -> DataFrame:
    return job.catch_up(Dataset(job.spark, data_dir).topic().stream())
