"""Data quality checks on the inputs: rejected, duplicate, unmatched, missing and late records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetsift.jobs.enrichment import read_unmatched, save_unmatched
from fleetsift.jobs.ingest import Quarantine
from fleetsift.operators import (
    inventory,
    key_quality,
    line_quality,
    sketches,
    topic_health,
)
from fleetsift.plans.scratch import scratch_folder
from fleetsift.queries.dataset import Dataset


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table of all lines dropped by the enrichment, with rejection reasons."""
    dataset = Dataset(spark, data_dir)
    quarantine = Quarantine(spark, scratch_folder(spark))
    quarantine.add_from(dataset.read("main_lines"), dataset.read("lookup_lines"))
    return quarantine.read()


def line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit report covering every line of each main and lookup file."""
    dataset = Dataset(spark, data_dir)
    return line_quality.line_audit(
        dataset.read("main_lines"), dataset.read("lookup_lines")
    )


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find main files that were uploaded more than once under different names."""
    return line_quality.duplicate_files(Dataset(spark, data_dir).read("main_lines"))


def quoted_line_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the intended fields from main lines that contain quotes."""
    return line_quality.repair_quoted_lines(Dataset(spark, data_dir).read("main_lines"))


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count join keys by cardinality: unmatched, one-to-one, one-to-many or many-to-many."""
    return key_quality.join_coverage(*Dataset(spark, data_dir).main_and_lookup())


def join_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 join keys that produce the most enriched output."""
    return key_quality.hot_keys(*Dataset(spark, data_dir).main_and_lookup())


def unmatched_main_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save main records with no lookup match as input for a later enrichment, and read them back."""
    path = f"{scratch_folder(spark)}/unmatched"
    save_unmatched(*Dataset(spark, data_dir).main_and_lookup(), path)
    return read_unmatched(spark, path)


def near_miss_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest lookup keys for unmatched main keys."""
    return key_quality.near_miss_keys(*Dataset(spark, data_dir).main_and_lookup())


def lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify lookup keys with multiple records as duplicates, versions or conflicts."""
    return inventory.inventory_conflicts(
        Dataset(spark, data_dir).records("lookup_lines")
    )


def key_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all main and lookup records for a 10% sample of the keys, for a trial enrichment."""
    return key_quality.sample_keys(*Dataset(spark, data_dir).main_and_lookup())


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct keys in each input and in their intersection."""
    return sketches.key_overlap(*Dataset(spark, data_dir).main_and_lookup())


def event_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well the uploaded events conform to the message schema, per day and field."""
    return topic_health.event_field_audit(
        Dataset(spark, data_dir).read("endpoint_events")
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the upload delay."""
    return sketches.delay_quantiles(Dataset(spark, data_dir).read("endpoint_events"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the captured topic."""
    return topic_health.offset_gaps(Dataset(spark, data_dir).topic().read())


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per partition that 5-second windows with no allowed lateness would drop."""
    return topic_health.lateness_report(Dataset(spark, data_dir).topic().read())


def silent_hosts(
    spark: SparkSession, data_dir: str, checked_at: datetime = datetime(2025, 3, 10)
) -> DataFrame:
    """Find inventory hosts that have sent no messages for three days."""
    dataset = Dataset(spark, data_dir)
    return topic_health.silent_hosts(
        dataset.topic().read(), dataset.records("lookup_lines"), checked_at
    )


def host_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a host's message rate is far above its baseline."""
    return topic_health.rate_anomalies(Dataset(spark, data_dir).topic().read())
