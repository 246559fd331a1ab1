"""Analyst verdicts on file hashes. The latest verdict takes precedence, with ties broken by the highest id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from fleetsift.schemas import CLEAN, MALICIOUS


def _get_latest_verdicts(verdicts: DataFrame, *extra_keys: str) -> DataFrame:
    grouped = verdicts.groupBy(col("file_md5").alias("action_file_md5"), *extra_keys)
    latest_df = grouped.agg(
        F.max(struct("decided_at", "verdict_id", "verdict")).alias("last")
    )
    return latest_df.select("action_file_md5", "last.decided_at", "last.verdict")


def current_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest `verdict`, which may be null, and its `decided_at` for each `action_file_md5`."""
    return _get_latest_verdicts(verdicts)


def verdict_history(verdicts: DataFrame) -> DataFrame:
    """Like `current_verdicts`, but return one row per hash and `decided_at`."""
    return _get_latest_verdicts(verdicts, "decided_at")


def labeled_hashes(verdicts: DataFrame) -> DataFrame:
    """Return the hashes currently labeled malicious or clean, with their `verdict`."""
    return (
        current_verdicts(verdicts)
        .filter(col("verdict").isin(MALICIOUS, CLEAN))
        .drop("decided_at")
    )


def malicious_hashes(verdicts: DataFrame) -> DataFrame:
    """Return the hashes currently labeled malicious, with their `decided_at`."""
    return (
        current_verdicts(verdicts).filter(col("verdict") == MALICIOUS).drop("verdict")
    )
