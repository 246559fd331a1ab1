"""A malicious file classifier trained on analyst verdicts, using only file name and behaviour features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hour,
    length,
    lit,
    log,
    log1p,
    lower,
    right,
)

from fleetsift.functions.indicators import DEFAULT_INDICATOR
from fleetsift.functions.text import all_non_empty
from fleetsift.operators.verdicts import labeled_hashes
from fleetsift.plans.scratch import materialize, scratch_scope
from fleetsift.plans.skew import join_dimension
from fleetsift.schemas import EVENT_TYPES, HOST, MALICIOUS, MD5, NAME

# File name features, each a regex matched against the lower-cased name.
_NAME_FEATURE_PATTERNS = {
    "program": r"\.(exe|scr|com|msi)\s*$",
    "screensaver": r"\.scr\s*$",
    "script": r"\.(bat|cmd|ps1|vbs|js)\s*$",
    "library": r"\.(dll|sys)\s*$",
    "double_extension": r"\.[a-z]{2,4}\.[a-z]{2,4}\s*$",
    "digit_in_word": r"[0-9][a-z]|[a-z][0-9]+[a-z.]",
    "consonant_run": r"[b-df-hj-np-tv-z]{4}",
    "path": r"[/\\]",
    "non_ascii": r"[^\x00-\x7f]",
}

_REGULARISATION = 0.05


def build_file_features(events: DataFrame) -> DataFrame:
    """Build one row of numeric features per hash, covering file names, behaviour, prevalence and hosts."""
    behaviour_flags = {
        f"type_{value}": col("event_type") == value for value in EVENT_TYPES
    }
    behaviour_flags["autostart"] = col("action_register_key_name").contains("Autostart")
    behaviour_flags["at_night"] = ~hour("event_time").between(6, 21)
    behaviour_flags["alert"] = DEFAULT_INDICATOR.matches()

    flagged = events.filter(all_non_empty(MD5)).select(
        "event_id",
        MD5,
        NAME,
        HOST,
        *(flag.alias(name) for name, flag in behaviour_flags.items()),
    )
    sightings = materialize(
        flagged.distinct()
        .groupBy(MD5, NAME, HOST)
        .agg(
            count("*").alias("events"),
            *(count_if(name).alias(name) for name in behaviour_flags),
        )
    ).frame
    name_features = (
        sightings.groupBy(NAME)
        .agg(count("*").alias("name_sightings"))
        .withColumns(
            {
                feature: lower(NAME).rlike(pattern)
                for feature, pattern in _NAME_FEATURE_PATTERNS.items()
            }
        )
    )
    host_features = sightings.groupBy(HOST).agg(
        (F.sum("alert") > 0).alias("alerting_host")
    )
    enriched = join_dimension(
        join_dimension(sightings, name_features, [NAME], "left"),
        host_features,
        [HOST],
        "left",
    )

    def average_flag(flag: str) -> Column:
        return avg(col(flag).cast("double")).alias(flag)

    return (
        enriched.groupBy(MD5)
        .agg(
            log1p(F.sum("events")).alias("log_events"),
            log1p(count("*")).alias("log_sightings"),
            log(F.max("name_sightings") / count("*")).alias("log_name_borrowing"),
            log1p(avg(length(NAME))).alias("log_name_length"),
            *((F.sum(name) / F.sum("events")).alias(name) for name in behaviour_flags),
            *map(average_flag, [*_NAME_FEATURE_PATTERNS, "alerting_host"]),
        )
        .fillna(0.0)
    )


def is_held_out() -> Column:
    """Return whether a hash is in the 25% holdout set used for evaluation, based on its last hex digit."""
    return right(MD5, lit(1)).isin("0", "1", "2", "3")


@scratch_scope()
def train_verdict_model(features: DataFrame, verdicts: DataFrame, path: str) -> None:
    """Fit a logistic regression on the labelled hashes outside the holdout set and save it to a new directory."""
    examples = materialize(
        features.filter(~is_held_out())
        .join(labeled_hashes(verdicts), MD5)
        .withColumn("malicious", (col("verdict") == MALICIOUS).cast("double"))
    ).frame
    if examples.select("malicious").distinct().count() == 2:
        stages = [
            VectorAssembler(inputCols=features.drop(MD5).columns, outputCol="features"),
            LogisticRegression(
                labelCol="malicious", regParam=_REGULARISATION, tol=1e-4
            ),
        ]
    else:
        # Training needs examples of both classes, so fall back to a constant score.
        stages = [SQLTransformer(statement="SELECT *, 0.5D AS score FROM __THIS__")]
    Pipeline(stages=stages).fit(examples).save(path)


def score_files(features: DataFrame, path: str) -> DataFrame:
    """Score each hash with the saved model. `score` ranges from 0 to 1; higher means more likely malicious."""
    scored = PipelineModel.load(path).transform(features)
    if "score" not in scored.columns:
        scored = scored.withColumn("score", vector_to_array("probability")[1])
    return scored.select(MD5, "score")


def with_labels(scores: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add `label` (null if the hash is unlabelled) and `held_out` to each scored hash."""
    labelled = scores.join(labeled_hashes(verdicts), MD5, "left")
    return labelled.select(
        MD5, col("verdict").alias("label"), is_held_out().alias("held_out"), "score"
    )
