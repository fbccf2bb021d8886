"""Supervised models that predict archived status, dormancy and star count."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if

from forgepulse.features.defaults import join_feature_families
from forgepulse.features.deployments import deployment_features
from forgepulse.features.events import EVENT_FEATURES, WORK_TYPES, event_features
from forgepulse.features.table import get_numeric_feature_names
from forgepulse.functions import times
from forgepulse.functions.columns import named_columns
from forgepulse.models import training
from forgepulse.models.training import CLASSIFIER, REGRESSOR, cross_validate
from forgepulse.runtime import materialize

# These columns measure popularity directly, so they would leak the target into the star model.
POPULARITY_FEATURES = (
    "stargazers_count",
    "subscribers_count",
    "subscribers_to_stars_ratio",
    "forks_count",
    "network_count",
    *EVENT_FEATURES,
)

RECENT_WORK_DAYS = (7, 30, 60)


def archived_scores(features: DataFrame, folder: str | None) -> DataFrame:
    """Return the out-of-fold probability that each repository is archived."""
    predictors = get_numeric_feature_names(features.drop("archived"))
    scored = cross_validate(features, predictors, "archived", CLASSIFIER, folder)
    return scored.selectExpr("repo_id", "label = 1 AS archived", "fold", "score")


def score_new_repos(train_df: DataFrame, test_df: DataFrame, folder: str) -> DataFrame:
    """Train an `archived` classifier on `train_df`, then score `test_df` with the saved model.

    The report in `folder` evaluates the scores against the labels in `test_df`.
    """
    predictors = get_numeric_feature_names(train_df.drop("archived"))
    model_path = training.train(train_df, predictors, "archived", CLASSIFIER, folder)
    scored = training.with_scores(materialize(test_df), CLASSIFIER, model_path)
    scored = materialize(scored.select("repo_id", "archived", "score"))
    metrics = CLASSIFIER.metrics(
        scored.withColumn("label", col("archived").cast("double"))
    )
    training.report_metrics(metrics, model_path, folder)
    return scored


def expected_stars(features: DataFrame, folder: str | None) -> DataFrame:
    """Return out-of-fold predictions of ln(1 + stars) from non-popularity features.

    A large negative `residual` suggests an overlooked project; a large positive one suggests hype.
    """
    predictors = get_numeric_feature_names(features.drop(*POPULARITY_FEATURES))
    labelled = features.filter("stargazers_count IS NOT NULL")
    scored = cross_validate(
        labelled, predictors, "log1p(stargazers_count)", REGRESSOR, folder
    )
    return scored.selectExpr(
        "repo_id",
        "label AS log_stars",
        "fold",
        "score AS predicted",
        "label - score AS residual",
    )


def dormancy_predictors(
    events: DataFrame, deployments: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build point-in-time features for repositories with work events before `cutoff`.

    Only rows that were both created and received before the cutoff are used.
    """
    cutoff_ts = times.timestamp_literal(cutoff)
    before_cutoff = (col("created_at") < cutoff_ts) & (col("received_at") < cutoff_ts)
    recent_counts = {
        f"work_last_{days}_days": count_if(
            col("created_at") >= times.timestamp_literal(cutoff - timedelta(days=days))
        )
        for days in RECENT_WORK_DAYS
    }
    work_features = (
        events.filter(before_cutoff & col("type").isin(*WORK_TYPES))
        .groupBy("repo_id")
        .agg(
            *named_columns(
                num_work_events="count(*)",
                num_workers="count(DISTINCT actor_id)",
                num_work_days=count_distinct(times.utc_date("created_at")),
                days_since_first_work=times.micros_between(
                    F.min("created_at"), cutoff_ts
                )
                / times.DAY,
                days_since_last_work=times.micros_between(
                    F.max("created_at"), cutoff_ts
                )
                / times.DAY,
                **recent_counts,
            )
        )
    )
    activity_features = event_features(events.filter(before_cutoff))
    return join_feature_families(
        work_features,
        activity_features,
        deployment_features(deployments.filter(before_cutoff), cutoff),
    )


def dormancy_scores(
    events: DataFrame,
    deployments: DataFrame,
    cutoff: datetime,
    until: datetime,
    folder: str | None,
) -> DataFrame:
    """Return the out-of-fold probability, as of `cutoff`, of no work events before `until`."""
    predictors = dormancy_predictors(events, deployments, cutoff)
    event_time = col("created_at")
    in_horizon = (event_time >= times.timestamp_literal(cutoff)) & (
        event_time < times.timestamp_literal(until)
    )
    horizon_events = events.filter(in_horizon & col("type").isin(*WORK_TYPES))
    active_repos = horizon_events.selectExpr("repo_id", "true AS carried_on").distinct()
    examples = predictors.join(active_repos, "repo_id", "left")
    scored = cross_validate(
        examples,
        get_numeric_feature_names(predictors),
        "carried_on IS NULL",
        CLASSIFIER,
        folder,
    )
    return scored.selectExpr("repo_id", "label = 1 AS went_dormant", "fold", "score")
