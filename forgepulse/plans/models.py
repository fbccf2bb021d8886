"""Jobs for repository scoring, forecasting and clustering."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from forgepulse.models import effects, health, predictions, structure
from forgepulse.plans.features import crawl_feature_table, repo_feature_table
from forgepulse.runtime import scratch_path
from forgepulse.settings import API_PREFIX, AS_OF
from forgepulse.sources.landing import LandingZone

# Two months before the reporting date, so outcomes after the cutoff are available as labels.
FORECAST_CUTOFF = datetime(2026, 2, 1, tzinfo=UTC)


def health_score(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Combine all feature families into one score and grade per repository."""
    return health.health_score(repo_feature_table(spark, data_dir, as_of))


def archived_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Score each repository with an archived-status classifier; save the model and metrics."""
    return predictions.archived_scores(
        repo_feature_table(spark, data_dir, as_of), output_dir
    )


def score_crawled_repos(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    api_prefix: str = API_PREFIX,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Score crawled repositories with a saved archived-status model trained on all the others."""
    names = LandingZone(spark, data_dir).read("repo_names")
    training_features = repo_feature_table(spark, data_dir, as_of).join(
        names, "repo_id", "anti"
    )
    crawled_features = crawl_feature_table(spark, data_dir, api_prefix, as_of)
    return predictions.score_new_repos(
        training_features, crawled_features, output_dir or scratch_path(spark, "output")
    )


def indicator_effects(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate each main indicator's adjusted association with archival and its standard error."""
    return effects.indicator_effects(repo_feature_table(spark, data_dir, as_of))


def dormancy_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = FORECAST_CUTOFF,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Predict which repositories become dormant after `cutoff`; save the model and metrics."""
    landing = LandingZone(spark, data_dir)
    return predictions.dormancy_scores(
        landing.read("repo_events"),
        landing.read("repo_deployments"),
        cutoff,
        as_of,
        output_dir,
    )


def star_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Find repositories with far fewer or more stars than predicted; save the model and metrics."""
    return predictions.expected_stars(
        repo_feature_table(spark, data_dir, as_of), output_dir
    )


def repo_archetypes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Cluster repositories into six archetypes and save each cluster's size and centroid."""
    return structure.repo_archetypes(
        repo_feature_table(spark, data_dir, as_of), output_dir
    )


def feature_components(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Reduce the main features to three principal components to show which are correlated."""
    return structure.feature_components(repo_feature_table(spark, data_dir, as_of))


def repo_outliers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Flag repositories that are multivariate outliers in the feature table."""
    return structure.repo_outliers(repo_feature_table(spark, data_dir, as_of))
