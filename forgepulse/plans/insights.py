"""Reporting jobs for the archive and the feature table."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from forgepulse.features.backfill import build_snapshots
from forgepulse.features.table import Archive
from forgepulse.insights import (
    activity,
    community,
    portfolio,
    releases,
    reliability,
    report,
    screening,
    survival,
    threads,
    validation,
)
from forgepulse.plans.features import BACKFILL_DATES, repo_feature_table
from forgepulse.runtime import materialize
from forgepulse.settings import AS_OF, PAGE_SIZE
from forgepulse.sources.exports import publish
from forgepulse.sources.landing import LandingZone


def _read_tables_to_validate(landing: LandingZone) -> dict[str, DataFrame]:
    for name in validation.REQUIRED_COLUMNS:
        landing.check_schema(name)
    return {name: landing.read(name) for name in validation.REQUIRED_COLUMNS}


def archive_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the five endpoint tables, quarantine invalid rows and count them by reason."""
    landing = LandingZone(spark, data_dir)
    tables = _read_tables_to_validate(landing)
    exports = publish(
        output_dir,
        quarantine=validation.find_invalid_rows(landing.read("repos"), tables),
    )
    return validation.build_validation_report(tables, exports.read("quarantine"))


def health_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    absence_days: int = 90,
) -> DataFrame:
    """Validate the archive and publish each repository's features and indicators as JSON."""
    landing = LandingZone(spark, data_dir)
    archive = Archive.read(landing)
    quarantine = materialize(
        validation.find_invalid_rows(archive.repos, _read_tables_to_validate(landing))
    )
    documents = report.build_health_documents(archive, quarantine, as_of, absence_days)
    exports = publish(output_dir, "json", reports=documents)
    exports.replace(quarantine=quarantine)
    return exports.read("reports").select(*report.SUMMARY_COLUMNS)


def repo_survival(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    idle_days: int = survival.IDLE_DAYS,
) -> DataFrame:
    """Estimate survival curves for repository maintenance, overall and by owner type."""
    return survival.survival_curves(
        LandingZone(spark, data_dir).read("repos"), as_of, idle_days
    )


def feature_profile(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Profile every numeric and boolean feature for missing values, range and spread."""
    return screening.feature_profile(repo_feature_table(spark, data_dir, as_of))


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Approximate each numeric feature's percentiles as benchmarks for high and low values."""
    return screening.approx_feature_quantiles(
        repo_feature_table(spark, data_dir, as_of)
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute rank correlations between the main features to identify redundant indicators."""
    return screening.feature_correlations(repo_feature_table(spark, data_dir, as_of))


def indicator_screening(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Measure how well each individual feature separates archived from active repositories."""
    return screening.indicator_screening(repo_feature_table(spark, data_dir, as_of))


def first_page_bias(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Measure the bias in each feature when the crawl fetches only the first page of results."""
    return reliability.first_page_bias(
        Archive.read(LandingZone(spark, data_dir)), as_of, page_size
    )


def feature_stability(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = BACKFILL_DATES
) -> DataFrame:
    """Measure the month-over-month change in each event and deployment feature."""
    landing = LandingZone(spark, data_dir)
    tables = [
        landing.read(name) for name in ("repos", "repo_events", "repo_deployments")
    ]
    return reliability.feature_stability(build_snapshots(*tables, dates))


def peer_percentiles(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each repository's percentile ranks among those with the same primary language."""
    languages = LandingZone(spark, data_dir).read("repo_languages")
    return portfolio.peer_percentiles(
        repo_feature_table(spark, data_dir, as_of), languages
    )


def neglected_popular_repos(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List the 100 most-starred repositories that appear unmaintained but are not archived."""
    return portfolio.find_neglected_popular_repos(
        repo_feature_table(spark, data_dir, as_of)
    )


def owner_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate repositories, stars, contributors and activity by owner."""
    landing = LandingZone(spark, data_dir)
    return portfolio.owner_rollup(
        landing.read("repos"),
        landing.read("repo_contributors"),
        landing.read("repo_events"),
    )


def governance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare status and collaboration flags across owner types and licenses."""
    return portfolio.governance_summary(LandingZone(spark, data_dir).read("repos"))


def language_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each language's prevalence and code size across all repositories."""
    return portfolio.language_totals(
        LandingZone(spark, data_dir).read("repo_languages")
    )


def bus_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fewest contributors accounting for 50% and 80% of each repository's commits."""
    return community.bus_factor(LandingZone(spark, data_dir).read("repo_contributors"))


def maintainer_absence(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 90
) -> DataFrame:
    """Measure the share of each repository's contributions made by now-inactive contributors."""
    landing = LandingZone(spark, data_dir)
    tables = [
        landing.read(name)
        for name in ("repo_contributors", "repo_events", "endpoint_failures")
    ]
    return community.maintainer_absence(*tables, as_of - timedelta(days=days), as_of)


def contributor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of repositories linked by shared contributors."""
    return community.contributor_components(
        LandingZone(spark, data_dir).read("repo_contributors")
    )


def repo_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each repository's centrality in the contributor-repository graph."""
    return community.repo_influence(
        LandingZone(spark, data_dir).read("repo_contributors")
    )


def similar_contributor_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repository pairs with near-identical contributor sets, such as forks and mirrors."""
    return community.find_similar_contributor_sets(
        LandingZone(spark, data_dir).read("repo_contributors")
    )


def weekly_activity_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each repository's weekly activity, including weeks with no events."""
    return activity.weekly_activity_trend(
        LandingZone(spark, data_dir).read("repo_events"), as_of
    )


def participant_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's new, retained and returning participants per month."""
    return activity.participant_retention(
        LandingZone(spark, data_dir).read("repo_events")
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each repository's monthly and cumulative distinct active accounts."""
    return activity.approx_active_accounts(
        LandingZone(spark, data_dir).read("repo_events")
    )


def issue_responsiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each repository's issue response rate and time, excluding the author's own replies."""
    return threads.issue_responsiveness(
        LandingZone(spark, data_dir).read_for_parsing("repo_events")
    )


def pull_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each repository's pull request merge rate and time to merge."""
    return threads.pull_request_outcomes(
        LandingZone(spark, data_dir).read_for_parsing("repo_events")
    )


def review_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure peer review coverage of merged pull requests and reviewer concentration."""
    return threads.review_coverage(
        LandingZone(spark, data_dir).read_for_parsing("repo_events")
    )


def issue_backlog(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Reconstruct the monthly count and age of each repository's open issues."""
    return threads.issue_backlog(
        LandingZone(spark, data_dir).read_for_parsing("repo_events"), as_of
    )


def deployment_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the deployment frequency and latest deployment per repository and environment."""
    return releases.deployment_cadence(
        LandingZone(spark, data_dir).read("repo_deployments")
    )


def deployed_tag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare deployed refs with actual tags to find refs the name heuristic misclassifies."""
    landing = LandingZone(spark, data_dir)
    return releases.check_deployed_tags(
        landing.read("repo_deployments"), landing.read("repo_tags")
    )


def highest_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each repository's highest stable version and check it against the tag list order."""
    return releases.get_highest_release(LandingZone(spark, data_dir).read("repo_tags"))
