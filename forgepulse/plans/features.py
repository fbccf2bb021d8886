"""Jobs that build the feature table and the individual feature families."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from forgepulse.crawl import refresh
from forgepulse.crawl.ingest import build_archive_from_crawl
from forgepulse.crawl.merge import ResponseStore
from forgepulse.features import (
    backfill,
    contributors,
    deployments,
    events,
    languages,
    root,
    tags,
)
from forgepulse.features.defaults import join_feature_families
from forgepulse.features.languages import Taxonomy
from forgepulse.features.table import Archive, diff_features, build_feature_table
from forgepulse.features.taxonomy import (
    GROUPS,
    unpivot_group_ratios,
    find_unclassified_languages,
    with_group_ratios,
)
from forgepulse.plans.crawl import repo_documents
from forgepulse.plans.ingest import ingest_archive
from forgepulse.settings import API_PREFIX, AS_OF
from forgepulse.sources.exports import ExportStore, publish
from forgepulse.sources.landing import LandingZone

BACKFILL_DATES = tuple(backfill.month_starts(AS_OF, count=6))


def _join_to_known_repos(landing: LandingZone, family: DataFrame) -> DataFrame:
    return join_feature_families(landing.read("repos").select("repo_id"), family)


def repo_feature_table(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the feature table from the archive, with one row per repository and all families."""
    return build_feature_table(Archive.read(LandingZone(spark, data_dir)), as_of)


def crawl_feature_table(
    spark: SparkSession,
    data_dir: str,
    api_prefix: str = API_PREFIX,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build the feature table from raw responses for each listed name with a root document."""
    documents = repo_documents(spark, data_dir, api_prefix)
    responses = LandingZone(spark, data_dir).read("api_responses")
    return build_feature_table(build_archive_from_crawl(documents, responses), as_of)


def feature_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    api_prefix: str = API_PREFIX,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Propagate refetches through the persisted stages to the feature table and return the diff."""
    # Each stage's output directory is the next stage's input, so stages can also run independently.
    landing = LandingZone(spark, data_dir)
    exports = ExportStore(spark, output_dir)
    crawl_dir = f"{exports.folder}/crawl"
    archive_dir = f"{exports.folder}/archive"
    publish(crawl_dir, repo_names=landing.read("repo_names"))
    store = ResponseStore(spark, crawl_dir)
    store.seed(landing.read("api_responses"))
    # On a rerun, refetches have already overwritten some of the initial responses in the store.
    is_first_crawl = store.refetched_urls().isEmpty()
    ingest_archive(
        spark, crawl_dir if is_first_crawl else data_dir, archive_dir, api_prefix
    )
    exports.replace(first_features=repo_feature_table(spark, archive_dir, as_of))

    store.merge(landing.read_for_parsing("api_refetches"))
    names = landing.read("repo_names")
    responses = LandingZone(spark, crawl_dir).read("api_responses")
    affected_names = refresh.find_affected_names(
        names, responses, store.refetched_urls(), api_prefix
    )
    reingested = refresh.ingest_again(
        ExportStore(spark, archive_dir), affected_names, responses, api_prefix
    )
    unaffected_features = exports.read("first_features").join(
        affected_names, "repo_id", "anti"
    )
    exports.replace(
        features=unaffected_features.unionByName(build_feature_table(reingested, as_of))
    )
    return diff_features(exports.read("first_features"), exports.read("features"))


def root_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each repository's counts, flags and timestamps, plus age and staleness in days."""
    return root.root_features(LandingZone(spark, data_dir).read("repos"), as_of)


def popularity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's stars, subscribers and subscribers per star."""
    return root.popularity_features(LandingZone(spark, data_dir).read("repos"))


def contributor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the size and concentration of each repository's contributor base."""
    landing = LandingZone(spark, data_dir)
    return _join_to_known_repos(
        landing, contributors.contributor_features(landing.read("repo_contributors"))
    )


def classify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each repository's languages by role and kind."""
    return languages.classify_languages(
        LandingZone(spark, data_dir).read("repo_languages")
    )


def language_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute language composition features for each repository."""
    landing = LandingZone(spark, data_dir)
    return _join_to_known_repos(
        landing, languages.language_features(landing.read("repo_languages"))
    )


def taxonomy_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    taxonomy: Taxonomy = GROUPS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write the feature table with a ratio per `taxonomy` group, plus the unclassified languages."""
    archive = Archive.read(LandingZone(spark, data_dir))
    exports = publish(
        output_dir,
        features=with_group_ratios(
            build_feature_table(archive, as_of), archive, taxonomy
        ),
        unclassified=find_unclassified_languages(archive.languages, taxonomy),
    )
    return unpivot_group_ratios(exports.read("features"), archive, taxonomy)


def classify_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each tag as stable, prerelease or semantically versioned."""
    return tags.classify_tags(LandingZone(spark, data_dir).read("repo_tags"))


def tag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each repository's release maturity from its tags."""
    landing = LandingZone(spark, data_dir)
    return _join_to_known_repos(landing, tags.tag_features(landing.read("repo_tags")))


def event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event volume, type distribution and frequency features for each repository."""
    landing = LandingZone(spark, data_dir)
    return _join_to_known_repos(
        landing, events.event_features(landing.read("repo_events"))
    )


def deployment_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute deployment presence, ref and recency features for each repository."""
    landing = LandingZone(spark, data_dir)
    family = deployments.deployment_features(landing.read("repo_deployments"), as_of)
    return _join_to_known_repos(landing, family)


def feature_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Sequence[date] = BACKFILL_DATES,
) -> DataFrame:
    """Write a point-in-time snapshot of the event and deployment features for each date."""
    landing = LandingZone(spark, data_dir)
    snapshots = backfill.build_snapshots(
        landing.read("repos"),
        landing.read("repo_events"),
        landing.read("repo_deployments"),
        dates,
    )
    return backfill.save_snapshots(snapshots, dates, output_dir)
