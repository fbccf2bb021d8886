"""Jobs that parse the crawl into typed tables and merge later fetches into the stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forgepulse.crawl import ingest
from forgepulse.crawl.merge import EventHistory, RepoStore, ResponseStore
from forgepulse.crawl.responses import union_attempts, extract_endpoint_links
from forgepulse.crawl.sync import ArchiveSync
from forgepulse.features.table import Archive
from forgepulse.plans.crawl import repo_documents
from forgepulse.runtime import materialize
from forgepulse.settings import API_PREFIX, AS_OF, PAGE_SIZE
from forgepulse.sources.exports import publish
from forgepulse.sources.landing import LandingZone


def _ingest_endpoint(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    api_prefix: str,
    endpoint: str,
) -> DataFrame:
    documents = repo_documents(spark, data_dir, api_prefix)
    responses = LandingZone(spark, data_dir).read("api_responses")
    bodies = materialize(ingest.get_endpoint_bodies(documents, responses, [endpoint]))
    rows = ingest.parse_endpoint_rows(bodies, endpoint)
    return publish(
        output_dir, rows=rows, failures=ingest.failed_endpoints(bodies)
    ).read("rows")


def ingest_repos(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    api_prefix: str = API_PREFIX,
) -> DataFrame:
    """Ingest root documents into a typed repository table and record the names that have none."""
    documents = materialize(repo_documents(spark, data_dir, api_prefix))
    rows = ingest.parse_repos(documents)
    return publish(
        output_dir, rows=rows, failures=ingest.get_failed_roots(documents)
    ).read("rows")


def ingest_contributors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    api_prefix: str = API_PREFIX,
) -> DataFrame:
    """Ingest contributors as typed rows without profile data and record failed repositories."""
    return _ingest_endpoint(spark, data_dir, output_dir, api_prefix, "contributors")


def ingest_languages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    api_prefix: str = API_PREFIX,
) -> DataFrame:
    """Ingest languages and their sizes as typed rows and record failed repositories."""
    return _ingest_endpoint(spark, data_dir, output_dir, api_prefix, "languages")


def ingest_tags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    api_prefix: str = API_PREFIX,
) -> DataFrame:
    """Ingest tags as typed rows in list order and record failed repositories."""
    return _ingest_endpoint(spark, data_dir, output_dir, api_prefix, "tags")


def ingest_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    api_prefix: str = API_PREFIX,
) -> DataFrame:
    """Ingest events as typed rows with their full payload and record failed repositories."""
    return _ingest_endpoint(spark, data_dir, output_dir, api_prefix, "events").drop(
        "payload"
    )


def ingest_deployments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    api_prefix: str = API_PREFIX,
) -> DataFrame:
    """Ingest deployments as typed rows and record failed repositories."""
    return _ingest_endpoint(spark, data_dir, output_dir, api_prefix, "deployments")


def ingest_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    api_prefix: str = API_PREFIX,
) -> DataFrame:
    """Write all typed tables for downstream jobs from one lookup and return the failed endpoints."""
    responses = LandingZone(spark, data_dir).read("api_responses")
    archive = ingest.build_archive_from_crawl(
        repo_documents(spark, data_dir, api_prefix), responses
    )
    return publish(output_dir, **ingest.to_archive_tables(archive)).read(
        "endpoint_failures"
    )


def archive_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str = "",
    api_prefix: str = API_PREFIX,
    as_of: datetime = AS_OF,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Merge the crawl into the archive, preserving history, and write it to a new directory.

    The existing archive is read from `archive_dir`, which defaults to `data_dir`.
    """
    archive_dir = archive_dir or data_dir
    if output_dir and output_dir.rstrip("/") == archive_dir.rstrip("/"):
        raise ValueError("the synced archive must go to a new folder")
    existing_archive = Archive.read(LandingZone(spark, archive_dir))
    documents = materialize(repo_documents(spark, data_dir, api_prefix))
    sync = ArchiveSync(
        existing_archive,
        documents,
        LandingZone(spark, data_dir).read("api_responses"),
        as_of,
        page_size,
    )
    exports = publish(output_dir, **sync.archive().tables())
    return sync.report(Archive.read(LandingZone(spark, exports.folder)))


def response_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert refetches into the response store; failed or stale ones never overwrite valid data."""
    landing = LandingZone(spark, data_dir)
    store = ResponseStore(spark, output_dir)
    store.seed(landing.read("api_responses"))
    store.merge(landing.read_for_parsing("api_refetches"))
    return store.read()


def repo_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    api_prefix: str = API_PREFIX,
) -> DataFrame:
    """Upsert newly crawled root documents into the stored repository table."""
    store = RepoStore(spark, output_dir)
    store.seed(ingest.flatten_repos(LandingZone(spark, data_dir).read("repos")))
    store.merge(ingest.parse_repos(repo_documents(spark, data_dir, api_prefix)))
    return store.read()


def event_page_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    api_prefix: str = API_PREFIX,
) -> DataFrame:
    """Build each repository's event history from overlapping polls of its events page."""
    landing = LandingZone(spark, data_dir)
    links = extract_endpoint_links(
        repo_documents(spark, data_dir, api_prefix), ["events"]
    )
    history = EventHistory(spark, output_dir)
    history.merge(
        links,
        union_attempts(landing.read("api_responses"), landing.read("api_refetches")),
    )
    return history.read()
