"""Jobs that explore the raw crawl: root documents, path tables, schemas and unfetched links."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, zeroifnull

from forgepulse.crawl import (
    changes,
    fields,
    flatten,
    frontier,
    names,
    profile,
    redaction,
    responses,
    retention,
)
from forgepulse.crawl.policy import Rule
from forgepulse.functions.columns import named_columns
from forgepulse.functions.json_nodes import num_nodes
from forgepulse.functions.json_values import read_size
from forgepulse.runtime import materialize
from forgepulse.settings import API_PREFIX
from forgepulse.sources.exports import ExportStore, publish
from forgepulse.sources.landing import LandingZone


def scan_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every raw response and write the failures, with reasons, to a separate table."""
    raw_responses = LandingZone(spark, data_dir).read_for_parsing("api_responses")
    classified = (
        responses.classify_responses(raw_responses, read_size)
        .select("*", "content.num_items")
        .drop("content")
    )
    classified = materialize(classified.withColumn("body", expr("if(ok, NULL, body)")))
    failure_cols = ["url", "fetched_at", "status_code", "outcome", "reason", "body"]
    publish(output_dir, failures=classified.filter("NOT ok").select(*failure_cols))
    return classified.select("url", "status_code", "outcome", "body_type", "num_items")


def bucket_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_buckets: int = 0,
) -> DataFrame:
    """Write the crawl bucketed by URL so downstream jobs avoid shuffling response bodies."""
    landing = LandingZone(spark, data_dir)
    exports = ExportStore(spark, output_dir)
    exports.replace(repo_names=landing.read("repo_names"))
    bucketed = responses.save_bucketed_by_url(
        landing.read("api_responses"), exports.folder, num_buckets
    )
    return bucketed.select(
        "url", "fetched_at", *named_columns(body_bytes="bigint(octet_length(body))")
    )


def repo_documents(
    spark: SparkSession, data_dir: str, api_prefix: str = API_PREFIX
) -> DataFrame:
    """Resolve each listed repository name to its root document or a failure reason."""
    landing = LandingZone(spark, data_dir)
    return responses.repo_documents(
        landing.read("repo_names"), landing.read("api_responses"), api_prefix
    )


def resolve_repo_names(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    api_prefix: str = API_PREFIX,
) -> DataFrame:
    """Write one canonical name per repository, along with the mapping from all listed IDs."""
    landing = LandingZone(spark, data_dir)
    repo_names = landing.read("repo_names")
    mapping = materialize(
        names.resolve_names(repo_names, landing.read("api_responses"), api_prefix)
    )
    exports = publish(
        output_dir,
        repo_names=names.filter_canonical_names(repo_names, mapping),
        mapping=mapping,
    )
    return exports.read("mapping")


def select_keys(
    spark: SparkSession, data_dir: str, api_prefix: str = API_PREFIX
) -> DataFrame:
    """Select the allowed fields of each root document, in allowlist order."""
    return fields.select_keys(repo_documents(spark, data_dir, api_prefix))


def select_nested_keys(
    spark: SparkSession, data_dir: str, api_prefix: str = API_PREFIX
) -> DataFrame:
    """Extract the nested owner, license and organization fields from each root document."""
    return fields.select_nested_keys(repo_documents(spark, data_dir, api_prefix))


def order_url_fields(
    spark: SparkSession, data_dir: str, api_prefix: str = API_PREFIX
) -> DataFrame:
    """List the allowed fields of each root document, with URL fields last."""
    return fields.order_url_fields(repo_documents(spark, data_dir, api_prefix))


def flag_link_fields(
    spark: SparkSession, data_dir: str, api_prefix: str = API_PREFIX
) -> DataFrame:
    """Flag which fields of each root document are API links or URL templates."""
    documents = repo_documents(spark, data_dir, api_prefix)
    return fields.flag_link_fields(documents, api_prefix)


def flatten_json(spark: SparkSession, data_dir: str, max_depth: int = 3) -> DataFrame:
    """Flatten every successful response into a path table without following links."""
    raw_responses = LandingZone(spark, data_dir).read_for_parsing("api_responses")
    return flatten.flatten_responses(raw_responses, max_depth)


def strip_identifiers(
    spark: SparkSession,
    data_dir: str,
    api_prefix: str = API_PREFIX,
    max_depth: int = 3,
    rules: Sequence[Rule] = (),
    identifier_keys: Sequence[str] = retention.STRIPPED_KEYS,
) -> DataFrame:
    """Flatten every successful response, dropping identifiers and navigation links."""
    raw_responses = LandingZone(spark, data_dir).read_for_parsing("api_responses")
    return retention.strip_identifiers(
        raw_responses, api_prefix, max_depth, rules, identifier_keys
    )


def redacted_crawl_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Sequence[Rule] = redaction.RULES,
    identifier_keys: Sequence[str] = redaction.IDENTIFIER_KEYS,
) -> DataFrame:
    """Export the responses redacted according to `rules`, with counts of what was dropped."""
    raw_responses = LandingZone(spark, data_dir).read_for_parsing("api_responses")
    # Materialize first: the two concurrent writes would each populate a cache on their own executors.
    redacted = materialize(
        redaction.redact_responses(raw_responses, rules, identifier_keys)
    )
    drop_counts = redacted.select("url", *redaction.REDACTION_COUNTS)
    exports = publish(
        output_dir,
        api_responses=redacted.select(*raw_responses.columns),
        dropped=drop_counts,
    )
    classified = responses.classify_responses(exports.read("api_responses"))
    retained = classified.select(
        "url", "outcome", "body", zeroifnull(num_nodes("body")).alias("num_kept")
    )
    return retained.join(exports.read("dropped"), "url")


def endpoint_schema_profile(
    spark: SparkSession, data_dir: str, api_prefix: str = API_PREFIX
) -> DataFrame:
    """Profile the JSON paths and types returned by each endpoint, with their frequencies."""
    documents = materialize(repo_documents(spark, data_dir, api_prefix))
    raw_responses = LandingZone(spark, data_dir).read("api_responses")
    return profile.profile_endpoint_schemas(documents, raw_responses)


def payload_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and types in each event type's payloads, with their frequencies."""
    return profile.profile_payload_schemas(
        LandingZone(spark, data_dir).read_for_parsing("repo_events")
    )


def endpoint_coverage(
    spark: SparkSession, data_dir: str, api_prefix: str = API_PREFIX
) -> DataFrame:
    """Count the repositories with a failed, empty or full-page response for each endpoint."""
    documents = repo_documents(spark, data_dir, api_prefix)
    return profile.endpoint_coverage(
        documents, LandingZone(spark, data_dir).read("api_responses")
    )


def root_field_changes(
    spark: SparkSession, data_dir: str, api_prefix: str = API_PREFIX
) -> DataFrame:
    """Build a change log of stars, flags and other root document fields between fetches."""
    landing = LandingZone(spark, data_dir)
    attempts = responses.union_attempts(
        landing.read("api_responses"), landing.read("api_refetches")
    )
    return changes.root_field_changes(landing.read("repo_names"), attempts, api_prefix)


def link_frontier(
    spark: SparkSession, data_dir: str, api_prefix: str = API_PREFIX
) -> DataFrame:
    """List the links in each root document that the collector has not requested yet."""
    documents = repo_documents(spark, data_dir, api_prefix)
    raw_responses = LandingZone(spark, data_dir).read("api_responses")
    return frontier.link_frontier(documents, raw_responses, api_prefix)


def refetch_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    api_prefix: str = API_PREFIX,
) -> DataFrame:
    """Write the queue of required URLs that have never been fetched successfully."""
    landing = LandingZone(spark, data_dir)
    attempts = responses.union_attempts(
        landing.read_for_parsing("api_responses"),
        landing.read_for_parsing("api_refetches"),
    )
    documents = repo_documents(spark, data_dir, api_prefix)
    queue = frontier.refetch_queue(documents, attempts, api_prefix)
    return publish(output_dir, queue=queue).read("queue")


def link_distances(
    spark: SparkSession, data_dir: str, api_prefix: str = API_PREFIX
) -> DataFrame:
    """Find every URL reachable from the listed repositories, with its distance in hops."""
    landing = LandingZone(spark, data_dir)
    raw_responses = landing.read_for_parsing("api_responses")
    return frontier.link_distances(
        landing.read("repo_names"), raw_responses, api_prefix
    )


def approx_shared_links(
    spark: SparkSession, data_dir: str, api_prefix: str = API_PREFIX
) -> DataFrame:
    """Find links that appear in at least 1% of responses, so they can be fetched only once."""
    raw_responses = LandingZone(spark, data_dir).read_for_parsing("api_responses")
    return frontier.shared_links(raw_responses, api_prefix)
