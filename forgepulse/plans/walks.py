"""Jobs that crawl each repository's API links and export or prune the path table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.crawl import retention
from forgepulse.crawl.collection import OUTPUTS, Collection, export_walk
from forgepulse.crawl.fields import ALLOWED_KEYS
from forgepulse.crawl.policy import Rule
from forgepulse.crawl.responses import bucket_by_url, classify_responses, exclude_urls
from forgepulse.crawl.walk import LinkWalk, build_error_log
from forgepulse.functions.json_values import is_json
from forgepulse.runtime import materialize
from forgepulse.settings import API_PREFIX
from forgepulse.sources.exports import publish
from forgepulse.sources.landing import LandingZone

# Keys to extract from non-repository documents: accounts, commits and licences.
OTHER_DOCUMENT_KEYS = tuple(
    "url login name type sha message parents repos_url followers_url following_url".split()
)
OTHER_DOCUMENT_PRUNED_PATHS = ("doc.login", "doc.repos_url", "doc.following_url")


def _read_names_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    landing_zone = LandingZone(spark, data_dir)
    return landing_zone.read("repo_names"), landing_zone.read("api_responses")


def collection_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    api_prefix: str = API_PREFIX,
    max_depth: int = 1,
    num_batches: int = 2,
    allowed_keys: Sequence[str] = ALLOWED_KEYS,
    pruned_paths: Sequence[str] = retention.PRUNED_PATHS,
) -> DataFrame:
    """Walk, prune and export all listed repositories in resumable batches; return output counts."""
    names_df, responses_df = _read_names_and_responses(spark, data_dir)
    collection = Collection(
        spark, output_dir, api_prefix, max_depth, OUTPUTS, allowed_keys, pruned_paths
    )
    collection.collect(names_df, responses_df, num_batches)
    return collection.report()


def walk_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    api_prefix: str = API_PREFIX,
    max_depth: int = 1,
    allowed_keys: Sequence[str] = ALLOWED_KEYS,
) -> DataFrame:
    """Export the path table and the error log as CSV, and return the exported path table."""
    outputs = ["rows", "errors"]
    collection = Collection(
        spark, output_dir, api_prefix, max_depth, outputs, allowed_keys
    )
    collection.export(*_read_names_and_responses(spark, data_dir))
    return collection.rows()


def walk_error_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    api_prefix: str = API_PREFIX,
    max_depth: int = 1,
    allowed_keys: Sequence[str] = ALLOWED_KEYS,
) -> DataFrame:
    """Export the walk's failed links as CSV, and return the exported error log."""
    inputs = _read_names_and_responses(spark, data_dir)
    walk = LinkWalk.of_repositories(*inputs, api_prefix, max_depth, allowed_keys)
    return publish(output_dir, "csv", errors=walk.errors()).read("errors")


def pruned_path_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    api_prefix: str = API_PREFIX,
    max_depth: int = 1,
    allowed_keys: Sequence[str] = ALLOWED_KEYS,
    pruned_paths: Sequence[str] = retention.PRUNED_PATHS,
) -> DataFrame:
    """Prune web links, templates and identifiers, then export and return the path table (CSV)."""
    collection = Collection(
        spark, output_dir, api_prefix, max_depth, ["pruned"], allowed_keys, pruned_paths
    )
    collection.export(*_read_names_and_responses(spark, data_dir))
    return collection.pruned()


def walk_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    api_prefix: str = API_PREFIX,
    max_depth: int = 1,
    allowed_keys: Sequence[str] = ALLOWED_KEYS,
) -> DataFrame:
    """Apply the refetch log to an exported walk, replacing only the affected repositories."""
    names_df, responses_df = _read_names_and_responses(spark, data_dir)
    outputs = ["rows", "errors"]
    collection = Collection(
        spark, output_dir, api_prefix, max_depth, outputs, allowed_keys
    )
    if collection.is_empty():
        # Bucket once up front; otherwise each walk would bucket its own copy of a large crawl.
        responses_df = bucket_by_url(responses_df)
        collection.export(names_df, responses_df)
    collection.refresh(
        names_df, responses_df, LandingZone(spark, data_dir).read("api_refetches")
    )
    return collection.rows()


def deep_walk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    api_prefix: str = API_PREFIX,
    max_depth: int = 3,
    allowed_keys: Sequence[str] = ALLOWED_KEYS,
) -> DataFrame:
    """Recursively follow links in fetched documents, and export a log of the failed links."""
    inputs = _read_names_and_responses(spark, data_dir)
    walk = LinkWalk.of_repositories(*inputs, api_prefix, max_depth, allowed_keys)
    publish(output_dir, "csv", errors=build_error_log(walk.visits))
    return walk.rows()


def custom_walk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    api_prefix: str = API_PREFIX,
    max_depth: int = 2,
    parent_path: str = "doc",
    allowed_keys: Sequence[str] = OTHER_DOCUMENT_KEYS,
    pruned_paths: Sequence[str] = OTHER_DOCUMENT_PRUNED_PATHS,
    start_documents: str = "",
    visited_urls: str = "",
) -> DataFrame:
    """Walk from arbitrary seed documents, skipping visited URLs, and export the result as CSV.

    `start_documents` is the path of a Parquet table of (url, body), and `visited_urls` of one of
    (url). By default, every URL attempted by the repository walks counts as visited, and every
    other successful response is a seed. Seeds with invalid JSON produce no rows, and seeds that
    share a URL are deduplicated by keeping the maximum body.
    """
    landing_zone = LandingZone(spark, data_dir)
    responses_df = bucket_by_url(landing_zone.read("api_responses"))
    if visited_urls:
        visited_df = spark.read.schema("url string").parquet(visited_urls)
    else:
        repo_walk = LinkWalk.of_repositories(
            landing_zone.read("repo_names"), responses_df, api_prefix, max_depth=1
        )
        visited_df = repo_walk.starts.select("url").union(
            repo_walk.tried().select("url")
        )
    visited_df = materialize(visited_df.distinct())
    if start_documents:
        documents_df = (
            spark.read.schema("url string, body string")
            .parquet(start_documents)
            .dropna()
        )
        seeds_df = (
            documents_df.filter(is_json(documents_df.body))
            .groupBy("url")
            .agg(F.max("body").alias("body"))
        )
    else:
        seeds_df = classify_responses(exclude_urls(responses_df, visited_df)).filter(
            "ok"
        )
    seeds_df = seeds_df.withColumnRenamed("url", "start_url")
    walk = LinkWalk.of_documents(
        seeds_df,
        responses_df,
        api_prefix,
        max_depth,
        parent_path,
        visited_df,
        allowed_keys,
    )
    return export_walk(walk, output_dir, pruned_paths).read("rows")


def classify_paths(
    spark: SparkSession,
    data_dir: str,
    api_prefix: str = API_PREFIX,
    max_depth: int = 3,
    rules: Sequence[Rule] = (),
    identifier_keys: Sequence[str] = retention.IDENTIFIER_KEYS,
) -> DataFrame:
    """Label each row of a deep walk as keep, aggregate or drop."""
    walk = LinkWalk.of_repositories(
        *_read_names_and_responses(spark, data_dir), api_prefix, max_depth
    )
    return retention.classify_paths(walk.rows(), rules, identifier_keys)


def drop_endpoints(
    spark: SparkSession, data_dir: str, api_prefix: str = API_PREFIX, max_depth: int = 1
) -> DataFrame:
    """Filter the pruned path table to repository-level fields."""
    walk = LinkWalk.of_repositories(
        *_read_names_and_responses(spark, data_dir), api_prefix, max_depth
    )
    return retention.drop_endpoints(retention.prune_paths(walk.start_rows()))
