"""Streaming jobs that process all available input and return the stored results.

Rerunning a job with the same `output_dir` processes only the files added since the last run.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forgepulse.features.deployments import with_recency
from forgepulse.functions import times
from forgepulse.settings import API_PREFIX, AS_OF
from forgepulse.sources.landing import LandingZone
from forgepulse.streaming import activity, fetches
from forgepulse.streaming.feed import NUM_PARTITIONS


def stream_event_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated events to a date-partitioned table and quarantine invalid ones."""
    events = LandingZone(spark, data_dir).stream("repo_events")
    feed = activity.event_ingest(events, output_dir).drain()
    output_cols = ["event_id", "repo_id", "type", "created_at", "event_date"]
    stored_events = feed.read("events").selectExpr(*output_cols, "'stored' AS status")
    return stored_events.unionByName(
        feed.read("quarantine").selectExpr(*output_cols, "reason AS status")
    )


def stream_event_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_parts: int = NUM_PARTITIONS,
) -> DataFrame:
    """Incrementally update each repository's event features as events arrive."""
    events = LandingZone(spark, data_dir).stream("repo_events")
    return (
        activity.event_features(events, output_dir, num_parts).drain().read("features")
    )


def stream_daily_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each repository's events by day and type, handling late and duplicate rows."""
    events = LandingZone(spark, data_dir).stream("repo_events")
    return activity.daily_activity(events, output_dir).drain().read("days")


def stream_deployment_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    num_parts: int = NUM_PARTITIONS,
) -> DataFrame:
    """Incrementally update each repository's deployment features as deployments arrive."""
    deployments = LandingZone(spark, data_dir).stream("repo_deployments")
    feed = activity.deployment_features(deployments, output_dir, num_parts).drain()
    return with_recency(feed.read("features"), times.timestamp_literal(as_of))


def stream_push_to_deploy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_salts: int = activity.NUM_SALTS,
) -> DataFrame:
    """Join deployments to their corresponding pushes and compute the lead time."""
    landing = LandingZone(spark, data_dir)
    events = landing.stream("repo_events")
    deployments = landing.stream("repo_deployments")
    feed = activity.push_to_deploy(events, deployments, output_dir, num_salts)
    return feed.drain().read("matches")


def stream_latest_popularity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    api_prefix: str = API_PREFIX,
    num_parts: int = NUM_PARTITIONS,
) -> DataFrame:
    """Maintain each listed repository's latest star and subscriber counts as refetches arrive."""
    landing = LandingZone(spark, data_dir)
    names = landing.read("repo_names")
    refetches = landing.stream("api_refetches")
    feed = fetches.latest_popularity(
        names, refetches, api_prefix, output_dir, num_parts
    )
    return feed.drain().read("popularity")


def stream_flatten_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_depth: int = 1,
) -> DataFrame:
    """Flatten incoming responses, append them to a path table and log the failed ones."""
    refetches = LandingZone(spark, data_dir).stream("api_refetches")
    return (
        fetches.flatten_responses(refetches, max_depth, output_dir)
        .drain()
        .read("paths")
    )


def stream_fetch_failures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the collector's hourly failure rate to detect exhausted quotas and outages."""
    refetches = LandingZone(spark, data_dir).stream("api_refetches")
    return fetches.fetch_failures(refetches, output_dir).drain().read("hours")
