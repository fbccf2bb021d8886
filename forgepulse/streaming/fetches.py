"""Streaming pipelines over the collector's fetch log."""

from functools import partial

from pyspark.sql import DataFrame

from forgepulse.crawl.flatten import flatten_json
from forgepulse.crawl.responses import classify_responses, build_root_urls
from forgepulse.features.root import subscribers_to_stars_ratio
from forgepulse.functions import times
from forgepulse.functions.columns import named_columns
from forgepulse.functions.json_values import read_members
from forgepulse.streaming.feed import (
    NUM_PARTITIONS,
    AppendTable,
    StreamingPipeline,
    UpsertTable,
    repo_partition_id,
)

# HTTP status codes the API returns when it rate-limits a collector.
RATE_LIMIT_STATUS_CODES = (403, 429)

POPULARITY_COUNTS = ("stargazers_count", "subscribers_count")


def latest_popularity(
    repo_names: DataFrame,
    fetches: DataFrame,
    api_prefix: str,
    output_dir: str | None,
    num_partitions: int = NUM_PARTITIONS,
) -> StreamingPipeline:
    """Upsert each listed repository's latest star and subscriber counts into `popularity`.

    Counts come from the repository's root endpoint. Fetches are aggregated to one row per URL
    before the join with `repo_names`, so a frequently polled URL does not become a hot key.
    """
    count_fields = {name: (name, "bigint") for name in POPULARITY_COUNTS}
    repo_fetches = fetches.filter(fetches.url.startswith(f"{api_prefix}repos/"))
    latest_per_url = (
        classify_responses(repo_fetches, partial(read_members, **count_fields))
        .filter("body_type = 'dict'")
        .select("*", "content.*")
        .groupBy("url")
        .agg(
            *named_columns(
                poll="max(struct(fetched_at, fetch_id, stargazers_count, subscribers_count))"
            )
        )
    )

    def join_repositories(updates: DataFrame) -> DataFrame:
        matched = updates.join(build_root_urls(repo_names, api_prefix), "url").select(
            "repo_id", "poll.*"
        )
        return matched.select(
            "repo_id", "fetched_at", *count_fields, subscribers_to_stars_ratio()
        )

    popularity = UpsertTable(
        latest_per_url,
        ["repo_id"],
        repo_partition_id(num_partitions),
        join_repositories,
    )
    return StreamingPipeline(
        output_dir, f"{num_partitions} parts", popularity=popularity
    )


def flatten_responses(
    fetches: DataFrame, max_depth: int, output_dir: str | None
) -> StreamingPipeline:
    """Append the flattened JSON of successful fetches to `paths` and failed fetches to `errors`."""
    classified = classify_responses(fetches)
    bodies = (
        classified.filter("ok")
        .select("fetch_id", "url", "body")
        .dropDuplicates(["fetch_id"])
    )
    nodes = flatten_json(bodies, ["fetch_id", "url"], "body", max_depth)
    paths = nodes.select(
        "fetch_id", "row_index", "url", "path", "key", "dtype", "value", "depth"
    )
    error_columns = [
        "fetch_id",
        "url",
        "fetched_at",
        "status_code",
        "outcome",
        "reason",
    ]
    errors = (
        classified.filter("NOT ok").select(*error_columns).dropDuplicates(["fetch_id"])
    )
    return StreamingPipeline(
        output_dir, paths=AppendTable(paths), errors=AppendTable(errors)
    )


def fetch_failures(fetches: DataFrame, output_dir: str | None) -> StreamingPipeline:
    """Upsert total, failed and rate-limited fetch counts per UTC hour into `hours`."""
    hourly_counts = (
        classify_responses(fetches)
        .select(
            "fetch_id",
            "ok",
            "status_code",
            times.utc_hour("fetched_at").alias("hour_start"),
        )
        .dropDuplicates(["fetch_id"])
        .groupBy("hour_start")
        .agg(
            *named_columns(
                num_fetches="count(*)",
                num_failed="count_if(NOT ok)",
                num_refused=f"count_if(status_code IN {RATE_LIMIT_STATUS_CODES})",
                failure_ratio="count_if(NOT ok) / count(*)",
            )
        )
    )
    return StreamingPipeline(
        output_dir,
        hours=UpsertTable(hourly_counts, ["hour_start"], times.utc_date("hour_start")),
    )
