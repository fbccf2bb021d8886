"""Per-repository health documents for a health checker to serve. They contain no URLs or accounts."""

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from forgepulse.features.table import (
    Archive,
    build_feature_families,
    build_feature_table,
)
from forgepulse.functions.columns import named_columns
from forgepulse.insights import community, portfolio, threads
from forgepulse.insights.validation import clean_archive, filter_complete_rows
from forgepulse.runtime import run_in_parallel, materialize

# Each section is set to null if its endpoint was not fully fetched, as it would be misleading.
REQUIRED_ENDPOINTS = {
    "team": "contributors",
    "issues": "events",
    "pull_requests": "events",
    "reviews": "events",
}

# The document fields included in the summary.
SUMMARY_COLUMNS = (
    "repo_id",
    "num_quarantined",
    "root.days_since_push",
    "contributors.num_contributors",
    "contributors.contribution_gini",
    "languages.primary_language_ratio",
    "tags.stable_tag_ratio",
    "events.num_events",
    "deployments.deployment_recency_days",
    "peers.peer_group",
    "peers.events_percentile",
    "team.bus_factor",
    "absence.lead_is_absent",
    "issues.median_response_hours",
    "pull_requests.merge_ratio",
    "reviews.review_ratio",
)


def build_health_documents(
    archive: Archive, quarantine: DataFrame, as_of: datetime, absence_days: int
) -> DataFrame:
    """Build one row per repository, with a struct for each family of features and indicators.

    Only valid rows are used. `failed_endpoints` lists the endpoints that were not fully fetched,
    and `num_quarantined` counts the repository's rows in `quarantine`, the output of
    `find_invalid_rows`.
    """
    cleaned = clean_archive(archive)
    features = materialize(build_feature_table(cleaned, as_of))
    family_cols = {
        name: df.columns[1:]
        for name, df in build_feature_families(cleaned, as_of).items()
    }
    root_features = features.drop(
        "repo_id", *[name for cols in family_cols.values() for name in cols]
    )
    structs = {
        name: struct(cols)
        for name, cols in {"root": root_features.columns, **family_cols}.items()
    }

    # Thread metrics depend on first and last events, so skip the shuffle needed to deduplicate.
    events = filter_complete_rows(archive.events, "repo_events")
    absence_period = as_of - timedelta(days=absence_days), as_of
    absence_inputs = cleaned.contributors, cleaned.events, cleaned.failures
    section_builders = {
        "peers": partial(portfolio.peer_percentiles, features, cleaned.languages),
        "team": partial(community.bus_factor, cleaned.contributors),
        "absence": partial(
            community.maintainer_absence, *absence_inputs, *absence_period
        ),
        "issues": partial(threads.issue_responsiveness, events),
        "pull_requests": partial(threads.pull_request_outcomes, events),
        "reviews": partial(threads.review_coverage, events),
    }
    section_dfs = [
        df.select("repo_id", struct(df.drop("repo_id").columns).alias(name))
        for name, df in zip(
            section_builders,
            run_in_parallel(features.sparkSession, section_builders.values()),
        )
    ]
    failure_aggs = named_columns(failed_endpoints="sort_array(collect_set(endpoint))")
    quarantine_by_repo = quarantine.groupBy(
        *named_columns(repo_id="from_json(record, 'repo_id bigint').repo_id")
    )
    section_dfs.append(archive.failures.groupBy("repo_id").agg(*failure_aggs))
    section_dfs.append(quarantine_by_repo.agg(*named_columns(n="sum(num_rows)")))
    joined = reduce(
        lambda acc, df: acc.join(df, "repo_id", "left"), section_dfs, features
    )
    masked_sections = {
        name: expr(f"if(array_contains(failed_endpoints, '{endpoint}'), NULL, {name})")
        for name, endpoint in REQUIRED_ENDPOINTS.items()
    }
    quality_cols = named_columns(
        failed_endpoints="nvl(failed_endpoints, array())", num_quarantined="nvl(n, 0)"
    )
    return joined.withColumns(masked_sections).select(
        "repo_id", *quality_cols, *named_columns(**structs), *section_builders
    )
