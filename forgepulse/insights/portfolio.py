"""Repository aggregates and comparisons by owner, licence and language."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    row_number,
)

from forgepulse.features.languages import get_primary_languages
from forgepulse.features.table import unpivot_features
from forgepulse.functions.columns import named_columns
from forgepulse.operators.lookup import salted_lookup
from forgepulse.operators.ranks import compute_medians, compute_value_ranks
from forgepulse.runtime import materialize
from forgepulse.settings import ALL_GROUPS, NO_GROUP

GOVERNANCE_FLAGS = ("archived", "has_issues", "has_discussions")

PEER_PERCENTILES = {
    "stars_percentile": "stargazers_count",
    "contributors_percentile": "num_contributors",
    "events_percentile": "num_events",
    "staleness_percentile": "days_since_push",
}

RISK_INDICATORS = (
    "stargazers_count",
    "days_since_push",
    "open_issues_count",
    "top1_contribution_share",
    "latest_tag_is_stable",
    "num_events",
)


def owner_rollup(
    repos: DataFrame, contributors: DataFrame, events: DataFrame
) -> DataFrame:
    """Aggregate repositories, stars, distinct contributors and distinct events per owner."""
    owned_repos = repos.withColumns(
        {
            "owner_login": col("owner.login"),
            "stars": expr("coalesce(stargazers_count, 0)"),
        }
    ).filter("owner_login IS NOT NULL")
    event_counts = events.groupBy("repo_id").agg(
        *named_columns(events="count(DISTINCT event_id)")
    )
    owner_totals = (
        owned_repos.join(event_counts, "repo_id", "left")
        .groupBy("owner_login")
        .agg(
            *named_columns(
                num_repos="count(*)",
                num_archived="count_if(archived)",
                total_stars="try_sum(stars)",
                top_repo_id="min_by(repo_id, struct(-stars, repo_id))",
                last_pushed_at="max(pushed_at)",
                events="sum(events)",
            )
        )
    )
    memberships = contributors.select("repo_id", "contributor_id").dropna().distinct()
    owners = owned_repos.select("repo_id", "owner_login")
    account_counts = (
        salted_lookup(
            memberships, owners, ["repo_id"], spread_by=["contributor_id"], how="inner"
        )
        .groupBy("owner_login")
        .agg(*named_columns(accounts="count(DISTINCT contributor_id)"))
    )
    count_cols = named_columns(
        num_accounts="coalesce(accounts, 0)", num_events="coalesce(events, 0)"
    )
    joined = owner_totals.join(account_counts, "owner_login", "left")
    return joined.select("*", *count_cols).drop("accounts", "events")


def governance_summary(repos: DataFrame) -> DataFrame:
    """Compute flag rates and median stars by owner type and licence, with subtotals for both."""
    dimensions = {"owner_type": "owner.type", "license_key": "license.key"}
    for name, source_col in dimensions.items():
        labels = array(coalesce(source_col, lit(NO_GROUP)), lit(ALL_GROUPS))
        repos = repos.withColumn(name, explode(array_distinct(labels)))
    rates = {f"{flag}_ratio": f"avg(int({flag}))" for flag in GOVERNANCE_FLAGS}
    summary = repos.groupBy(*dimensions).agg(
        *named_columns(num_repos="count(*)", **rates)
    )
    median_stars = compute_medians(repos, list(dimensions), "stargazers_count")
    return summary.join(median_stars, list(dimensions), "left").withColumnRenamed(
        "median", "median_stars"
    )


def language_totals(languages: DataFrame) -> DataFrame:
    """Compute each language's repository counts and its byte share, overall and per repository."""
    used_languages = languages.filter("bytes > 0")
    totals = (
        salted_lookup(
            used_languages,
            get_primary_languages(used_languages),
            ["repo_id"],
            spread_by=["language"],
        )
        .groupBy("language")
        .agg(
            *named_columns(
                num_repos="count(*)",
                num_primary="count_if(language = primary_language)",
                total_bytes="try_sum(bytes)",
                mean_repo_share="avg(bytes / repo_bytes)",
            )
        )
    )
    byte_share = (
        col("total_bytes") / used_languages.selectExpr("sum(double(bytes))").scalar()
    )
    return totals.select(
        "language",
        "num_repos",
        "num_primary",
        "total_bytes",
        byte_share.alias("byte_share"),
        "mean_repo_share",
    )


def peer_percentiles(features: DataFrame, languages: DataFrame) -> DataFrame:
    """Compute each repository's percentiles among repositories with the same primary language.

    A percentile is the share of peers with an equal or lower value, as in `cume_dist`.
    """
    feature_names = list(PEER_PERCENTILES.values())
    peer_group = coalesce("primary_language", lit(NO_GROUP)).alias("peer_group")
    with_language = features.join(get_primary_languages(languages), "repo_id", "left")
    peers = materialize(with_language.select("repo_id", peer_group, *feature_names))
    values = unpivot_features(peers, feature_names, ["repo_id", "peer_group"]).filter(
        "value IS NOT NULL"
    )
    ranks = compute_value_ranks(values, ["peer_group", "feature"], "value")
    ranked = salted_lookup(
        values, ranks, ["peer_group", "feature", "value"], spread_by=["repo_id"]
    )
    percentile_exprs = {
        name: f"max((n_before + n) / n_total) FILTER (WHERE feature = '{feature}')"
        for name, feature in PEER_PERCENTILES.items()
    }
    repo_percentiles = ranked.groupBy("repo_id").agg(*named_columns(**percentile_exprs))
    return peers.select("repo_id", "peer_group").join(
        repo_percentiles, "repo_id", "left"
    )


def find_neglected_popular_repos(
    features: DataFrame, idle_days: int = 365, top_n: int = 100
) -> DataFrame:
    """Return the most starred unarchived repositories with no push for at least `idle_days`."""
    sort_order = [desc("stargazers_count"), asc("repo_id")]
    rank = row_number().over(Window.orderBy(*sort_order)).alias("place")
    return (
        features.filter("NOT archived AND stargazers_count IS NOT NULL")
        .filter(col("days_since_push") >= idle_days)
        .orderBy(*sort_order)
        .limit(top_n)
        .select("repo_id", rank, *RISK_INDICATORS)
    )
