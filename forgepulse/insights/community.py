"""Contributor metrics and analysis of the repository-contributor graph.

Only accounts of type `User` with a non-null ID are counted. Bots are excluded because they would
connect unrelated repositories.
"""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from forgepulse.features.events import ATTENTION_TYPES
from forgepulse.functions import times
from forgepulse.functions.columns import named_columns
from forgepulse.operators.graph import bipartite_rank, connected_components
from forgepulse.operators.lookup import salted_lookup
from forgepulse.operators.ranks import rank_amounts
from forgepulse.operators.similarity import find_similar_sets


def _filter_users(contributors: DataFrame) -> DataFrame:
    return contributors.filter("type = 'User' AND contributor_id IS NOT NULL")


def _get_commits_per_user(contributors: DataFrame) -> DataFrame:
    """Return the commit count per repository and user.

    Overlapping pages can list a user twice; the larger count is the more recent one.
    """
    return (
        _filter_users(contributors)
        .filter("contributions > 0")
        .groupBy("repo_id", "contributor_id")
        .agg(F.max("contributions").alias("commits"))
    )


def bus_factor(contributors: DataFrame) -> DataFrame:
    """Count the fewest users who account for 50% (`bus_factor`) and 80% (`core_size`) of commits."""

    def build_min_users_expr(share: Fraction) -> str:
        # Of the users tied at `amount` commits, count only as many as needed to reach the share.
        shortfall = (
            f"({share.numerator} * amount_total - {share.denominator} * amount_above)"
        )
        users_needed = f"({shortfall} - 1) div ({share.denominator} * amount) + 1"
        return f"sum(if({shortfall} > 0, least(n, {users_needed}), 0))"

    user_commits = _get_commits_per_user(contributors)
    return (
        rank_amounts(user_commits, ["repo_id"], "CAST(commits AS DECIMAL(19))")
        .groupBy("repo_id")
        .agg(
            *named_columns(
                num_people="sum(n)",
                people_contributions="try_cast(sum(amount * n) AS BIGINT)",
                bus_factor=build_min_users_expr(Fraction(1, 2)),
                core_size=build_min_users_expr(Fraction(4, 5)),
            )
        )
    )


def maintainer_absence(
    contributors: DataFrame,
    events: DataFrame,
    failures: DataFrame,
    since: datetime,
    until: datetime,
) -> DataFrame:
    """Compute each repository's share of commits by users inactive in it during [since, until).

    Watch and fork events do not count as activity. `lead_is_absent` is true if all users tied for
    the most commits are inactive. If contributors or events were not fully fetched, every metric
    except `num_people` is null.
    """
    event_time = col("created_at")
    in_period = (event_time >= times.timestamp_literal(since)) & (
        event_time < times.timestamp_literal(until)
    )
    participation_events = events.filter(
        in_period & ~col("type").isin(*ATTENTION_TYPES)
    )
    participants = participation_events.selectExpr(
        "repo_id", "actor_id AS contributor_id", "true AS present"
    )
    failed_fetches = failures.filter("endpoint IN ('contributors', 'events')")
    metrics = {
        "num_absent": "count_if(present IS NULL)",
        "absent_contribution_share": "sum(if(present, 0D, commits)) / sum(double(commits))",
        "lead_is_absent": "max(if(present, commits, 0)) < max(commits)",
    }
    return (
        _get_commits_per_user(contributors)
        .join(participants.distinct(), ["repo_id", "contributor_id"], "left")
        .groupBy("repo_id")
        .agg(*named_columns(num_people="count(*)", **metrics))
        .join(
            failed_fetches.selectExpr("repo_id", "true AS failed").distinct(),
            "repo_id",
            "left",
        )
        .withColumns({name: expr(f"if(failed, NULL, {name})") for name in metrics})
        .drop("failed")
    )


def contributor_components(contributors: DataFrame) -> DataFrame:
    """Find connected components of repositories that share users, labelled by lowest repo_id."""
    memberships = (
        _filter_users(contributors).select("contributor_id", "repo_id").distinct()
    )
    # Linking a user's repositories to their lowest repo_id gives the same components as all pairs.
    anchors = memberships.groupBy("contributor_id").agg(
        F.min("repo_id").alias("anchor")
    )
    edges = salted_lookup(
        memberships, anchors, ["contributor_id"], spread_by=["repo_id"]
    )
    labels = connected_components(
        contributors.selectExpr("repo_id AS vertex").distinct(),
        edges.selectExpr("repo_id AS a", "anchor AS b"),
    )
    components = labels.groupBy("component").agg(
        *named_columns(component_id="min(vertex)", component_size="count(*)")
    )
    labelled_repos = salted_lookup(
        labels, components, ["component"], spread_by=["vertex"]
    )
    return labelled_repos.selectExpr(
        "vertex AS repo_id", "component_id", "component_size"
    )


def repo_influence(
    contributors: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute centrality in the commit-weighted repository-user graph. Repository scores sum to 1."""
    edges = _get_commits_per_user(contributors).toDF("a", "b", "weight")
    return bipartite_rank(edges, iterations, damping).toDF("repo_id", "influence")


def find_similar_contributor_sets(
    contributors: DataFrame, threshold: Fraction = Fraction(1, 2), min_users: int = 3
) -> DataFrame:
    """Find all repository pairs with similar contributor sets, such as a fork and its upstream."""
    members = _filter_users(contributors).selectExpr(
        "repo_id AS set_id", "contributor_id AS item"
    )
    pairs = find_similar_sets(members, threshold, min_users)
    return pairs.withColumnsRenamed({"set_a": "repo_a", "set_b": "repo_b"})
