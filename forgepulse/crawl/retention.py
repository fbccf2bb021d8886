"""Retention policy for path tables: keep statistics, aggregate lists, drop user data and links."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, substring_index, when

from forgepulse.crawl.flatten import flatten_responses
from forgepulse.crawl.policy import Rule, match_first_rule, path_to_pattern
from forgepulse.functions import links
from forgepulse.functions.columns import named_columns
from forgepulse.functions.json_nodes import InheritedAttribute
from forgepulse.settings import AUDIENCE_ENDPOINTS, FEATURE_ENDPOINTS
from forgepulse.sources.schemas import (
    ROOT_COUNT_FIELDS,
    ROOT_FLAG_FIELDS,
    ROOT_TIMESTAMP_FIELDS,
)

# Full paths that are irrelevant to repository health: web links, URL templates and identifiers.
PRUNED_PATHS = (
    "html_url",
    "homepage",
    "commits_url",
    "issues_url",
    "issue_comment_url",
    "pulls_url",
    "releases_url",
    "branches_url",
    "issue_events_url",
    "comments_url",
    "labels_url",
    "milestones_url",
    "id",
    "node_id",
    "gravatar_id",
)

# Keys that the retention policy labels as identifiers.
IDENTIFIER_KEYS = ("id", "node_id", "gravatar_id", "login", "avatar_url")

# Keys that are removed at any depth, along with their descendants, before data is shared.
STRIPPED_KEYS = (
    "id",
    "node_id",
    "gravatar_id",
    "login",
    "email",
    "actor",
    "homepage",
    "url",
)

FEATURE_LINKS = tuple(f"{endpoint}_url" for endpoint in FEATURE_ENDPOINTS)
AUDIENCE_LINKS = tuple(f"{endpoint}_url" for endpoint in AUDIENCE_ENDPOINTS)
KEPT_GROUPS = {
    "statistic": ROOT_COUNT_FIELDS,
    "status": ROOT_FLAG_FIELDS,
    "time": ROOT_TIMESTAMP_FIELDS,
}

# Substring shared by the paths of fetched content and of the success and failure markers.
_FOLLOWED_LINK_MARKER = ".__api"
_EVENT_ACTOR_PATTERN = r"\Aevents_url\.__api__\[[0-9]+\]\.actor(\z|[.\[])"


def prune_paths(
    paths: DataFrame, excluded_paths: Sequence[str] = PRUNED_PATHS
) -> DataFrame:
    """Drop rows by exact path match. Descendant rows and row indexes are preserved."""
    return paths.filter(~col("path").isin(*excluded_paths))


def drop_endpoints(paths: DataFrame) -> DataFrame:
    """Keep only repository-level rows: no API links, markers or fetched content.

    Previews of objects and lists are set to null because they could still contain links.
    """
    repo_rows = paths.filter(
        ~col("is_api_url") & ~col("path").contains(_FOLLOWED_LINK_MARKER)
    )
    example_value = expr("if(dtype IN ('dict', 'list'), NULL, example_value)")
    link_cols = ["is_api_url", "fetch_status", "error_message"]
    return repo_rows.withColumn("example_value", example_value).drop(*link_cols)


def classify_paths(
    paths: DataFrame,
    rules: Sequence[Rule] = (),
    identifier_keys: Sequence[str] = IDENTIFIER_KEYS,
) -> DataFrame:
    """Assign each path table row a `data_group` and an `action` (keep, aggregate or drop).

    The first matching rule in `rules` takes precedence over the built-in rules.
    """
    path = col("path")
    key = col("key")
    head = col("head")
    group = col("data_group")
    is_endpoint_link = (col("depth") == 0) & path.isin(*FEATURE_LINKS)
    is_navigation = (
        head.isin("html_url", "homepage")
        | (substring_index(path, _FOLLOWED_LINK_MARKER, 2) != path)
        | (key == "url")
        | (key.endswith("_url") & ~is_endpoint_link)
    )
    # The cheap predicates short-circuit the regex for nearly all rows.
    is_event_actor = (
        (head == "events_url")
        & path.contains(".actor")
        & path.rlike(_EVENT_ACTOR_PATTERN)
    )
    data_group = (
        when(head.isin(*AUDIENCE_LINKS), "audience")
        .when(key.isin(*identifier_keys) | is_event_actor, "identifier")
        .when(is_navigation, "link")
        .when(head.isin(*FEATURE_LINKS), substring_index(head, "_url", 1))
    )
    for group_name, fields in KEPT_GROUPS.items():
        data_group = data_group.when(path.isin(*fields), group_name)
    action = (
        when(group.isin(*KEPT_GROUPS), "keep")
        .when(group.isin(*FEATURE_ENDPOINTS), "aggregate")
        .otherwise("drop")
    )
    resolved_cols = named_columns(
        data_group="nvl(own.group, data_group)", action="nvl(own.action, action)"
    )
    return (
        paths.withColumn("head", substring_index(substring_index(path, ".", 1), "[", 1))
        .withColumn("data_group", data_group.otherwise("other"))
        .withColumns(
            {
                "action": action,
                "own": match_first_rule(rules, key, path_to_pattern(path)),
            }
        )
        .select("repo_id", "row_index", "path", *resolved_cols)
    )


def strip_identifiers(
    responses: DataFrame,
    api_prefix: str,
    max_depth: int,
    rules: Sequence[Rule] = (),
    identifier_keys: Sequence[str] = STRIPPED_KEYS,
) -> DataFrame:
    """Flatten responses, removing account identifiers, navigation links and URL templates.

    The first matching rule in `rules` overrides the key-based check. Removal propagates to
    descendants through the document tree, because path strings are ambiguous when keys contain
    dots. Previews are dropped because they could leak removed values.
    """

    def is_stripped(parent_is_stripped: Column, key: Column, path: Column) -> Column:
        is_navigation = key.endswith("_url") & ~key.isin(*FEATURE_LINKS)
        is_dropped_by_rule = (
            match_first_rule(rules, key, path_to_pattern(path)).action == "drop"
        )
        return parent_is_stripped | coalesce(
            is_dropped_by_rule, is_navigation | key.isin(*identifier_keys)
        )

    flattened = flatten_responses(
        responses, max_depth, InheritedAttribute(lit(False), is_stripped)
    )
    is_url_template = links.is_api_url(col("value"), api_prefix) & links.is_template(
        col("value")
    )
    return flattened.filter(~col("trail") & ~is_url_template).drop(
        "trail", "example_value"
    )
