"""Default feature values for repositories that have no rows in a feature family's table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

FEATURE_DEFAULTS = {
    "num_contributors": 0,
    "total_contributions": 0,
    "is_monolingual": False,
    "num_tags": 0,
    "latest_tag_is_stable": False,
    "latest_tag_is_prerelease": False,
    "num_major_versions": 0,
    "num_minor_versions": 0,
    "num_events": 0,
    "num_unique_event_types": 0,
    "has_IssuesEvent": 0,
    "has_PullRequestEvent": 0,
    "has_IssueCommentEvent": 0,
    "num_deployments": 0,
    "has_deployments": 0,
    "num_unique_refs": 0,
}


def join_feature_families(
    df: DataFrame, *families: DataFrame, keys: Sequence[str] = ("repo_id",)
) -> DataFrame:
    """Left-join each feature family to `df`, filling in defaults for unmatched rows.

    For unmatched rows, counts default to 0, flags to false and all other features to null. Nulls
    produced by the family itself, such as a total that overflows bigint, are preserved.
    """
    for family in families:
        defaults = {
            name: expr(f"if(_has_row, {name}, {FEATURE_DEFAULTS[name]})")
            for name in family.columns
            if name in FEATURE_DEFAULTS
        }
        joined = df.join(family.withColumn("_has_row", lit(True)), list(keys), "left")
        df = joined.withColumns(defaults).drop("_has_row")
    return df
