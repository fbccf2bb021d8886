"""The wide feature table, which joins all feature families into one row per repository."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame

from forgepulse.features.contributors import contributor_features
from forgepulse.features.defaults import join_feature_families
from forgepulse.features.deployments import deployment_features
from forgepulse.features.events import event_features
from forgepulse.features.languages import language_features
from forgepulse.features.root import root_features, subscribers_to_stars_ratio
from forgepulse.features.tags import tag_features
from forgepulse.functions.columns import named_columns
from forgepulse.settings import FEATURE_ENDPOINTS
from forgepulse.sources.landing import LandingZone

NUMERIC_TYPES = ("bigint", "int", "double")


@dataclass(frozen=True)
class Archive:
    """Typed repository tables. `failures` lists the (repo_id, endpoint) pairs never fully fetched."""

    repos: DataFrame
    contributors: DataFrame
    languages: DataFrame
    tags: DataFrame
    events: DataFrame
    deployments: DataFrame
    failures: DataFrame

    @classmethod
    def read(cls, landing_zone: LandingZone) -> Self:
        """Load the archive from the landing zone."""
        endpoint_tables = {
            name: landing_zone.read(f"repo_{name}") for name in FEATURE_ENDPOINTS
        }
        return cls(
            repos=landing_zone.read("repos"),
            failures=landing_zone.read("endpoint_failures"),
            **endpoint_tables,
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return all seven tables, keyed by the table names that `read` uses."""
        endpoint_tables = {
            f"repo_{name}": getattr(self, name) for name in FEATURE_ENDPOINTS
        }
        return {
            "repos": self.repos,
            **endpoint_tables,
            "endpoint_failures": self.failures,
        }


def build_feature_families(archive: Archive, as_of: datetime) -> dict[str, DataFrame]:
    """Map each endpoint to a DataFrame of `repo_id` and features for the repositories it has rows for."""
    return {
        "contributors": contributor_features(archive.contributors),
        "languages": language_features(archive.languages),
        "tags": tag_features(archive.tags),
        "events": event_features(archive.events),
        "deployments": deployment_features(archive.deployments, as_of),
    }


def build_feature_table(archive: Archive, as_of: datetime) -> DataFrame:
    """Build a table of counts, ratios and entropies per repository, with no URLs or account names.

    If an endpoint failed, all features in its family are null, so missing data is not mistaken
    for zero. Each family is aggregated to one row per repository before the joins.
    """
    families = build_feature_families(archive, as_of)
    failure_flags = archive.failures.groupBy("repo_id").agg(
        *named_columns(
            **{f"{name}_failed": f"bool_or(endpoint = '{name}')" for name in families}
        )
    )
    root = root_features(archive.repos, as_of)
    joined = join_feature_families(
        root.join(failure_flags, "repo_id", "left"), *families.values()
    )
    feature_exprs = {
        name: f"if({endpoint}_failed, NULL, {name})"
        for endpoint, family in families.items()
        for name in family.columns[1:]
    }
    return joined.select(
        *root.columns, *named_columns(**feature_exprs), subscribers_to_stars_ratio()
    )


def get_numeric_feature_names(
    table: DataFrame, *, with_flags: bool = True
) -> list[str]:
    """Return the names of the numeric feature columns, including boolean ones if `with_flags` is set."""
    types = (*NUMERIC_TYPES, "boolean") if with_flags else NUMERIC_TYPES
    return [
        name
        for name, sql_type in table.dtypes
        if sql_type in types and name != "repo_id"
    ]


def unpivot_features(
    table: DataFrame, feature_names: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per repository and feature, with `id_columns`, `feature` and a double `value`."""
    structs_sql = ", ".join(
        f"struct('{name}' AS feature, double({name}) AS value)"
        for name in feature_names
    )
    return table.selectExpr(*id_columns, f"inline(array({structs_sql}))")


def diff_features(old: DataFrame, new: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Return each (repo_id, feature) that changed to or from null, or by more than `tolerance`.

    Flags are compared as 0 and 1. A repository missing from one table is treated as all null there.
    """
    feature_names = get_numeric_feature_names(new)
    values_sql = "array(" + ", ".join(f"double({name})" for name in feature_names) + ")"
    names_sql = "array(" + ", ".join(f"'{name}'" for name in feature_names) + ")"
    exceeds_tolerance = f"abs(new_value - old_value) > {tolerance}"
    return (
        old.selectExpr("repo_id", f"{values_sql} AS old_value")
        .join(
            new.selectExpr("repo_id", f"{values_sql} AS new_value"), "repo_id", "full"
        )
        .selectExpr("*", f"{names_sql} AS feature")
        .selectExpr("repo_id", "inline(arrays_zip(feature, old_value, new_value))")
        .filter(f"isnull(old_value) <> isnull(new_value) OR {exceeds_tolerance}")
    )
