"""Deployment features: whether a repository deploys, from which refs, and how recently.

Like the event features, these are derived from additive partial aggregates, here counts per ref.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from forgepulse.functions import times, versions
from forgepulse.functions.columns import named_columns


def count_by_ref(
    deployments: DataFrame, keys: Sequence[str] = ("repo_id",)
) -> DataFrame:
    """Return the row count `n` and latest timestamp `last_at` for each key and ref."""
    return deployments.groupBy(*keys, "ref").agg(
        *named_columns(n="count(*)", last_at="max(created_at)")
    )


def merge_ref_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial aggregates from `count_by_ref` by key and ref."""
    return counts.groupBy(*keys, "ref").agg(
        *named_columns(n="sum(n)", last_at="max(last_at)")
    )


def time_invariant_features(
    counts: DataFrame, keys: Sequence[str] = ("repo_id",)
) -> DataFrame:
    """Compute the date-independent features per key, plus `last_deployed_at` for deriving recency."""
    tag_deployment_count = F.sum(
        when(versions.is_version_like("ref"), col("n")).otherwise(0)
    )
    return counts.groupBy(*keys).agg(
        *named_columns(
            num_deployments="sum(n)",
            has_deployments="1",
            num_unique_refs="count(ref)",
            tag_based_deployment_ratio=tag_deployment_count / F.sum("n"),
            last_deployed_at="max(last_at)",
        )
    )


def with_recency(features: DataFrame, as_of: Column) -> DataFrame:
    """Replace `last_deployed_at` with the number of whole days from it to the `as_of` timestamp."""
    recency_days = times.whole_units_between("last_deployed_at", as_of, times.DAY)
    return features.withColumn("deployment_recency_days", recency_days).drop(
        "last_deployed_at"
    )


def features_from_ref_counts(
    counts: DataFrame, as_of: Column, keys: Sequence[str] = ("repo_id",)
) -> DataFrame:
    """Compute deployment features per key, with recency relative to the `as_of` timestamp."""
    return with_recency(time_invariant_features(counts, keys), as_of)


def deployment_features(deployments: DataFrame, as_of: datetime) -> DataFrame:
    """Return one feature row per repository with deployments. The input is not deduplicated."""
    return features_from_ref_counts(
        count_by_ref(deployments), times.timestamp_literal(as_of)
    )
