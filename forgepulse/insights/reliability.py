"""Feature reliability: bias from first-page-only crawls, and stability across snapshots."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, lag, lit

from forgepulse.features.table import (
    Archive,
    build_feature_table,
    get_numeric_feature_names,
)
from forgepulse.functions.columns import named_columns
from forgepulse.settings import PAGE_SIZE

# Differences up to this size are treated as floating-point noise.
TOLERANCE = 1e-9


def truncate_to_first_page(archive: Archive, page_size: int = PAGE_SIZE) -> Archive:
    """Simulate a crawl by truncating each paginated endpoint to its first page per repository."""

    def take_first_page(df: DataFrame, *order_by: Column) -> DataFrame:
        # Spark also applies a small rank limit before the shuffle, so long lists do not cause skew.
        row_number = F.row_number().over(
            Window.partitionBy("repo_id").orderBy(*order_by)
        )
        return (
            df.withColumn("place", row_number)
            .filter(col("place") <= page_size)
            .drop("place")
        )

    newest_first = desc("created_at")
    return replace(
        archive,
        contributors=take_first_page(archive.contributors, desc("contributions")),
        tags=take_first_page(archive.tags, asc("pos")),
        events=take_first_page(archive.events, newest_first, desc("event_id")),
        deployments=take_first_page(
            archive.deployments, newest_first, desc("deployment_id")
        ),
    )


def first_page_bias(
    archive: Archive, as_of: datetime, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Measure how each feature changes when only the first page of each endpoint is crawled.

    `before` is the value from the full archive. Features that barely change can be computed from
    a first-page crawl; the others need pagination.
    """
    truncated = truncate_to_first_page(archive, page_size)
    full_features = build_feature_table(archive, as_of)
    feature_names = get_numeric_feature_names(full_features)
    pairs = full_features.select(
        "repo_id", _to_double_array(feature_names).alias("before")
    ).join(
        build_feature_table(truncated, as_of).select(
            "repo_id", _to_double_array(feature_names).alias("after")
        ),
        "repo_id",
    )
    return _compare_features(pairs, feature_names, keys=[])


def feature_stability(snapshots: DataFrame) -> DataFrame:
    """Measure the change since the previous snapshot, per feature and `as_of` date.

    A high correlation indicates a stable feature, and a shift in the mean indicates drift.
    """
    feature_names = get_numeric_feature_names(snapshots)
    previous = lag("after").over(Window.partitionBy("repo_id").orderBy("as_of"))
    current = snapshots.select(
        "repo_id", "as_of", _to_double_array(feature_names).alias("after")
    )
    return _compare_features(
        current.withColumn("before", previous), feature_names, keys=["as_of"]
    )


def _to_double_array(columns: Sequence[str]) -> Column:
    return expr("array(" + ", ".join(f"double({column})" for column in columns) + ")")


def _compare_features(
    pairs: DataFrame, feature_names: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compare the `before` and `after` arrays by feature, over rows that have both values."""
    has_variance = "min(before) < max(before) AND min(after) < max(after)"
    correlation = "covar_pop(before, after) / (stddev_pop(before) * stddev_pop(after))"
    return (
        pairs.withColumn("feature", lit(list(feature_names)))
        .selectExpr(*keys, "inline(arrays_zip(feature, before, after))")
        .dropna()
        .groupBy("feature", *keys)
        .agg(
            *named_columns(
                num_repos="count(*)",
                num_changed=f"count_if(abs(after - before) > {TOLERANCE})",
                mean_before="avg(before)",
                mean_after="avg(after)",
                mean_absolute_change="avg(abs(after - before))",
                correlation=f"if({has_variance}, {correlation}, NULL)",
            )
        )
    )
