"""Feature screening for modelling: distributions, correlations and predictive power."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx

from forgepulse.features.table import unpivot_features, get_numeric_feature_names
from forgepulse.functions.columns import named_columns
from forgepulse.operators.lookup import salted_lookup
from forgepulse.operators.ranks import (
    magnitude_band,
    add_running_totals,
    compute_value_ranks,
)
from forgepulse.runtime import materialize
from forgepulse.sources.literals import single_column_table

# The main features of each family.
MAIN_FEATURES = (
    "stargazers_count",
    "forks_count",
    "open_issues_count",
    "days_since_push",
    "num_contributors",
    "top1_contribution_share",
    "primary_language_ratio",
    "num_tags",
    "num_events",
    "dominant_event_ratio",
    "num_deployments",
)

PERCENTILES = (5, 25, 50, 75, 95, 99)

# Values are rounded to this many decimals so that floating-point noise does not break ties.
TIE_DECIMALS = 9


def feature_profile(features: DataFrame) -> DataFrame:
    """Compute null counts and summary statistics for every numeric or boolean feature."""
    spark = features.sparkSession
    feature_names = get_numeric_feature_names(features)
    profile = (
        unpivot_features(features, feature_names)
        .groupBy("feature")
        .agg(
            *named_columns(
                num_filled="count(value)",
                num_missing="count_if(value IS NULL)",
                min_value="min(value)",
                max_value="max(value)",
                mean_value="avg(value)",
                stddev_value="stddev_samp(value)",
            )
        )
    )
    all_features = single_column_table(spark, "feature", feature_names)
    return all_features.join(profile, "feature", "left").fillna(
        0, ["num_filled", "num_missing"]
    )


def approx_feature_quantiles(
    features: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of every numeric feature, with a rank error of about 1/`accuracy`."""
    estimates = percentile_approx(
        "value", [percent / 100 for percent in percentiles], accuracy
    )
    return (
        unpivot_features(
            features, get_numeric_feature_names(features, with_flags=False)
        )
        .filter("value IS NOT NULL")
        .groupBy("feature")
        .agg(
            *named_columns(
                num_values="count(*)",
                percent=lit(list(percentiles)),
                estimate=estimates,
            )
        )
        .selectExpr("feature", "num_values", "inline(arrays_zip(percent, estimate))")
        .select("feature", "percent", "num_values", "estimate")
    )


def feature_correlations(
    features: DataFrame, feature_names: Sequence[str] = MAIN_FEATURES
) -> DataFrame:
    """Compute exact Spearman correlations over repositories that have all the given features."""
    complete_rows = materialize(features.select("repo_id", *feature_names).dropna())
    values = unpivot_features(complete_rows, feature_names, ["repo_id"])
    # Ties share their average rank. Ranks are centred, which makes their mean exactly 0.
    ranks = compute_value_ranks(values, ["feature"], "value").selectExpr(
        "feature", "value", "n_before + (n - n_total) / 2 AS centred"
    )
    repo_ranks = (
        salted_lookup(values, ranks, ["feature", "value"], spread_by=["repo_id"])
        .groupBy("repo_id")
        .agg(
            *named_columns(
                **{
                    name: f"max(centred) FILTER (WHERE feature = '{name}')"
                    for name in feature_names
                }
            )
        )
    )
    pair_exprs = ", ".join(
        f"""struct('{a}' AS feature_a, '{b}' AS feature_b, count(*) AS num_repos,
                   try_divide(sum({a} * {b}), sqrt(sum({a} * {a}) * sum({b} * {b}))) AS spearman)"""
        for a, b in combinations(sorted(feature_names), 2)
    )
    return repo_ranks.agg(*named_columns(pairs=f"array({pair_exprs})")).selectExpr(
        "inline(pairs)"
    )


def compute_feature_auc(
    features: DataFrame, feature_names: Sequence[str], label_col: str
) -> DataFrame:
    """Compute the univariate ROC AUC of each feature against the boolean `label_col`.

    Returns the size and mean of both classes, and the exact `auc`: the share of (positive, negative)
    pairs in which the positive row has the larger value, with ties counting as half. Pairs are
    counted from ranks to avoid a cross join.
    """
    histogram = materialize(
        unpivot_features(features, feature_names, [f"{label_col} AS label"])
        .dropna()
        .groupBy("feature", F.round("value", TIE_DECIMALS).alias("level"))
        .agg(
            *named_columns(
                positives="count_if(label)",
                negatives="count_if(NOT label)",
                positive_sum="sum(value) FILTER (WHERE label)",
                negative_sum="sum(value) FILTER (WHERE NOT label)",
            )
        )
    )
    u_statistic = "sum(positives * (negatives_before + negatives / 2))"
    metrics = (
        add_running_totals(
            histogram, ["feature"], magnitude_band("level"), ["level"], ["negatives"]
        )
        .groupBy("feature")
        .agg(
            *named_columns(
                num_true="sum(positives)",
                num_false="sum(negatives)",
                mean_true="try_divide(sum(positive_sum), sum(positives))",
                mean_false="try_divide(sum(negative_sum), sum(negatives))",
                auc=f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives))",
            )
        )
    )
    all_features = single_column_table(features.sparkSession, "feature", feature_names)
    return all_features.join(metrics, "feature", "left").fillna(
        0, ["num_true", "num_false"]
    )


def indicator_screening(features: DataFrame) -> DataFrame:
    """Compute each feature's AUC for archived versus active repositories; 0.5 means no signal."""
    feature_names = [
        name for name in get_numeric_feature_names(features) if name != "archived"
    ]
    return compute_feature_auc(features, feature_names, "archived").toDF(
        "feature", "num_archived", "num_active", "mean_archived", "mean_active", "auc"
    )
