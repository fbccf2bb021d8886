"""Unsupervised analysis of the feature table: k-means clustering, PCA and outlier detection.

All three use the same standardized vectors. Spark aggregates them into moments or cluster
centroids; NumPy only handles small matrices with one row per feature.
"""

import logging
import math
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, lit

from forgepulse.functions.columns import named_columns
from forgepulse.runtime import cached, run_in_parallel, materialize, measure
from forgepulse.sources.exports import publish
from forgepulse.sources.literals import literal_table

log = logging.getLogger(__name__)

# Heavy-tailed features are transformed with ln(1 + x); the others stay on a linear scale.
LOG_FEATURES = (
    "stargazers_count",
    "days_since_push",
    "num_contributors",
    "num_tags",
    "num_events",
    "num_deployments",
)
LINEAR_FEATURES = ("contribution_gini", "entropy", "event_type_entropy")
VECTOR_FEATURES = LOG_FEATURES + LINEAR_FEATURES

# The 99.9th percentile of the chi-squared distribution with nine degrees of freedom.
OUTLIER_THRESHOLD = 27.88

# Variance below this threshold is treated as floating-point noise.
MIN_VARIANCE = 1e-10

KMEANS_SEEDS = (1, 2, 3)
KMEANS_STEPS = 300
DISTANCE_DECIMALS = 10


def standardized_vectors(features: DataFrame) -> DataFrame:
    """Scale `VECTOR_FEATURES` to zero mean and unit variance. Nulls and constant features become 0."""
    log_exprs = {name: f"log1p(if({name} < 0, 0, {name}))" for name in LOG_FEATURES}
    unscaled = materialize(
        features.select("repo_id", *named_columns(**log_exprs), *LINEAR_FEATURES)
    )
    moments_template = "array(avg({0}), if(min({0}) < max({0}), stddev_pop({0}), 0))"
    moments = measure(
        unscaled, **{name: moments_template.format(name) for name in VECTOR_FEATURES}
    )
    scaled_exprs = {}
    for name in VECTOR_FEATURES:
        mean, stddev = moments[name]
        scaled_exprs[name] = (
            f"coalesce(({name} - {mean}D) / {stddev}D, 0)" if stddev else "0D"
        )
    return unscaled.select("repo_id", *named_columns(**scaled_exprs))


def principal_axes(vectors: DataFrame) -> list[tuple[float, np.ndarray]]:
    """Return the (variance, unit axis) pairs of centred vectors, in descending order of variance.

    Each axis is oriented so that its largest-magnitude entry is positive.
    """
    covariance_exprs = ", ".join(
        f"coalesce(avg({a} * {b}), 0)" for a in VECTOR_FEATURES for b in VECTOR_FEATURES
    )
    covariance = np.reshape(
        vectors.selectExpr(f"array({covariance_exprs})").first()[0],
        (len(VECTOR_FEATURES), -1),
    )
    variances, axes = np.linalg.eigh(covariance)
    return [
        (max(float(variance), 0.0), axis * np.sign(axis[np.abs(axis).argmax()]))
        for variance, axis in zip(variances[::-1], axes.T[::-1], strict=True)
    ]


def feature_components(features: DataFrame, num_components: int = 3) -> DataFrame:
    """Return feature loadings on the top principal components, or no rows if there is no variance."""
    axes = principal_axes(standardized_vectors(features))
    total_variance = sum(variance for variance, _ in axes)
    loadings = [
        (component, name, float(loading), variance / total_variance)
        for component, (variance, axis) in enumerate(axes[:num_components], start=1)
        for name, loading in zip(VECTOR_FEATURES, axis, strict=True)
        if total_variance > MIN_VARIANCE
    ]
    schema = "component int, feature string, loading double, variance_share double"
    return literal_table(features.sparkSession, loadings, schema)


def repo_outliers(
    features: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Compute each repository's squared Mahalanobis distance from the mean and flag outliers."""
    vectors = standardized_vectors(features)
    terms = ["0D"]
    for variance, axis in principal_axes(vectors):
        if variance > MIN_VARIANCE:
            projection = " + ".join(
                f"{name} * {w}D" for name, w in zip(VECTOR_FEATURES, axis, strict=True)
            )
            terms.append(f"pow({projection}, 2) / {variance}D")
    scores = vectors.select("repo_id", *named_columns(outlier_score=" + ".join(terms)))
    return scores.withColumn("is_outlier", col("outlier_score") > threshold)


def repo_archetypes(
    features: DataFrame, folder: str | None, num_clusters: int = 6
) -> DataFrame:
    """Return each repository's k-means `cluster` and its `distance` from the cluster centroid.

    Cluster sizes and centroids are saved in `folder` as the `clusters` table.
    """
    assignments = _assign_clusters(standardized_vectors(features), num_clusters)
    centroid_exprs = {f"mean_{name}": f"avg({name})" for name in VECTOR_FEATURES}
    summary = assignments.groupBy("cluster").agg(
        *named_columns(size="count(*)", **centroid_exprs)
    )
    clusters = publish(folder, clusters=summary).read("clusters")
    squared_distance = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in VECTOR_FEATURES
    )
    # Safe to broadcast: the table has only one row per cluster.
    return assignments.join(broadcast(clusters), "cluster").selectExpr(
        "repo_id",
        "cluster",
        f"round(sqrt({squared_distance}), {DISTANCE_DECIMALS}) AS distance",
    )


def _assign_clusters(vectors: DataFrame, num_clusters: int) -> DataFrame:
    is_nonzero = " OR ".join(f"{name} <> 0" for name in VECTOR_FEATURES)
    num_rows, has_variance = measure(
        vectors, rows="count(*)", differ=f"bool_or({is_nonzero})"
    )
    if not has_variance:
        return vectors.withColumn("cluster", lit(0))
    # K-means initialization depends on partitioning and row order, so both must be deterministic.
    num_partitions = max(2, math.isqrt(num_rows) // 16)
    ordered = vectors.repartition(num_partitions, "repo_id").sortWithinPartitions(
        "repo_id"
    )
    with cached(
        ordered.withColumn("features", array_to_vector(array(*VECTOR_FEATURES)))
    ) as points:

        def fit(seed: int) -> KMeansModel:
            kmeans = KMeans(
                k=num_clusters, maxIter=KMEANS_STEPS, predictionCol="cluster"
            )
            return kmeans.setSeed(seed).fit(points)

        # Compare costs in single precision so floating-point noise cannot break ties between seeds.
        models = run_in_parallel(
            points.sparkSession, [partial(fit, seed) for seed in KMEANS_SEEDS]
        )
        best_model = min(
            models, key=lambda model: np.float32(model.summary.trainingCost)
        )
        if best_model.summary.numIter == KMEANS_STEPS:
            log.warning("k-means had not converged after %d steps", KMEANS_STEPS)
        return materialize(best_model.transform(points).drop("features"))
