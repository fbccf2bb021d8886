"""Check models for held-out accuracy, data leakage and agreement with NumPy."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, expr, lit

from forgepulse.features.events import WORK_TYPES
from forgepulse.features.table import Archive, build_feature_table
from forgepulse.models import effects, health, predictions, structure, training
from forgepulse.plans import features as feature_jobs
from forgepulse.plans import models as jobs
from forgepulse.runtime import materialize
from forgepulse.settings import AS_OF, FEATURE_ENDPOINTS
from forgepulse.sources.landing import LandingZone
from tests.support import assert_same_rows, load, get_single_row, collect_rows


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def features(spark, large_dir):
    return materialize(feature_jobs.repo_feature_table(spark, large_dir))


@pytest.fixture(scope="module")
def odd_features(spark, tricky_dir):
    return materialize(feature_jobs.repo_feature_table(spark, tricky_dir))


def to_pandas_by_repo(df):
    return df.toArrow().to_pandas().set_index("repo_id").sort_index()


def pairwise_auc(labels, scores):
    score_diffs = (
        scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def read_metrics(spark, model_dir):
    return {
        row["metric"]: row["value"]
        for row in collect_rows(training.read_report(spark, model_dir))
    }


def reference_feature_vectors(features_df):
    pdf = to_pandas_by_repo(features_df)[list(structure.VECTOR_FEATURES)].astype(float)
    log_columns = list(structure.LOG_FEATURES)
    pdf[log_columns] = np.log1p(pdf[log_columns].clip(lower=0))
    return ((pdf - pdf.mean()) / pdf.std(ddof=0).where(pdf.nunique() > 1)).fillna(0)


def test_archived_classifier_is_accurate_and_reusable(spark, features, tmp_path):
    scored = to_pandas_by_repo(predictions.archived_scores(features, str(tmp_path)))
    assert scored.archived.equals(to_pandas_by_repo(features).archived)
    assert scored.score.between(0, 1).all()
    assert np.ptp(scored.fold.value_counts()[[0, 1, 2, 3, 4]]) <= 1
    auc = pairwise_auc(scored.archived, scored.score)
    assert auc >= 0.85
    assert read_metrics(spark, str(tmp_path))["held_out_auc"] == pytest.approx(auc)

    unlabelled_df = features.drop("archived")
    rescored = to_pandas_by_repo(
        training.score_with_saved_model(
            unlabelled_df, training.CLASSIFIER, str(tmp_path)
        )
    )
    assert np.corrcoef(rescored.score, scored.score)[0, 1] > 0.95


def test_out_of_fold_scores_have_no_label_leakage(odd_features):
    before = to_pandas_by_repo(predictions.archived_scores(odd_features, None))
    in_fold = col("repo_id").isin(before.index[before.fold == 0].tolist())
    flipped_df = odd_features.withColumn(
        "archived", col("archived") != in_fold
    ).repartition(3)
    after = to_pandas_by_repo(predictions.archived_scores(flipped_df, None))
    assert after.fold.equals(before.fold)
    assert after.score[after.fold == 0].equals(before.score[before.fold == 0])
    assert not after.score.equals(before.score)


@pytest.mark.parametrize(
    "label", ["true", "CAST(NULL AS BOOLEAN)", "if(repo_id = 1, false, NULL)"]
)
def test_degenerate_labels_produce_valid_scores(odd_features, label):
    relabelled_df = odd_features.withColumn("archived", expr(label))
    scored = to_pandas_by_repo(predictions.archived_scores(relabelled_df, None))
    assert len(scored) == odd_features.count()
    assert scored.score.between(0, 1).all()


def test_dormancy_forecast_is_accurate(spark, large_dir):
    scored = to_pandas_by_repo(jobs.dormancy_forecast(spark, large_dir))
    cutoff = jobs.FORECAST_CUTOFF
    events = load(large_dir, "repo_events")
    work_events = [e for e in events if e["type"] in WORK_TYPES and e["created_at"]]
    active_before = {
        e["repo_id"]
        for e in work_events
        if max(e["created_at"], e["received_at"]) < cutoff
    }
    active_after = {
        e["repo_id"] for e in work_events if cutoff <= e["created_at"] < AS_OF
    }
    assert scored.went_dormant.to_dict() == {
        repo_id: repo_id not in active_after for repo_id in active_before
    }
    assert pairwise_auc(scored.went_dormant, scored.score) >= 0.75


def test_dormancy_predictors_are_point_in_time_correct(spark, tricky_dir):
    cutoff = jobs.FORECAST_CUTOFF
    source_dfs = [
        LandingZone(spark, tricky_dir).read(name)
        for name in ("repo_events", "repo_deployments")
    ]
    pre_cutoff_dfs = [
        df.where((df.created_at < cutoff) & (df.received_at < cutoff))
        for df in source_dfs
    ]
    assert_same_rows(
        predictions.dormancy_predictors(*source_dfs, cutoff),
        predictions.dormancy_predictors(*pre_cutoff_dfs, cutoff),
    )


def test_star_regression_explains_sufficient_variance(spark, features, tmp_path):
    scored = to_pandas_by_repo(predictions.expected_stars(features, str(tmp_path)))
    assert np.allclose(
        scored.log_stars,
        np.log1p(to_pandas_by_repo(features).stargazers_count.dropna()),
    )
    assert np.allclose(scored.residual, scored.log_stars - scored.predicted)
    mse = (scored.residual**2).mean()
    assert mse <= 0.55 * scored.log_stars.var(ddof=0)
    assert read_metrics(spark, str(tmp_path))["held_out_mse"] == pytest.approx(mse)


def test_archetype_clusters_are_compact_and_deterministic(spark, features, tmp_path):
    result = to_pandas_by_repo(structure.repo_archetypes(features, str(tmp_path)))
    vectors = reference_feature_vectors(features)
    centroids = vectors.groupby(result.cluster).mean()
    distances = np.linalg.norm(
        vectors.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4, 5]
    assert np.allclose(
        result.distance, distances[np.arange(len(result)), result.cluster]
    )
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.52 * (vectors.to_numpy() ** 2).sum()

    saved_clusters = collect_rows(spark.read.parquet(f"{tmp_path}/clusters"))
    assert {row["cluster"]: row["size"] for row in saved_clusters} == Counter(
        result.cluster
    )
    repartitioned_result = to_pandas_by_repo(
        structure.repo_archetypes(features.repartition(5), None)
    )
    assert repartitioned_result.cluster.equals(result.cluster)


def test_principal_components_match_numpy_svd(odd_features):
    _, singular_values, axes = np.linalg.svd(
        reference_feature_vectors(odd_features).to_numpy()
    )
    expected = [
        {
            "component": i + 1,
            "feature": feature,
            "loading": float(loading * np.sign(max(axes[i], key=abs))),
            "variance_share": float(
                singular_values[i] ** 2 / (singular_values**2).sum()
            ),
        }
        for i in range(3)
        for feature, loading in zip(structure.VECTOR_FEATURES, axes[i], strict=True)
    ]
    assert_same_rows(structure.feature_components(odd_features), expected)


def test_outlier_scores_ignore_zero_variance_directions(odd_features):
    rank_deficient_df = odd_features.withColumns(
        {"entropy": lit(0.1), "num_tags": col("num_events")}
    )
    vectors = reference_feature_vectors(rank_deficient_df).to_numpy()
    inverse_covariance = np.linalg.pinv(np.cov(vectors.T, ddof=0), rcond=1e-10)
    result = to_pandas_by_repo(structure.repo_outliers(rank_deficient_df, threshold=10))
    assert np.allclose(
        result.outlier_score, ((vectors @ inverse_covariance) * vectors).sum(axis=1)
    )
    assert result.outlier_score.mean() == pytest.approx(7)
    assert result.is_outlier.equals(result.outlier_score > 10)


def test_unsupervised_models_handle_single_repository(odd_features):
    single_repo_df = odd_features.where("repo_id = 1")
    assert structure.feature_components(single_repo_df).isEmpty()
    assert get_single_row(structure.repo_outliers(single_repo_df))["outlier_score"] == 0
    assert (
        get_single_row(structure.repo_archetypes(single_repo_df, None))["distance"] == 0
    )


def test_health_scores_are_bounded_and_graded(features):
    scores = to_pandas_by_repo(health.health_score(features))
    features_pdf = to_pandas_by_repo(features)
    assert scores.health_score.between(0, 100).all()
    assert scores.filter(like="_score").stack().between(0, 100).all()
    assert scores.sort_values("health_score").grade.is_monotonic_decreasing
    assert set(scores.grade) == set(health.GRADES)
    assert set(scores.grade[features_pdf.archived.eq(True)]) == {"F"}
    unarchived_scores = scores.health_score[features_pdf.archived.eq(False)]
    idle_days = features_pdf.days_since_push
    assert (
        unarchived_scores[idle_days < 30].mean()
        > unarchived_scores[idle_days > 365].mean() + 10
    )


def test_null_signals_do_not_add_to_health_score(spark):
    pillars = {"first": health.Pillar(3, ["a", "b"]), "second": health.Pillar(1, ["c"])}
    rows = [(1, 1.0, 0.5, 0.0), (2, 1.0, None, None), (3, None, None, None)]
    df = spark.createDataFrame(rows, "repo_id long, a double, b double, c double")
    df = df.withColumns({"archived": lit(None).cast("boolean"), "disabled": lit(False)})
    scores_df = health.health_score(df, pillars).orderBy("repo_id")
    assert scores_df.select(
        "health_score", "grade", "coverage", "best_case_score"
    ).collect() == [
        (56.25, "C", 1.0, 56.25),
        (37.5, "D", 0.375, 100.0),
        (None, None, 0.0, None),
    ]


def test_failed_endpoints_never_increase_health_score(spark, tricky_dir):
    archive = Archive.read(LandingZone(spark, tricky_dir))
    endpoint_col = explode(lit(list(FEATURE_ENDPOINTS))).alias("endpoint")
    failed_archive = replace(
        archive, failures=archive.repos.select("repo_id", endpoint_col)
    )
    feature_dfs = [
        build_feature_table(source, AS_OF) for source in (archive, failed_archive)
    ]
    before, after = (to_pandas_by_repo(health.health_score(df)) for df in feature_dfs)
    assert not (after.health_score > before.health_score).any()
    assert (after.health_score < before.health_score).any()


def test_indicator_effects_minimize_penalized_loss(features):
    effects_by_term = {
        row["term"]: row for row in collect_rows(effects.indicator_effects(features))
    }
    labels = to_pandas_by_repo(features).archived.dropna().astype(float)
    design_matrix = (
        reference_feature_vectors(features)
        .loc[labels.index]
        .assign(intercept=1)[list(effects_by_term)]
        .to_numpy()
    )
    coefficients = np.array([row["coefficient"] for row in effects_by_term.values()])
    penalty = np.diag([float(term != "intercept") for term in effects_by_term])
    probs = 1 / (1 + np.exp(-design_matrix @ coefficients))
    assert np.allclose(
        design_matrix.T @ (probs - labels) + penalty @ coefficients, 0, atol=1e-3
    )
    variances = np.linalg.inv(
        design_matrix.T * (probs * (1 - probs)) @ design_matrix + penalty
    ).diagonal()
    assert np.allclose(
        [row["std_error"] ** 2 for row in effects_by_term.values()], variances
    )
    assert {row["num_repos"] for row in effects_by_term.values()} == {len(labels)}
    assert effects.indicator_effects(features.where("archived")).isEmpty()


def test_model_trained_on_archive_is_accurate_on_crawled_repos(
    spark, large_dir, tmp_path
):
    scored = to_pandas_by_repo(
        jobs.score_crawled_repos(spark, large_dir, str(tmp_path))
    )
    assert scored.score.between(0, 1).all()
    auc = pairwise_auc(scored.archived, scored.score)
    assert auc >= 0.85
    assert read_metrics(spark, str(tmp_path))["held_out_auc"] == pytest.approx(auc)
