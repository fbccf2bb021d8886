from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from forgepulse.llm import jobs, whitening
from forgepulse.llm.subspace import leading_eigenpairs
from tests.llm.corpora import documents, sorted_tuples, write_corpus

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0, None, 2.0],
    [nan, 0.0, 0.0],
    [0.0, -inf, 0.0],
    [1.0, 2.0],
]

SPECTRA = {
    "flat": np.linspace(53, 70, 64),
    "one dominant axis": np.append(np.linspace(50, 70, 199), 1e7),
    "decaying": 1 / np.arange(1, 301) ** 2,
    "low rank": np.append(np.zeros(95), [1, 2, 3, 4, 5]),
    "wide tie": np.append(np.linspace(0, 1, 60), np.full(60, 2.0)),
    "narrow cluster": np.append(np.linspace(0, 1, 60), 2 + 1e-7 * np.arange(60)),
    "zero": np.zeros(40),
    "few dimensions": np.array([3.0, 1.0]),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_subspace_iteration_converges_to_leading_eigenpairs(name):
    spectrum = SPECTRA[name]
    rotation = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(spectrum),) * 2)
    ).Q
    matrix = rotation * spectrum @ rotation.T
    eigenvalues, eigenvectors, residual, passes = leading_eigenpairs(
        matrix.dot, len(spectrum), 16
    )
    tolerance = 1e-12 * spectrum.max()
    assert eigenvalues == pytest.approx(np.sort(spectrum)[::-1][:16], abs=tolerance)
    assert matrix @ eigenvectors == pytest.approx(
        eigenvectors * eigenvalues, abs=tolerance
    )
    assert eigenvectors.T @ eigenvectors == pytest.approx(
        np.eye(len(eigenvalues)), abs=1e-13
    )
    assert residual <= 1e-13
    # Plain subspace iteration needs over 400 passes for the flat spectrum.
    assert name != "flat" or passes < 40


@pytest.mark.parametrize("scale", [1, 300, 0.37])
def test_whitened_vectors_have_identity_covariance_with_deep_tree_aggregation(
    spark, monkeypatch, scale
):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    matrix = 1e9 + scale * np.random.default_rng(2).integers(100, size=(300, 3)).astype(
        float
    )
    rows = list(enumerate([*INVALID_EMBEDDINGS, *matrix.tolist()]))
    vectors_df = documents(spark, rows, "vec_id long, embedding array<double>")
    whitener = whitening.fit_whitener(vectors_df, 5)
    variances = np.linalg.eigvalsh(np.cov(matrix.T, bias=True))
    assert whitener.variances == pytest.approx(variances[::-1])

    result_df = whitening.whiten(vectors_df.withColumn("whitened", lit(1)), whitener)
    assert result_df.columns == [*vectors_df.columns, "whitened"]
    actual = [row.whitened for row in result_df.orderBy("vec_id").collect()]
    assert actual[: len(INVALID_EMBEDDINGS)] == [None] * len(INVALID_EMBEDDINGS)
    whitened = np.array(actual[len(INVALID_EMBEDDINGS) :])
    assert whitened.T @ whitened / 300 == pytest.approx(np.eye(3), abs=1e-9)


@pytest.mark.parametrize(
    "vectors", [[], [[1.0, 2.0]] * 3, [[0.1, 2.0], [3.0, -0.7], [5.0, 1.0]]]
)
def test_saved_whitener_round_trips_exactly(spark, tmp_path, vectors):
    fitted = whitening.fit_whitener(
        documents(spark, list(enumerate(vectors)), EMBEDDINGS_SCHEMA), 2
    )
    path = str(tmp_path / "fit.json")
    whitening.save_whitener(spark, fitted, path)
    loaded = whitening.load_whitener(spark, path)
    assert all(
        np.array_equal(value, vars(loaded)[name])
        for name, value in vars(fitted).items()
    )
    with pytest.raises(FileExistsError):
        whitening.save_whitener(spark, fitted, path)


def test_whitens_streaming_dataframe_with_fitted_whitener(spark, tmp_path):
    whitener = whitening.Whitener(
        9, np.array([1.0, 2.0]), np.eye(2)[::-1], np.array([16.0, 4.0])
    )
    documents(spark, [(1, [5.0, -2.0]), (2, None)], EMBEDDINGS_SCHEMA).write.parquet(
        f"{tmp_path}/in"
    )
    stream_df = spark.readStream.schema(EMBEDDINGS_SCHEMA).parquet(f"{tmp_path}/in")
    writer = whitening.whiten(stream_df, whitener).writeStream.trigger(
        availableNow=True
    )
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    result_df = spark.read.parquet(f"{tmp_path}/out").select("vec_id", "whitened")
    assert dict(result_df.collect()) == {1: [-1.0, 2.0], 2: None}


def assert_equals_brute_force(result_df, rows, num_components):
    quantized = (
        np.floor(64 * np.array([vector for _, vector in rows], np.float32)).astype(int)
        + 10**6
    )
    distinct = np.unique(quantized, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    top_idx = np.argsort(-eigenvalues)[:num_components]
    whitened = (
        (quantized - distinct.mean(axis=0))
        @ eigenvectors[:, top_idx]
        / np.sqrt(eigenvalues[top_idx])
    )
    deviations = (
        (len(distinct) * quantized - distinct.sum(axis=0)).astype(object) ** 2
    ).sum(axis=1)

    table = result_df.orderBy("vec_id", "component").toArrow()
    actual = {
        name: table[name].to_numpy().reshape(len(rows), -1)
        for name in table.column_names
    }
    assert actual["vec_id"][:, 0].tolist() == [vec_id for vec_id, _ in rows]
    assert (actual["component"] == np.arange(1, num_components + 1)).all()
    assert (actual["n"] == len(distinct)).all() and (
        actual["identity_error"] < 1e-10
    ).all()
    assert actual["deviation"][:, 0].tolist() == deviations.tolist()
    assert actual["explained"][0] == pytest.approx(
        eigenvalues[top_idx] / eigenvalues.sum(), rel=1e-10
    )
    signs = np.sign((actual["whitened"] * whitened).sum(axis=0))
    assert np.abs(actual["whitened"] - whitened * signs).max() < 1e-8


def test_job_matches_full_eigendecomposition(spark, data_root):
    table = pq.read_table(data_root / "sf0.1/embeddings.parquet").sort_by("vec_id")
    rows = list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    assert_equals_brute_force(
        jobs.whitened_embeddings(spark, str(data_root / "sf0.1")), rows, 16
    )


def test_job_deduplicates_before_fitting_and_drops_zero_variance_components(
    spark, tmp_path
):
    coplanar_vectors = [[0.0, 1.0, 5.0], [2.0, -1.5, 5.0], [-3.0, 0.25, 5.0]] + [
        [7.0, 7.0, 5.0]
    ] * 50
    rows = list(enumerate(coplanar_vectors))
    invalid_rows = list(enumerate([*INVALID_EMBEDDINGS, [3e38, 0.0, 0.0]], 100))
    data_dir = write_corpus(
        tmp_path, embeddings=documents(spark, rows + invalid_rows, EMBEDDINGS_SCHEMA)
    )
    assert_equals_brute_force(jobs.whitened_embeddings(spark, data_dir), rows, 2)


def test_deviation_is_null_on_bigint_overflow(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        embeddings=documents(spark, [(1, [0.0]), (None, [1e9])], EMBEDDINGS_SCHEMA),
    )
    result_df = jobs.whitened_embeddings(spark, data_dir).select(
        "vec_id", "deviation", "whitened"
    )
    assert sorted_tuples(result_df.collect()) == [(1, None, -1.0), (None, None, 1.0)]


@pytest.mark.parametrize("vectors", [[], INVALID_EMBEDDINGS[:5], [[1.0, 2.0]] * 3])
def test_zero_variance_input_returns_no_components(spark, tmp_path, vectors):
    data_dir = write_corpus(
        tmp_path,
        embeddings=documents(spark, list(enumerate(vectors)), EMBEDDINGS_SCHEMA),
    )
    assert jobs.whitened_embeddings(spark, data_dir).collect() == []
