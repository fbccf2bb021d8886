"""PCA-whiten embeddings: centre them, project onto the principal axes, and scale to unit variance.

The covariance matrix is never formed. Vectors are packed into blocks and materialized once. Each
pass multiplies the centred blocks by a thin matrix and tree-aggregates the partial sums. Only
matrices of size dimension x subspace width cross the network, regardless of the row count.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    size,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zip_with,
)

from forgepulse.functions.columns import named_columns
from forgepulse.llm import arrays
from forgepulse.llm.subspace import leading_eigenpairs
from forgepulse.runtime import materialize
from forgepulse.sources import files

# Blocks are sized to fit in the CPU cache and to keep Spark's batches of blocks small.
BLOCK_ENTRIES = 1 << 14
FAN_IN = 64

# Components with less than this fraction of the largest variance are treated as rounding noise.
MIN_VARIANCE_RATIO = 1e-11

_BLOCK_SCHEMA = "dimension int, n bigint, origin double, dtype string, entries binary"


@dataclass(frozen=True)
class Whitener:
    """A PCA whitening model fitted on `count` vectors.

    The columns of `axes` are the principal axes, in descending order of `variances`.
    `identity_error` is the largest measured absolute difference between the whitened covariance
    and the identity matrix. `residual` and `passes` are diagnostics from the subspace iteration.
    """

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0
    residual: float = 0.0
    passes: int = 0

    def transform(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten the rows of a matrix."""
        return (vectors - self.mean) @ (self.axes / np.sqrt(self.variances))


def fit_whitener(
    rows: DataFrame, num_components: int, column: str = "embedding"
) -> Whitener:
    """Fit the top principal components of `column`, using the population covariance (divisor n).

    Vectors are skipped if they are null or empty, contain a null or non-finite value, or differ
    from the most common length (the longest on a tie). Duplicates are included. Zero-variance
    components cannot be scaled, so there may be fewer than `num_components`, and none for empty
    input. Components with equal variance have an arbitrary rotation. Other columns are ignored.
    """
    if num_components < 1:
        raise ValueError("num_components must be positive")
    packed = materialize(
        rows.select(_as_doubles(column)).mapInArrow(_pack_blocks, _BLOCK_SCHEMA)
    )
    dimension_counts = packed.groupBy("dimension").agg(*named_columns(n="sum(n)"))
    dimension, count = dimension_counts.orderBy(
        desc("n"), desc("dimension")
    ).first() or (0, 0)
    if not count:
        return Whitener(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0))

    blocks = _VectorBlocks(packed.filter(col("dimension") == dimension), count)
    mean = blocks.average(lambda x: x.sum(axis=0), np.zeros(dimension))

    def multiply_by_covariance(basis: np.ndarray) -> np.ndarray:
        return blocks.average(lambda x: x.T @ (x @ basis), mean).reshape(basis.shape)

    eigenpairs = leading_eigenpairs(multiply_by_covariance, dimension, num_components)
    has_variance = eigenpairs.values > MIN_VARIANCE_RATIO * eigenpairs.values[0]
    axes = eigenpairs.vectors[:, has_variance]
    variances = eigenpairs.values[has_variance]

    def compute_moments(centred: np.ndarray) -> np.ndarray:
        whitened = centred @ (axes / np.sqrt(variances))
        return np.append(whitened.T @ whitened, np.vdot(centred, centred))

    *covariances, total_variance = blocks.average(compute_moments, mean).tolist()
    error = float(np.abs(covariances - np.eye(len(variances)).ravel()).max(initial=0))
    return Whitener(
        count,
        mean,
        axes,
        variances,
        total_variance,
        error,
        eigenpairs.residual,
        eigenpairs.passes,
    )


def save_whitener(spark: SparkSession, whitener: Whitener, path: str) -> None:
    """Save a fitted model to a new JSON file without loss of precision.

    Refitting may flip or rotate the axes, so vectors are only comparable under the same model.
    """
    fields = {
        name: np.asarray(value).tolist() for name, value in vars(whitener).items()
    }
    files.write_text(spark, path, json.dumps(fields))


def load_whitener(spark: SparkSession, path: str) -> Whitener:
    """Load a model written by `save_whitener`, to `whiten` new batch or streaming data."""
    fields = json.loads(files.read_text(spark, path))
    mean, axes, variances = (
        np.array(fields.pop(x), float) for x in ("mean", "axes", "variances")
    )
    axes = axes.reshape(len(mean), len(variances))
    return Whitener(mean=mean, axes=axes, variances=variances, **fields)


def whiten(rows: DataFrame, whitener: Whitener, column: str = "embedding") -> DataFrame:
    """Add or replace `whitened`, an array column with one value per principal component.

    It is null for vectors that `fit_whitener` would skip. Rows are transformed independently, so
    duplicate rows get equal results and empty input produces empty output.
    """
    dimension, num_components = whitener.axes.shape

    def transform(vectors: pa.Array) -> pa.Array:
        is_valid, matrix = _to_matrix(vectors, dimension)
        offsets = arrays.lengths_to_offsets(is_valid * num_components)
        values = whitener.transform(matrix).ravel()
        return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~is_valid))

    whitened = arrow_udf(transform, "array<double>")(_as_doubles(column))
    # Wrapping the UDF in explode stops Spark from re-evaluating it for a filter on its result.
    return rows.withColumn("whitened", explode(array(whitened)))


def quantize(column: str, scale: int, origin: int) -> Column:
    """Quantize each vector element to `floor(scale * x) + origin`, so that sums are exact.

    Returns null unless all elements are finite and scale to well within the bigint range.
    """
    in_range = f"forall(`{column}`, c -> abs(double(c)) < {2**62 // scale}D)"
    quantized = f"transform(`{column}`, c -> floor({scale} * double(c)) + {origin})"
    return expr(f"if({in_range}, {quantized}, NULL)")


def exact_squared_deviation(
    training_df: DataFrame, whitener: Whitener, column: str
) -> Column:
    """Return an integer vector's squared distance from the `training_df` mean, times n squared.

    The result is an exact integer with no rounding error, or null on bigint overflow.
    """
    vectors = training_df.filter(size(column) == len(whitener.mean))
    by_dimension = vectors.select(posexplode(column)).groupBy("pos").agg(try_sum("col"))
    sums = lit([total for _, total in sorted(by_dimension.collect())]).cast(
        "array<bigint>"
    )
    n = lit(whitener.count)
    deviations = zip_with(
        column, sums, lambda x, total: try_subtract(try_multiply(n, x), total)
    )
    return aggregate(
        deviations, expr("0L"), lambda acc, x: try_add(acc, try_multiply(x, x))
    )


@dataclass(frozen=True)
class _VectorBlocks:
    """Materialized blocks holding `count` vectors of the same dimension."""

    rows: DataFrame
    count: int

    @cached_property
    def num_tasks(self) -> int:
        return self.rows.rdd.getNumPartitions()

    def average(
        self, block_fn: Callable[[np.ndarray], np.ndarray], mean: np.ndarray
    ) -> np.ndarray:
        """Return the flattened sum of `block_fn(block - mean)` divided by `count`, in one pass."""

        def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = (block for batch in batches for block in batch.to_struct_array())
            return _sum_partials(
                block_fn(_centre_block(block.as_py(), mean)) for block in blocks
            )

        def merge_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = (total for batch in batches for total in batch["total"])
            return _sum_partials(np.frombuffer(total.as_py()) for total in totals)

        totals, num_partitions = (
            self.rows.mapInArrow(sum_blocks, "total binary"),
            self.num_tasks,
        )
        while num_partitions > FAN_IN:
            num_partitions = ceil(num_partitions / FAN_IN)
            totals = totals.repartition(num_partitions).mapInArrow(
                merge_totals, "total binary"
            )
        return sum(np.frombuffer(row.total) for row in totals.collect()) / self.count


def _sum_partials(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    if (first := next(parts, None)) is not None:
        yield pa.record_batch({"total": [sum(parts, first).tobytes()]})


def _as_doubles(column: str) -> Column:
    return col(column).cast("array<double>")


def _to_matrix(vectors: pa.Array, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the finite vectors of length `dimension`, and a matrix with them as rows."""
    is_valid = vectors.value_lengths().fill_null(0).to_numpy() == (dimension or -1)
    entries = vectors.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    matrix = entries.reshape(is_valid.sum(), dimension)
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[is_valid] = is_finite
    return is_valid, matrix[is_finite]


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (vectors,) in batches:
        for dimension in set(vectors.value_lengths().unique().to_pylist()) - {None, 0}:
            matrix, block_rows = _to_matrix(vectors, dimension)[1], ceil(
                BLOCK_ENTRIES / dimension
            )
            blocks = [
                _encode_block(matrix[i : i + block_rows])
                for i in range(0, len(matrix), block_rows)
            ]
            if blocks:
                yield pa.RecordBatch.from_pylist(blocks)


def _encode_block(matrix: np.ndarray) -> dict:
    """Encode a block in the smallest lossless dtype, since every pass reads it."""
    min_value = matrix.min()
    with np.errstate(invalid="ignore", over="ignore"):
        for dtype, origin in (
            ("u1", min_value),
            ("<u2", min_value),
            ("<f4", 0.0),
            ("<f8", 0.0),
        ):
            entries = (matrix - origin).astype(dtype)
            if np.array_equal(entries.astype(float) + origin, matrix):
                break
    shape = {"dimension": np.int32(matrix.shape[1]), "n": len(matrix)}
    return {**shape, "origin": origin, "dtype": dtype, "entries": entries.tobytes()}


def _centre_block(block: dict, mean: np.ndarray) -> np.ndarray:
    entries = np.frombuffer(block["entries"], block["dtype"]).reshape(block["n"], -1)
    return entries - (mean - block["origin"])
