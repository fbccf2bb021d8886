"""Estimate each main indicator's association with being archived, controlling for the others."""

import numpy as np
from pyspark.sql import DataFrame

from forgepulse.models.structure import VECTOR_FEATURES, standardized_vectors
from forgepulse.runtime import cached, materialize, measure
from forgepulse.sources.literals import literal_table

TERMS = ("intercept", *VECTOR_FEATURES)
TOLERANCE = 1e-7


def indicator_effects(features: DataFrame) -> DataFrame:
    """Return logistic regression coefficients and standard errors for the standardized features.

    An L2 penalty (half the sum of squared weights) is added to the negative log-likelihood to keep
    the estimates finite. The result is empty unless both classes of `archived` are present.
    """
    features = materialize(features.select("repo_id", "archived", *VECTOR_FEATURES))
    labels = features.selectExpr(
        "repo_id", "double(archived) AS label", "1D AS intercept"
    ).dropna()
    with cached(standardized_vectors(features).join(labels, "repo_id")) as examples:
        num_repos, has_both_classes = measure(
            examples, n="count(*)", varies="min(label) < max(label)"
        )
        rows = (
            zip(
                TERMS,
                [num_repos] * len(TERMS),
                *_fit_logistic_regression(examples),
                strict=True,
            )
            if has_both_classes
            else []
        )
    schema = "term string, num_repos bigint, coefficient double, std_error double"
    return literal_table(features.sparkSession, rows, schema)


def _fit_logistic_regression(examples: DataFrame) -> tuple[list[float], list[float]]:
    """Fit by Newton's method with step halving, using one pass over the data per iteration."""
    coefficients = step = np.zeros(len(TERMS))
    best_loss = np.inf
    while True:
        loss, gradient, hessian = _evaluate_objective(examples, coefficients - step)
        if loss <= best_loss:
            coefficients = coefficients - step
            best_loss = loss
            step = np.linalg.solve(hessian, gradient)
        else:
            step = step / 2
        if np.abs(step).max() < TOLERANCE:
            return (
                coefficients.tolist(),
                np.sqrt(np.linalg.inv(hessian).diagonal()).tolist(),
            )


def _evaluate_objective(
    examples: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    margin = " + ".join(
        f"{term} * {weight}D" for term, weight in zip(TERMS, weights, strict=True)
    )
    predictions = examples.selectExpr("*", f"{margin} AS z").selectExpr(
        "*", "1 / (1 + exp(-z)) AS p"
    )
    gradient_exprs = ", ".join(f"sum((p - label) * {term})" for term in TERMS)
    hessian_exprs = ", ".join(
        f"sum(p * (1 - p) * ({a} * {b}))" for a in TERMS for b in TERMS
    )
    sums = measure(
        predictions,
        loss="sum(greatest(z, 0) + log1p(exp(-abs(z))) - label * z)",
        gradient=f"array({gradient_exprs})",
        curvature=f"array({hessian_exprs})",
    )
    penalty = np.diag([float(term != "intercept") for term in TERMS])
    hessian = np.reshape(sums.curvature, penalty.shape) + penalty
    return (
        sums.loss + weights @ penalty @ weights / 2,
        sums.gradient + penalty @ weights,
        hessian,
    )
