"""Model training and k-fold cross-validation with an out-of-fold score for every repository."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    lit,
    reduce,
    shiftright,
    when,
    xxhash64,
    zip_with,
)

from forgepulse.functions.columns import named_columns
from forgepulse.insights.screening import compute_feature_auc
from forgepulse.operators.ranks import add_row_numbers
from forgepulse.runtime import cached, run_in_parallel, materialize, measure
from forgepulse.sources.exports import ExportStore

log = logging.getLogger(__name__)

NUM_FOLDS = 5

# Partial sums are merged in nondeterministic order, so scores are rounded to drop unstable digits.
SCORE_DECIMALS = 6


@dataclass(frozen=True)
class Learner:
    """Configuration for a type of linear model.

    `link` converts the margin to a score, and `metrics` evaluates held-out (label, score) rows.
    """

    estimator: Callable[[], Estimator]
    link: Callable[[Column], Column]
    metrics: Callable[[DataFrame], DataFrame]


def _classification_metrics(scored: DataFrame) -> DataFrame:
    return compute_feature_auc(scored, ["score"], "label = 1").selectExpr(
        "stack(2, 'held_out_auc', auc, 'num_labelled', double(num_true + num_false))"
    )


def _regression_metrics(scored: DataFrame) -> DataFrame:
    stats = scored.agg(
        *named_columns(mse="avg(pow(label - score, 2))", variance="var_pop(label)")
    )
    return stats.selectExpr(
        "stack(2, 'held_out_mse', mse, 'held_out_r2', 1 - try_divide(mse, variance))"
    )


# With about 100 features, Newton's method needs far fewer passes over the data than gradient descent.
CLASSIFIER = Learner(
    estimator=lambda: GeneralizedLinearRegression(family="binomial", regParam=0.02),
    link=lambda margin: 1 / (1 + exp(-margin)),
    metrics=_classification_metrics,
)

REGRESSOR = Learner(
    estimator=lambda: LinearRegression(solver="normal", regParam=0.02),
    link=lambda margin: margin,
    metrics=_regression_metrics,
)


def with_folds(df: DataFrame) -> DataFrame:
    """Assign repositories to equal-sized folds, round-robin in deterministic `repo_id` hash order."""
    repo_hash = xxhash64("repo_id")
    numbered = add_row_numbers(
        df, [], shiftright(repo_hash, 52), [repo_hash, "repo_id"]
    )
    fold = expr(f"int(position % {NUM_FOLDS})")
    return numbered.withColumn("fold", fold).drop("position", "group_size")


def cross_validate(
    examples: DataFrame,
    predictors: Sequence[str],
    label: str,
    learner: Learner,
    folder: str | None,
) -> DataFrame:
    """Return (repo_id, label, fold, score), scoring each fold with a model trained on the others.

    `label` is a SQL expression; rows with a null label are scored but excluded from training. A
    model trained on all folds is saved in `folder` with the held-out metrics, for use by
    `score_with_saved_model`.
    """
    spark = examples.sparkSession
    examples = materialize(
        examples.selectExpr("repo_id", *predictors, f"double({label}) AS label")
    )
    encoder_stages = _build_encoder_stages(predictors)
    encoded = PipelineModel(encoder_stages).transform(with_folds(examples))
    with cached(
        materialize(encoded.select("repo_id", "label", "fold", "features"))
    ) as vectors:
        labelled = vectors.filter("label IS NOT NULL")
        labelled_folds = set(measure(labelled, folds="collect_set(fold)").folds)

        def fit_excluding_fold(fold: int | None) -> Model | None:
            if labelled_folds <= {fold}:
                return None
            return learner.estimator().fit(
                labelled.filter(~col("fold").eqNullSafe(fold))
            )

        held_out_folds = [None, *range(NUM_FOLDS)]
        full_model, *fold_models = run_in_parallel(
            spark, [partial(fit_excluding_fold, f) for f in held_out_folds]
        )
        margins = [
            when(col("fold") == fold, _margin(model))
            for fold, model in enumerate(fold_models)
        ]
        score = F.round(learner.link(coalesce(*margins)), SCORE_DECIMALS).alias("score")
        scored = materialize(vectors.select("repo_id", "label", "fold", score))

    exports = ExportStore(spark, folder)
    model_path = (
        _save_model(exports.folder, encoder_stages, full_model) if full_model else None
    )
    report_metrics(learner.metrics(scored), model_path, exports.folder)
    return scored


def train(
    examples: DataFrame,
    predictors: Sequence[str],
    label: str,
    learner: Learner,
    folder: str,
) -> str | None:
    """Fit a model, save it in `folder` and return its path, or None if no rows are labelled."""
    labelled = examples.selectExpr(*predictors, f"double({label}) AS label").dropna(
        subset="label"
    )
    encoder_stages = _build_encoder_stages(predictors)
    encoded = PipelineModel(encoder_stages).transform(materialize(labelled))
    with cached(materialize(encoded.select("label", "features"))) as vectors:
        if vectors.isEmpty():
            return None
        return _save_model(folder, encoder_stages, learner.estimator().fit(vectors))


def report_metrics(metrics: DataFrame, model_path: str | None, folder: str) -> None:
    """Save and log a model's (metric, value) rows, overwriting the report in `folder`."""
    exports = ExportStore(metrics.sparkSession, folder)
    path_col = lit(model_path).cast("string")
    exports.replace(
        report=metrics.toDF("metric", "value").withColumn("model_path", path_col)
    )
    for row in exports.read("report").collect():
        log.info("%s = %s", row.metric, row.value)


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the held-out metrics and model path of the latest training run in `folder`."""
    return ExportStore(spark, folder).read("report")


def score_with_saved_model(df: DataFrame, learner: Learner, folder: str) -> DataFrame:
    """Score new repositories with the latest model saved in `folder`."""
    report_row = read_report(df.sparkSession, folder).first()
    if report_row is None or report_row.model_path is None:
        raise FileNotFoundError(f"no model has been trained into {folder}")
    return with_scores(df, learner, report_row.model_path).select("repo_id", "score")


def with_scores(df: DataFrame, learner: Learner, model_path: str | None) -> DataFrame:
    """Add a `score` column from a saved model. Without a model, all weights are treated as zero."""
    pipeline = PipelineModel.load(model_path) if model_path else PipelineModel([])
    margin = _margin(pipeline.stages[-1] if model_path else None)
    score = F.round(learner.link(margin), SCORE_DECIMALS).alias("score")
    return pipeline.transform(df).select(*df.columns, score)


def _save_model(
    folder: str, encoder_stages: Sequence[Transformer], model: Model
) -> str:
    path = f"{folder}/models/{uuid4().hex}"
    PipelineModel([*encoder_stages, model]).save(path)
    return path


def _margin(model: Model | None) -> Column:
    """Return the linear predictor for `features`, or 0 if there was no data to train a model on."""
    if model is None:
        return lit(0.0)
    weights = lit(model.coefficients.toArray())
    terms = zip_with(
        vector_to_array(col("features")), weights, lambda x, weight: x * weight
    )
    return reduce(terms, lit(model.intercept), lambda acc, term: acc + term)


def _build_encoder_stages(predictors: Sequence[str]) -> list[Transformer]:
    """Build stages that vectorize the predictors. They are stateless, so nothing leaks across folds.

    Counts are heavy-tailed, so values get a signed log transform. Nulls are imputed as 0 and
    flagged with a missing-value indicator.
    """
    feature_exprs = {}
    for name in predictors:
        value = f"double({name})"
        feature_exprs[f"{name}_log"] = (
            f"coalesce(signum({value}) * log1p(abs({value})), 0)"
        )
        feature_exprs[f"{name}_missing"] = f"double({name} IS NULL)"
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in feature_exprs.items()
    )
    return [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(feature_exprs), outputCol="features"),
    ]
