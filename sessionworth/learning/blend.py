"""Linearly blend base models and aggregate raw predictions to one value per session.

``out_of_fold`` tables have the label and one column of held-out predictions per model. ``scores``
tables have a ``(user_session, user_id, model, prediction)`` row per prediction.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionworth.functions.numbers import (
    finalize_prediction,
    finite_or_null,
    is_finite,
    squared_error,
)
from sessionworth.operators.least_squares import (
    LinearModel,
    fit_least_squares,
    prediction_column,
)
from sessionworth.schema import BASE_MODELS, LABEL, VISIT_KEY


def filter_finite_rows(
    out_of_fold: DataFrame, models: Sequence[str] = BASE_MODELS
) -> DataFrame:
    """Keep rows where the label and every model's prediction are finite."""
    for name in (LABEL, *models):
        out_of_fold = out_of_fold.filter(is_finite(name))
    return out_of_fold


def fit_blend(
    out_of_fold: DataFrame, models: Sequence[str] = BASE_MODELS
) -> LinearModel | None:
    """Fit blend weights by unconstrained least squares, or return None if no rows are valid.

    Weights may be negative and need not sum to 1.
    """
    return fit_least_squares(filter_finite_rows(out_of_fold, models), models, LABEL)


def summarize_blend(
    out_of_fold: DataFrame, models: Sequence[str] = BASE_MODELS
) -> DataFrame:
    """Return one row with the blend's intercept, weights, training row count and training MSE."""
    blend = fit_blend(out_of_fold, models)
    names = ["intercept", *(f"{model}_weight" for model in models)]
    values = (
        [blend.intercept, *blend.weights.values()] if blend else [None] * len(names)
    )
    coefficients = zip(names, values, strict=True)
    return filter_finite_rows(out_of_fold, models).agg(
        *(F.lit(value).cast("double").alias(name) for name, value in coefficients),
        F.count("*").alias("row_count"),
        F.avg(squared_error(LABEL, prediction_column(blend))).alias("mse"),
    )


def pivot_predictions(
    scores: DataFrame, models: Sequence[str] = BASE_MODELS
) -> DataFrame:
    """Pivot to one row per visit and one column per model, averaging the finite predictions."""
    prediction = finite_or_null("prediction")
    model = F.col("model")
    return scores.groupBy(*VISIT_KEY).agg(
        *(F.avg(F.when(model == name, prediction)).alias(name) for name in models)
    )


def blend_scores(
    out_of_fold: DataFrame, scores: DataFrame, models: Sequence[str] = BASE_MODELS
) -> DataFrame:
    """Return each visit's raw ``blend`` prediction, or null if any model's score is missing."""
    blend = prediction_column(fit_blend(out_of_fold, models))
    return pivot_predictions(scores, models).select(*VISIT_KEY, blend.alias("blend"))


def aggregate_session_values(predictions: DataFrame, column: str) -> DataFrame:
    """Return one final ``session_value`` per session, averaging predictions before clipping."""
    return predictions.groupBy("user_session").agg(
        finalize_prediction(F.avg(column)).alias(LABEL)
    )


def aggregate_session_values_per_model(scores: DataFrame) -> DataFrame:
    """Return the final value per model and session, weighting each user equally."""
    return (
        scores.groupBy("model", *VISIT_KEY)
        .agg(F.avg(finite_or_null("prediction")).alias("prediction"))
        .groupBy("model", "user_session")
        .agg(
            F.count("prediction").alias("user_count"),
            finalize_prediction(F.avg("prediction")).alias(LABEL),
        )
    )
