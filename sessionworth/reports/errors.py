"""Reports on out-of-fold predictions with a ``fold``, the label and one column per base model."""

from collections.abc import Sequence
from itertools import combinations
from statistics import fmean

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionworth.functions.numbers import correlation, finite_or_null, squared_error
from sessionworth.learning.blend import fit_blend, filter_finite_rows
from sessionworth.operators.least_squares import (
    LinearModel,
    cross_validation_errors,
    compute_group_moments,
    pool_moments,
    prediction_column,
)
from sessionworth.operators.numbering import number_rows
from sessionworth.operators.small import create_small_dataframe
from sessionworth.schema import BASE_MODELS, LABEL


def fold_errors(
    out_of_fold: DataFrame, models: Sequence[str] = BASE_MODELS
) -> DataFrame:
    """Compute each model's per-fold MSE, its unweighted mean across folds and the pooled MSE."""
    return (
        out_of_fold.unpivot(["fold", LABEL], list(models), "model", "prediction")
        .withColumn(
            "error", squared_error(finite_or_null(LABEL), finite_or_null("prediction"))
        )
        .groupBy("model", "fold")
        .agg(F.expr("count(error) AS row_count"), F.expr("avg(error) AS mse"))
        .filter("row_count > 0")
        .selectExpr(
            "*",
            "avg(mse) OVER (PARTITION BY model) AS cv_mse",
            "sum(mse * row_count) OVER (PARTITION BY model) "
            "/ sum(row_count) OVER (PARTITION BY model) AS pooled_mse",
        )
    )


def stack_gain(
    out_of_fold: DataFrame, models: Sequence[str] = BASE_MODELS
) -> DataFrame:
    """Compare the MSE of the blend, the mean label, each base model and the models' average.

    ``stack`` is evaluated in-sample, while ``stack_other_folds`` is cross-validated. All predictors
    are linear in the base model predictions, so every MSE is computed in a single pass.
    """
    fold_moments = compute_group_moments(
        filter_finite_rows(out_of_fold, models), "fold", models, LABEL
    )
    predictor_names = ["label_mean", *models, "average", "stack", "stack_other_folds"]
    results = dict.fromkeys(predictor_names, (0, None))
    if pooled_moments := pool_moments(fold_moments.values()):
        predictors = {
            "label_mean": pooled_moments.fit_constant(),
            **{model: LinearModel(0.0, {model: 1.0}) for model in models},
            "average": LinearModel(0.0, dict.fromkeys(models, 1 / len(models))),
            "stack": pooled_moments.fit(),
        }
        for name, predictor in predictors.items():
            results[name] = pooled_moments.count, pooled_moments.error_of(predictor)
        if mse_by_fold := cross_validation_errors(fold_moments):
            fold_sizes = [fold_moments[fold].count for fold in mse_by_fold]
            results["stack_other_folds"] = pooled_moments.count, fmean(
                mse_by_fold.values(), fold_sizes
            )
    return create_small_dataframe(
        out_of_fold.sparkSession,
        [(name, *result) for name, result in results.items()],
        "predictor string, row_count bigint, mse double",
    )


def residual_correlations(
    out_of_fold: DataFrame, models: Sequence[str] = BASE_MODELS
) -> DataFrame:
    """Correlate the residuals of each model pair. Values near 1 mean less gain from blending."""
    label = finite_or_null(LABEL)
    residuals = out_of_fold.select(
        [(label - finite_or_null(model)).alias(model) for model in models]
    )
    pair_stats = []
    for model_a, model_b in combinations(sorted(models), 2):
        x = F.expr(f"if({model_b} IS NULL, NULL, {model_a})")
        y = F.expr(f"if({model_a} IS NULL, NULL, {model_b})")
        pair_stats.append(
            F.struct(F.lit(model_a), F.lit(model_b), F.count(x), correlation(x, y))
        )
    return (
        residuals.agg(F.array(pair_stats).alias("lines"))
        .select(F.inline("lines"))
        .toDF("model_a", "model_b", "row_count", "correlation")
    )


def calibration(
    out_of_fold: DataFrame, models: Sequence[str] = BASE_MODELS, num_bins: int = 10
) -> DataFrame:
    """Compare mean blended prediction and mean label in equal-frequency bins of the prediction.

    A nonlinear trend in ``bias`` across the bins is error that no linear blend can remove.
    """
    blend = prediction_column(fit_blend(out_of_fold, models)).alias("blend")
    predictions = filter_finite_rows(out_of_fold, models).select(blend, LABEL)
    ranked, row_count = number_rows(predictions, ["blend", LABEL])
    return ranked.groupBy(
        F.expr(f"int((row_no - 1) * {num_bins} DIV {row_count}) AS band")
    ).agg(
        F.count("*").alias("row_count"),
        F.avg("blend").alias("mean_blend"),
        F.avg(LABEL).alias("mean_value"),
        F.expr(f"avg(blend - {LABEL}) AS bias"),
        F.avg(squared_error(LABEL, "blend")).alias("mse"),
    )


def worst_sessions(
    out_of_fold: DataFrame, models: Sequence[str] = BASE_MODELS, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` sessions by the blend's squared error, with their share of the total."""
    blend = prediction_column(fit_blend(out_of_fold, models))
    sessions = (
        filter_finite_rows(out_of_fold, models)
        .groupBy("user_session")
        .agg(
            F.avg(LABEL).alias(LABEL),
            F.greatest(F.avg(blend), F.lit(0.0)).alias("prediction"),
        )
        .withColumn("squared_error", squared_error(LABEL, "prediction"))
    )
    total_error = sessions.agg(F.sum("squared_error")).scalar()
    sort_order = [F.desc("squared_error"), F.asc("user_session")]
    return (
        sessions.orderBy(sort_order)
        .limit(top_n)
        .select(
            "user_session",
            F.row_number().over(Window.orderBy(sort_order)).alias("error_rank"),
            LABEL,
            "prediction",
            "squared_error",
            F.try_divide("squared_error", total_error).alias("error_share"),
        )
    )
