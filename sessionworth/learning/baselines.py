"""Cheap linear models on funnel counts, used as a fallback and as baselines for the tree models."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionworth.features.totals import (
    FUNNEL_MEASURES,
    FUNNEL_COUNTS,
    LABEL_MEASURES,
    TIME_MEASURES,
    aggregate_totals,
)
from sessionworth.features.visits import Visits, build_visit_rollup
from sessionworth.functions.numbers import finalize_prediction
from sessionworth.functions.times import utc_date
from sessionworth.learning.folds import (
    NUM_FOLDS,
    assign_contiguous_folds,
    get_labelled_visits,
)
from sessionworth.learning.holdout import is_held_out
from sessionworth.operators.least_squares import (
    LinearModel,
    fit_least_squares,
    cross_validation_errors,
    compute_group_moments,
    prediction_column,
)
from sessionworth.operators.small import create_small_dataframe
from sessionworth.schema import DEFAULT_FUNNEL, LABEL, Funnel


def evaluate_holdout_baselines(
    events: DataFrame, cutoff: datetime, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Fit two baselines on the data before ``cutoff`` and return their holdout MSE.

    The baselines are the mean label and a linear regression on ``buy_count``.
    """
    visits = Visits.of(
        events,
        build_visit_rollup(
            FUNNEL_MEASURES + LABEL_MEASURES + TIME_MEASURES, funnel=funnel
        ),
    )
    labelled_visits = get_labelled_visits(visits, "buy_count", "start_time")
    moments_by_split = compute_group_moments(
        labelled_visits, is_held_out(cutoff), ["buy_count"], LABEL
    )
    train_moments = moments_by_split.get(False)
    holdout_moments = moments_by_split.get(True)
    row_counts = [
        moments.count if moments else 0 for moments in (train_moments, holdout_moments)
    ]

    def evaluate_model(model: LinearModel | None) -> tuple:
        if model is None:
            return None, None, *row_counts, None
        mse = holdout_moments.error_of(model) if holdout_moments else None
        return model.intercept, model.weights["buy_count"], *row_counts, mse

    return create_small_dataframe(
        events.sparkSession,
        [
            ("mean", *evaluate_model(train_moments and train_moments.fit_constant())),
            ("buy_line", *evaluate_model(train_moments and train_moments.fit())),
        ],
        "predictor string, intercept double, slope double, fit_rows bigint, holdout_rows bigint, "
        "mse double",
    )


def run_weekly_backtest(
    events: DataFrame, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Backtest both ``evaluate_holdout_baselines`` models per UTC week with an expanding window.

    Each week is evaluated with models fitted on all earlier weeks. A single cutoff gives one noisy
    error estimate; this shows how it varies over time. Weeks start on Monday, and sessions without
    a start time are excluded.
    """
    visits = Visits.of(
        events,
        build_visit_rollup(
            FUNNEL_MEASURES + LABEL_MEASURES + TIME_MEASURES, funnel=funnel
        ),
    )
    labelled_visits = get_labelled_visits(visits, "buy_count", "start_time").filter(
        "start_time IS NOT NULL"
    )
    moments_by_week = compute_group_moments(
        labelled_visits, F.trunc(utc_date("start_time"), "week"), ["buy_count"], LABEL
    )

    results, train_moments = [], None
    for week_start, week_moments in sorted(moments_by_week.items()):
        if train_moments:
            errors = week_moments.error_of(
                train_moments.fit_constant()
            ), week_moments.error_of(train_moments.fit())
            results.append(
                (week_start, train_moments.count, week_moments.count, *errors)
            )
        train_moments = train_moments + week_moments if train_moments else week_moments
    return create_small_dataframe(
        events.sparkSession,
        results,
        "week_start date, fit_rows bigint, week_rows bigint, mean_mse double, buy_line_mse double",
    )


def predict_from_funnel(
    train: DataFrame, test: DataFrame, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Predict each test session's final value using least squares on the three funnel counts."""
    visits = Visits.of(
        train, build_visit_rollup(FUNNEL_MEASURES + LABEL_MEASURES, funnel=funnel)
    )
    model = fit_least_squares(
        get_labelled_visits(visits, *FUNNEL_COUNTS), FUNNEL_COUNTS, LABEL
    )
    sessions = aggregate_totals(test, "user_session", FUNNEL_MEASURES, funnel=funnel)
    return sessions.select(
        "user_session", finalize_prediction(prediction_column(model)).alias(LABEL)
    )


def cross_validate_funnel(
    events: DataFrame, num_folds: int = NUM_FOLDS, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Compute the funnel model's MSE for all tuning folds in one pass, plus the unweighted mean."""
    visits = Visits.of(
        events, build_visit_rollup(FUNNEL_MEASURES + LABEL_MEASURES, funnel=funnel)
    )
    visits_with_folds = assign_contiguous_folds(visits, *FUNNEL_COUNTS, folds=num_folds)
    moments = compute_group_moments(visits_with_folds, "fold", FUNNEL_COUNTS, LABEL)
    errors = cross_validation_errors(moments)
    cv_mse = sum(errors.values()) / len(errors) if errors else None
    return create_small_dataframe(
        events.sparkSession,
        [
            (fold, moments[fold].count, errors.get(fold), cv_mse)
            for fold in sorted(moments)
        ],
        "fold int, row_count bigint, mse double, cv_mse double",
    )
