"""Queries for fold assignment, the time-based holdout split and the linear baselines."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sessionworth import jobs
from sessionworth.features.totals import LABEL_MEASURES
from sessionworth.features.visits import Visits, build_visit_rollup
from sessionworth.learning import baselines, folds
from sessionworth.learning.holdout import write_split
from sessionworth.operators.key_filter import prefilter_by_keys
from sessionworth.plans.defaults import HOLDOUT_START
from sessionworth.schema import VISIT_KEY
from sessionworth.sources.scratch import materialize, new_scratch_path
from sessionworth.sources.submission import write_predictions
from sessionworth.sources.tables import read_logs, read_table


def contiguous_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled visits to the five unshuffled folds used for tuning."""
    visits = Visits.of(
        read_table(spark, data_dir, "train_events"), build_visit_rollup(LABEL_MEASURES)
    )
    return folds.assign_contiguous_folds(visits).select(*VISIT_KEY, "fold")


def shuffled_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled visits to the five random stacking folds without splitting sessions."""
    visits = Visits.of(
        read_table(spark, data_dir, "train_events"), build_visit_rollup(LABEL_MEASURES)
    )
    return folds.get_labelled_visits(visits).select(
        *VISIT_KEY, folds.shuffled_fold().alias("fold")
    )


def grouped_folds(
    spark: SparkSession, data_dir: str, shared_accounts: Sequence[str] = ("guest",)
) -> DataFrame:
    """Assign labelled sessions to five random folds without splitting groups of linked users."""
    return folds.assign_group_folds(
        read_table(spark, data_dir, "train_events"), shared_accounts
    )


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = HOLDOUT_START,
) -> DataFrame:
    """Write a training log and a later, unlabelled holdout log; return each session's split."""
    events = read_table(spark, data_dir, "train_events")
    return write_split(events, cutoff, output or new_scratch_path(spark, "holdout"))


def holdout_baselines(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Compute the holdout MSE of the mean-label and buy-count regression baselines."""
    return baselines.evaluate_holdout_baselines(
        read_table(spark, data_dir, "train_events"), cutoff
    )


def weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly MSE of both baselines, training on all preceding weeks."""
    return baselines.run_weekly_backtest(read_table(spark, data_dir, "train_events"))


def linear_baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test session's value with a least-squares regression on funnel counts."""
    return baselines.predict_from_funnel(*read_logs(spark, data_dir))


def score_submission(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the linear baseline's submission on late-arriving sessions not seen in training."""
    output = output or new_scratch_path(spark, "predictions")
    train, late_events = (
        read_table(spark, data_dir, name) for name in ("train_events", "late_events")
    )
    known_sessions = materialize(
        prefilter_by_keys(train, late_events, "user_session")
        .select("user_session")
        .distinct()
    )
    new_session_events = materialize(
        late_events.dropna(subset="user_session").join(
            known_sessions, "user_session", "left_anti"
        )
    )
    write_predictions(baselines.predict_from_funnel(train, new_session_events), output)
    return jobs.score_submission(
        spark, f"{output}/submission", new_session_events, train
    )


def cross_validate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MSE of the funnel-count model on each tuning fold."""
    return baselines.cross_validate_funnel(read_table(spark, data_dir, "train_events"))
