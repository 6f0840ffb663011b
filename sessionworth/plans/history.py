"""Queries for lag features: the value of a user's previous session."""

from pyspark.sql import DataFrame, SparkSession

from sessionworth.features import history
from sessionworth.features.totals import LABEL_MEASURES, TIME_MEASURES
from sessionworth.features.visits import Visits, build_visit_rollup
from sessionworth.schema import VISIT_KEY
from sessionworth.sources.tables import read_logs, read_table

_PREVIOUS_SESSION_COLUMNS = (
    "previous.user_session AS prev_session",
    "previous.session_value AS prev_value",
)


def prev_value_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each visit, return the user's previous session in session ID order and its label."""
    visits = Visits.of(
        read_table(spark, data_dir, "train_events"), build_visit_rollup(LABEL_MEASURES)
    )
    return history.add_lag_by_id(visits).pairs.selectExpr(
        *VISIT_KEY, *_PREVIOUS_SESSION_COLUMNS
    )


def resolve_shared_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each session, return the lag value shared by its rows and the user it is taken from."""
    visits = Visits.of(
        read_table(spark, data_dir, "train_events"), build_visit_rollup(LABEL_MEASURES)
    )
    sessions_df = history.add_lag_by_id(visits).sessions
    resolved_df = sessions_df.selectExpr(
        "user_session", "user_count", "deciding_user", *_PREVIOUS_SESSION_COLUMNS
    )
    return resolved_df.withColumnRenamed("prev_value", "prev_session_value")


def prev_value_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each visit, return the user's latest prior labelled session and its label."""
    visits = Visits.of(
        read_table(spark, data_dir, "train_events"),
        build_visit_rollup(LABEL_MEASURES + TIME_MEASURES),
    )
    return history.add_lag_by_time(visits).pairs.selectExpr(
        *VISIT_KEY, "start_time", *_PREVIOUS_SESSION_COLUMNS
    )


def prev_value_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unlabelled visit, return the user's latest prior session in the training log."""
    train_df, test_df = read_logs(spark, data_dir)
    labelled_history = history.build_labelled_history(
        Visits.of(train_df, build_visit_rollup(LABEL_MEASURES + TIME_MEASURES))
    )
    visits_with_lag = history.add_lag_from_history(
        Visits.of(test_df, build_visit_rollup(TIME_MEASURES)), labelled_history
    )
    return visits_with_lag.pairs.selectExpr(*VISIT_KEY, *_PREVIOUS_SESSION_COLUMNS)
