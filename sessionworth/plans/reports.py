"""Validation queries for event logs, features and folds."""

from pyspark.sql import DataFrame, SparkSession

from sessionworth.features.preparation import Preparation
from sessionworth.features.table import build_features, summarize
from sessionworth.reports import features, leakage, logs, values
from sessionworth.sources.tables import read_logs, read_table


def event_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, nulls, unparseable timestamps and anomalous sessions in both logs."""
    train, test = read_logs(spark, data_dir)
    return logs.summarize_data_quality({"train": train, "test": test})


def log_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the IDs in the test log that also appear in the training log."""
    return logs.compute_id_overlap(*read_logs(spark, data_dir))


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sessions, users and products per day across both logs."""
    return logs.daily_reach(*read_logs(spark, data_dir))


def category_funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel counts and conversion rates per product category."""
    return logs.category_funnel(read_table(spark, data_dir, "train_events"))


def value_by_start_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic, purchases and session value by weekday and hour."""
    return values.summarize_by_start_time(read_table(spark, data_dir, "train_events"))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and upper quantiles of session value."""
    return values.daily_quantiles(read_table(spark, data_dir, "train_events"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training and test logs."""
    return features.drift(*map(build_features, read_logs(spark, data_dir)))


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each preprocessed feature with session value."""
    preparation, table = Preparation.fit(
        summarize(read_table(spark, data_dir, "train_events"))
    )
    return features.label_correlation(
        preparation.labelled_matrix(table), preparation.feature_names
    )


def lag_order_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often ordering by ID and by time give different previous sessions."""
    return leakage.lag_order_comparison(read_table(spark, data_dir, "train_events"))


def fold_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data leakage between tuning folds."""
    return leakage.fold_leakage(read_table(spark, data_dir, "train_events"))
