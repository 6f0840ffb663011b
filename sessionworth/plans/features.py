"""Queries that build feature tables and turn them into model input."""

from pyspark.sql import DataFrame, SparkSession

from sessionworth.features.preparation import FILLED_FEATURES, prepare_logs
from sessionworth.features.table import Lag, build_features
from sessionworth.features.vocabulary import compare_event_types
from sessionworth.operators.medians import approximate_medians
from sessionworth.reports.features import compute_imputation_medians
from sessionworth.schema import LABEL, VISIT_KEY
from sessionworth.sources.tables import read_logs, read_table


def session_features_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build session and user features for the training log, without the lag feature."""
    return build_features(read_table(spark, data_dir, "train_events"), Lag.NONE)


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full feature table for the training log."""
    return build_features(read_table(spark, data_dir, "train_events"))


def session_features_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full feature table for the unlabelled log, using its own event type vocabulary."""
    return build_features(read_table(spark, data_dir, "test_events"))


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return preprocessed train and test features.

    Both are aligned to the training event types and median-imputed, with log-transformed durations.
    """
    preprocessor, train_df, test_df = prepare_logs(*read_logs(spark, data_dir))
    return _union_datasets(preprocessor.fill(train_df), preprocessor.fill(test_df))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return preprocessed train and test features as consistently ordered numeric arrays."""
    preprocessor, train_df, test_df = prepare_logs(*read_logs(spark, data_dir))
    combined_df = _union_datasets(
        preprocessor.labelled_matrix(train_df), preprocessor.matrix(test_df)
    )
    return combined_df.select("dataset", *VISIT_KEY, "features", LABEL)


def fit_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact training medians used to impute missing values."""
    return compute_imputation_medians(session_features(spark, data_dir))


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the training medians in a single pass."""
    return approximate_medians(session_features(spark, data_dir), FILLED_FEATURES)


def event_type_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare train and test event types, showing which are dropped or zero-filled in scoring."""
    return compare_event_types(*read_logs(spark, data_dir))


def _union_datasets(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    return train_df.selectExpr("'train' AS dataset", "*").unionByName(
        test_df.selectExpr("'test' AS dataset", "*"), allowMissingColumns=True
    )
