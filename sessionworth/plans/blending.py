"""Queries on the base model predictions stored by a previous run."""

from pyspark.sql import DataFrame, SparkSession

from sessionworth.learning import blend
from sessionworth.reports import errors
from sessionworth.sources.scratch import new_scratch_path
from sessionworth.sources.submission import write_predictions
from sessionworth.sources.tables import read_table


def fold_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each base model's out-of-fold error, per fold and overall."""
    return errors.fold_errors(read_table(spark, data_dir, "past_oof_scores"))


def fit_meta_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the least-squares weight of each base model."""
    return blend.summarize_blend(read_table(spark, data_dir, "past_oof_scores"))


def combine_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot predictions to one row per visit and one column per base model."""
    return blend.pivot_predictions(read_table(spark, data_dir, "past_test_scores"))


def compute_blended_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend each visit's base predictions with the fitted weights, without clipping or rounding."""
    oof_df = read_table(spark, data_dir, "past_oof_scores")
    return blend.blend_scores(oof_df, read_table(spark, data_dir, "past_test_scores"))


def aggregate_session_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each base model's predictions into a final value per session."""
    return blend.aggregate_session_values_per_model(
        read_table(spark, data_dir, "past_test_scores")
    )


def write_submission(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Blend the base predictions into one final value per session, and write them as CSV."""
    predictions_df = blend.aggregate_session_values(
        compute_blended_scores(spark, data_dir), "blend"
    )
    return write_predictions(
        predictions_df, output or new_scratch_path(spark, "predictions")
    )


def stack_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the blend's error with that of each base model and their unweighted average."""
    return errors.stack_gain(read_table(spark, data_dir, "past_oof_scores"))


def residual_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the base models' residuals."""
    return errors.residual_correlations(read_table(spark, data_dir, "past_oof_scores"))


def worst_predicted_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 sessions that contribute most to the blend's squared error."""
    return errors.worst_sessions(read_table(spark, data_dir, "past_oof_scores"))


def blend_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the blend's bias in each prediction decile."""
    return errors.calibration(read_table(spark, data_dir, "past_oof_scores"))
