"""Session-level queries on the training log."""

from pyspark.sql import DataFrame, SparkSession

from sessionworth.features import sessions
from sessionworth.features.vocabulary import count_events_by_type
from sessionworth.sources.tables import read_table


def session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product event counts, distinct products and categories, and diversity per session."""
    return sessions.compute_session_activity(
        read_table(spark, data_dir, "train_events")
    )


def session_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute start and end times, duration, event rate and calendar fields per session."""
    return sessions.compute_session_timing(read_table(spark, data_dir, "train_events"))


def session_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per session and event type, including zero counts."""
    return count_events_by_type(
        read_table(spark, data_dir, "train_events"), "user_session"
    )


def session_funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel counts and view-to-cart and cart-to-buy rates per session."""
    return sessions.compute_session_funnel(read_table(spark, data_dir, "train_events"))


def session_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one label per session, flagging sessions with conflicting event labels."""
    return sessions.labels(read_table(spark, data_dir, "train_events"))


def session_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct session-user pairs."""
    return sessions.get_session_user_pairs(read_table(spark, data_dir, "train_events"))
