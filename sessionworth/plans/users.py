"""User-level queries on the training log."""

from pyspark.sql import DataFrame, SparkSession

from sessionworth.features import users
from sessionworth.features.visits import Visits, build_visit_rollup
from sessionworth.sources.tables import read_table


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's session count, product event count and product events per session."""
    return users.compute_user_activity(read_table(spark, data_dir, "train_events"))


def approx_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``user_activity``, with the number of sessions estimated from a sketch."""
    return users.estimate_user_activity(read_table(spark, data_dir, "train_events"))


def user_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts and feature names per user and event type, including zero counts."""
    return users.type_counts(read_table(spark, data_dir, "train_events"))


def user_session_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's session IDs in sorted order."""
    return users.collect_session_ids(read_table(spark, data_dir, "train_events"))


def user_session_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate each user's sorted session IDs, for lists too large to fit in one row."""
    return users.paginate_session_ids(
        read_table(spark, data_dir, "train_events"), page_size
    )


def user_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time user profiles as of each session's start."""
    return users.build_point_in_time_profiles(
        read_table(spark, data_dir, "train_events")
    )


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of users linked by shared sessions."""
    events = read_table(spark, data_dir, "train_events")
    return users.find_linked_user_groups(Visits.of(events, build_visit_rollup()))
