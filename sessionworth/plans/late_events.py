"""Queries that persist a table built from the training log, then upsert late-arriving events."""

from pyspark.sql import DataFrame, SparkSession

from sessionworth.incremental.tables import FeatureTable, SessionTable, UserTable
from sessionworth.sources.scratch import new_scratch_path
from sessionworth.sources.tables import read_table


def merge_late_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the session table, upsert each batch of late events and return the result."""
    table = SessionTable(spark, output or new_scratch_path(spark, "sessions"))
    table.load(read_table(spark, data_dir, "train_events"))
    table.apply(read_table(spark, data_dir, "late_events"))
    return table.read()


def merge_late_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the user table, upsert each batch of late events and return the result."""
    table = UserTable(spark, output or new_scratch_path(spark, "users"))
    table.load(read_table(spark, data_dir, "train_events"))
    table.apply(read_table(spark, data_dir, "late_events"))
    return table.read()


def refresh_late_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the feature table and refresh all rows affected by late events in a single upsert."""
    table = FeatureTable(spark, output or new_scratch_path(spark, "features"))
    table.load(read_table(spark, data_dir, "train_events"))
    table.apply(read_table(spark, data_dir, "late_events"), together=True)
    return table.read()
