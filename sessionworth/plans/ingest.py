"""Queries that parse raw input: CSV exports and timestamp strings."""

from pyspark.sql import DataFrame, SparkSession

from sessionworth.features.sessions import number_events_by_session
from sessionworth.functions.times import parse_time
from sessionworth.schema import VISIT_KEY
from sessionworth.sources.csv_exports import CsvExports
from sessionworth.sources.scratch import new_scratch_path
from sessionworth.sources.tables import read_table


def ingest_event_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV exports into a typed table and quarantine unparseable lines."""
    exports = CsvExports(read_table(spark, data_dir, "csv_lines"))
    return exports.ingest(output or new_scratch_path(spark, "ingest"))


def validate_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns and counts of unparseable lines and values for each CSV export."""
    return CsvExports(read_table(spark, data_dir, "csv_lines")).report()


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training event's raw time string and parsed timestamp (null if invalid)."""
    events_df = read_table(spark, data_dir, "train_events")
    return events_df.select(
        *VISIT_KEY, "event_time", parse_time("event_time").alias("parsed_time")
    )


def sort_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to the training events, ordered by session and time."""
    return number_events_by_session(read_table(spark, data_dir, "train_events"))
