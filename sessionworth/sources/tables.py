"""Read tables by name from a data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the labelled ``train_events`` and unlabelled ``test_events`` logs."""
    return read_table(spark, data_dir, "train_events"), read_table(
        spark, data_dir, "test_events"
    )
