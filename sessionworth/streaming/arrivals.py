"""Read event files as a stream, and run or backfill streaming jobs."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from sessionworth.schema import EVENT_SCHEMA
from sessionworth.session import configure_rocksdb_state_store
from sessionworth.sources import files

# A streaming job takes an event stream and an output directory and returns a configured writer.
Job = Callable[[DataFrame, str], DataStreamWriter]


def read_event_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str = EVENT_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir`` using an explicit schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir)


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query, using the RocksDB state store by default.

    The first run permanently fixes the state partition count at ``spark.sql.shuffle.partitions``.
    Each partition commits files in every batch, so on a single machine set it to the core count.
    """
    configure_rocksdb_state_store(spark)
    return writer.start()


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the query last ran, then stop."""
    start(spark, writer.trigger(availableNow=True)).awaitTermination()


def replay(events: DataFrame, job: Job, output: str, num_batches: int = 3) -> None:
    """Backfill a job by replaying stored events, unchanged, into ``<output>/inbox`` in batches.

    The job restarts from its checkpoint for each batch and can then continue with live files in
    the same directory. If interrupted, repeat the call to resume with the remaining batches.
    """
    spark = events.sparkSession
    staging_dir = f"{output}/staged"
    input_dir = f"{output}/inbox"
    if not files.exists(spark, staging_dir):
        temp_dir = f"{staging_dir}-{uuid4().hex}"
        batched_events = events.withColumn(
            "backfill", F.pmod(F.xxhash64(*events.columns), num_batches)
        )
        batched_events.write.parquet(temp_dir, partitionBy="backfill")
        if not _list_backfill_batches(spark, temp_dir):
            events.write.parquet(f"{temp_dir}/backfill=0")
        files.move(spark, temp_dir, staging_dir)

    def run_job() -> None:
        run_available_now(
            spark, job(read_event_stream(spark, input_dir, events.schema), output)
        )

    if files.exists(spark, input_dir):
        run_job()
    for batch_name in _list_backfill_batches(spark, staging_dir):
        files.move(
            spark,
            f"{staging_dir}/{batch_name}",
            f"{input_dir}/{batch_name.replace('=', '-')}",
        )
        run_job()


def _list_backfill_batches(spark: SparkSession, path: str) -> list[str]:
    return sorted(
        name for name in files.list_dir(spark, path) if name.startswith("backfill=")
    )
