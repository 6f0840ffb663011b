"""Exactly-once streaming upsert sink that maintains the latest row per key."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sessionworth.sources.scratch import temporary_tables
from sessionworth.sources.store import TableStore

CURRENT_TABLE = "current"


def build_upsert_writer(
    updates: DataFrame,
    output: str,
    write_batch: Callable[[TableStore, DataFrame], object],
    **job_identity: object,
) -> DataStreamWriter:
    """Build a writer that stores each micro-batch under ``output`` using ``write_batch``.

    The batch ID is committed with the rows. A batch replayed after a crash is still executed to
    rebuild the streaming state, but it is not written again. A restart fails if the checkpoint
    was lost or any value in ``job_identity`` has changed.
    """
    spark = updates.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(spark, f"{output}/tables")
        store.claim(
            query=spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            **job_identity,
        )
        if batch_id <= store.progress.get("batch_id", -1):
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_tables(spark):
            write_batch(store, batch_df)
        store.commit(batch_id=batch_id)

    return (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output}/checkpoint")
        .foreachBatch(process_batch)
    )


def read_current(spark: SparkSession, output: str) -> DataFrame:
    """Read the table a job maintains under ``output``, as of its last committed batch."""
    return TableStore(spark, f"{output}/tables").read(CURRENT_TABLE)
