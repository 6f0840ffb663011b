"""Helpers for shipping code to executors, limiting Arrow batch sizes and balancing partitions."""

import io
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionworth.sources.files import get_fs_and_path
from sessionworth.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "sessionworth-tasks.zip"
_archive_lock = Lock()

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20

# Small tables use smaller blocks, reduced by up to this factor, so that every task gets several.
_SMALLEST_FRACTION = 64
_BLOCKS_PER_PARTITION = 4


def configure_executors(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size.

    The JVM and its Python worker hold several off-heap copies of each batch, and Spark's default
    allows tens of megabytes of documents per batch. A limit already set on the session is not
    overridden.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)
    sc = spark.sparkContext
    with _archive_lock:
        if _PACKAGE_DIR.is_dir() and not any(
            path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
        ):
            sc.addPyFile(_write_archive(spark))


def _write_archive(spark: SparkSession) -> str:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    path = f"{new_scratch_path(spark, 'code')}/{_ARCHIVE_NAME}"
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    fs.deleteOnExit(hadoop_path.getParent())
    return path


def repartition_into_blocks(
    df: DataFrame, row_size: Column, block_size: int
) -> DataFrame:
    """Repartition by a new ``block`` column that groups rows into blocks of about ``block_size``.

    The number of blocks scales with the sum of ``row_size``, so a block fits in memory at any
    scale. The block id is a hash of the whole row, so it is deterministic across task retries.
    """
    total_size = df.agg(F.sum(row_size)).first()[0] or 0
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_blocks = min(
        _BLOCKS_PER_PARTITION * n_partitions,
        _SMALLEST_FRACTION * total_size // block_size,
    )
    block_id = F.pmod(
        F.xxhash64(*df.columns), F.lit(max(total_size // block_size + 1, min_blocks))
    )
    return df.withColumn("block", block_id).repartition("block")
