"""Intermediate tables in the cluster's shared checkpoint directory.

These tables survive executor loss, truncate lineage and give the planner accurate size statistics.
Each is written to a unique directory, which is deleted when the application ends or the enclosing
``temporary_tables`` block exits.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sessionworth.session import is_local
from sessionworth.sources.files import get_fs_and_path

# Intermediate tables are mostly unique IDs, so dictionary encoding is slow and saves little space.
_FAST_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}

_scoped_temp_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_block", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without one, and then gets a folder that lasts as long as it does.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if scratch_root is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        scratch_root = f"file:{tempfile.mkdtemp(prefix='sessionworth-')}"
        fs, hadoop_path = get_fs_and_path(spark, scratch_root)
        fs.deleteOnExit(hadoop_path)
    if checkpoint_dir is None:
        sc.setCheckpointDir(scratch_root)
    return scratch_root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def write_table(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. ``path`` must not already exist."""
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def new_temporary_path(spark: SparkSession, prefix: str) -> str:
    """Return a scratch path that is deleted on application or ``temporary_tables`` block exit."""
    parent_dir = new_scratch_path(spark, prefix)
    scoped_paths = _scoped_temp_paths.get()
    fs, hadoop_path = get_fs_and_path(spark, parent_dir)
    fs.mkdirs(hadoop_path)
    if scoped_paths is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scoped_paths.append(parent_dir)
    return f"{parent_dir}/{prefix}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to an intermediate table so that later steps avoid recomputing them."""
    return write_table(
        rows, new_temporary_path(rows.sparkSession, "table"), **_FAST_WRITE_OPTIONS
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike ``materialize``, this preserves partitioning and row order."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit so streaming jobs do not accumulate them."""
    scoped_paths: list[str] = []
    token = _scoped_temp_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_temp_paths.reset(token)
        for path in scoped_paths:
            fs, hadoop_path = get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)
