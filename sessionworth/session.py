"""SparkSession configuration tuned for these jobs. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # A training run compiles a few hundred stages and repeats them for every fold and batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(conf_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the SparkSession. Master, memory and directories come from ``spark-submit``."""
    builder = SparkSession.builder.appName("sessionworth")
    return builder.config(map=_SETTINGS | dict(conf_overrides or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure_rocksdb_state_store(spark: SparkSession) -> None:
    """Use RocksDB for streaming state unless a state store provider is already configured.

    Late events are never dropped, so state grows with the event log, and Spark's default provider
    keeps all of it on the heap.
    """
    if spark.conf.get(f"{_STATE_STORE}.providerClass", None) is None:
        spark.conf.set(f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled", True)
        spark.conf.set(f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows", False)
        spark.conf.set(f"{_STATE_STORE}.providerClass", _ROCKSDB)
