"""Tests for Arrow batch sizing and caching in Python workers."""

import weakref

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sessionworth.llm.arrays import get_or_build_cached
from sessionworth.llm.tasks import configure_executors

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_arrow_batch_size_without_truncating_texts(spark):
    session = spark.newSession()
    configure_executors(session)
    texts_df = session.range(0, 1_001, 1, 1).selectExpr(
        "repeat('x', if(id < 1000, 20000, 5000000)) AS text"
    )

    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    @F.arrow_udf("long")
    def count_batch_rows(values: pa.Array) -> pa.Array:
        return pa.repeat(len(values), len(values))

    sizes = [
        row.size for row in texts_df.mapInArrow(measure_batches, "size long").collect()
    ]
    assert sum(sizes) == 25_000_000 and max(sizes[:-1]) < 3_000_000
    assert (
        texts_df.select(count_batch_rows("text").alias("rows"))
        .agg(F.max("rows"))
        .first()[0]
        < 150
    )


def test_preserves_user_configured_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "32m")
    configure_executors(session)
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "32m"


def test_worker_cache_evicts_old_entry_before_building_new_one():
    cached_ref = weakref.ref(get_or_build_cached(np.zeros, 10))
    assert get_or_build_cached(np.zeros, 10) is cached_ref()
    assert get_or_build_cached(lambda _: cached_ref() is None, "next")
