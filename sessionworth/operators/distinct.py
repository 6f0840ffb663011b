"""Deduplication and distinct counts that avoid shuffling all rows of a hot key to one task."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionworth.operators.skew import KeySample


def deduplicate_by_key(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Keep one arbitrary row per key. On a stream, emit it only when the key first appears.

    In batch mode, ``dropDuplicates`` partially deduplicates before the shuffle. On a stream it
    shuffles every row, so duplicates are first dropped within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "_place", [np.arange(len(batch))]
            )
            first_rows = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("_place", "min")])
            yield batch.take(first_rows["_place_min"].combine_chunks())

    if df.isStreaming:
        df = df.mapInArrow(deduplicate_batches, df.schema)
    return df.dropDuplicates(key_columns)


def partial_distinct_counts(
    df: DataFrame, key: str, columns_by_alias: Mapping[str, str], sample: KeySample
) -> DataFrame:
    """Return partial counts that sum, per non-null key, to each column's exact distinct count.

    ``count(DISTINCT)`` hashes all of a task's (key, id) pairs at once; ``collect_id_sets`` does not.
    """
    set_sizes = (F.size(alias).cast("long").alias(alias) for alias in columns_by_alias)
    return collect_id_sets(df, key, columns_by_alias, sample).select(key, *set_sizes)


def collect_id_sets(
    df: DataFrame,
    key: str,
    columns_by_alias: Mapping[str, str],
    sample: KeySample,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Collect the distinct values of each column in ``columns_by_alias`` per non-null key.

    ``extra_columns`` are taken from a single arbitrary row. A hot key's ids are hash-partitioned
    into disjoint buckets, with one output row per bucket.
    """
    columns = list(dict.fromkeys(columns_by_alias.values()))
    ids_df = df.filter(F.isnotnull(key)).select(
        key, *extra_columns, F.lit(0).alias("_part"), *columns
    )
    hot_keys = {
        value: num_buckets
        for (value,), num_buckets in sample.hot_keys([key]).items()
        if value is not None
    }
    if hot_keys:
        salted = [
            F.struct(
                F.pmod(F.hash(column), F.lit(max(hot_keys.values()))).alias("_part"),
                *(
                    F.when(F.lit(other == column), F.col(other)).alias(other)
                    for other in columns
                ),
            )
            for column in columns
        ]
        is_hot = F.col(key).isin(list(hot_keys))
        unsalted = F.array(F.struct("_part", *columns))
        ids_df = ids_df.select(
            key,
            *extra_columns,
            F.inline(F.when(is_hot, F.array(salted)).otherwise(unsalted)),
        )
    set_aggs = [
        F.collect_set(column).alias(alias) for alias, column in columns_by_alias.items()
    ]
    extra_aggs = (
        [F.first(F.struct(*extra_columns)).alias("_one")] if extra_columns else []
    )
    aggregated_df = ids_df.groupBy(key, "_part").agg(*set_aggs, *extra_aggs)
    return aggregated_df.select(
        key, *(f"_one.{name}" for name in extra_columns), *columns_by_alias
    )
