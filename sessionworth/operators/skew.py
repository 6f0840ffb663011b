"""Hot key detection and skew-aware joins.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle, which a freshly aggregated side does not, and it never splits a window. This module
detects hot keys from a small sample and splits them explicitly. The sample only affects how work
is distributed, never the results.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

_MIN_SPLITS = 16
_MAX_SPLITS = 8_192
_SPLITS_PER_PARTITION = 8
_SAMPLED_ROWS_PER_SPLIT = 24


@dataclass(frozen=True)
class KeySample:
    """A random sample of a table's key columns, capped at about 200,000 rows.

    The table is logically divided into equal-sized splits, a few per shuffle partition.
    ``per_piece`` is the number of sampled rows per split. A key with more sampled rows is hot.
    """

    rows: Sequence[Row] = ()
    per_piece: int = 0

    @classmethod
    def of(cls, keys_df: DataFrame, row_count: int | None = None) -> "KeySample":
        """Sample a DataFrame, which should be cheap to rescan.

        Each split has at least ``spark.sessionworth.minPieceRows`` rows. Sampling is skipped if
        the table has too few rows for sixteen such splits.
        """
        if row_count is None:
            row_count = keys_df.count()
        num_splits = _choose_num_splits(keys_df.sparkSession, row_count)
        if not num_splits:
            return cls()
        rows = keys_df.sample(
            min(1.0, num_splits * _SAMPLED_ROWS_PER_SPLIT / row_count), seed=0
        ).collect()
        return cls(rows, max(1, len(rows) // num_splits))

    @classmethod
    def of_counted(cls, counts_df: DataFrame, key: str, count_col: str) -> "KeySample":
        """Build a sample from materialized row counts without scanning the source table."""
        row_count = counts_df.select(F.sum(count_col)).first()[0] or 0
        num_splits = _choose_num_splits(counts_df.sparkSession, row_count)
        if not num_splits:
            return cls()
        fraction = min(1.0, num_splits * _SAMPLED_ROWS_PER_SPLIT / row_count)
        draws_df = counts_df.select(
            key, (F.col(count_col) * fraction + F.rand(0)).cast("int").alias("_draws")
        )
        rows = draws_df.select(
            F.explode(F.array_repeat(key, F.col("_draws"))).alias(key)
        ).collect()
        return cls(rows, max(1, len(rows) // num_splits))

    @property
    def table_is_small(self) -> bool:
        """Whether the table's row count is known to be small enough for a single task."""
        return self.per_piece == 0

    def __add__(self, other: "KeySample") -> "KeySample":
        """Return a sample of the union of the two tables."""
        return KeySample(
            [*self.rows, *other.rows], max(self.per_piece, other.per_piece)
        )

    def once_per(self, key_cols: Sequence[str]) -> "KeySample":
        """Deduplicate the sample on ``key_cols`` to represent the table after grouping by them."""
        row_by_key = dict(zip(self._values(key_cols), self.rows, strict=True))
        return KeySample(list(row_by_key.values()), self.per_piece)

    def hot_keys(self, key_cols: Sequence[str]) -> dict[tuple, int]:
        """Map each key that is larger than one split to the number of splits it needs."""
        counts = Counter(self._values(key_cols))
        return {
            value: math.ceil(count / self.per_piece)
            for value, count in counts.items()
            if count > self.per_piece
        }

    def cuts(self, key_cols: Sequence[str], order_cols: Sequence[str]) -> list[tuple]:
        """Return ascending range boundaries on ``key_cols + order_cols`` for non-null hot keys."""
        hot_keys = {value for value in self.hot_keys(key_cols) if None not in value}
        candidates = [
            row
            for row in self._values([*key_cols, *order_cols])
            if row[: len(key_cols)] in hot_keys
        ]
        candidates.sort(key=lambda row: [(value is not None, value) for value in row])
        return candidates[self.per_piece :: self.per_piece] if candidates else []

    def _values(self, columns: Sequence[str]) -> list[tuple]:
        return [tuple(row[name] for name in columns) for row in self.rows]


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    sample: KeySample,
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Left-join ``df`` to a lookup table with at most one row per key, salting only hot keys.

    Rows with a hot or null join key are salted with a hash of the ``spread_by`` columns, which
    should vary within the key. The key's lookup row is replicated to every salt bucket. Unlike a
    random salt, the hash is deterministic, so a recomputed row goes to the same partition.
    """
    hot_keys = sample.hot_keys([key])
    if not hot_keys:
        return df.join(lookup_df, key, "left")
    is_hot = F.isnull(key) | F.col(key).isin(
        [value for (value,) in hot_keys if value is not None]
    )
    num_buckets = F.when(is_hot, max(hot_keys.values())).otherwise(1)
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), num_buckets).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per key, for joining back to a potentially skewed DataFrame.

    The result deliberately loses its known partitioning on ``key``, because AQE only splits a
    skewed join when both sides come directly from a shuffle.
    """
    grouped = df.groupBy(F.col(key).alias("_key"))
    return grouped.agg(F.first(key).alias(key), *aggregates).drop("_key")


def _choose_num_splits(spark: SparkSession, row_count: int) -> int:
    """Return the number of equal-sized splits, or 0 if the table is too small to need sampling."""
    splits_by_size = row_count // int(
        spark.conf.get("spark.sessionworth.minPieceRows", "25000")
    )
    if splits_by_size < _MIN_SPLITS:
        return 0
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(splits_by_size, _SPLITS_PER_PARTITION * shuffle_partitions, _MAX_SPLITS)
