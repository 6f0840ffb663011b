"""Fit regressors on a checkpointed feature matrix, using all rows or holding out one fold.

Supports any ``pyspark.ml`` regressor that reads ``features`` and ``session_value``.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionworth.functions.numbers import squared_error
from sessionworth.operators.concurrency import (
    WeightedSemaphore,
    max_concurrent_jobs,
    map_concurrently,
)
from sessionworth.schema import LABEL, VISIT_KEY
from sessionworth.sources.scratch import checkpoint

_SINGLE_TASK_MAX_ROWS = 15_000
_MAX_ROWS_PER_TASK = 500_000
# For each row, boosting caches the label, running predictions, residual and one bin per feature.
_CACHED_BYTES_PER_ROW = 220
_CACHED_BYTES_PER_FEATURE = 4

# Shared across training sets because all fits run on the same executors.
_FIT_CACHE_SEMAPHORE = WeightedSemaphore()


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature vectors with a ``fold`` column, and the number of rows in each fold.

    Each running fit caches a binned copy of its rows; the cache holds ``fits_at_once`` copies.
    """

    rows: DataFrame
    fold_sizes: Mapping[int, int]
    fits_at_once: int

    @classmethod
    def of(cls, matrix: DataFrame, fold: Column | None = None) -> "TrainingSet":
        """Repartition, sort and checkpoint a labelled feature matrix for reuse across fits.

        MLlib samples per partition, so the partition count depends only on the row count, and rows
        are partitioned and sorted by key, then checkpointed. A seed thus gives the same samples on
        any cluster. Small datasets get few partitions because boosting runs a job per tree level.
        """
        spark = matrix.sparkSession
        df = matrix.withColumn("fold", F.lit(0) if fold is None else fold)
        fold_sizes = _count_rows_per_fold(df)
        num_rows = sum(fold_sizes.values())
        if not num_rows:
            raise ValueError("there are no labelled sessions to train on")

        num_partitions = max(
            math.sqrt(num_rows / _SINGLE_TASK_MAX_ROWS), num_rows / _MAX_ROWS_PER_TASK
        )
        (num_features,) = matrix.select(F.size("features")).first()
        vectors_df = _as_compact_vectors(df, num_features).repartition(
            math.ceil(num_partitions), *VISIT_KEY
        )
        checkpointed_df = checkpoint(vectors_df.sortWithinPartitions(*VISIT_KEY))
        return cls(
            checkpointed_df,
            fold_sizes,
            _max_concurrent_fits(spark, num_rows, num_features),
        )

    def refolded(self, fold: Column) -> "TrainingSet":
        """Return a copy with new fold assignments, reusing the checkpointed rows."""
        df = self.rows.withColumn("fold", fold)
        return replace(self, rows=df, fold_sizes=_count_rows_per_fold(df))

    def checksum(self) -> int:
        """Return a checksum of the rows' keys, features, labels and folds.

        Values are cast to single precision so that summation order does not affect the result.
        """
        values = vector_to_array(F.col("features"), "float32"), F.col(LABEL).cast(
            "float"
        )
        return self.rows.select(
            F.bit_xor(F.xxhash64(*VISIT_KEY, *values, "fold"))
        ).first()[0]

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the rows belong to."""
        return self.rows.sparkSession

    @property
    def folds(self) -> list[int]:
        """The non-empty folds in ascending order. Cross-validation requires at least two."""
        if len(self.fold_sizes) < 2:
            raise ValueError("there are too few labelled sessions to fill two folds")
        return list(self.fold_sizes)

    def fit(self, regressor: Estimator, holdout_fold: int | None = None) -> Model:
        """Fit the regressor on all rows, excluding ``holdout_fold`` if given."""
        train_df = (
            self.rows
            if holdout_fold is None
            else self.rows.filter(f"fold <> {holdout_fold}")
        )
        with _FIT_CACHE_SEMAPHORE.one_of(self.fits_at_once):
            return regressor.copy().fit(train_df)

    def fold_error(self, regressor: Estimator, fold: int) -> float:
        """Return the mean squared error on ``fold`` of a model trained on the other folds."""
        scored_df = self.fit(regressor, fold).transform(
            self.rows.filter(f"fold = {fold}")
        )
        return scored_df.agg(F.avg(squared_error(LABEL, "prediction"))).first()[0]

    def cross_validate(self, regressor: Estimator) -> list[float]:
        """Return the ``fold_error`` for each fold, in fold order."""
        return map_concurrently(
            self.spark, partial(self.fold_error, regressor), self.folds
        )

    def fit_each(
        self, regressors: Mapping[str, Estimator], holdout_fold: int | None = None
    ) -> dict[str, Model]:
        """Fit each regressor, using its name as the model's prediction column."""

        def fit_model(name: str) -> tuple[str, Model]:
            return name, self.fit(regressors[name], holdout_fold).setPredictionCol(name)

        return dict(map_concurrently(self.spark, fit_model, regressors))

    def out_of_fold(self, regressors: Mapping[str, Estimator]) -> DataFrame:
        """Return the rows with one out-of-fold prediction column per regressor."""

        def predict(fold: int) -> DataFrame:
            return _apply_models(
                self.fit_each(regressors, fold), self.rows.filter(f"fold = {fold}")
            )

        return reduce(
            DataFrame.unionByName, map_concurrently(self.spark, predict, self.folds)
        )


def as_vectors(matrix: DataFrame) -> DataFrame:
    """Convert the ``features`` array column to an MLlib vector."""
    return matrix.withColumn("features", array_to_vector("features"))


def score(models: Mapping[str, Model], matrix: DataFrame) -> DataFrame:
    """Score the matrix in one pass, replacing ``features`` with a prediction column per model."""
    return _apply_models(models, as_vectors(matrix))


def _as_compact_vectors(matrix: DataFrame, num_features: int) -> DataFrame:
    """Convert ``features`` to vectors, sparse where smaller, as most event type counts are zero.

    Each fit scans the rows three times and validates every stored value on each scan.
    """
    dense_df = as_vectors(matrix).withColumnRenamed("features", "_dense")
    size_hint = VectorSizeHint(
        inputCol="_dense", size=num_features, handleInvalid="optimistic"
    )
    assembler = VectorAssembler(inputCols=["_dense"], outputCol="features")
    return assembler.transform(size_hint.transform(dense_df)).drop("_dense")


def _max_concurrent_fits(spark: SparkSession, num_rows: int, num_features: int) -> int:
    """As many fits as cache about ``spark.sessionworth.fitCacheMbPerCore`` together, at least one.

    Rows that overflow the cache are read back from disk for every level of every tree.
    """
    bytes_per_core = (
        float(spark.conf.get("spark.sessionworth.fitCacheMbPerCore", "512")) * 2**20
    )
    bytes_per_fit = num_rows * (
        _CACHED_BYTES_PER_ROW + num_features * _CACHED_BYTES_PER_FEATURE
    )
    num_fits = round(
        spark.sparkContext.defaultParallelism * bytes_per_core / bytes_per_fit
    )
    return max(1, min(num_fits, max_concurrent_jobs(spark)))


def _count_rows_per_fold(df: DataFrame) -> dict[int, int]:
    return dict(sorted(df.groupBy("fold").count().collect()))


def _apply_models(models: Mapping[str, Model], df: DataFrame) -> DataFrame:
    for model in models.values():
        df = model.transform(df)
    return df.drop("features")
