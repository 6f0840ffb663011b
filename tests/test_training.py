"""Training tests on synthetic data, covering boosting, regularization and reproducibility."""

from threading import Condition

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionworth.learning.presets import ADVANCED
from sessionworth.learning.search import HyperparameterSearch
from sessionworth.learning.stack import build_tuning_set
from sessionworth.learning.training import TrainingSet, as_vectors, score
from sessionworth.learning.trees import TreeSetting
from sessionworth.operators.concurrency import map_concurrently
from sessionworth.schema import LABEL, VISIT_KEY
from tests.comparing import assert_same_rows


def make_additive_matrix(spark, num_rows: int, first: int = 0) -> DataFrame:
    """Build a matrix whose label is the sum of four features, which no single small tree can fit."""
    features = F.array(
        *(F.pmod(F.xxhash64("id", F.lit(i)), F.lit(1_000)) / 10 for i in range(4))
    )
    return (
        spark.range(first, first + num_rows)
        .withColumn("features", features)
        .selectExpr("string(id) AS user_session", "'u' AS user_id", "features")
        .withColumn(LABEL, sum(F.col("features")[i] for i in range(4)))
    )


def test_boosting_reduces_holdout_error(spark):
    setting = TreeSetting(trees=20, learning_rate=0.05, max_depth=8, max_leaves=8)
    model = TrainingSet.of(make_additive_matrix(spark, 3_000)).fit(setting.regressor())
    holdout_df = as_vectors(make_additive_matrix(spark, 1_000, first=3_000))
    errors = model.evaluateEachIteration(holdout_df, "squared")
    assert len(errors) == 20 and errors[-1] < 0.7 * errors[0]


def test_l2_penalty_reduces_tree_size_on_small_and_large_datasets(spark):
    for num_rows in (8_000, 80_000):
        training_set = TrainingSet.of(make_additive_matrix(spark, num_rows))
        low_penalty_nodes, high_penalty_nodes = (
            training_set.fit(
                TreeSetting(1, max_depth=10, l2_penalty=penalty).regressor()
            ).totalNumNodes
            for penalty in (0.01, 1.0)
        )
        assert high_penalty_nodes < 0.7 * low_penalty_nodes


def test_subsampled_trees_are_independent_of_parallelism(spark, monkeypatch):
    setting = TreeSetting(2, max_depth=3, row_fraction=0.7, column_fraction=0.7)

    def fit_and_predict(cores: int):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        session = spark.newSession()
        session.conf.set("spark.sessionworth.concurrentJobs", cores)
        session.conf.set("spark.sql.shuffle.partitions", cores)
        training_set = TrainingSet.of(
            make_additive_matrix(session, 40_000).repartition(cores)
        )
        models = training_set.fit_each({"trees": setting.regressor()})
        return score(models, make_additive_matrix(session, 200, 40_000)).toArrow()

    assert_same_rows(fit_and_predict(cores=1), fit_and_predict(cores=5))


def test_sparse_vectors_omit_zeros_and_produce_same_trees_as_dense(spark):
    one_hot_features = F.expr(
        "transform(sequence(0, 59), no -> double(user_session % 60 = no))"
    )
    matrix_df = make_additive_matrix(spark, 3_000).withColumn(
        "features", F.concat("features", one_hot_features)
    )
    matrix_df = matrix_df.withColumn(LABEL, F.col(LABEL) + 500 * F.col("features")[9])
    training_set = TrainingSet.of(matrix_df)
    assert max(len(row.features.values) for row in training_set.rows.collect()) == 5

    regressor = TreeSetting(
        3, max_depth=3, row_fraction=0.7, column_fraction=0.7
    ).regressor()
    dense_df = as_vectors(matrix_df).repartition(1).sortWithinPartitions(*VISIT_KEY)
    model = training_set.fit(regressor)
    expected = regressor.fit(dense_df)
    assert model.featureImportances[9] > 0
    assert (
        model.toDebugString.splitlines()[1:] == expected.toDebugString.splitlines()[1:]
    )


def test_recorded_trials_are_not_reused_when_features_change(spark, tmp_path):
    preset = ADVANCED.only("leaf_capped").limited(1, 2, trees=(1, 1), max_depth=(2, 2))
    matrix_df = make_additive_matrix(spark, 400)

    def make_search(df: DataFrame) -> HyperparameterSearch:
        return HyperparameterSearch(build_tuning_set(df, preset), preset, str(tmp_path))

    (baseline_trial,) = make_search(matrix_df).run()
    (zeroed_features_trial,) = make_search(
        matrix_df.withColumn("features", F.array_repeat(F.lit(0.0), 4))
    ).run()
    assert zeroed_features_trial.mse > 1.2 * baseline_trial.mse
    assert make_search(matrix_df.repartition(3)).record().count() == 1


class ConcurrencyTrackingRegressor:
    """Fake regressor that records the peak number of concurrent fits."""

    def __init__(self):
        self.running = 0
        self.most = 0
        self._changed = Condition()

    def copy(self):
        return self

    def fit(self, df):
        with self._changed:
            self.running += 1
            self.most = max(self.most, self.running)
            self._changed.notify_all()
            self._changed.wait_for(lambda: self.most == 4, timeout=0.5)
            self.running -= 1


@pytest.mark.parametrize(
    ("rows", "width", "at_once"),
    [(100, 4, 4), (2_000, 4, 2), (20_000, 4, 1), (2_000, 200, 1)],
)
def test_cache_budget_limits_concurrent_fits(spark, rows, width, at_once):
    session = spark.newSession()
    regressor = ConcurrencyTrackingRegressor()
    cache_mb_per_core = 1 / spark.sparkContext.defaultParallelism
    session.conf.set("spark.sessionworth.fitCacheMbPerCore", str(cache_mb_per_core))
    features = F.array_repeat(F.col(LABEL), width)
    training_set = TrainingSet.of(
        make_additive_matrix(session, rows).withColumn("features", features)
    )
    map_concurrently(session, training_set.fit, [regressor] * 4)
    assert regressor.most == at_once


def test_cache_budget_is_shared_across_training_sets(spark):
    session = spark.newSession()
    regressor = ConcurrencyTrackingRegressor()
    session.conf.set("spark.sessionworth.fitCacheMbPerCore", "0")
    training_sets = [
        TrainingSet.of(make_additive_matrix(session, 100, first_id))
        for first_id in (0, 100, 200)
    ]
    map_concurrently(
        session, lambda training_set: training_set.fit(regressor), training_sets
    )
    assert regressor.most == 1
