"""Tests for hyperparameter settings, search spaces, and adaptive and resumable searches."""

from math import nan

import numpy as np
import pytest
from sessionworth.learning.presets import ADVANCED, BASIC
from sessionworth.learning.search import HyperparameterSearch, Trial, get_best_trials
from sessionworth.learning.trees import TreeSetting
from sessionworth.sources.tables import read_table


class ConvexLossTrainingSet:
    """Fake training set whose loss is minimized at 400 trees and a learning rate of 0.04."""

    def __init__(self, spark, checksum=0, fail_after=None):
        self.spark = spark
        self.checksum = lambda: checksum
        self._fail_after = fail_after
        self.tried = []

    def cross_validate(self, regressor):
        self.tried.append(regressor)
        if self._fail_after and len(self.tried) > self._fail_after:
            raise ConnectionError("the cluster went away")
        learning_rate = 2 * regressor.getStepSize()
        error = ((regressor.getMaxIter() - 400) / 700) ** 2 + (
            (learning_rate - 0.04) / 0.04
        ) ** 2
        return [error, error + 1]


def leaf_capped(num_trials):
    return ADVANCED.only("leaf_capped").limited(num_trials)


def test_presets_have_expected_trial_budgets_and_reject_invalid_limits():
    assert [space.trials for space in ADVANCED.spaces.values()] == [100, 100, 75]
    assert [space.trials for space in BASIC.spaces.values()] == [30, 20]
    assert (ADVANCED.folds, ADVANCED.seed, BASIC.lag) == (5, 42, "none")
    with pytest.raises(ValueError, match="l2_penalty"):
        BASIC.limited(l2_penalty=(0.1, 0.2))
    with pytest.raises(ValueError, match="from 9 to 3"):
        BASIC.limited(trees=(9, 3))


@pytest.mark.parametrize("space", ADVANCED.spaces.values(), ids=ADVANCED.spaces)
def test_unit_cube_corners_map_to_inclusive_range_bounds(space):
    for corner in (0, 1):
        setting = space.setting_at([corner] * len(space.ranges))
        assert setting.as_dict() == {
            name: bounds[corner] for name, bounds in space.ranges.items()
        }
        assert space.setting_at(space.point_of(setting)) == setting


def test_settings_map_to_regressor_params(spark):
    depths = [
        TreeSetting(max_leaves=max_leaves).regressor().getMaxDepth()
        for max_leaves in (31, 32, 999)
    ]
    assert depths == [4, 5, 8]
    subsampled = TreeSetting(7, 0.04, row_fraction=0.7, column_fraction=1).regressor()
    assert (
        subsampled.getMaxIter(),
        subsampled.getStepSize(),
        subsampled.getSeed(),
    ) == (7, 0.02, 42)
    assert (subsampled.getSubsamplingRate(), subsampled.getFeatureSubsetStrategy()) == (
        0.7,
        "1.0",
    )
    regularized = [
        TreeSetting(l2_penalty=penalty).regressor() for penalty in (None, 0.01, 1)
    ]
    min_weight_fractions = [
        regressor.getMinWeightFractionPerNode() for regressor in regularized
    ]
    assert min_weight_fractions == pytest.approx([0.003, 0.00303, 0.006])
    fixed_bins_setting = (
        ADVANCED.fixing(max_bins=99).spaces["regularized"].setting_at([0.5] * 5)
    )
    assert fixed_bins_setting.regressor().getMaxBins() == 99


def test_invalid_settings_raise_unless_loaded_from_log():
    logged_params = {
        "trees": 0,
        "learning_rate": nan,
        "row_fraction": 1.5,
        "max_leaves": None,
    }
    assert TreeSetting.from_logged(logged_params | {"max_depth": 9}) == TreeSetting(
        max_depth=9
    )
    with pytest.raises(ValueError, match="row_fraction"):
        TreeSetting(row_fraction=1.5)


def test_ties_are_broken_by_earliest_trial():
    trials = [
        Trial("m", trial_id, TreeSetting(), [error])
        for trial_id, error in enumerate([7, 5, 5])
    ]
    assert get_best_trials(trials[::-1])["m"].trial_id == 1


@pytest.mark.parametrize("wave_size", [None, 4])
def test_resumed_search_matches_uninterrupted_search(spark, tmp_path, wave_size):
    def run_search(**options):
        training_set = ConvexLossTrainingSet(spark)
        trials = HyperparameterSearch(
            training_set, leaf_capped(11), str(tmp_path), wave_size
        ).run(**options)
        return trials, len(training_set.tried)

    expected = HyperparameterSearch(
        ConvexLossTrainingSet(spark), leaf_capped(11), wave_size=wave_size
    ).run()
    assert run_search(stop_after=5) == (expected[:5], 5)
    assert run_search() == (expected, 6)
    assert run_search() == (expected, 0)


def test_completed_trials_are_preserved_after_crash(spark, tmp_path):
    failing_search = HyperparameterSearch(
        ConvexLossTrainingSet(spark, fail_after=15), leaf_capped(30), str(tmp_path)
    )
    with pytest.raises(ConnectionError):
        failing_search.run()
    num_completed = failing_search.record().count()
    training_set = ConvexLossTrainingSet(spark)
    HyperparameterSearch(training_set, leaf_capped(30), str(tmp_path)).run()
    assert num_completed > 0 and len(training_set.tried) == 30 - num_completed


def test_saved_trials_are_not_reused_for_different_data(spark, tmp_path):
    HyperparameterSearch(
        ConvexLossTrainingSet(spark), leaf_capped(2), str(tmp_path)
    ).run()
    assert (
        HyperparameterSearch(
            ConvexLossTrainingSet(spark, checksum=1), leaf_capped(2), str(tmp_path)
        )
        .record()
        .isEmpty()
    )


def test_adaptive_search_converges_toward_best_setting(spark):
    def mean_late_trial_error(wave_size):
        trials = HyperparameterSearch(
            ConvexLossTrainingSet(spark), leaf_capped(40), wave_size=wave_size
        ).run()
        return np.mean([trial.fold_mse[0] for trial in trials[20:]])

    assert (
        mean_late_trial_error(wave_size=5) < mean_late_trial_error(wave_size=None) / 2
    )
