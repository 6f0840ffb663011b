"""Hyperparameter search for boosted trees, scored by cross-validated mean squared error.

Each fit is distributed across the cluster, and several trials run concurrently. A trial's
hyperparameters depend only on the seed, its ID and earlier waves, so a resumed search produces
the same trials as an uninterrupted one.
"""

import hashlib
import json
import zlib
from collections.abc import Sequence
from statistics import fmean
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from sessionworth.learning.parzen import suggest_point
from sessionworth.learning.presets import Preset
from sessionworth.learning.training import TrainingSet
from sessionworth.learning.trees import TreeSetting
from sessionworth.operators.concurrency import map_concurrently
from sessionworth.operators.small import create_small_dataframe
from sessionworth.sources import files

_TRIAL_SCHEMA = "model string, trial_id bigint, run_no int, params string, fold_mse array<double>, mse double"


class Trial(NamedTuple):
    """One hyperparameter setting for a model and its MSE on each fold."""

    model: str
    trial_id: int
    setting: TreeSetting
    fold_mse: Sequence[float]

    @property
    def mse(self) -> float:
        """The mean MSE across folds, not weighted by fold size."""
        return fmean(self.fold_mse)


class HyperparameterSearch:
    """Hyperparameter search over a preset's search spaces on one training set.

    Uses random search by default. If ``wave_size`` is set, trials run in waves of that many per
    model, and each wave after the first is sampled based on the scores of earlier waves.

    If a ``record`` directory is given, each trial is persisted on completion and never rerun.
    Searches that differ in data, folds, seed or ranges use separate subdirectories.
    """

    def __init__(
        self,
        training_set: TrainingSet,
        preset: Preset,
        record: str | None = None,
        wave_size: int | None = None,
    ):
        self._training = training_set
        self._preset = preset
        self._wave_size = wave_size
        self._spark = training_set.spark
        self._folder = f"{record}/{self._fingerprint()}" if record else None

    def run(self, stop_after: int | None = None) -> list[Trial]:
        """Run pending trials, up to ``stop_after`` per model in total; return saved and new ones."""
        budgets = {
            model: space.trials if stop_after is None else min(space.trials, stop_after)
            for model, space in self._preset.spaces.items()
        }
        saved_rows = self.record().collect() if self._folder else []
        run_no = 1 + max((row.run_no for row in saved_rows), default=0)
        trials = [
            Trial(
                row.model,
                row.trial_id,
                TreeSetting(**json.loads(row.params)),
                row.fold_mse,
            )
            for row in saved_rows
            if row.trial_id < budgets[row.model]
        ]
        completed_keys = {(trial.model, trial.trial_id) for trial in trials}

        max_budget = max(budgets.values())
        wave_size = self._wave_size or max(max_budget, 1)
        for first_id in range(0, max_budget, wave_size):
            history = [trial for trial in trials if trial.trial_id < first_id]
            wave = [
                Trial(
                    model,
                    trial_id,
                    self._propose(model, trial_id, history),
                    fold_mse=(),
                )
                for trial_id in range(first_id, first_id + wave_size)
                for model, budget in budgets.items()
                if trial_id < budget and (model, trial_id) not in completed_keys
            ]
            trials += map_concurrently(
                self._spark, lambda trial: self._score(trial, run_no), wave
            )
        return sorted(trials, key=lambda trial: (trial.model, trial.trial_id))

    def record(self) -> DataFrame:
        """Return the persisted trials, each with the number of the run that completed it."""
        if self._folder is None or not files.exists(self._spark, self._folder):
            return create_small_dataframe(self._spark, [], _TRIAL_SCHEMA)
        return self._spark.read.json(
            self._folder, _TRIAL_SCHEMA, multiLine=True, pathGlobFilter="*.json"
        )

    def _propose(
        self, model: str, trial_id: int, history: Sequence[Trial]
    ) -> TreeSetting:
        space = self._preset.spaces[model]
        rng = np.random.default_rng(
            [self._preset.seed, zlib.crc32(model.encode()), trial_id]
        )
        model_trials = sorted(
            (t for t in history if t.model == model), key=lambda t: t.trial_id
        )
        if not model_trials:
            return space.setting_at(rng.random(len(space.ranges)))
        points = np.array([space.point_of(trial.setting) for trial in model_trials])
        errors = np.array([trial.mse for trial in model_trials])
        return space.setting_at(suggest_point(points, errors, rng))

    def _score(self, trial: Trial, run_no: int) -> Trial:
        fold_mse = self._training.cross_validate(
            trial.setting.regressor(self._preset.seed)
        )
        trial = trial._replace(fold_mse=fold_mse)
        if self._folder:
            entry = {
                "model": trial.model,
                "trial_id": trial.trial_id,
                "run_no": run_no,
                "params": trial.setting.as_json(),
                "fold_mse": fold_mse,
                "mse": trial.mse,
            }
            path = f"{self._folder}/{trial.model}-{trial.trial_id}.json"
            files.write_json(self._spark, path, entry)
        return trial

    def _fingerprint(self) -> str:
        """Hash the search inputs, excluding trial budgets so a finished search can be extended."""
        preset = self._preset
        ranges = {model: dict(space.ranges) for model, space in preset.spaces.items()}
        hash_inputs = [
            self._training.checksum(),
            preset.lag,
            preset.seed,
            ranges,
            self._wave_size,
        ]
        return hashlib.sha256(json.dumps(hash_inputs).encode()).hexdigest()[:16]


def get_best_trials(trials: Sequence[Trial]) -> dict[str, Trial]:
    """Return the lowest-MSE trial for each model, breaking ties by lowest trial ID."""
    best: dict[str, Trial] = {}
    for trial in sorted(
        trials, key=lambda trial: (trial.model, trial.mse, trial.trial_id)
    ):
        best.setdefault(trial.model, trial)
    return best


def build_trial_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return the trials as a DataFrame, with each model's best trial flagged by ``is_best``."""
    best = get_best_trials(trials)
    return create_small_dataframe(
        spark,
        [
            (
                t.model,
                t.trial_id,
                t.setting.as_json(),
                t.fold_mse,
                t.mse,
                t is best[t.model],
            )
            for t in trials
        ],
        "model string, trial_id bigint, params string, fold_mse array<double>, mse double, "
        "is_best boolean",
    )
