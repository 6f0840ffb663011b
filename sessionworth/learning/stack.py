"""Stacked ensemble of boosted trees, blended with weights learned from out-of-fold predictions."""

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from sessionworth.features.preparation import Preparation
from sessionworth.features.table import Lag
from sessionworth.features.visits import Visits
from sessionworth.learning.blend import fit_blend, aggregate_session_values
from sessionworth.learning.folds import SEED, contiguous_fold, shuffled_fold
from sessionworth.learning.presets import ADVANCED, Preset
from sessionworth.learning.search import HyperparameterSearch, get_best_trials
from sessionworth.learning.training import TrainingSet, score
from sessionworth.learning.trees import TreeSetting
from sessionworth.operators.concurrency import run_concurrently, map_concurrently
from sessionworth.operators.least_squares import LinearModel
from sessionworth.sources import files

_log = logging.getLogger(__name__)

Settings = Mapping[str, TreeSetting]


@dataclass(frozen=True)
class Stack:
    """Everything needed for scoring: feature preparation, fitted base models and their blend."""

    preparation: Preparation
    settings: Settings
    models: Mapping[str, GBTRegressionModel]
    blend: LinearModel

    @classmethod
    def fit(
        cls,
        visits: Visits,
        preset: Preset = ADVANCED,
        settings: Settings | None = None,
        *,
        record: str | None = None,
        wave_size: int | None = None,
    ) -> "Stack":
        """Train the ensemble on an aggregated, labelled event log.

        Without ``settings``, runs ``HyperparameterSearch`` first with ``record`` and ``wave_size``.
        Per-fold models are only used to fit the blend; scoring uses models refit on all rows.
        """
        preparation, features = Preparation.fit(visits, preset.lag)
        matrix = preparation.labelled_matrix(features)
        stacking_fold = shuffled_fold(preset.stacking_folds, preset.seed)
        if settings is None:
            tuning_set = build_tuning_set(matrix, preset)
            best = get_best_trials(
                HyperparameterSearch(tuning_set, preset, record, wave_size).run()
            )
            for trial in best.values():
                _log.info(
                    "best %s: %s, mse %.4f",
                    trial.model,
                    trial.setting.as_json(),
                    trial.mse,
                )
            settings = {model: best[model].setting for model in preset.spaces}
            training_set = tuning_set.refolded(stacking_fold)
        else:
            training_set = TrainingSet.of(matrix, stacking_fold)

        regressors = {
            name: setting.regressor(preset.seed) for name, setting in settings.items()
        }
        blend, models = run_concurrently(
            training_set.spark,
            lambda: fit_blend(training_set.out_of_fold(regressors), list(regressors)),
            lambda: training_set.fit_each(regressors),
        )
        if blend is None:
            raise ValueError("the base models gave no finite out-of-fold predictions")
        return cls(preparation, settings, models, blend)

    @classmethod
    def fit_single(
        cls, visits: Visits, setting: TreeSetting, lag: Lag = Lag.ID, seed: int = SEED
    ) -> "Stack":
        """Train a single model named ``trees``, with an identity blend."""
        preparation, features = Preparation.fit(visits, lag)
        training_set = TrainingSet.of(preparation.labelled_matrix(features))
        models = training_set.fit_each({"trees": setting.regressor(seed)})
        return cls(
            preparation, {"trees": setting}, models, LinearModel(0.0, {"trees": 1.0})
        )

    def score_features(self, features: DataFrame) -> DataFrame:
        """Score unimputed features, returning a column per base model and a raw ``prediction``."""
        scored_df = score(self.models, self.preparation.matrix(features))
        return scored_df.withColumn("prediction", self.blend.prediction())

    def predict_visits(self, visits: Visits) -> DataFrame:
        """Predict each session's final value from visits aggregated by the training event types."""
        return aggregate_session_values(
            self.score_features(self.preparation.features(visits)), "prediction"
        )

    def predict(self, events: DataFrame) -> DataFrame:
        """Predict each session's final value from an event log, ignoring any labels in it."""
        return self.predict_visits(self.preparation.summarize(events))

    def describe(self) -> dict:
        """Return the lag strategy, configured and effective MLlib parameters, and the blend."""
        return {
            "lag": self.preparation.lag,
            "settings": {
                name: setting.as_dict() for name, setting in self.settings.items()
            },
            "effective": {
                name: setting.effective() for name, setting in self.settings.items()
            },
            "blend": asdict(self.blend),
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the stack to a new directory, staging the write so it appears only when complete."""
        tmp_dir = f"{path}-{uuid4().hex}"
        self.preparation.save(spark, tmp_dir)
        map_concurrently(
            spark, lambda name: self.models[name].save(f"{tmp_dir}/{name}"), self.models
        )
        files.write_json(spark, f"{tmp_dir}/stack.json", self.describe())
        files.move(spark, tmp_dir, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Stack":
        """Load a saved stack. The training data is not required."""
        if not files.exists(spark, f"{path}/stack.json"):
            raise FileNotFoundError(f"{path} holds no completely saved stack")
        metadata = files.read_json(spark, f"{path}/stack.json")
        settings = {
            name: TreeSetting(**params) for name, params in metadata["settings"].items()
        }
        models = map_concurrently(
            spark, lambda name: GBTRegressionModel.load(f"{path}/{name}"), settings
        )
        return cls(
            Preparation.load(spark, path),
            settings,
            dict(zip(settings, models, strict=True)),
            LinearModel(**metadata["blend"]),
        )


def build_tuning_set(matrix: DataFrame, preset: Preset) -> TrainingSet:
    """Split a labelled feature matrix into contiguous folds for the preset's search."""
    return TrainingSet.of(matrix, contiguous_fold(matrix, preset.folds))
