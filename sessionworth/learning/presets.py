"""Hyperparameter search spaces and trial budgets for the two standard training jobs."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from sessionworth.features.table import Lag
from sessionworth.learning.folds import NUM_FOLDS, SEED
from sessionworth.learning.trees import TreeSetting, is_valid_param

INTEGER_PARAMS = ("trees", "max_depth", "max_leaves", "max_bins")

Range = tuple[float, float]


@dataclass(frozen=True)
class SearchSpace:
    """The trial budget and inclusive hyperparameter ranges for one model."""

    trials: int
    ranges: Mapping[str, Range]

    def __post_init__(self) -> None:
        if self.trials < 1:
            raise ValueError("a search needs at least one trial per model")
        for name, (low, high) in self.ranges.items():
            if not (
                is_valid_param(name, low) and is_valid_param(name, high) and low <= high
            ):
                raise ValueError(f"{name} cannot range from {low} to {high}")

    def setting_at(self, point: Sequence[float]) -> TreeSetting:
        """Map a unit-cube point to hyperparameters, using equal-width bins for integers."""
        params: dict[str, float] = {}
        for (name, (low, high)), coordinate in zip(
            self.ranges.items(), point, strict=True
        ):
            if name in INTEGER_PARAMS:
                params[name] = min(
                    high, low + math.floor(coordinate * (high - low + 1))
                )
            else:
                params[name] = min(high, low + float(coordinate) * (high - low))
        return TreeSetting(**params)

    def point_of(self, setting: TreeSetting) -> list[float]:
        """Return a unit-cube point that ``setting_at`` maps back to ``setting``."""
        point = []
        for name, (low, high) in self.ranges.items():
            step = 1 if name in INTEGER_PARAMS else 0
            point.append(
                (getattr(setting, name) - low + step / 2) / (high - low + step or 1)
            )
        return point


@dataclass(frozen=True)
class Preset:
    """Training job configuration: lag strategy, per-model search spaces, fold counts and seed.

    ``folds`` applies to the search. Keep ``stacking_folds`` high even on a small budget: with two,
    the blend overfits to models trained on half the data and can underperform its base models.
    """

    lag: Lag
    spaces: Mapping[str, SearchSpace]
    folds: int = NUM_FOLDS
    stacking_folds: int = NUM_FOLDS
    seed: int = SEED

    def __post_init__(self) -> None:
        if min(self.folds, self.stacking_folds) < 2:
            raise ValueError("cross-validation needs at least two folds")

    def limited(
        self, trials: int | None = None, folds: int | None = None, **ranges: Range
    ) -> "Preset":
        """Return a copy with search overrides. A range applies only to models that define it."""
        unknown = set(ranges).difference(
            *(space.ranges for space in self.spaces.values())
        )
        if unknown:
            raise ValueError(
                f"no model of this preset has: {', '.join(sorted(unknown))}"
            )
        spaces = {
            model: SearchSpace(
                space.trials if trials is None else trials,
                {
                    name: ranges.get(name, default)
                    for name, default in space.ranges.items()
                },
            )
            for model, space in self.spaces.items()
        }
        return replace(
            self, spaces=spaces, folds=self.folds if folds is None else folds
        )

    def fixing(self, **params: float) -> "Preset":
        """Return a copy with the given hyperparameters fixed for every model."""
        fixed_ranges = {name: (value, value) for name, value in params.items()}
        spaces = {
            model: replace(space, ranges={**space.ranges, **fixed_ranges})
            for model, space in self.spaces.items()
        }
        return replace(self, spaces=spaces)

    def only(self, *models: str) -> "Preset":
        """Return a copy restricted to the given models."""
        return replace(self, spaces={model: self.spaces[model] for model in models})


# Trial budgets and hyperparameter ranges for the three-model and two-model presets.
_ADVANCED_RANGES = {
    "trees": (300, 1000),
    "learning_rate": (0.01, 0.05),
    "max_depth": (8, 15),
}
ADVANCED = Preset(
    Lag.ID,
    {
        "leaf_capped": SearchSpace(100, _ADVANCED_RANGES | {"max_leaves": (30, 80)}),
        "subsampled": SearchSpace(
            100,
            _ADVANCED_RANGES
            | {"row_fraction": (0.7, 1.0), "column_fraction": (0.7, 1.0)},
        ),
        "regularized": SearchSpace(
            75, _ADVANCED_RANGES | {"max_depth": (6, 10), "l2_penalty": (0.01, 1.0)}
        ),
    },
)
_BASIC_RANGES = {
    "trees": (200, 800),
    "learning_rate": (0.01, 0.05),
    "max_depth": (6, 12),
}
BASIC = Preset(
    Lag.NONE,
    {
        "leaf_capped": SearchSpace(30, _BASIC_RANGES | {"max_leaves": (25, 60)}),
        "subsampled": SearchSpace(
            20,
            _BASIC_RANGES | {"row_fraction": (0.6, 0.9), "column_fraction": (0.6, 0.9)},
        ),
    },
)

PRESETS = {"advanced": ADVANCED, "basic": BASIC}
