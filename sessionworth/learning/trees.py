"""Gradient-boosted tree hyperparameters and their mapping to MLlib's ``GBTRegressor``.

The three base models use the same estimator and differ in how they are regularized:

- ``leaf_capped`` sets ``max_leaves``. MLlib grows trees level by level, so the cap becomes the
  maximum depth at which a full tree stays within it; ``effective`` reports that depth.
- ``subsampled`` sets ``row_fraction`` (sampled per tree) and ``column_fraction`` (per node).
- ``regularized`` sets ``l2_penalty``. MLlib has no leaf penalty, so as a substitute the minimum
  fraction of rows per leaf is multiplied by 1 + ``l2_penalty`` to limit small leaves.
"""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.ml.regression import GBTRegressor

from sessionworth.learning.folds import SEED
from sessionworth.schema import LABEL

# MLlib applies no shrinkage to its first tree, so smaller leaves would overfit individual labels.
_MIN_LEAF_ROWS = 20
# Minimum leaf size for trees without a leaf cap, as a fraction so it scales with the row count.
_MIN_LEAF_FRACTION = 0.003

# Valid range of each parameter: lower bound exclusive, upper bound inclusive.
_PARAM_BOUNDS = {
    "trees": (0, 2**31 - 1),
    "learning_rate": (0, 1),
    "max_depth": (0, 30),
    "max_leaves": (1, 2**31 - 1),
    "row_fraction": (0, 1),
    "column_fraction": (0, 1),
    "l2_penalty": (0, 100),
    "max_bins": (1, 2**16),
}


def is_valid_param(name: str, value: float | None) -> bool:
    """Return whether ``value`` is set and within the parameter's valid range."""
    low, high = _PARAM_BOUNDS[name]
    return value is not None and low < value <= high


@dataclass(frozen=True)
class TreeSetting:
    """Hyperparameters for boosting with squared-error loss. None leaves a constraint unset."""

    trees: int = 300
    learning_rate: float = 0.05
    max_depth: int = 8
    max_leaves: int | None = None
    row_fraction: float | None = None
    column_fraction: float | None = None
    l2_penalty: float | None = None
    max_bins: int | None = None

    def __post_init__(self) -> None:
        for name, value in self.as_dict().items():
            if not is_valid_param(name, value):
                raise ValueError(f"{name} cannot be {value}")

    @classmethod
    def from_logged(cls, params: Mapping[str, Any]) -> "TreeSetting":
        """Build a setting from a logged trial, using defaults for null or invalid fields."""
        return cls(
            **{
                name: params[name]
                for name in _PARAM_BOUNDS
                if is_valid_param(name, params.get(name))
            }
        )

    def as_dict(self) -> dict[str, float]:
        """Return the non-null fields as a dict."""
        return {
            name: value for name, value in asdict(self).items() if value is not None
        }

    def as_json(self) -> str:
        """Serialize the non-null fields as a JSON object."""
        return json.dumps(self.as_dict())

    def capped(
        self, max_trees: int | None = None, max_depth: int | None = None
    ) -> "TreeSetting":
        """Return a copy with the tree count and depth capped at the given limits, if any."""
        return replace(
            self,
            trees=min(self.trees, max_trees or self.trees),
            max_depth=min(self.max_depth, max_depth or self.max_depth),
        )

    def effective(self) -> dict[str, float]:
        """Return the effective tree constraints that MLlib applies."""
        depth = self.max_depth
        fraction = _MIN_LEAF_FRACTION * (1 + (self.l2_penalty or 0))
        if self.max_leaves is not None:
            depth = min(depth, self.max_leaves.bit_length() - 1)
            fraction = fraction - _MIN_LEAF_FRACTION
        return {
            "max_depth": depth,
            "max_leaves": min(2**depth, int(1 / fraction)) if fraction else 2**depth,
            "min_leaf_rows": _MIN_LEAF_ROWS,
            "min_leaf_share": fraction,
            "max_bins": self.max_bins or 32,
        }

    def regressor(self, seed: int = SEED) -> GBTRegressor:
        """Build a ``GBTRegressor`` that reads the ``features`` vector and the label column.

        MLlib fits each tree after the first to twice the residual, so the learning rate is halved.
        """
        effective = self.effective()
        return GBTRegressor(
            labelCol=LABEL,
            maxIter=self.trees,
            stepSize=self.learning_rate / 2,
            maxDepth=effective["max_depth"],
            maxBins=effective["max_bins"],
            minInstancesPerNode=effective["min_leaf_rows"],
            minWeightFractionPerNode=effective["min_leaf_share"],
            subsamplingRate=self.row_fraction or 1.0,
            featureSubsetStrategy=str(float(self.column_fraction or 1)),
            seed=seed,
        )
