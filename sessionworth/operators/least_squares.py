"""Least-squares regression on a few columns, using moments that Spark aggregates in one pass.

Moments can be merged across groups, so the same pass also gives every leave-one-fold-out fit. When
predictors are constant or collinear, the minimum-norm solution is used; MLlib's
``LinearRegression`` would return an arbitrary one of the equivalent solutions.
"""

from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionworth.operators.small import collect_at_most

_MAX_GROUPS = 10_000

# Eigenvalues of the predictors' correlation matrix below this are treated as rounding error.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per predictor column."""

    intercept: float
    weights: Mapping[str, float]

    def prediction(self) -> Column:
        """Return the prediction column, which is null where any predictor is null."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))


@dataclass(frozen=True)
class Moments:
    """Count, min/max, means and scatter matrix of the predictors and the label (stored last)."""

    predictors: Sequence[str]
    count: int
    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        count = self.count + other.count
        mean_delta = other.mean - self.mean
        between_scatter = np.outer(mean_delta, mean_delta) * (
            self.count * other.count / count
        )
        return Moments(
            self.predictors,
            count,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.mean + mean_delta * (other.count / count),
            self.scatter + other.scatter + between_scatter,
        )

    def error_of(self, model: LinearModel) -> float:
        """Return the model's mean squared error on these rows: variance plus squared bias."""
        residual_weights = np.array(
            [*(-model.weights.get(name, 0.0) for name in self.predictors), 1.0]
        )
        variance = max(
            0.0, residual_weights @ self.scatter @ residual_weights / self.count
        )
        return float(variance + (residual_weights @ self.mean - model.intercept) ** 2)

    def fit_constant(self) -> LinearModel:
        """Fit an intercept-only model that predicts the mean label."""
        return LinearModel(float(self.mean[-1]), dict.fromkeys(self.predictors, 0.0))

    def fit(self) -> LinearModel:
        """Fit a least-squares model with an intercept and no regularization."""
        weights = np.zeros(len(self.predictors))
        non_constant = np.flatnonzero(
            ((self.low < self.high) & (self.scatter.diagonal() > 0))[:-1]
        )
        if non_constant.size:
            gram = self.scatter[np.ix_(non_constant, non_constant)]
            weights[non_constant] = _solve_min_norm(
                gram, self.scatter[non_constant, -1]
            )
        intercept = float(self.mean[-1] - weights @ self.mean[:-1])
        return LinearModel(
            intercept, dict(zip(self.predictors, weights.tolist(), strict=True))
        )


def compute_group_moments(
    df: DataFrame, group_key: Column | str, predictors: Sequence[str], label: str
) -> dict[Hashable, Moments]:
    """Compute moments for a small number of groups, such as folds. All values must be finite."""
    columns = [f"double({name})" for name in (*predictors, label)]

    def build_array_expr(template: str) -> str:
        return f"array({', '.join(template.format(name) for name in columns)})"

    covariances = ", ".join(
        build_array_expr(f"covar_pop({name}, {{}})") for name in columns
    )
    agg_exprs = [
        "count(*)",
        build_array_expr("min({})"),
        build_array_expr("max({})"),
        build_array_expr("avg({})"),
        f"array({covariances})",
    ]
    summaries = collect_at_most(
        df.groupBy(group_key).agg(*map(F.expr, agg_exprs)), _MAX_GROUPS, "groups"
    )
    return {
        key: Moments(
            predictors, count, *map(np.array, vectors), np.array(covariance) * count
        )
        for key, count, *vectors, covariance in summaries
    }


def pool_moments(groups: Iterable[Moments]) -> Moments | None:
    """Merge the moments of all groups, or return None if there are no groups."""
    groups = list(groups)
    return reduce(Moments.__add__, groups) if groups else None


def fit_least_squares(
    df: DataFrame, predictors: Sequence[str], label: str
) -> LinearModel | None:
    """Fit a least-squares model on all rows, or return None if ``df`` is empty."""
    moments = pool_moments(
        compute_group_moments(df, F.lit(True), predictors, label).values()
    )
    return moments.fit() if moments else None


def prediction_column(model: LinearModel | None) -> Column:
    """Return the model's prediction column, or a null column if no model was fitted."""
    return model.prediction() if model else F.expr("double(NULL)")


def cross_validation_errors(
    folds: Mapping[Hashable, Moments],
    fit: Callable[[Moments], LinearModel] = Moments.fit,
) -> dict[Hashable, float]:
    """Return each fold's held-out mean squared error; empty with fewer than two folds."""
    fold_moments = list(folds.values())
    prefix_sums = [None, *accumulate(fold_moments[:-1])]
    suffix_sums = [None, *accumulate(reversed(fold_moments[1:]))][::-1]
    errors = {}
    for index, (fold, test_moments) in enumerate(folds.items()):
        if train_moments := pool_moments(
            moments for moments in (prefix_sums[index], suffix_sums[index]) if moments
        ):
            errors[fold] = test_moments.error_of(fit(train_moments))
    return errors


def _solve_min_norm(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of the normal equations.

    Rank is determined from the correlation matrix, so it does not depend on predictor scale.
    """
    scale = np.sqrt(gram.diagonal())
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(scale, scale))
    eigenvectors = eigenvectors / scale[:, None]
    is_nonzero = eigenvalues > _COLLINEARITY_TOLERANCE
    solution_basis = eigenvectors[:, is_nonzero]
    null_basis = eigenvectors[:, ~is_nonzero]
    solution = solution_basis @ (solution_basis.T @ rhs / eigenvalues[is_nonzero])
    return solution - null_basis @ np.linalg.lstsq(null_basis, solution, rcond=None)[0]
