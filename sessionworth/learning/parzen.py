"""Parzen estimator sampling of the next trial from earlier results (Bergstra et al., 2011)."""

import math

import numpy as np

_GOOD_QUANTILE = 0.25
_NUM_CANDIDATES = 64


def suggest_point(
    points: np.ndarray, errors: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return the unit-cube candidate with the highest density ratio of good to bad points."""
    num_points, num_dims = points.shape
    ranked = points[np.argsort(errors, kind="stable")]
    good, bad = np.split(ranked, [math.ceil(_GOOD_QUANTILE * num_points)])
    sigma = 0.25 * num_points ** (-1 / (num_dims + 4))

    samples = rng.normal(rng.choice(good, _NUM_CANDIDATES), sigma)
    candidates = 1 - np.abs(
        1 - samples % 2
    )  # Reflect out-of-bounds samples into the unit cube.
    ratios = _estimate_density(candidates, good, sigma) / _estimate_density(
        candidates, bad, sigma
    )
    return candidates[np.argmax(ratios)]


def _estimate_density(
    query_points: np.ndarray, points: np.ndarray, sigma: float
) -> np.ndarray:
    """Evaluate a Gaussian kernel density estimate of ``points`` with one uniform component."""
    distances = (query_points[:, None, :] - points[None, :, :]) / sigma
    kernels = np.exp(-(distances**2) / 2) / (sigma * math.sqrt(2 * math.pi))
    return (1 + kernels.prod(axis=2).sum(axis=1)) / (1 + len(points))
