"""A linear classifier trained on positive and unlabelled (PU) examples (Kiryo et al., 2017).

Unlabelled examples are a mix of both classes, so the negative risk is estimated as the risk of
labelling all of them negative, minus the positives' contribution. A model that overfits the
positives drives this estimate below zero, which is impossible for a true risk. The gradient of
that term is then reversed until the estimate recovers.
"""

from typing import NamedTuple

import numpy as np

_NUM_STEPS = 300
_LEARNING_RATE = 0.1
# Added to the negative-class probability to bound the loss of any single example.
_FLOOR = 0.005


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format with ``height`` rows, one per example."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_non_negative_pu(
    features: SparseRows,
    is_positive: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
    l2_penalties: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by minimizing the corrected logistic risk with Adam.

    ``prior`` is the fraction of positives among the unlabelled examples, and ``l2_penalties`` holds
    the regularization strength of each feature. An example may be both positive and unlabelled.
    """
    pos_weights = prior * is_positive / max(is_positive.sum(), 1)
    neg_weights = is_unlabelled / max(is_unlabelled.sum(), 1) - pos_weights
    params = np.append(np.full(len(l2_penalties), 3.0), np.log(prior / (1 - prior)))
    weights = params[:-1]
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, _NUM_STEPS + 1):
        pos_probs = sigmoid(features.times(weights) + params[-1])
        neg_probs = 1 - pos_probs + _FLOOR
        neg_risk = neg_weights @ np.log((1 + _FLOOR) / neg_probs)
        logit_grad = (1 - pos_probs) * (
            np.sign(neg_risk) * neg_weights * pos_probs / neg_probs - pos_weights
        )
        weight_grad = np.bincount(
            features.columns, features.values * logit_grad[features.rows], len(weights)
        )
        gradient = np.append(weight_grad + l2_penalties * weights, logit_grad.sum())

        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        params -= _LEARNING_RATE * first_moment / (1 - 0.9**step) / scale
        np.maximum(weights, 0, out=weights)
    return weights, float(params[-1])
