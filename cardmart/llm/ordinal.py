"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

A single weight vector gives each example a score s. Ordered thresholds t divide the score range into
grades: P(grade > k) = sigmoid(s - t[k]).
"""

from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-4
_MIN_THRESHOLD_GAP = 1e-3


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "SparseRows":
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


class OrdinalModel(NamedTuple):
    grades: np.ndarray
    """The grades seen in training, ascending."""
    weights: np.ndarray
    thresholds: np.ndarray
    """One threshold between each pair of adjacent grades."""

    def at_least(self, features: SparseRows) -> np.ndarray:
        """Return P(grade >= k) for each example and grade k."""
        return _sigmoid(
            features.times(self.weights)[:, None] - np.append(-np.inf, self.thresholds)
        )


def fit_ordinal(
    features: SparseRows, labels: np.ndarray, penalty: float
) -> OrdinalModel:
    """Fit the model by maximum likelihood, with non-negative weights and L1 regularisation of strength `penalty`.

    Uses accelerated projected gradient descent. The thresholds are parameterised as the first threshold and
    the gaps after it, so constraining the gaps to be positive keeps them ordered.
    """
    grades, ranks = np.unique(labels, return_inverse=True)
    dim = features.shape[1]
    label_cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    gaps = np.diff(np.log(label_cdf / (1 - label_cdf)), prepend=0)
    lower_bounds = np.concatenate(
        [
            np.zeros(dim),
            np.where(np.arange(len(gaps)) == 0, -np.inf, _MIN_THRESHOLD_GAP),
        ]
    )
    # Diagonal preconditioner: rare features take larger steps than common ones.
    precond = np.append(
        np.bincount(features.columns, features.values**2, dim) + 1,
        np.full(len(gaps), len(ranks)),
    )

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        cuts = np.concatenate([[-np.inf], np.cumsum(params[dim:]), [np.inf]])
        scores = features.times(params[:dim])
        upper = cuts[ranks + 1] - scores
        lower = cuts[ranks] - scores
        span = np.diff(cuts)[ranks]
        # Numerically stable form: sigmoid(a) - sigmoid(b) = sigmoid(a) * sigmoid(-b) * (1 - exp(b - a)).
        loss = (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(-np.expm1(-span))
        )
        span_term = np.exp(-span) / -np.expm1(-span)
        grad_upper = -_sigmoid(-upper) - span_term
        grad_lower = _sigmoid(lower) + span_term
        grad_cuts = (
            np.bincount(ranks + 1, grad_upper, len(cuts))
            + np.bincount(ranks, grad_lower, len(cuts))
        )[1:-1]
        grad_weights = penalty - features.transposed().times(grad_upper + grad_lower)
        return loss.sum() + penalty * params[:dim].sum(), np.append(
            grad_weights, np.cumsum(grad_cuts[::-1])[::-1]
        )

    params = lookahead = np.append(np.zeros(dim), gaps)
    lr, momentum_steps = 1.0, 0
    for _ in range(_MAX_ITERATIONS):
        loss, grad = loss_and_grad(lookahead)
        while True:
            step = np.maximum(lookahead - lr * grad / precond, lower_bounds) - lookahead
            if (
                loss_and_grad(lookahead + step)[0]
                <= loss + grad @ step + step**2 @ precond / (2 * lr) + 1e-9
            ):
                break
            lr /= 2
        params, delta = lookahead + step, lookahead + step - params
        if np.abs(delta).max(initial=0) < _TOLERANCE:
            break
        momentum_steps = momentum_steps + 1 if (step * precond) @ delta > 0 else 0
        lookahead = np.maximum(
            params + momentum_steps / (momentum_steps + 3) * delta, lower_bounds
        )
        lr = lr * 1.1
    return OrdinalModel(grades, params[:dim], np.cumsum(params[dim:]))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
