"""Convex combination weights computed from the second moments of model errors."""

import math
from collections.abc import Sequence

import numpy as np

RELATIVE_GAP = 1e-7


def solve_blend_weights(moments: Sequence[np.ndarray]) -> dict[str, np.ndarray]:
    """Minimise ``w @ G @ w`` subject to w >= 0 and sum(w) = 1 for each flattened matrix G."""
    matrices = [flat.reshape(math.isqrt(len(flat)), -1) for flat in moments]
    weights = [_min_norm_point(matrix) for matrix in matrices]
    return {
        "weight": np.array(weights),
        "model_mse": np.array([matrix.diagonal() for matrix in matrices]),
        "blend_mse": np.array(
            [max(w @ matrix @ w, 0.0) for w, matrix in zip(weights, matrices)]
        ),
    }


def _min_norm_point(gram: np.ndarray) -> np.ndarray:
    """Find the weights of the minimum-norm point with Wolfe's algorithm (1976).

    Each iteration adds the model with the lowest gradient to the support, then removes models
    whose weight drops to zero.
    """
    weights = np.eye(len(gram))[gram.diagonal().argmin()]
    while True:
        gradient = gram @ weights
        mse = weights @ gradient
        if gradient.min() >= mse * (1 - RELATIVE_GAP):
            return weights
        candidate = _minimize_on_support(gram, weights, gradient.argmin())
        if candidate @ gram @ candidate >= mse:
            return weights
        weights = candidate


def _minimize_on_support(
    gram: np.ndarray, weights: np.ndarray, entering_index: int
) -> np.ndarray:
    support = weights > 0
    support[entering_index] = True
    while True:
        pivot, *others = np.flatnonzero(support)
        basis = np.eye(len(gram))[others] - np.eye(len(gram))[pivot]
        step = (
            np.linalg.lstsq(basis @ gram @ basis.T, -basis @ gram @ weights)[0] @ basis
        )
        blocking = np.flatnonzero(weights + step < 0)
        if not len(blocking):
            return weights + step
        step_limits = weights[blocking] / -step[blocking]
        support[blocking[step_limits.argmin()]] = False
        weights = np.maximum(weights + step_limits.min() * step, 0.0) * support
