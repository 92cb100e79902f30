"""Batched bounded least squares for many series.

A forecasting recurrence is sequential in time, so it is vectorised across series instead: each
series and trial parameter vector is one *lane* of an array, and one NumPy call advances all lanes
by a time step. Lanes are independent, so a series' fit does not depend on the rest of its batch.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np

from tiercast.models.kernels.sweep import Sweep

Histories = Sequence[np.ndarray]

# Maps S histories and an (S, K, P) array of trial parameters to one (length, K) array each.
Residuals = Callable[[Histories, np.ndarray], Iterable[np.ndarray]]

MAX_CELLS = 3_500_000
MAX_LANES = 3_072
# The overhead of one NumPy call is about the cost of processing this many extra lanes.
LANES_PER_CALL = 800
FINITE_DIFFERENCE_STEP = 1e-6

# Large temporary arrays need fresh pages from the OS, which costs more than the computation.
SERIES_PER_SLICE = 256

# Stop once n * ln(sse) can improve by no more than this; the AICc penalty is 2 per parameter.
LOSS_TOLERANCE = 1e-3

# The (damping, step size) candidates evaluated together when the default step is unreliable.
BASE_DAMPING = 1e-5
STEP_CANDIDATES = (
    *((BASE_DAMPING, step_size) for step_size in (4.0, 2.0, 0.6, 0.3, 0.1)),
    *((damping, 1.0) for damping in (1e-2, 1e-1, 1.0, 1e1, 1e2, 1e4)),
)

# Errors below this fraction of a series' magnitude are rounding noise.
NOISE_FLOOR = 1e-10


def to_lanes(histories: Histories, copies: int = 1, padding: int = 0) -> np.ndarray:
    """Stack histories into a zero-padded (time, series * copies) array."""
    matrix = np.zeros((len(histories), max(map(len, histories)) + padding))
    for row, history in zip(matrix, histories):
        row[: len(history)] = history
    return np.repeat(matrix.T, copies, axis=1)


def from_lanes(lanes: np.ndarray, histories: Histories) -> list[np.ndarray]:
    """Split lanes into one (length, copies) view per history."""
    by_series = lanes.reshape(len(lanes), len(histories), -1)
    return [by_series[: len(history), k] for k, history in enumerate(histories)]


def chunk_slices(count: int) -> list[slice]:
    """Split ``count`` series into chunks to keep temporary arrays small."""
    return [
        slice(start, start + SERIES_PER_SLICE)
        for start in range(0, count, SERIES_PER_SLICE)
    ]


def lane_groups(histories: Histories, copies: int) -> Iterator[slice]:
    """Split histories into contiguous batches, with ``copies`` lanes per history.

    A batch ends early if padding its shorter histories would cost more than a separate batch.
    """
    lengths = np.fromiter(map(len, histories), int)
    suffix_max = np.maximum.accumulate(lengths[::-1])[::-1]
    start = 0
    while start < len(histories):
        capacity = max(1, min(MAX_LANES, MAX_CELLS // suffix_max[start]) // copies)
        max_lengths = suffix_max[start : start + capacity]
        remaining_lanes = copies * np.arange(len(max_lengths), 0, -1)
        savings = (
            max_lengths[0] - max_lengths
        ) * remaining_lanes - LANES_PER_CALL * max_lengths
        size = savings.argmax() if savings.max() > 0 else len(max_lengths)
        if size > 8 and start + size < len(histories):
            # Round down to whole cache lines to keep rows aligned.
            size -= size % 8
        yield slice(start, start + size)
        start += size


def rescale(histories: Histories) -> tuple[list[np.ndarray], np.ndarray]:
    """Scale each history to [-1, 1] so that one finite-difference step size suits them all."""
    scales = np.array([np.abs(history).max() or 1.0 for history in histories])
    return [history / scale for history, scale in zip(histories, scales)], scales


def gaussian_loss(
    histories: Histories, sse: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Return n * ln(sse) in the original units, floored so that all perfect fits tie."""
    lengths = np.array([len(history) for history in histories])
    return lengths * (
        np.log(np.maximum(sse, lengths * NOISE_FLOOR**2)) + 2 * np.log(scales)
    )


def minimize(
    residuals: Residuals,
    histories: Histories,
    start_sets: Sequence[np.ndarray],
    bounds: Sequence[tuple[float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each series' best parameters and SSE, using multi-start optimization.

    Each start set is an (S, K, P) array. One run per set begins at the best of a series' K starts,
    and the result with the lowest SSE is returned. Identical starting points are deduplicated.
    """
    starts = np.stack(
        [_select_best_trials(residuals, histories, trials) for trials in start_sets],
        axis=1,
    )
    is_new = ~np.tril((starts[:, :, None] == starts[:, None]).all(axis=-1), -1).any(
        axis=-1
    )
    run_histories = [histories[k] for k in is_new.nonzero()[0].tolist()]
    box = np.array(bounds).reshape(-1, 2).T
    optima = starts.copy()
    sse = np.full(is_new.shape, np.nan)
    optima[is_new], sse[is_new] = _descend(
        residuals, run_histories, starts[is_new], box
    )
    best_indices = np.arange(len(histories)), np.nan_to_num(sse, nan=np.inf).argmin(
        axis=1
    )
    return optima[best_indices], sse[best_indices]


def _descend(
    residuals: Residuals, histories: Histories, best: np.ndarray, box: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Levenberg-Marquardt on ``best`` in place, within the lower and upper bounds in ``box``.

    A run converges when the undamped step's predicted gain is below ``LOSS_TOLERANCE``, or when no
    candidate step gains that much. At least every second iteration gains more, and the loss is
    bounded below, so all runs terminate without an iteration limit.
    """
    lengths = np.array([len(history) for history in histories])
    # Padding to whole time blocks at most doubles the size, and untouched pages use no memory.
    buffer = np.empty(2 * MAX_CELLS)

    def select_histories(indices: np.ndarray) -> Histories:
        return [histories[k] for k in indices.tolist()]

    def accept_if_better(indices: np.ndarray, trials: np.ndarray) -> None:
        trial_moments = _cross_products(
            residuals, select_histories(indices), trials, buffer
        )
        better = trial_moments[:, 0, 0] < moments[indices, 0, 0]
        best[indices[better]], moments[indices[better]] = (
            trials[better],
            trial_moments[better],
        )

    moments = _cross_products(residuals, histories, best, buffer)
    active, needs_search = np.arange(len(histories)), np.zeros(len(histories), bool)
    while len(active):
        groups = [active[chunk] for chunk in chunk_slices(len(active))]
        steps = [
            _gauss_newton_step(moments[group], BASE_DAMPING, best[group], *box)
            for group in groups
        ]
        step, predicted_gain = map(np.concatenate, zip(*steps))
        sse = moments[active, 0, 0]
        min_gain = LOSS_TOLERANCE * sse / lengths[active]
        unconverged = (predicted_gain > min_gain) & (
            sse > lengths[active] * NOISE_FLOOR**2
        )
        if not unconverged.any():
            break
        trials = np.clip(best[active] + step, *box)
        search_mask = unconverged & needs_search[active]
        if search_mask.any():
            search_indices = active[search_mask]
            groups = [
                search_indices[chunk] for chunk in chunk_slices(len(search_indices))
            ]
            candidates = np.concatenate(
                [
                    _candidate_points(moments[group], best[group], box)
                    for group in groups
                ]
            )
            trials[search_mask] = _select_best_trials(
                residuals, select_histories(search_indices), candidates
            )
        accept_if_better(active[unconverged], trials[unconverged])

        gain = sse - moments[active, 0, 0]
        needs_search[active] = (np.abs(gain - predicted_gain) > predicted_gain / 2) | (
            gain <= min_gain
        )
        active = active[unconverged & ~(search_mask & (gain <= min_gain))]
    return best, moments[:, 0, 0]


def _select_best_trials(
    residuals: Residuals, histories: Histories, trials: np.ndarray
) -> np.ndarray:
    """Return the trial with the lowest SSE for each series."""
    distinct = {trial.tobytes(): trial for trial in trials.swapaxes(0, 1)}
    trials = np.stack(list(distinct.values()), axis=1)
    sse = np.concatenate(
        [
            _sum_squared_errors(errors)
            for errors in _evaluate(residuals, histories, trials)
        ]
    )
    return trials[np.arange(len(trials)), np.nan_to_num(sse, nan=np.inf).argmin(axis=1)]


def _sum_squared_errors(errors: Iterable[np.ndarray]) -> np.ndarray:
    if isinstance(errors, Sweep):
        return errors.squares()
    return np.array([np.einsum("tk,tk->k", r, r) for r in errors])


def _candidate_points(
    moments: np.ndarray, points: np.ndarray, box: np.ndarray
) -> np.ndarray:
    """Return the trial points for the default step and each of ``STEP_CANDIDATES``."""
    dampings, step_sizes = np.array(((BASE_DAMPING, 1.0), *STEP_CANDIDATES)).T
    distinct, inverse = np.unique(dampings, return_inverse=True)
    indices = np.repeat(np.arange(len(points)), len(distinct))
    steps, _ = _gauss_newton_step(
        moments[indices], np.tile(distinct, len(points)), points[indices], *box
    )
    steps = steps.reshape(len(points), len(distinct), -1)[:, inverse]
    return np.clip(points[:, None] + step_sizes[:, None] * steps, *box)


def _evaluate(
    residuals: Residuals, histories: Histories, trials: np.ndarray
) -> Iterator[Iterable[np.ndarray]]:
    """Yield the residuals for each contiguous batch of histories."""
    for batch in lane_groups(histories, trials.shape[1]):
        yield residuals(histories[batch], trials[batch])


def _cross_products(
    residuals: Residuals, histories: Histories, points: np.ndarray, buffer: np.ndarray
) -> np.ndarray:
    """Compute the cross products of [residual, Jacobian] per series, using forward differences.

    ``buffer`` is reused to store the errors of each sweep.
    """
    size = points.shape[1] + 1
    perturbed = points[:, None] + FINITE_DIFFERENCE_STEP * np.eye(size)[:, 1:]
    diff_matrix = np.diag([1.0] + [1 / FINITE_DIFFERENCE_STEP] * (size - 1))
    diff_matrix[0, 1:] = -1 / FINITE_DIFFERENCE_STEP
    groups = _evaluate(residuals, histories, perturbed)
    columns = chain.from_iterable(
        g.errors(buffer) if isinstance(g, Sweep) else g for g in groups
    )
    moments = np.empty((len(points), size, size))
    for series_moments, errors in zip(moments, columns):
        block = errors.dot(diff_matrix)
        block.T.dot(block, series_moments)
    return moments


def _gauss_newton_step(
    moments: np.ndarray,
    damping: float | np.ndarray,
    points: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the damped Gauss-Newton step over the free parameters, and its predicted gain."""
    moments = np.where(
        np.isfinite(moments).all(axis=(1, 2), keepdims=True), moments, 0.0
    )
    gradient = moments[:, 0, 1:]
    hessian = moments[:, 1:, 1:]
    scale = np.sqrt(
        np.einsum("sii->si", hessian) + 1e-6 * moments[:, :1, 0] + NOISE_FLOOR**2
    )
    dampings = np.broadcast_to(damping, len(points))[:, None]

    def solve(
        rows: np.ndarray | slice, is_free: np.ndarray, grad: np.ndarray
    ) -> np.ndarray:
        inv_scale = is_free[rows] / scale[rows]
        system = hessian[rows] * inv_scale[:, :, None]
        system *= inv_scale[:, None]
        np.einsum("sii->si", system)[:] += dampings[rows]
        return (
            -inv_scale
            * np.linalg.solve(system, (inv_scale * grad[rows])[..., None])[..., 0]
        )

    is_free = np.where(gradient > 0, points > lower, points < upper)
    step = solve(slice(None), is_free, gradient)
    # Clip parameters that would cross a bound, then re-solve for the remaining ones.
    out_of_bounds = (points + step < lower) | (points + step > upper)
    clipped_step = out_of_bounds * (np.clip(points + step, lower, upper) - points)
    free_step = step.copy()
    clipped_rows = np.flatnonzero(out_of_bounds.any(axis=1))
    if len(clipped_rows):
        adjusted_gradient = gradient + np.einsum("sij,sj->si", hessian, clipped_step)
        free_step[clipped_rows] = solve(
            clipped_rows, is_free & ~out_of_bounds, adjusted_gradient
        )
    return clipped_step + free_step, -(step * gradient).sum(axis=1)
