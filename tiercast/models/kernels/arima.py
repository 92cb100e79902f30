"""Seasonal ARMA estimation by conditional least squares."""

from collections.abc import Callable
from functools import partial

import numpy as np

from tiercast.models.kernels.solver import Histories, gaussian_loss, minimize, rescale
from tiercast.models.kernels.sweep import Sweep, aligned_copy

# Partial autocorrelations inside (-1, 1) keep a polynomial stationary or invertible.
PARTIAL_BOUNDS = (-0.995, 0.995)

# Candidate starting values for the first partial autocorrelation of the (AR, MA) polynomials.
START_PARTIALS = ((0.1, -0.1), (0.0, 0.8), (0.95, 0.8))


def fit_arma(
    histories: Histories, *, horizon: int, **form: int
) -> dict[str, np.ndarray]:
    """Run ``estimate_arma`` followed by ``describe_arma``."""
    estimate = estimate_arma(histories, **form)
    packed_estimates = list(map(np.concatenate, zip(estimate["optimum"], histories)))
    return {
        **{name: estimate[name] for name in ("loss", "sse")},
        **describe_arma(packed_estimates, horizon=horizon, **form),
    }


def estimate_arma(
    histories: Histories,
    *,
    p: int,
    q: int,
    seasonal_p: int,
    seasonal_q: int,
    constant: bool,
    season_length: int,
    skip: int = 0,
) -> dict[str, np.ndarray]:
    """Fit one set of orders to differenced histories, setting the first ``skip`` residuals to 0."""
    histories, scales = rescale(histories)
    orders = (p, seasonal_p, q, seasonal_q)
    partials = [
        np.concatenate(
            [first * np.eye(1, n)[0] for first, n in zip((ar, ar, ma, ma), orders)]
        )
        for ar, ma in START_PARTIALS
    ]
    starts = np.zeros((len(histories), len(partials), sum(orders) + 1))
    starts[..., 1:] = partials
    starts[..., 0] = [[w.mean() if constant else 0.0] for w in histories]
    bounds = [
        (-np.inf, np.inf) if constant else (0.0, 0.0),
        *[PARTIAL_BOUNDS] * sum(orders),
    ]
    residual_fn = partial(_residuals, orders, season_length, skip=skip)
    best, sse = minimize(residual_fn, histories, [starts], bounds)
    return {
        "loss": gaussian_loss(histories, sse, scales),
        "sse": sse * scales**2,
        "optimum": best,
    }


def describe_arma(
    estimates: Histories,
    *,
    p: int,
    q: int,
    seasonal_p: int,
    seasonal_q: int,
    constant: bool,
    season_length: int,
    horizon: int,
    skip: int = 0,
) -> dict[str, np.ndarray]:
    """Compute model coefficients from ``estimates``, each an ``optimum`` followed by its history.

    ``ar`` and ``ma`` are expanded to one coefficient per lag. ``shocks`` holds the MA contribution
    of the last residuals to each forecast step. The intercept is 0 without a ``constant``.
    """
    orders = (p, seasonal_p, q, seasonal_q)
    params = np.array([estimate[: sum(orders) + 1] for estimate in estimates])
    histories, scales = rescale([estimate[sum(orders) + 1 :] for estimate in estimates])
    residuals = _residuals(orders, season_length, histories, params[:, None], skip)

    ar, seasonal_ar, ma, seasonal_ma = _lag_polynomials(orders, params)
    ar = _multiply_polynomials(ar, seasonal_ar, season_length)
    ma = -_multiply_polynomials(ma, seasonal_ma, season_length)
    shocks = np.zeros((len(histories), horizon + ma.shape[1]))
    for row, weights, errors in zip(shocks, ma, residuals):
        tail = errors[-len(weights) - 1 :, 0]
        row[: len(weights)] = np.convolve(tail, np.append(0.0, weights))[len(tail) :]
    return {
        "intercept": params[:, 0] * (1 - ar.sum(axis=1)) * scales,
        "ar": ar,
        "ma": ma + 0.0,
        "shocks": shocks[:, :horizon] * scales[:, None],
    }


def _lag_polynomials(orders: tuple[int, ...], points: np.ndarray) -> list[np.ndarray]:
    """Convert partial autocorrelations to coefficients with the Durbin-Levinson recursion.

    Returns a (lag, lane) array c for each factor ``1 - sum(c[j] * B^(j + 1))``.
    """
    partials = points.reshape(-1, points.shape[-1]).T[1:].copy()
    factors = np.split(partials, np.cumsum(orders)[:-1])
    for weights in factors:
        for k in range(1, len(weights)):
            weights[:k] -= weights[k] * weights[k - 1 :: -1]
    return factors


def _multiply_polynomials(
    regular: np.ndarray, seasonal: np.ndarray, season_length: int
) -> np.ndarray:
    """Multiply a non-seasonal and a seasonal lag polynomial, returning (lane, lag) coefficients."""
    product = np.zeros((len(regular) + season_length * len(seasonal), regular.shape[1]))
    product[: len(regular)] = regular
    for k, weight in enumerate(seasonal, start=1):
        product[k * season_length - 1] += weight
        product[k * season_length : k * season_length + len(regular)] -= (
            weight * regular
        )
    return product.T.copy()


def _residuals(
    orders: tuple[int, ...],
    season_length: int,
    histories: Histories,
    points: np.ndarray,
    skip: int,
) -> Sweep:
    sweep, lane_params = Sweep(
        histories, points.shape[1], season_length
    ), points.swapaxes(0, 1)
    ar, seasonal_ar, ma, seasonal_ma = _lag_polynomials(orders, lane_params)
    rows, burn_in_remaining = sweep.rows, skip

    def zero_burn_in() -> None:
        nonlocal burn_in_remaining
        rows[:burn_in_remaining] = 0
        burn_in_remaining = max(0, burn_in_remaining - len(rows))

    def build_filters(
        factory: Callable, *factors: np.ndarray
    ) -> list[Callable[[], None]]:
        pairs = zip(factors, (1, season_length))
        return [
            factory(rows, aligned_copy(weights), gap)
            for weights, gap in pairs
            if len(weights)
        ]

    sweep.stages = [
        partial(np.subtract, rows, aligned_copy(lane_params[..., 0]).ravel(), rows),
        *build_filters(_make_ar_stage, ar, seasonal_ar),
        zero_burn_in,
        *build_filters(_make_ma_stage, ma, seasonal_ma),
    ]
    return sweep


def _make_ar_stage(
    rows: np.ndarray, weights: np.ndarray, gap: int
) -> Callable[[], None]:
    """Build a filter stage that subtracts the weighted inputs at lags ``gap``, ``2 * gap``, etc."""
    max_lag = len(weights) * gap
    buffer = aligned_copy(np.zeros((max_lag + len(rows), rows.shape[1])))
    term = aligned_copy(rows)
    lagged = [
        (w, buffer[max_lag - lag * gap : -lag * gap])
        for lag, w in enumerate(weights, start=1)
    ]

    def apply_filter() -> None:
        buffer[:max_lag] = buffer[-max_lag:]
        buffer[max_lag:] = rows
        for weight, lagged_rows in lagged:
            np.subtract(rows, np.multiply(weight, lagged_rows, term), rows)

    return apply_filter


def _make_ma_stage(
    rows: np.ndarray, weights: np.ndarray, gap: int
) -> Callable[[], None]:
    """Build a filter stage that adds its own weighted outputs at lags ``gap``, ``2 * gap``, etc."""
    max_lag = len(weights) * gap
    buffer = aligned_copy(np.zeros((max_lag + len(rows), rows.shape[1])))
    steps = list(buffer if gap == 1 else buffer.reshape(-1, gap, rows.shape[1]))
    feedback = list(enumerate(weights, start=1))
    term = aligned_copy(steps[0])
    add, multiply = np.add, np.multiply

    def apply_filter() -> None:
        buffer[:max_lag] = buffer[-max_lag:]
        buffer[max_lag:] = rows
        for t, step in enumerate(steps[len(weights) :], len(weights)):
            for lag, weight in feedback:
                add(step, multiply(weight, steps[t - lag], term), step)
        rows[:] = buffer[max_lag:]

    return apply_filter
