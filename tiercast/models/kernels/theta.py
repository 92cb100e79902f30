"""The theta method as a state space model (Hyndman and Billah, 2003; Fiorucci et al., 2016).

The prediction after t values is ``level + weight * (decay * A + (1 - decay * (1 - alpha)) /
alpha * B)``, where ``decay = (1 - alpha)^t``, A and B are the intercept and slope of a linear trend
fitted to the history, and ``weight = 1 - 1 / theta`` is one half in the standard method.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np

from tiercast.models.kernels.decomposition import fit_line, seasonal_factors
from tiercast.models.kernels.smoothing import (
    START_ALPHAS,
    START_LEVEL_POINTS,
    UNBOUNDED,
    smooth,
)
from tiercast.models.kernels.solver import (
    Histories,
    from_lanes,
    minimize,
    rescale,
    to_lanes,
)

ALPHA_BOUNDS = (0.01, 0.99)
WEIGHT_BOUNDS = (0.0, 0.999)
STANDARD_WEIGHT = 0.5

# The normal quantile of the 90% test for autocorrelation at the seasonal lag.
SEASONAL_TEST_QUANTILE = 1.645

# Keeps the seasonally adjusted series bounded on days with near-zero average sales.
MIN_FACTOR = 0.05


def fit_theta(
    histories: Histories,
    *,
    optimized: bool,
    dynamic: bool,
    season_length: int,
    horizon: int
) -> dict[str, np.ndarray]:
    """Fit one variant: ``optimized`` estimates theta, ``dynamic`` refits the trend at each step."""
    factors = [
        _seasonal_factors_if_significant(history, season_length)
        for history in histories
    ]
    adjusted, scales = rescale(
        [y / np.resize(f, len(y)) for y, f in zip(histories, factors)]
    )
    bounds = [
        ALPHA_BOUNDS,
        UNBOUNDED,
        WEIGHT_BOUNDS if optimized else (STANDARD_WEIGHT,) * 2,
    ]
    # The dynamic trend passes through the first value, so it absorbs part of the initial level.
    share = 1 - STANDARD_WEIGHT if dynamic else 1.0
    starts = [
        [
            (alpha, share * z[:START_LEVEL_POINTS].mean(), STANDARD_WEIGHT)
            for alpha in START_ALPHAS
        ]
        for z in adjusted
    ]
    best, sse = minimize(
        partial(_residuals, dynamic), adjusted, [np.array(starts)], bounds
    )

    future_factors = np.array(
        [np.resize(f, len(z) + horizon)[len(z) :] for z, f in zip(adjusted, factors)]
    )
    paths = np.array(
        [
            _recursive_forecast(z, *point, dynamic, horizon)
            for z, point in zip(adjusted, best)
        ]
    )
    return {
        "path": paths * future_factors * scales[:, None],
        "factors": future_factors,
        "alpha": best[:, 0],
        "level0": best[:, 1] * scales,
        "theta": 1 / (1 - best[:, 2]),
        "slope": np.array([fit_line(z)[1] for z in adjusted]) * scales,
        "sse": sse * scales**2,
    }


def _seasonal_factors_if_significant(
    history: np.ndarray, season_length: int
) -> np.ndarray:
    """Return seasonal factors if the seasonal autocorrelation is significant, otherwise ones."""
    if season_length > 1 and len(history) >= 2 * season_length and np.ptp(history) > 0:
        centred = history - history.mean()
        lagged = [
            (centred[k:] * centred[:-k]).sum() for k in range(1, season_length + 1)
        ]
        acf = np.array(lagged) / (centred * centred).sum()
        standard_error = np.sqrt((1 + 2 * (acf[:-1] ** 2).sum()) / len(history))
        if abs(acf[-1]) > SEASONAL_TEST_QUANTILE * standard_error:
            factors = np.maximum(seasonal_factors(history, season_length), MIN_FACTOR)
            if np.isfinite(factors).all():
                return factors / factors.mean()
    return np.ones(season_length)


def _line_from_sums(count, total, moment):
    """Return the least-squares intercept and slope from the count, sum and time-weighted sum."""
    slope = 6 * (2 * moment - (count + 1) * total) / np.maximum(count**3 - count, 1)
    return total / count - slope * (count + 1) / 2, slope


def _drift(count, alpha, intercept, slope):
    decay = np.exp(count * np.log1p(-alpha))
    return decay * intercept + (1 - decay * (1 - alpha)) / alpha * slope


def _trend_lines(z: np.ndarray, dynamic: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return the intercept and slope for each one-step prediction, as column vectors."""
    if not dynamic:
        # A fixed intercept is absorbed by the initial level; -slope gives the classic formula.
        slope = np.full((1, 1), fit_line(z)[1])
        return -slope, slope
    count = np.arange(1.0, len(z))
    intercept, slope = _line_from_sums(
        count, z[:-1].cumsum(), (count * z[:-1]).cumsum()
    )
    return np.append(z[0], intercept)[:, None], np.append(0.0, slope)[:, None]


def _residuals(
    dynamic: bool, histories: Histories, points: np.ndarray
) -> Iterator[np.ndarray]:
    lanes = to_lanes(histories, points.shape[1])
    smooth(lanes, points[..., 0].ravel(), points[..., 1].ravel())
    for z, errors, trials in zip(histories, from_lanes(lanes, histories), points):
        alpha, _, weight = trials.T
        yield errors - weight * _drift(
            np.arange(len(z))[:, None], alpha, *_trend_lines(z, dynamic)
        )


def _recursive_forecast(
    z: np.ndarray,
    alpha: float,
    level0: float,
    weight: float,
    dynamic: bool,
    horizon: int,
) -> list[float]:
    """Forecast by feeding each prediction back in as the next value."""
    times = np.arange(1.0, len(z) + 1)
    level = (1 - alpha) ** len(z) * level0 + alpha * (
        (1 - alpha) ** (len(z) - times) * z
    ).sum()
    total = z.sum()
    moment = (times * z).sum()
    slope = fit_line(z)[1]
    path = []
    for count in len(z) + np.arange(horizon, dtype=float):
        line = _line_from_sums(count, total, moment) if dynamic else (-slope, slope)
        path.append(level + weight * _drift(count, alpha, *line))
        level += alpha * (path[-1] - level)
        total = total + path[-1]
        moment = moment + (count + 1) * path[-1]
    return path
