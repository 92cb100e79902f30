"""Classical trend and seasonal decomposition of a single history."""

import numpy as np


def fit_line(history: np.ndarray) -> tuple[float, float]:
    """Return the intercept and slope of the least-squares line over times 1, 2, ..., n."""
    midpoint = (len(history) + 1) / 2
    times = np.arange(1, len(history) + 1) - midpoint
    mean = history.mean()
    slope = (times * (history - mean)).sum() / (times * times).sum()
    return mean - slope * midpoint, slope


def moving_average(
    history: np.ndarray, season_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centred one-season moving average and the positions where it is defined."""
    weights = np.ones(season_length + 1 - season_length % 2)
    if season_length % 2 == 0:
        weights[[0, -1]] = 0.5
    trend = np.convolve(history, weights, mode="valid") / season_length
    return trend, np.arange(len(trend)) + season_length // 2


def seasonal_offsets(history: np.ndarray, season_length: int) -> np.ndarray:
    """Return zero-sum additive seasonal indices for the first ``season_length`` positions."""
    trend, positions = moving_average(history, season_length)
    slots = positions % season_length
    offsets = np.bincount(slots, history[positions] - trend) / np.bincount(slots)
    return offsets - offsets.mean()


def seasonal_factors(history: np.ndarray, season_length: int) -> np.ndarray:
    """Return multiplicative seasonal indices with mean 1 for the first ``season_length`` positions.

    Uses a ratio of sums, which unlike a mean of ratios stays defined over periods with zero sales.
    """
    trend, positions = moving_average(history, season_length)
    slots = positions % season_length
    factors = np.bincount(slots, history[positions]) / np.bincount(slots, trend)
    return factors / factors.mean()
