"""Check the NumPy kernels against reference loops, known processes and brute-force search."""

from functools import partial
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tiercast.models.ets import MODEL_SPECS
from tiercast.models.kernels import (
    arima,
    blending,
    decomposition,
    smoothing,
    solver,
    theta,
)

WEEKLY = {"season_length": 7, "horizon": 10}


def make_noisy_weekly_series(seed, n):
    rng = np.random.default_rng(seed)
    level = 60 + np.cumsum(rng.normal(0.1, 1, n))
    return (
        level * np.resize([0.8, 0.9, 1, 1, 1.2, 1.5, 0.6], n) * rng.normal(1, 0.05, n)
    )


def reference_smoothing(y, fit, horizon):
    """Apply the smoothing equations to one series and return its fitted values and forecasts."""
    level, trend = fit["level0"], fit.get("trend0", 0)
    offsets = list(fit.get("offsets0", [0] * 7))
    factors = list(fit.get("factors0", [1] * 7))
    predictions = []
    for t in range(len(y) + horizon):
        trend *= fit.get("phi", 1)
        level += trend
        factor = factors[t % 7]
        predictions.append(level * factor + offsets[t % 7])
        error = y[t] - predictions[-1] if t < len(y) else 0
        if "factors0" in fit:
            factors[t % 7] += fit["gamma"] * error / level
        else:
            offsets[t % 7] += fit.get("gamma", 0) * error
        level += fit["alpha"] * error / factor
        trend += fit.get("beta", 0) * error / factor
    return np.array(predictions[: len(y)]), np.array(predictions[len(y) :])


@pytest.mark.parametrize(("error", "trend", "season"), MODEL_SPECS)
def test_ets_loss_and_forecast_match_reference(error, trend, season):
    histories = [make_noisy_weekly_series(1, 90), make_noisy_weekly_series(2, 33)]
    fits = smoothing.fit_ets(
        histories, error=error, trend=trend, season=season, **WEEKLY
    )
    for k, y in enumerate(histories):
        fit = {name: values[k] for name, values in fits.items()}
        predicted, path = reference_smoothing(y, fit, 10)
        if error == "A":
            loss = len(y) * np.log(((y - predicted) ** 2).sum())
        else:
            loss = (
                len(y) * np.log(((y / predicted - 1) ** 2).sum())
                + 2 * np.log(predicted).sum()
            )
        assert fit["loss"] == pytest.approx(loss)
        assert fit["path"] == pytest.approx(path)
        assert (
            0 <= fit.get("beta", 0) <= fit["alpha"] <= 1 - fit.get("gamma", 0) + 1e-12
        )


def test_solver_converges_on_rosenbrock_function():
    def residuals(histories, points):
        return [
            np.stack([100 * (y - x * x), 1 - x, 0.01 + 0 * x])
            for x, y in points.swapaxes(1, 2)
        ]

    starts = np.array([[[-3.0, 9.0]]])
    best, _ = solver.minimize(
        residuals, [np.zeros(3)], [starts], [smoothing.UNBOUNDED] * 2
    )
    assert best[0] == pytest.approx([1, 1], abs=1e-3)


def test_ets_recovers_alpha_of_simulated_process():
    shocks = np.random.default_rng(3).normal(size=4000)
    y = 50 + shocks + 0.4 * (shocks.cumsum() - shocks)
    fit = smoothing.fit_ets([y], error="A", trend="N", season="N", **WEEKLY)
    assert fit["alpha"][0] == pytest.approx(0.4, abs=0.03)


@pytest.mark.parametrize(
    "kernel",
    [
        partial(smoothing.fit_ets, error="M", trend="Ad", season="M"),
        partial(theta.fit_theta, optimized=True, dynamic=True),
        partial(arima.fit_arma, p=1, q=2, seasonal_p=1, seasonal_q=1, constant=True),
    ],
)
def test_batched_fit_matches_unbatched_fit(kernel):
    histories = [
        make_noisy_weekly_series(seed, n) for seed, n in enumerate((400, 75, 75, 40))
    ]
    batched = kernel(histories, **WEEKLY)
    for k, history in enumerate(histories):
        for name, unbatched in kernel([history], **WEEKLY).items():
            np.testing.assert_array_equal(unbatched[0], batched[name][k])


@pytest.mark.parametrize("pattern", [[3, -1, -2], [5, 0, -4, -1]])
def test_decomposition_separates_seasonality_from_linear_trend(pattern):
    y = 2.0 * np.arange(30) + np.resize(pattern, 30)
    assert decomposition.seasonal_offsets(y, len(pattern)) == pytest.approx(pattern)


def test_dynamic_theta_refits_trend_at_every_step():
    y = list(30 + np.cumsum(np.random.default_rng(4).normal(0.5, 1, 40)))
    fit = theta.fit_theta(
        [np.array(y)], optimized=True, dynamic=True, season_length=1, horizon=5
    )
    alpha = fit["alpha"][0]
    level = fit["level0"][0]
    weight = 1 - 1 / fit["theta"][0]
    predictions = []
    for t in range(45):
        slope, intercept = np.polyfit(range(1, t + 1), y[:t], 1) if t > 1 else (0, y[0])
        drift = (1 - alpha) ** t * intercept + (
            1 - (1 - alpha) ** (t + 1)
        ) / alpha * slope
        predictions.append(level + weight * drift)
        y += predictions[-1:] * (t >= 40)
        level += alpha * (y[t] - level)
    assert fit["path"][0] == pytest.approx(predictions[40:])
    assert fit["sse"][0] == pytest.approx(((np.array(y) - predictions) ** 2).sum())


def test_arma_recovers_known_process():
    shocks = np.random.default_rng(5).normal(size=5000)
    y = np.zeros(5000)
    for t in range(8, 5000):
        ma_term = (
            shocks[t] + 0.4 * shocks[t - 1] - 0.5 * shocks[t - 7] - 0.2 * shocks[t - 8]
        )
        y[t] = 2 + 0.6 * y[t - 1] - 0.3 * y[t - 2] + ma_term
    fit = arima.fit_arma(
        [y], p=2, q=1, seasonal_p=0, seasonal_q=1, constant=True, **WEEKLY
    )
    assert fit["ar"][0] == pytest.approx([0.6, -0.3], abs=0.05)
    assert fit["ma"][0] == pytest.approx([0.4, 0, 0, 0, 0, 0, -0.5, -0.2], abs=0.05)
    assert fit["intercept"][0] == pytest.approx(2, abs=0.15)
    next_ma_term = 0.4 * shocks[-1] - 0.5 * shocks[-7] - 0.2 * shocks[-8]
    assert fit["shocks"][0, 0] == pytest.approx(next_ma_term, abs=0.1)
    assert not fit["shocks"][0, 8:].any()


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    arrays(np.int64, (6, 4), elements=st.integers(-3, 3)),
    arrays(np.float64, 4, elements=st.sampled_from([0.01, 1.0, 300.0])),
)
def test_blend_weights_are_no_worse_than_exhaustive_subset_search(errors, scales):
    errors = errors * scales
    best_mse = np.inf
    for first, *rest in (s for k in range(1, 5) for s in combinations(range(4), k)):
        error_diffs = errors[:, rest] - errors[:, [first]]
        coefs = np.linalg.lstsq(error_diffs, -errors[:, first])[0]
        if (coefs >= 0).all() and coefs.sum() <= 1:
            best_mse = min(
                best_mse, ((errors[:, first] + error_diffs @ coefs) ** 2).mean()
            )

    weights = blending.solve_blend_weights([(errors.T @ errors / 6).ravel()])["weight"][
        0
    ]
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert ((errors @ weights) ** 2).mean() <= best_mse * 1.0001 + 1e-9
