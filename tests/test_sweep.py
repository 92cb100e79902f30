"""Tests that chunked recurrences match the residuals of a plain loop and keep peak memory low."""

import tracemalloc
from functools import partial

import numpy as np
import pytest

from tiercast.models.kernels import arima, smoothing, solver, sweep


def measure_selection_peak_bytes(residual_fn, n_parameters):
    """Return the peak memory used to select the best of 12 trials for each of 200 series.

    Each series has 1,000 values, so materializing all residuals would take 19 MB.
    """
    rng = np.random.default_rng(0)
    histories = list(rng.uniform(0.5, 1, (200, 1000)))
    trials = rng.uniform(0.1, 0.5, (200, 12, n_parameters))
    tracemalloc.start()
    try:
        solver._select_best_trials(residual_fn, histories, trials)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("cells", [1, 100, 100_000])
def test_arma_residuals_carry_over_between_chunks(monkeypatch, cells):
    monkeypatch.setattr(sweep, "STRETCH_CELLS", cells)
    histories = [np.random.default_rng(n).normal(3, 1, n) for n in (90, 41)]
    orders = {"p": 2, "q": 2, "seasonal_p": 2, "seasonal_q": 2, "constant": True}
    fits = arima.fit_arma(histories, **orders, season_length=7, horizon=3, skip=19)
    for k, y in enumerate(histories):
        errors = np.zeros(len(y))
        for t in range(19, len(y)):
            lags = slice(t - 1, t - 17, -1)
            y_hat = (
                fits["intercept"][k]
                + fits["ar"][k] @ y[lags]
                + fits["ma"][k] @ errors[lags]
            )
            errors[t] = y[t] - y_hat
        assert fits["sse"][k] == pytest.approx(errors @ errors)


def test_arma_trials_are_scored_without_materializing_residuals():
    residual_fn = partial(arima._residuals, (1, 1, 1, 1), 7, skip=0)
    assert measure_selection_peak_bytes(residual_fn, 5) < 8e6


@pytest.mark.parametrize("error", ["A", "M"])
def test_ets_trials_are_scored_without_materializing_residuals(error):
    residual_fn = partial(smoothing._residuals, ["alpha", "level0"], error, "N")
    assert measure_selection_peak_bytes(residual_fn, 2) < 8e6
