"""Tests for the buffer reuse and slicing that limit the solver's memory usage."""

import tracemalloc
from functools import partial

import numpy as np

from tiercast.models.kernels import smoothing, solver


def test_jacobian_computation_reuses_preallocated_buffer():
    rng = np.random.default_rng(0)
    histories = list(rng.uniform(0.5, 1, (400, 1000)))
    params = rng.uniform(0.1, 0.5, (400, 5))
    param_names = ["alpha", "level0", "beta_share", "trend0", "phi"]
    residual_fn = partial(smoothing._residuals, param_names, "A", "N")
    expected = solver._cross_products(residual_fn, histories, params, np.empty(0))
    buffer = np.empty(solver.MAX_CELLS)
    tracemalloc.start()
    try:
        actual = solver._cross_products(residual_fn, histories, params, buffer)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(expected, actual)
    assert peak_bytes < 8e6


def test_fits_are_independent_of_slice_size(monkeypatch):
    histories = [
        np.random.default_rng(n).uniform(5, 9, n) for n in (90, 70, 41, 40, 33)
    ]
    fit_kwargs = {
        "error": "M",
        "trend": "Ad",
        "season": "A",
        "season_length": 7,
        "horizon": 5,
    }
    expected = smoothing.fit_ets(histories, **fit_kwargs)
    monkeypatch.setattr(solver, "SERIES_PER_SLICE", 2)
    np.testing.assert_equal(smoothing.fit_ets(histories, **fit_kwargs), expected)
