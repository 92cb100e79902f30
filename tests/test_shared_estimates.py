"""Tests that ETS model specs fitted to the same history reuse their initial estimates."""

from unittest.mock import Mock

import numpy as np

from tiercast.models.ets import MODEL_SPECS
from tiercast.models.kernels import smoothing


def test_history_is_rescaled_and_decomposed_once_across_model_specs(monkeypatch):
    function_names = ("rescale", "seasonal_offsets", "seasonal_factors")
    for name in function_names:
        monkeypatch.setattr(smoothing, name, Mock(wraps=getattr(smoothing, name)))
    history = np.random.default_rng(0).uniform(5, 9, 60)
    shared_kwargs = {"season_length": 7, "horizon": 3, "notes": [{}]}
    for error, trend, season in MODEL_SPECS:
        smoothing.fit_ets(
            [history], error=error, trend=trend, season=season, **shared_kwargs
        )
    assert [getattr(smoothing, name).call_count for name in function_names] == [1, 1, 1]
