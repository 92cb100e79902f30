"""Tests that fitting returns the final model states without redundant computation."""

from functools import partial
from unittest.mock import Mock

import numpy as np
import pytest

from tests.builders import create_daily_panel, day, create_df, get_physical_plan
from tests.test_kernels import WEEKLY, make_noisy_weekly_series
from tests.test_model_store import SETTINGS, STATE_SCHEMA
from tiercast.models import ets
from tiercast.models.kernels import smoothing, solver
from tiercast.operators.model_states import STATE_COLUMNS, advance_states, fit_states

HISTORIES = [
    make_noisy_weekly_series(seed, n) for seed, n in enumerate((40, 75, 33, 40, 70))
]


def test_fit_states_does_not_replay_history(spark):
    states = fit_states(create_daily_panel(spark, {"flat": [2.5] * 20}), SETTINGS)
    assert "aggregate(history" not in get_physical_plan(states)
    assert states.select(*STATE_COLUMNS).collect() == [(2.5, 0.0, [0.0] * 7)]


@pytest.mark.parametrize("season", ["N", "A", "M"])
def test_final_states_match_advance_states_exactly(spark, season):
    fit = ets._fit_with_all_parameters(
        HISTORIES, error="M", trend="Ad", season=season, **WEEKLY
    )
    fit |= {"beta": fit["beta"] + 0.01, "gamma": fit["gamma"] + 0.05 * (season != "N")}
    param_names = ("alpha", "beta", "gamma", "phi", "level0", "trend0", "season0")
    initial_states = zip(*(fit[name].tolist() for name in param_names))
    rows = [
        (str(k), day(-1), 0.0, season, *state) for k, state in enumerate(initial_states)
    ]
    panel = create_daily_panel(
        spark, {str(k): history for k, history in enumerate(HISTORIES)}
    )
    expected = sorted(
        advance_states(create_df(spark, rows, STATE_SCHEMA), panel, SETTINGS).collect()
    )

    actual = smoothing.final_states(HISTORIES, fit, season)
    for name in STATE_COLUMNS:
        assert actual[name].tolist() == [row[name] for row in expected]


def test_solver_deduplicates_starting_points(monkeypatch):
    residuals = partial(smoothing._residuals, ["alpha", "level0"], "A", "N")
    bounds = [smoothing.ALPHA_BOUNDS, smoothing.UNBOUNDED]
    starts = np.tile([0.3, 60.0], (len(HISTORIES), 1, 1))
    alt_starts = starts.copy()
    alt_starts[0] = 0.7, 55.0
    best, sse = solver.minimize(residuals, HISTORIES, [starts], bounds)

    monkeypatch.setattr(solver, "_descend", Mock(wraps=solver._descend))
    multistart_best, multistart_sse = solver.minimize(
        residuals, HISTORIES, [starts, alt_starts], bounds
    )
    assert len(solver._descend.call_args.args[1]) == len(HISTORIES) + 1
    np.testing.assert_array_equal(multistart_best[1:], best[1:])
    assert (multistart_sse <= sse).all()


def test_series_warm_starts_only_from_its_own_fits():
    def fit(histories, n_prefitted):
        caches = [{} for _ in histories]
        kernel = partial(smoothing.fit_ets, error="M", **WEEKLY)
        if n_prefitted:
            kernel(
                histories[:n_prefitted],
                trend="N",
                season="M",
                notes=caches[:n_prefitted],
            )
        return kernel(histories, trend="A", season="M", notes=caches)["path"]

    unbatched = [fit([history], int(k < 2))[0] for k, history in enumerate(HISTORIES)]
    np.testing.assert_array_equal(fit(HISTORIES, 2), unbatched)
