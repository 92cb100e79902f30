"""Tests for stored exponential smoothing models against a pure-Python reference implementation."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tests.builders import (
    PANEL_SCHEMA,
    group_by_series,
    create_daily_panel,
    list_data_files,
    day,
    create_df,
    get_physical_plan,
    load_training_histories,
)
from tests.compare import assert_same_rows
from tiercast.operators.forecast import ForecastSettings
from tiercast.operators.model_states import (
    FITTED_COLUMNS,
    advance_states,
    forecast_states,
)
from tiercast.plans.model_store import ModelStore
from tiercast.queries import forecasting
from tiercast.queries.defaults import make_daily_settings

SETTINGS = make_daily_settings("AutoETS")
STATE_SCHEMA = (
    "unique_id string, last_ds date, last_value double, season_type string, alpha double,"
    " beta double, gamma double, phi double, level double, trend double, season array<double>"
)


def reference_forecast(state, values):
    """Return the 28-step forecast after updating the fitted state with ``values``."""
    level = state.level
    trend = state.trend
    season = list(state.season)
    predictions = []
    for y in [*values, *[None] * 28]:
        base = level + state.phi * trend
        seasonal = season.pop(0)
        is_multiplicative = state.season_type == "M"
        predictions.append(base * seasonal if is_multiplicative else base + seasonal)
        error = 0.0 if y is None else y - predictions[-1]
        level = base + state.alpha * error / (seasonal if is_multiplicative else 1)
        trend = state.phi * trend + state.beta * error / (
            seasonal if is_multiplicative else 1
        )
        season.append(
            seasonal + state.gamma * error / (base if is_multiplicative else 1)
        )
    return pytest.approx(predictions[-28:], rel=1e-7, abs=1e-6)


def test_fitted_and_advanced_models_match_reference_forecast(spark, data_dir):
    train_histories = load_training_histories(data_dir, 28)
    full_histories = load_training_histories(data_dir, 0)
    initial_forecasts = group_by_series(
        forecasting.forecast_folds(spark, data_dir).where("lag = 28")
    )
    advanced_forecasts = group_by_series(
        forecasting.advance_fitted_models(spark, data_dir)
    )
    assert advanced_forecasts.keys() == full_histories.keys()
    for series_id, rows in advanced_forecasts.items():
        history = full_histories[series_id]
        state = rows.iloc[0]
        assert list(rows.ds) == list(
            pd.date_range(history.index[-1], periods=29)[1:].date
        )
        if len(train_histories.get(series_id, ())) < 14:
            assert (
                set(rows.model) == {"Naive"} and (rows.y_hat == history.iloc[-1]).all()
            )
            assert rows[list(FITTED_COLUMNS)].isna().all(axis=None)
        else:
            assert set(rows.model) == {"AutoETS"} and len(state.season) == 7
            assert list(initial_forecasts[series_id].y_hat) == reference_forecast(
                state, []
            )
            assert list(rows.y_hat) == reference_forecast(
                state, history.iloc[len(train_histories[series_id]) :]
            )
    assert {rows.season_type.iloc[0] for rows in advanced_forecasts.values()} == {
        "N",
        "A",
        "M",
        None,
    }


def test_advance_is_idempotent_and_independent_of_batching(spark, tmp_path):
    noise = np.random.default_rng(1).normal(size=(2, 70))
    panel = create_daily_panel(
        spark, {"a": 9 + np.arange(70) % 7 + noise[0], "ended": noise[1, :40]}
    )
    panel = panel.where(f"ds NOT IN ('{day(50)}', '{day(51)}')")
    stores = [
        ModelStore(spark, f"{tmp_path}/{name}") for name in ("at once", "in portions")
    ]
    for store in stores:
        store.fit(panel.where(f"ds < '{day(42)}'"), SETTINGS)
    assert stores[0].advance(panel) == 1

    reopened_store = ModelStore(spark, stores[1].table.path)
    for start, end in ((42, 49), (52, 60), (55, 69)):
        assert (
            reopened_store.advance(
                panel.where(f"ds BETWEEN '{day(start)}' AND '{day(end)}'")
            )
            == 1
        )
    files = list_data_files(tmp_path)
    assert (
        reopened_store.advance(panel.union(panel)) == 0
        and list_data_files(tmp_path) == files
    )
    assert_same_rows(stores[0].table.read(), reopened_store.table.read())


def test_fit_upserts_late_arriving_series_without_changing_others(spark, tmp_path):
    panel = create_daily_panel(
        spark, {"old": [2.0] * 30, "late": [float(t) for t in range(30)]}
    )
    store = ModelStore(spark, str(tmp_path))
    store.fit(panel.where("unique_id = 'old'"), SETTINGS)
    store.advance(panel)
    expected_old = ("old", day(30), 2.0, "AutoETS")
    assert sorted(store.forecast(1).collect()) == [
        ("late", day(30), 29.0, "Naive"),
        expected_old,
    ]

    store.fit(panel.where("unique_id = 'late'"), SETTINGS)
    expected_late = ("late", day(30), pytest.approx(30.0), "AutoETS")
    assert sorted(store.forecast(1).collect()) == [expected_late, expected_old]
    with pytest.raises(ValueError, match="another frequency or season"):
        store.fit(panel, ForecastSettings("AutoETS", freq="D", season_length=5))


def test_monthly_models_advance_by_months(spark, tmp_path):
    months = pd.date_range("2020-01-31", periods=40, freq="ME").date
    panel = create_df(
        spark, [("a", ds, 5.0 + 2 * t) for t, ds in enumerate(months)], PANEL_SCHEMA
    )
    store = ModelStore(spark, str(tmp_path))
    store.fit(
        panel.where("year(ds) < 2023"), ForecastSettings("AutoETS", season_length=12)
    )
    store.advance(panel.where("year(ds) = 2023"))
    assert store.forecast(1).first()[1:3] == (dt.date(2023, 5, 31), pytest.approx(85.0))


def test_division_by_zero_falls_back_to_naive_without_python_udfs(spark):
    state = ("a", day(-1), 1.0, "M", 0.5, 0.0, 0.1, 1.0, 4.0, 0.0, [0.0] + [1.0] * 6)
    new_data_df = create_daily_panel(spark, {"a": [3.0, 8.0]})
    advanced_df = advance_states(
        create_df(spark, [state], STATE_SCHEMA), new_data_df, SETTINGS
    )
    forecasts_df = forecast_states(advanced_df, SETTINGS)
    assert "Python" not in get_physical_plan(forecasts_df)
    assert {(row.y_hat, row.model) for row in forecasts_df.collect()} == {
        (8.0, "Naive")
    }
