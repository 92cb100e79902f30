"""Tests for detecting model drift from errors on new data and refitting only stale models."""

import numpy as np
import pytest

from tests.builders import (
    create_daily_panel,
    list_data_files,
    day,
    create_df,
    get_physical_plan,
    load_training_histories,
)
from tests.compare import assert_same_rows
from tests.test_model_store import SETTINGS, STATE_SCHEMA
from tiercast.operators.model_drift import DriftThresholds, detect_model_drift
from tiercast.operators.model_states import advance_states, fit_states
from tiercast.plans.model_store import ModelStore
from tiercast.queries import forecasting

NOISE = np.random.default_rng(2).normal(size=(3, 228))
WEEKLY_PATTERN = np.resize([9.0, 1, 4, 0, 20, 3, 7], 228)


def make_state_row(series_id, alpha=0.1, season_type="N"):
    return (
        series_id,
        day(-1),
        10.0,
        season_type,
        alpha,
        0.0,
        0.0,
        1.0,
        10.0,
        0.0,
        [0.0] * 7,
    )


def reference_drift_metrics(values, alpha=0.1):
    y = np.array([value or 0.0 for value in values])
    level = 10.0
    errors = []
    for value in y:
        errors.append(value - level)
        level += alpha * errors[-1]
    squared_errors = np.square(errors)
    naive_mse = np.mean((y[7:] - y[:-7]) ** 2)
    return sum(errors) / np.sqrt(squared_errors.sum()), np.sqrt(
        squared_errors.mean() / naive_mse
    )


def test_drift_detection_returns_expected_verdicts_and_metrics(spark):
    noisy = 10 + NOISE[0, :28]
    new_values = {
        "steady": list(noisy),
        "with nulls": [*noisy[:20], None, *noisy[21:]],
        "growing": list(noisy + np.arange(28)),
        "now weekly": list(noisy + WEEKLY_PATTERN[:28] - 6),
        "exactly weekly": list(WEEKLY_PATTERN[:28] + 4),
        "exact": [10.0] * 28,
        "brief": [50.0] * 3,
        "broken": list(noisy),
        "unknown": [1.0],
    }
    states = [make_state_row(series_id) for series_id in [*new_values][:-2]]
    states += [make_state_row("broken", season_type="M"), make_state_row("silent")]
    panel = create_daily_panel(spark, new_values)
    drift_df = detect_model_drift(
        create_df(spark, states, STATE_SCHEMA),
        panel.union(panel),
        SETTINGS,
        DriftThresholds(),
    )
    assert "Python" not in get_physical_plan(drift_df)
    actual = {row.unique_id: row for row in drift_df.collect()}
    assert {series_id: row.verdict for series_id, row in actual.items()} == {
        **dict.fromkeys(["steady", "with nulls", "exact"], "sound"),
        **dict.fromkeys(["now weekly", "exactly weekly"], "beaten"),
        **dict.fromkeys(["broken", "unknown"], "no_model"),
        "growing": "biased",
        "brief": "too_early",
    }
    for series_id in [*new_values][:4]:
        assert actual[series_id][1:4] == pytest.approx(
            (28, *reference_drift_metrics(new_values[series_id]))
        )
    assert actual["exact"][2:4] == (0, 0) and actual["brief"].relative_error is None


def test_refresh_refits_stale_models_and_advances_the_rest(spark, tmp_path):
    drifting_values = 30 + NOISE[1] + np.maximum(0, np.arange(228) - 200)
    series = {
        "steady": 30 + NOISE[0] + WEEKLY_PATTERN,
        "changed": drifting_values,
        "new": 5 + NOISE[2],
    }
    panel = create_daily_panel(spark, series)
    new_data_df = panel.filter(f"ds >= '{day(200)}'")
    store = ModelStore(spark, str(tmp_path))
    store.fit(panel.filter(f"ds < '{day(200)}' AND unique_id <> 'new'"), SETTINGS)
    advanced_df = advance_states(store.table.read(), new_data_df, SETTINGS).filter(
        "unique_id = 'steady'"
    )

    verdicts = dict(
        store.refresh(new_data_df, panel).select("unique_id", "verdict").collect()
    )
    assert verdicts == {"steady": "sound", "changed": "biased", "new": "no_model"}
    assert store.table.version() == 1
    refitted_df = fit_states(panel.filter("unique_id <> 'steady'"), SETTINGS)
    assert_same_rows(store.table.read(), advanced_df.unionByName(refitted_df))

    files = list_data_files(tmp_path)
    assert (
        store.refresh(new_data_df, panel).isEmpty()
        and list_data_files(tmp_path) == files
    )


def test_refit_query_evaluates_every_series_with_new_data(spark, data_dir):
    train_histories = load_training_histories(data_dir, 28)
    full_histories = load_training_histories(data_dir, 0)
    n_new = {
        series_id: len(y) - len(train_histories.get(series_id, ()))
        for series_id, y in full_histories.items()
    }
    rows = forecasting.refit_stale_models(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        item for item in n_new.items() if item[1]
    )
    for row in rows:
        assert (
            len(train_histories.get(row.unique_id, ())) >= 14
            or row.verdict == "no_model"
        )
