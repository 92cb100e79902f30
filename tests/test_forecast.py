"""Tests for behavior shared by all forecast models and for custom per-series functions."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, rand

from tests.builders import (
    PANEL_SCHEMA,
    group_by_series,
    create_daily_panel,
    day,
    create_df,
)
from tiercast.models.batching import run_kernel
from tiercast.operators.backtest import training_folds
from tiercast.operators.forecast import ForecastSettings, forecast, forecast_paths
from tiercast.operators.per_series import apply_per_series
from tiercast.plans import stages
from tiercast.runtime import override_session_settings
from tiercast.sources.tables import read_table

ONE_TO_SEVEN = [1, 2, 3, 4, 5, 6, 7]


@pytest.mark.parametrize(
    ("model", "history", "season_length", "expected", "used"),
    [
        ("Naive", ONE_TO_SEVEN, 1, [7, 7, 7], "Naive"),
        ("SeasonalNaive", ONE_TO_SEVEN, 3, [5, 6, 7, 5, 6], "SeasonalNaive"),
        ("SeasonalNaive", [1, 2], 3, [2, 2], "Naive"),
        ("SeasonalNaive", list(range(40)), 30, [10, 11], "SeasonalNaive"),
        ("AutoETS", [0] * 30, 7, [0, 0, 0], "AutoETS"),
        ("AutoETS", list(range(1, 31)), 1, [31, 32, 33], "AutoETS"),
        ("AutoETS", [10, 20, 30, 20] * 10, 4, [10, 20, 30, 20], "AutoETS"),
        ("AutoETS", ONE_TO_SEVEN, 7, [7], "Naive"),
        ("AutoARIMA", list(range(1, 31)), 1, [31, 32, 33], "AutoARIMA"),
        ("DynamicOptimizedTheta", [4] * 20, 7, [4, 4], "DynamicOptimizedTheta"),
    ],
)
def test_forecast_matches_known_values(
    spark, model, history, season_length, expected, used
):
    settings = ForecastSettings(model, len(expected), "D", season_length)
    rows = group_by_series(
        forecast(create_daily_panel(spark, {"a": history}), settings)
    )["a"]
    assert list(rows.y_hat) == pytest.approx(expected, abs=1e-6)
    assert list(rows.ds) == [day(len(history) + step) for step in range(len(expected))]
    assert set(zip(rows.model, rows.cutoff)) == {(used, day(len(history)))}


@pytest.mark.parametrize(
    ("model", "shortest"), [("AutoETS", 28), ("AutoARIMA", 28), ("HoltWinters", 14)]
)
def test_extrapolates_exact_patterns_across_lengths_and_scales(spark, model, shortest):
    patterns = {
        "falling through zero": lambda t: 10.1 - 0.7 * t,
        "barely rising": lambda t: 1e7 + 0.01 * t,
        "tiny line": lambda t: 1e-9 * (t + 1),
        "one day a week": lambda t: 99.99 * (t % 7 == 3),
        "negative week": lambda t: -1.1 * (t % 7) ** 2,
        "faint week": lambda t: 1e6 + 0.01 * (t % 7),
        "rising week": lambda t: 1e12 * (t + 5 * (t % 7 > 4)),
    }
    series = {
        f"{name}, {n} days": [pattern(t) for t in range(n + 28)]
        for name, pattern in patterns.items()
        for n in (shortest, shortest + 3, 200)
    }
    panel = create_daily_panel(
        spark, {name: values[:-28] for name, values in series.items()}
    )
    forecasts = group_by_series(forecast(panel, ForecastSettings(model, 28, "D", 7)))
    for name, values in series.items():
        tolerance = 1e-4 * (max(values) - min(values))
        assert list(forecasts[name].y_hat) == pytest.approx(
            values[-28:], abs=tolerance
        ), name


@pytest.mark.parametrize(
    "settings",
    [
        {"model": "Tarot"},
        {"horizon": 0},
        {"freq": "X"},
        {"season_length": 0},
        {"model": "HoltWinters"},
        {"model": "Holt", "model_options": {"max_order": 3}},
        {"model": "AutoARIMA", "model_options": {"max_order": -1}},
    ],
)
def test_invalid_settings_raise_on_construction(settings):
    with pytest.raises(ValueError):
        ForecastSettings(**settings)


@pytest.mark.parametrize("model", ["Holt", "AutoETS", "AutoARIMA"])
def test_extrapolates_linear_trend_from_thirteen_yearly_points(spark, model):
    yearly_rows = [("a", dt.date(2000 + k, 1, 1), 10.0 + 5 * k) for k in range(13)]
    rows = group_by_series(
        forecast(
            create_df(spark, yearly_rows, PANEL_SCHEMA),
            ForecastSettings(model, 2, "YS"),
        )
    )["a"]
    assert list(rows.y_hat) == pytest.approx([75, 80])


def test_auto_arima_recovers_ar3_process_with_higher_max_order(spark):
    y = np.random.default_rng(1).normal(size=1_500)
    for t in range(3, len(y)):
        y[t] -= 0.7 * y[t - 3]
    options = {"max_order": 3, "max_differences": 0}
    settings = ForecastSettings("AutoARIMA", 3, "D", model_options=options)
    (fit,) = forecast_paths(
        create_daily_panel(spark, {"a": y.tolist()}), settings
    ).collect()
    assert fit.orders[:2] == [3, 0] and fit.ar == pytest.approx([0, 0, -0.7], abs=0.08)


def test_unfitted_series_raises_when_fallback_is_disabled(spark):
    settings = ForecastSettings("SeasonalNaive", 1, "D", 7, fallback=False)
    with pytest.raises(PySparkException, match="cannot be fitted to series short"):
        forecast(
            create_daily_panel(spark, {"short": [1, 2], "long": ONE_TO_SEVEN}), settings
        )


def test_panel_finer_than_configured_frequency_raises(spark):
    with pytest.raises(PySparkException, match="resample it"):
        forecast(
            create_daily_panel(spark, {"a": ONE_TO_SEVEN}), ForecastSettings(freq="M")
        )


def test_forecast_preserves_timestamp_type_and_minutes(spark):
    times = [
        dt.datetime(2024, 3, 9, 20, 30) + dt.timedelta(hours=2 * k) for k in range(5)
    ]
    rows = [("a", time, float(k)) for k, time in enumerate(times[:3])]
    panel = create_df(spark, rows, "unique_id string, ds timestamp_ntz, y double")
    result = (
        forecast(panel, ForecastSettings("SeasonalNaive", 2, "2h", 2))
        .orderBy("ds")
        .collect()
    )
    assert [row[1:4] for row in result] == [
        (times[3], 1, times[3]),
        (times[4], 2, times[3]),
    ]


def test_forecast_is_independent_of_row_order_parallelism_and_held_out_values(
    spark, odd_dir
):
    daily = read_table(spark, odd_dir, "daily_series")
    perturbed = daily.orderBy(rand(1)).withColumn(
        "y", expr("if(ds > '2024-02-14', 1e6, y)")
    )

    def run_forecast(panel, n_partitions):
        settings = ForecastSettings("AutoETS", 28, "D", 7, n_partitions)
        return sorted(
            forecast(training_folds(panel, "D", [28])[28], settings).collect()
        )

    expected = run_forecast(daily, 1)
    with override_session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        assert run_forecast(perturbed, 4) == expected


def test_run_kernel_isolates_numerical_failures_per_row(spark):
    def inverse_sqrt(arrays):
        values = pd.Series([1 / float(array[0]) for array in arrays]).to_numpy()
        return {"root": values**0.5}

    df = create_df(
        spark,
        [([4.0],), ([0.0],), ([-1.0],), (None,), ([1.0, 9.0],)],
        "x array<double>",
    )
    result = (
        df.coalesce(1)
        .select(run_kernel(inverse_sqrt, "root double", "x")["root"])
        .collect()
    )
    assert [row[0] for row in result] == [0.5, None, None, None, 1.0]


def test_apply_per_series_passes_full_history_in_order(spark):
    def describe(history):
        return pd.DataFrame(
            {"start": [history.ds[0].date()], "values": [list(history.y)]}
        )

    panel = create_daily_panel(spark, {"a": [1, None, 9, 4], "b": [2]}).where(
        "y IS NULL OR y != 9"
    )
    schema = "start date, values array<double>"
    result = apply_per_series(panel.union(panel), describe, schema, n_partitions=2)
    assert sorted(result.collect()) == [("a", day(0), [1, 0, 0, 4]), ("b", day(0), [2])]


def test_apply_per_series_falls_back_or_raises_on_error(spark):
    def inverse(history):
        return pd.DataFrame({"x": [1 / int(history.y[0])]})

    panel = create_daily_panel(spark, {"good": [2], "bad": [0]})
    result = apply_per_series(
        panel, inverse, "x double", fallback=lambda h: h.assign(x=-1.0)
    )
    assert sorted(result.collect()) == [("bad", -1), ("good", 0.5)]
    with pytest.raises(PySparkException, match="ZeroDivisionError"):
        apply_per_series(panel, inverse, "x double").collect()


def test_apply_per_series_falls_back_only_for_malformed_results(spark):
    def select_output(history):
        outputs = [
            pd.DataFrame({"x": [1]}),
            pd.DataFrame({"x": ["text"]}),
            history,
            None,
        ]
        return outputs[int(history.y[0])]

    panel = create_daily_panel(
        spark, {"good": [0], "mistyped": [1], "misnamed": [2], "nothing": [3]}
    )
    options = {"n_partitions": 1, "fallback": lambda history: history.assign(x=-1.0)}
    result = dict(
        apply_per_series(panel, select_output, "x double", **options).collect()
    )
    assert result == {"good": 1, "mistyped": -1, "misnamed": -1, "nothing": -1}
