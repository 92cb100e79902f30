"""Tests for prediction intervals from stored models, using simulated paths and held-out values."""

from dataclasses import replace

import numpy as np
import pytest

from tests.builders import (
    create_daily_panel,
    day,
    create_df,
    get_physical_plan,
    load_training_histories,
)
from tests.test_model_store import SETTINGS, STATE_SCHEMA
from tiercast.__main__ import main
from tiercast.operators.model_ranges import forecast_intervals
from tiercast.plans.model_store import ModelStore
from tiercast.queries import forecasting

RANGE_SETTINGS = replace(SETTINGS, horizon=16)
# The 0.95 quantile of Student's t-distribution with 28 degrees of freedom.
T_QUANTILE = 1.7011
# Season type, alpha, beta, gamma, phi, level, trend and season.
MODEL_SPECS = {
    "plain": ("N", 0.3, 0.0, 0.0, 1.0, 100.0, 0.0, [0.0] * 7),
    "damped": ("A", 0.2, 0.1, 0.6, 0.9, 100.0, 1.0, [9.0, -1, -4, 0, 2, -3, -3]),
    "scaled": ("M", 0.2, 0.02, 0.4, 1.0, 500.0, 0.0, [2.0, 1, 0.5, 0.25, 1, 1.25, 1]),
}


def simulate(spec, shocks):
    """Simulate ETS sample paths from (time, path) shocks; multiplicative seasonality scales them."""
    season_type, alpha, beta, gamma, phi, level, trend, season = spec
    values = []
    for shock in shocks:
        base, seasonal = level + phi * trend, season[0]
        values.append(
            (base + shock) * seasonal if season_type == "M" else base + seasonal + shock
        )
        level = base + alpha * shock
        trend = phi * trend + beta * shock
        season = [
            *season[1:],
            seasonal
            + gamma * (shock * seasonal / base if season_type == "M" else shock),
        ]
    return np.array(values)


def create_states_df(spark, specs):
    return create_df(
        spark,
        [(series_id, day(-1), 1.0, *spec) for series_id, spec in specs.items()],
        STATE_SCHEMA,
    )


def test_interval_widths_match_simulated_standard_deviation(spark):
    rng = np.random.default_rng(0)
    observed_shocks = rng.choice([-1.0, 1.0], (28, 1))
    shocks = np.vstack(
        [
            np.tile(observed_shocks, 50_000),
            rng.normal(size=(RANGE_SETTINGS.horizon, 50_000)),
        ]
    )
    simulations = {
        series_id: simulate(spec, shocks) for series_id, spec in MODEL_SPECS.items()
    }
    new_data_df = create_daily_panel(
        spark,
        {
            series_id: sample_paths[:28, 0]
            for series_id, sample_paths in simulations.items()
        },
    )
    intervals_df = forecast_intervals(
        create_states_df(spark, MODEL_SPECS), new_data_df, RANGE_SETTINGS
    )
    assert "Python" not in get_physical_plan(intervals_df)

    intervals_by_series = dict(
        iter(intervals_df.toPandas().sort_values("ds").groupby("unique_id"))
    )
    for series_id, sample_paths in simulations.items():
        intervals = intervals_by_series[series_id]
        future_paths = sample_paths[28:]
        assert intervals.y_hat.to_numpy() == pytest.approx(
            future_paths.mean(axis=1), abs=0.1
        )
        assert intervals.total.to_numpy() == pytest.approx(
            intervals.y_hat.cumsum().to_numpy()
        )
        for prefix, values in (
            ("", future_paths),
            ("total_", future_paths.cumsum(axis=0)),
        ):
            margins = (
                intervals[f"{prefix}upper"] - intervals[f"{prefix}lower"]
            ).to_numpy() / 2
            assert margins == pytest.approx(T_QUANTILE * values.std(axis=1), rel=0.02)


def test_intervals_cover_90_percent_of_held_out_values_and_totals(spark):
    sample_paths = simulate(
        MODEL_SPECS["damped"], np.random.default_rng(1).normal(0, 3, (44, 600))
    )
    series_ids = [f"{k:03d}" for k in range(600)]
    states_df = create_states_df(
        spark, dict.fromkeys(series_ids, MODEL_SPECS["damped"])
    )
    new_data_df = create_daily_panel(spark, dict(zip(series_ids, sample_paths[:28].T)))
    intervals = (
        forecast_intervals(states_df, new_data_df, RANGE_SETTINGS)
        .toPandas()
        .sort_values(["ds", "unique_id"])
    )
    for prefix, values in (
        ("", sample_paths[28:].ravel()),
        ("total_", sample_paths[28:].cumsum(axis=0).ravel()),
    ):
        is_covered = (intervals[f"{prefix}lower"] <= values) & (
            values <= intervals[f"{prefix}upper"]
        )
        assert is_covered.mean() == pytest.approx(0.9, abs=0.03)


def test_intervals_are_null_without_a_model_or_enough_residuals(spark):
    invalid_spec = ("M", *MODEL_SPECS["plain"][1:])
    states_df = create_states_df(
        spark,
        {
            "brief": MODEL_SPECS["plain"],
            "broken": invalid_spec,
            "silent": MODEL_SPECS["plain"],
        },
    )
    new_data_df = create_daily_panel(
        spark, {"brief": [100.0] * 3, "broken": [2.0] * 9, "unknown": [3.0] * 9}
    )
    intervals = forecast_intervals(
        states_df, new_data_df.union(new_data_df), RANGE_SETTINGS
    ).toPandas()
    totals = intervals.groupby("unique_id").total.max().to_dict()
    assert totals == {"brief": 1600.0, "broken": 32.0, "unknown": 48.0}
    assert (
        intervals[["sigma", "lower", "upper", "total_lower", "total_upper"]]
        .isna()
        .all(axis=None)
    )
    assert (
        forecast_intervals(states_df, new_data_df.limit(0), RANGE_SETTINGS).collect()
        == []
    )
    with pytest.raises(ValueError, match="coverage"):
        forecast_intervals(states_df, new_data_df, RANGE_SETTINGS, coverage=1)


def test_model_ranges_command_does_not_modify_store(spark, tmp_path):
    panel = create_daily_panel(
        spark, {"tea": 50 + np.random.default_rng(2).normal(size=60)}
    )
    new_data_df = panel.where(panel.ds >= day(40))
    paths = [str(tmp_path / name) for name in "iso"]
    new_data_df.write.parquet(paths[0])
    store = ModelStore(spark, paths[1])
    store.fit(panel.where(panel.ds < day(40)), SETTINGS)
    main(
        ["model-ranges", "--input", paths[0], "--store", paths[1], "--output", paths[2]]
    )
    (interval,) = spark.read.parquet(paths[2]).collect()

    assert store.advance(new_data_df) == 1
    assert (
        interval.lower
        < interval.y_hat
        == store.forecast(1).first().y_hat
        < interval.upper
    )


def test_interval_query_includes_every_series_with_new_data(spark, data_dir):
    train_histories = load_training_histories(data_dir, 28)
    full_histories = load_training_histories(data_dir, 0)
    intervals = forecasting.forecast_model_ranges(spark, data_dir).toPandas()
    updated_ids = {
        series_id
        for series_id, y in full_histories.items()
        if len(y) > len(train_histories.get(series_id, []))
    }
    assert intervals.unique_id.value_counts().to_dict() == dict.fromkeys(
        updated_ids, 28
    )
    with_bounds = intervals[intervals.sigma.notna()]
    assert (
        len(with_bounds)
        and with_bounds.y_hat.between(with_bounds.lower, with_bounds.upper).all()
    )
    assert with_bounds.total.between(
        with_bounds.total_lower, with_bounds.total_upper
    ).all()
