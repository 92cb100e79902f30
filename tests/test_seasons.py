"""Tests for multi-seasonal decomposition and autocorrelation statistics."""

import datetime as dt

import numpy as np

from tests.builders import (
    group_by_series,
    create_daily_panel,
    create_df,
    get_physical_plan,
    load_training_histories,
)
from tiercast.operators.seasons import decompose
from tiercast.queries import forecasting, preparation

COMPONENT_COLUMNS = ["trend", "season_24", "season_168", "y_hat"]


def make_centred_pattern(seed, *shape):
    values = np.random.default_rng(seed).normal(size=shape)
    return (values - values.mean(axis=0)).ravel()


def create_hourly_panel(spark, series):
    # The session time zone skips an hour for daylight saving time in the second week.
    times = [dt.datetime(2024, 3, 1, 5) + dt.timedelta(hours=t) for t in range(2_000)]
    rows = [
        (name, *point)
        for name, values in series.items()
        for point in zip(times, values)
    ]
    return create_df(spark, rows, "unique_id string, ds timestamp_ntz, y double")


def test_decompose_recovers_and_extrapolates_trend_and_both_seasonalities(spark):
    t = np.arange(700)
    expected = np.array(
        [
            40 + 0.02 * t,
            5 * make_centred_pattern(1, 24)[t % 24],
            make_centred_pattern(2, 7, 24)[t % 168],
        ]
    )
    y = np.where(t < 550, expected.sum(axis=0), -1e6)[:650]
    panel = create_hourly_panel(
        spark, {"a": y, "just enough": y[:436], "short": y[:435]}
    )
    components_df = decompose(panel, [168, 24], "h", horizon=50, held_out=100)
    plan_after_explode = get_physical_plan(components_df).split("Generate")[0]
    assert "Exchange" not in plan_after_explode and "Python" not in plan_after_explode

    actual = group_by_series(components_df)
    np.testing.assert_allclose(
        actual["a"][COMPONENT_COLUMNS].T, [*expected, expected.sum(axis=0)], atol=1e-8
    )
    assert list(actual["a"].held_out) == list(t >= 550) and actual["a"].y.count() == 650
    assert set(actual["a"].ds.diff().dropna()) == {dt.timedelta(hours=1)}
    np.testing.assert_allclose(
        actual["just enough"][COMPONENT_COLUMNS],
        actual["a"][COMPONENT_COLUMNS][:486],
        atol=1e-8,
    )
    assert actual["short"][COMPONENT_COLUMNS].isna().all(axis=None)


def test_decompose_backfits_non_nested_seasonal_periods(spark):
    t = np.arange(110)
    expected = np.array(
        [
            9 - 0.1 * t,
            3 * make_centred_pattern(3, 7)[t % 7],
            make_centred_pattern(4, 10)[t % 10],
        ]
    )
    panel = create_daily_panel(
        spark, {"a": expected.sum(axis=0)[:96], "zeros": [0.0] * 30, "one": [1.0]}
    )
    actual = group_by_series(decompose(panel, [7, 10], "D", horizon=14))
    np.testing.assert_allclose(
        actual["a"][["trend", "season_7", "season_10"]].T, expected, atol=1e-4
    )
    assert set(actual["zeros"].y_hat) == {0.0} and actual["one"].y_hat.isna().all()


def test_store_forecasts_beat_weekly_seasonal_naive_baseline(spark, data_root):
    components_df = forecasting.forecast_multi_seasonal(spark, str(data_root / "sf0.1"))
    wide = components_df.toArrow().to_pandas().pivot(index="ds", columns="store_id")
    y = wide["y"].to_numpy()
    errors = (wide["y"] - wide["y_hat"]).to_numpy()
    assert (
        wide["held_out"].to_numpy()[-168:].all()
        and wide["held_out"].sum().eq(168).all()
    )
    assert (errors[-168:] ** 2).sum() < 0.9 * ((y[-168:] - y[-336:-168]) ** 2).sum()
    seasonal_mean_sse = sum(
        len(y[k:-168:168]) * y[k:-168:168].var(axis=0).sum() for k in range(168)
    )
    assert (errors[:-168] ** 2).sum() <= 1.1 * seasonal_mean_sse
    assert (
        wide["trend"].diff().abs().sum().sum()
        <= 0.05 * np.abs(np.diff(y, axis=0)).sum()
    )
    for name, shape in (("daily", (168, -1)), ("weekly", (7, -1))):
        assert (
            np.abs(wide[name].to_numpy()[-168:].reshape(shape).mean(axis=0)).max()
            < 1e-9
        )


def test_acf_pacf_and_ljung_box_match_reference(spark, data_dir):
    histories = {
        name: y.to_numpy() for name, y in load_training_histories(data_dir, 0).items()
    }
    result = preparation.series_autocorrelation(spark, data_dir).toArrow().to_pandas()
    assert set(result.unique_id) == {name for name, y in histories.items() if np.ptp(y)}
    for name, rows in result.sort_values("lag").groupby("unique_id"):
        x, n = histories[name] - histories[name].mean(), len(histories[name])
        lags = np.arange(1, min(366, n // 2) + 1)
        acf = np.array([x @ x, *(x[:-lag] @ x[lag:] for lag in lags)]) / (x @ x)
        toeplitz = acf[np.abs(lags[:, None] - lags)]
        pacf = [
            np.linalg.solve(toeplitz[:lag, :lag], acf[1 : lag + 1])[-1] for lag in lags
        ]
        ljung_box = n * (n + 2) * np.cumsum(acf[1:] ** 2 / (n - lags))
        assert list(rows.lag) == list(lags) and set(rows.n) == {n}
        actual = rows[["acf", "pacf", "ljung_box"]].T
        np.testing.assert_allclose(
            actual, [acf[1:], pacf, ljung_box], rtol=1e-9, atol=2e-9
        )
