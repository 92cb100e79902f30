"""Tests that fitted models outperform simple baselines on 100+ generated series."""

import numpy as np
import pandas as pd
import pytest

from tests.builders import (
    group_by_series,
    day,
    create_df,
    read_distinct,
    load_training_histories,
)
from tests.compare import connect
from tiercast.models import pooled
from tiercast.queries import forecasting
from tiercast.queries.forecasting_sql import BASELINE_FORECASTS_SQL
from tiercast.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def generated_dir(request, data_root):
    return str(data_root / (request.config.getoption("--tables", None) or "sf0.01"))


def error_relative_to_seasonal_naive(result, data_dir, lag):
    actuals = (
        read_distinct(data_dir, "daily_series")
        .set_index(["unique_id", "ds"])
        .y.sort_index()
    )
    histories = load_training_histories(data_dir, lag)
    forecasts = group_by_series(result)
    assert forecasts.keys() == histories.keys()
    model_error = baseline_error = 0.0
    for series_id, rows in forecasts.items():
        assert len(rows) == 28 and np.isfinite(rows.y_hat).all()
        y = actuals[series_id].reindex(rows.ds).to_numpy()
        model_error += np.nansum(np.abs(y - rows.y_hat))
        baseline_error += np.nansum(
            np.abs(y - np.resize(histories[series_id].iloc[-7:], 28))
        )
    return model_error / baseline_error


def test_auto_ets_beats_seasonal_naive_in_both_folds(spark, generated_dir):
    result = forecasting.forecast_folds(spark, generated_dir)
    for lag in (28, 35):
        assert (
            error_relative_to_seasonal_naive(
                result.where(f"lag = {lag}"), generated_dir, lag
            )
            < 1
        )


@pytest.mark.parametrize(
    "query",
    [
        forecasting.forecast_theta,
        forecasting.forecast_auto_theta,
        forecasting.forecast_auto_arima,
    ],
)
def test_model_beats_seasonal_naive(spark, generated_dir, query):
    assert (
        error_relative_to_seasonal_naive(query(spark, generated_dir), generated_dir, 28)
        < 1
    )


def test_ets_models_fit_no_worse_than_nested_models(spark, generated_dir):
    fits = forecasting.ets_model_selection(spark, generated_dir).toPandas()
    pairs = fits.merge(fits, on=["unique_id", "error_type"], suffixes=("", "_inner"))
    for component in ("trend_type", "season_type"):
        pairs = pairs.query(
            f"{component}_inner == 'N' or {component}_inner == {component}"
        )
    assert len(pairs) > len(fits) and (pairs.loss <= pairs.loss_inner + 0.01).all()


def test_compare_models_scores_baseline_correctly_and_ranks_auto_ets_higher(
    spark, generated_dir
):
    with connect(generated_dir) as conn:
        (expected,) = conn.sql(f"""
            SELECT count(y), avg(abs(y - y_hat)) FROM ({BASELINE_FORECASTS_SQL})
            JOIN (SELECT DISTINCT * FROM daily_series) USING (unique_id, ds)
            WHERE requested = 'SeasonalNaive'
        """).fetchall()
    leaderboard = {
        row.model: row
        for row in forecasting.compare_models(spark, generated_dir).collect()
    }
    baseline = leaderboard["SeasonalNaive"]
    assert set(leaderboard) == set(forecasting.COMPARED_MODELS)
    assert (baseline.n_points, baseline.mae) == pytest.approx(expected)
    assert leaderboard["AutoETS"].place < baseline.place


def test_pooled_model_beats_seasonal_naive_and_window_average(spark, generated_dir):
    units = (
        pd.read_parquet(f"{generated_dir}/wide_units.parquet")
        .iloc[:, 6:]
        .to_numpy(float)
    )
    train = np.nan_to_num(units[:, :-28])
    held_out = units[:, -28:]
    baselines = (np.tile(train[:, -7:], 4), train[:, -28:].mean(axis=1, keepdims=True))
    rows = forecasting.forecast_global_model(spark, generated_dir).toPandas()
    assert (len(rows), rows.y.sum()) == (held_out.size, np.nansum(held_out))
    for baseline in baselines:
        assert ((rows.y - rows.y_hat) ** 2).sum() < np.nansum(
            (held_out - baseline) ** 2
        )


def test_pooled_model_learns_discount_effect(spark):
    # Every ninth week an item is discounted by 70% and its unit sales triple.
    is_discounted = (np.arange(27)[:, None] + np.arange(40)) % 9 == 0
    units = pd.DataFrame(np.where(is_discounted, 30, 10).repeat(7, axis=1)).add_prefix(
        "d_"
    )
    items = [f"item{k}" for k in range(len(units))]
    wide_sales = units.assign(
        id=items, item_id=items, dept_id="D", cat_id="C", store_id="S", state_id="X"
    )
    prices = [
        ("S", items[k], week, 3.0 if discounted else 10.0)
        for (k, week), discounted in np.ndenumerate(is_discounted)
    ]
    calendar = [
        (f"d_{t}", day(t), t // 7, t % 7 + 1, 1, None, None) for t in range(280)
    ]
    calendar_schema = (
        "d string, date date, wm_yr_wk long, wday long, month long,"
        " event_type_1 string, event_type_2 string"
    )
    rows = pooled.forecast_holdout(
        spark.createDataFrame(wide_sales),
        create_df(spark, prices, SCHEMAS["sell_prices"]),
        create_df(spark, calendar, calendar_schema),
        horizon=28,
    ).toPandas()
    assert rows.groupby("y").y_hat.mean().to_dict() == pytest.approx(
        {10: 10, 30: 30}, rel=0.1
    )
