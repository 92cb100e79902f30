"""Tests for the stepwise ARIMA order search, replayed from its reported coefficients and scores."""

from itertools import product

import numpy as np
import pytest

from tests.builders import create_daily_panel, load_training_histories
from tiercast.operators.forecast import ForecastSettings, forecast
from tiercast.plans import stages
from tiercast.queries import forecasting

GRID = list(product(range(6), range(6), range(3), range(3)))


def neighbouring_orders(best_orders):
    deltas = {orders: np.abs(np.subtract(orders, best_orders)) for orders in GRID}
    return {
        o
        for o, delta in deltas.items()
        if delta.max() == 1 and delta[:2].any() != delta[2:].any()
    }


def reference_mse(y, fit):
    residuals = np.zeros(len(fit.ma) + len(y))
    for t in range(len(y) - fit.m, len(y)):
        ar_prediction = fit.intercept + fit.ar[::-1] @ y[t - len(fit.ar) : t]
        residuals[len(fit.ma) + t] = (
            y[t] - ar_prediction - fit.ma[::-1] @ residuals[t : t + len(fit.ma)]
        )
    return (residuals**2).sum() / fit.m


def test_trial_scores_and_search_steps_match_reference(spark, data_dir):
    histories = {
        series_id: y.to_numpy()
        for series_id, y in load_training_histories(data_dir, 28).items()
    }
    trials = forecasting.arima_order_search(spark, data_dir).toArrow().to_pandas()
    eligible_ids = {
        series_id for series_id, y in histories.items() if len(y) >= 28 and np.ptp(y)
    }
    assert set(trials.unique_id) == eligible_ids
    for series_id, rows in trials.groupby("unique_id"):
        y, rows = (
            histories[series_id],
            rows.set_index(["p", "q", "sp", "sq"]).sort_index(),
        )
        assert (
            rows.index.is_unique and len(rows[["d", "sd", "m"]].drop_duplicates()) == 1
        )
        assert 0 <= len(y) - rows.m.iloc[0] <= 28 and np.isfinite(rows.aicc[0, 0, 0, 0])

        pending_orders = {(2, 2, 1, 1), (0, 0, 0, 0), (1, 0, 1, 0), (0, 1, 0, 1)}
        for step in range(rows["round"].max() + 1):
            assert set(rows.index[rows["round"] == step]) == pending_orders
            evaluated = rows[rows["round"] <= step]
            pending_orders = neighbouring_orders(evaluated.aicc.idxmin()) - set(
                evaluated.index
            )
        assert not pending_orders and list(rows.index[rows.chosen]) == [
            rows.aicc.idxmin()
        ]

        assert (
            rows[rows.aicc.isna()][["intercept", "ar", "ma", "mse"]]
            .isna()
            .all(axis=None)
        )
        for fit in rows.dropna().itertuples():
            p, q, sp, sq = fit.Index
            k = p + q + sp + sq + 1 + (fit.intercept != 0)
            assert (len(fit.ar), len(fit.ma)) == (
                p + fit.d + 7 * (sp + fit.sd),
                q + 7 * sq,
            )
            assert fit.mse == pytest.approx(reference_mse(y, fit), rel=1e-6, abs=1e-9)
            penalty = 2 * k * fit.m / (fit.m - k - 1)
            assert fit.aicc == pytest.approx(
                fit.m * np.log(max(fit.mse, 1e-12)) + penalty
            )


def test_recovers_ar3_process_with_fewer_fits_than_grid_search(spark, tmp_path):
    ar_coefs = np.array([0.3, -0.3, 0.6])
    y = np.random.default_rng(3).normal(size=900)
    for t in range(3, len(y)):
        y[t] += ar_coefs @ y[t - 3 : t][::-1]
    panel = create_daily_panel(
        spark, {"third order": 50 + y, "flat": [4.0] * 40, "short": [1.0, 2.0]}
    )
    settings = ForecastSettings("StepwiseARIMA", 2, "D", 7)
    trials = stages.search_arima_orders(panel, str(tmp_path), settings).collect()

    (best,) = [trial for trial in trials if trial.chosen]
    assert best.orders[:2] == [3, 0] and best.ar[:3] == pytest.approx(ar_coefs, abs=0.1)
    assert len(trials) < len(GRID) / 4
    one_step_forecasts = sorted(
        spark.read.parquet(f"{tmp_path}/{stages.FORECAST_TABLE}").collect()
    )[::2]
    assert [(row.y_hat, row.model) for row in one_step_forecasts] == [
        (4.0, "StepwiseARIMA"),
        (2.0, "Naive"),
        (pytest.approx(50 + ar_coefs @ y[:-4:-1], abs=0.3), "StepwiseARIMA"),
    ]


def test_stepwise_arima_forecasts_folds_with_max_order(spark):
    panel = create_daily_panel(spark, {"line": [3.0 * t for t in range(30)]})
    folds_df = panel.selectExpr("*", "explode(array(0, 5)) AS lag").where(
        "y < 90 - 3 * lag"
    )
    settings = ForecastSettings("StepwiseARIMA", 1, "D", model_options={"max_order": 1})
    forecast_by_lag = {
        row.lag: row.y_hat for row in forecast(folds_df, settings).collect()
    }
    assert forecast_by_lag == pytest.approx({0: 90.0, 5: 75.0})
