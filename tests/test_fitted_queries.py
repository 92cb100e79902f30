"""Check fitted forecasts by recomputing them from their reported parameters with plain loops."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from tests.builders import group_by_series, load_training_histories
from tests.odd_tables import SALES_DAYS
from tiercast.models import pooled
from tiercast.queries import forecasting
from tiercast.sources.retail import read_retail_inputs

STEPS = np.arange(1, 29)


@pytest.fixture(scope="module")
def histories(data_dir):
    return load_training_histories(data_dir, 28)


def close(expected):
    return pytest.approx(expected, rel=1e-7, abs=1e-6)


def check_and_yield_fitted_series(result, histories, is_fitted):
    """Check each series' forecast dates and naive fallback, and yield the fitted series."""
    forecasts = group_by_series(result)
    assert forecasts.keys() == histories.keys()
    for series_id, rows in forecasts.items():
        history = histories[series_id]
        y = histories[series_id].to_numpy()
        assert list(rows.ds) == list(
            pd.date_range(history.index[-1], periods=29)[1:].date
        )
        if is_fitted(y):
            yield y, rows.y_hat.to_numpy(), rows
        else:
            assert (rows.y_hat == y[-1]).all()
            assert (
                rows.iloc[:, 3:]
                .drop(columns="model", errors="ignore")
                .isna()
                .all(axis=None)
            )


def reference_additive_smoothing(
    y, alpha, level, beta=0.0, trend=0.0, gamma=0.0, season=(0.0,) * 7
):
    """Return the sum of squared errors and the forecasts for additive exponential smoothing."""
    season, sse = np.array(season), 0.0
    for t, value in enumerate(y):
        error = value - level - trend - season[t % 7]
        level = level + trend + alpha * error
        trend = trend + beta * error
        sse = sse + error**2
        season[t % 7] += gamma * error
    return sse, level + STEPS * trend + season[(len(y) + STEPS - 1) % 7]


def assert_extrapolates_exact_patterns(y, y_hat, weekly=True):
    if np.ptp(np.diff(y)) < 1e-9:
        assert y_hat == pytest.approx(y[-1] + STEPS * (y[1] - y[0]), rel=1e-4, abs=1e-6)
    elif weekly and len(y) >= 28 and np.array_equal(y[7:], y[:-7]):
        assert y_hat == pytest.approx(np.resize(y[-7:], 28), rel=1e-4, abs=1e-6)


def test_holt(spark, data_dir, histories):
    result = forecasting.forecast_holt(spark, data_dir)
    fitted_sse = 0.0
    baseline_sse = 0.0
    for y, y_hat, rows in check_and_yield_fitted_series(
        result, histories, lambda y: len(y) >= 14
    ):
        fit = rows.iloc[0]
        sse, path = reference_additive_smoothing(
            y, fit.alpha, fit.level0, fit.beta, fit.trend0
        )
        assert 0 <= fit.beta <= fit.alpha <= 1
        assert fit.sse == close(sse) and y_hat == close(path)
        assert_extrapolates_exact_patterns(y, y_hat, weekly=False)
        fitted_sse += sse
        baseline_sse += min(
            reference_additive_smoothing(y, alpha, y[:7].mean(), 0.01)[0]
            for alpha in (0.05, 0.2, 0.5)
        )
    assert fitted_sse <= baseline_sse


def test_holt_winters(spark, data_dir, histories):
    result = forecasting.forecast_holt_winters(spark, data_dir)
    fitted_sse = 0.0
    seasonal_naive_sse = 0.0
    for y, y_hat, rows in check_and_yield_fitted_series(
        result, histories, lambda y: len(y) >= 14
    ):
        fit = rows.iloc[0]
        sse, path = reference_additive_smoothing(
            y, fit.alpha, fit.level0, fit.beta, fit.trend0, fit.gamma, fit.season0
        )
        assert 0 <= fit.beta <= fit.alpha <= 1 and 0 <= fit.gamma <= 1 - fit.alpha
        assert fit.sse == close(sse) and y_hat == close(path)
        assert_extrapolates_exact_patterns(y, y_hat)
        fitted_sse += sse
        seasonal_naive_sse += ((y[7:] - y[:-7]) ** 2).sum()
    assert fitted_sse < 0.7 * seasonal_naive_sse


def test_holt_and_holt_winters_fit_no_worse_than_nested_models(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    candidates = forecasting.ets_model_selection(spark, input_dir).toArrow().to_pandas()
    candidates = candidates.query("error_type == 'A' and trend_type != 'Ad'")
    seasons = {
        forecasting.forecast_holt: ["N"],
        forecasting.forecast_holt_winters: ["N", "A"],
    }
    for query, nested_seasons in seasons.items():
        fits = (
            query(spark, input_dir)
            .select("unique_id", "sse")
            .distinct()
            .toArrow()
            .to_pandas()
        )
        fits = fits[fits.sse > 1e-9].merge(
            candidates[candidates.season_type.isin(nested_seasons)]
        )
        assert (
            len(fits) > 1_000 and (fits.n * np.log(fits.sse) - fits.loss).max() < 0.01
        )


def test_seasonal_smoothing(spark, data_dir, histories):
    result = forecasting.forecast_seasonal_smoothing(spark, data_dir)
    for y, y_hat, rows in check_and_yield_fitted_series(
        result, histories, lambda y: len(y) >= 7
    ):
        assert np.array_equal(y_hat, np.resize(y_hat[:7], 28))
        for step, fit in enumerate(rows[:7].itertuples()):
            first, *rest = y[(len(y) + step) % 7 :: 7]
            alphas = np.append(fit.alpha, np.arange(1, 100) / 100)
            level = first
            sse = np.zeros(100)
            for value in rest:
                sse = sse + (value - level) ** 2
                level = level + alphas * (value - level)
            assert fit.y_hat == close(np.ravel(level)[0])
            assert fit.sse == close(sse[0]) and fit.sse == close(sse.min())


def test_theta(spark, data_dir, histories):
    result = forecasting.forecast_theta(spark, data_dir)
    for y, y_hat, rows in check_and_yield_fitted_series(
        result, histories, lambda y: len(y) >= 14
    ):
        fit = rows.iloc[0]
        factors = rows.factor.to_numpy()
        n = len(y)
        assert factors.min() > 0 and factors[:7].mean() == close(1)
        z = y / factors[(np.arange(n) - n) % 7]
        assert fit.slope == close(np.polyfit(np.arange(n), z, 1)[0])
        drift = fit.slope / 2 * (STEPS - 1 + (1 - (1 - fit.alpha) ** n) / fit.alpha)
        assert y_hat == close(
            factors
            * (reference_additive_smoothing(z, fit.alpha, fit.level0)[1] + drift)
        )
        assert np.ptp(y) > 0 or y_hat == close([y[0]] * 28)


def test_auto_theta_fits_no_worse_than_standard_theta(spark, data_dir, histories):
    standard_forecasts = group_by_series(forecasting.forecast_theta(spark, data_dir))
    result = forecasting.forecast_auto_theta(spark, data_dir)
    variants = set()
    for y, y_hat, rows in check_and_yield_fitted_series(
        result, histories, lambda y: len(y) >= 14
    ):
        baseline = standard_forecasts[rows.unique_id.iloc[0]]
        alpha = baseline.alpha.iloc[0]
        level = baseline.level0.iloc[0]
        sse = 0.0
        for t, z in enumerate(
            y / baseline.factor.to_numpy()[(np.arange(len(y)) - len(y)) % 7]
        ):
            sse += (
                z - level - baseline.slope.iloc[0] / 2 * (1 - (1 - alpha) ** t) / alpha
            ) ** 2
            level += alpha * (z - level)
        assert np.isfinite(y_hat).all() and rows.sse.iloc[0] <= sse * (1 + 1e-9) + 1e-9
        variants.add(rows.variant.iloc[0])
    assert len(variants) > 1


def test_auto_arima(spark, data_dir, histories):
    result = forecasting.forecast_auto_arima(spark, data_dir)
    for y, y_hat, rows in check_and_yield_fitted_series(
        result, histories, lambda y: len(y) >= 28 and np.ptp(y)
    ):
        fit = rows.iloc[0]
        p, d, q, seasonal_p, seasonal_d, seasonal_q = fit.orders
        assert len(fit.ar) == p + d + 7 * (seasonal_p + seasonal_d)
        assert len(fit.ma) == q + 7 * seasonal_q
        for step in range(len(fit.ma), 28):
            lagged_values = np.append(y, y_hat[:step])[::-1]
            assert y_hat[step] == close(
                fit.intercept + lagged_values[: len(fit.ar)] @ fit.ar
            )
        assert_extrapolates_exact_patterns(y, y_hat)


def test_model_selection(spark, data_dir, histories):
    candidates = forecasting.ets_model_selection(spark, data_dir).toPandas()
    eligible_ids = {
        series_id
        for series_id, y in histories.items()
        if len(y) >= 14 and y.nunique() > 1
    }
    assert set(candidates.unique_id) == eligible_ids
    by_spec = candidates.set_index(["error_type", "trend_type", "season_type"])
    for series_id, rows in by_spec.groupby("unique_id"):
        y, n, k = histories[series_id].to_numpy(), len(histories[series_id]), rows.k
        param_counts = {
            (error, trend, season): 3 + n_trend_params + 7 * (season != "N")
            for error, season in ["AN", "AA"] + ["MN", "MA", "MM"] * bool(y.min() > 0)
            for trend, n_trend_params in (("N", 0), ("A", 2), ("Ad", 3))
        }
        assert k.to_dict() == {
            spec: count for spec, count in param_counts.items() if n > count + 1
        }
        assert list(rows.aicc) == close(
            list(rows.loss + 2 * k + 2 * k * (k + 1) / (n - k - 1))
        )
        assert list(rows.aicc[rows.chosen]) == [rows.aicc.min()]
        baseline_sse = min(
            reference_additive_smoothing(y, alpha, y[:7].mean())[0]
            for alpha in (0.1, 0.3, 0.7)
        )
        assert np.exp(rows.loss["A", "N", "N"] / n) <= baseline_sse * (1 + 1e-9)


def test_held_out_units_do_not_leak_into_pooled_model(spark, odd_dir):
    sales, prices, calendar = read_retail_inputs(spark, odd_dir, "parquet")
    holdout_columns = [f"d_{SALES_DAYS - k}" for k in range(28)]
    perturbed_sales = sales.withColumns(
        dict.fromkeys(holdout_columns, lit(1000).cast("long"))
    )
    original, perturbed = (
        pooled.forecast_holdout(df, prices, calendar, 28)
        .orderBy("unique_id", "ds")
        .toPandas()
        for df in (sales, perturbed_sales)
    )
    assert len(original) == 28 * sales.count() and original.y.isna().any()
    assert original.y_hat.between(0, 100).all()
    assert list(perturbed.y_hat) == close(list(original.y_hat))


def test_pooled_model_learns_shared_weekly_seasonality(spark, odd_dir):
    sales, prices, calendar = read_retail_inputs(spark, odd_dir, "parquet")
    scale_expr = "bigint(1 + length(id) % 5)"
    seasonal_columns = {
        f"d_{n}": expr(f"{scale_expr} * {1 + n % 7}") for n in range(1, SALES_DAYS + 1)
    }
    # Keep two full training windows, the first of which has no prior history.
    recent_sales = sales.withColumns(seasonal_columns).drop(
        *list(seasonal_columns)[: SALES_DAYS - 3 * 21]
    )
    rows = pooled.forecast_holdout(
        recent_sales, prices.limit(0), calendar, 21
    ).toPandas()
    assert np.corrcoef(rows.y, rows.y_hat)[0, 1] > 0.9


def test_pooled_model_supports_high_cardinality_event_types(spark, odd_dir):
    sales, prices, calendar = read_retail_inputs(spark, odd_dir, "parquet")
    event_calendar = calendar.withColumn(
        "event_type_1", expr("string(unix_date(date) % 70)")
    )
    y_hat = pooled.forecast_holdout(sales, prices, event_calendar, 7).toPandas().y_hat
    assert len(y_hat) == 7 * sales.count() and np.isfinite(y_hat).all()
