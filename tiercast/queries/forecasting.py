"""Forecasting queries, one per model or frequency."""

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tiercast.functions.literals import time_literal
from tiercast.models import ets, pooled
from tiercast.operators import model_states, nowcast, scans, selection
from tiercast.operators.backtest import train_ends, training_fold, training_folds
from tiercast.operators.cold_start import forecast_from_peers, score_peer_groups
from tiercast.operators.forecast import (
    ForecastSettings,
    forecast,
    forecast_with_parameters,
    training_set,
)
from tiercast.operators.panel import resample, time_bounds
from tiercast.operators.per_series import apply_per_series
from tiercast.operators.seasons import decompose
from tiercast.plans import stages
from tiercast.plans.model_store import ModelStore
from tiercast.queries.defaults import HORIZON, LAGS, make_daily_settings
from tiercast.runtime import materialize, create_scratch_dir
from tiercast.sources.filesystem import join
from tiercast.sources.folds import fold_path, read_folds
from tiercast.sources.retail import read_retail_inputs
from tiercast.sources.tables import read_table, read_tables, table_path, write_table

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168
COMPARED_MODELS = ("SeasonalNaive", "CrostonClassic", "Theta", "AutoETS")


def forecast_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stages 3 and 4: prepare the backtest folds and write AutoETS forecasts for each."""
    base_dir = create_scratch_dir(spark, "folds")
    train, test, output = (
        join(base_dir, name) for name in ("train", "test", "forecasts")
    )
    stages.prepare_backtest(
        spark, table_path(data_dir, "daily_series"), train, test, "D", LAGS
    )
    return stages.forecast_folds(spark, train, output, make_daily_settings("AutoETS"))


def forecast_by_model_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both baselines' forecasts for one fold, with the ``requested`` and actual model."""
    all_settings = [make_daily_settings(name) for name in ("Naive", "SeasonalNaive")]
    fold = _load_latest_fold(spark, data_dir)
    base_dir = create_scratch_dir(spark, "baselines")
    for settings in all_settings:
        write_table(
            forecast(fold, settings), join(base_dir, f"requested={settings.model}")
        )
    forecasts = spark.read.parquet(base_dir)
    return forecasts.select("requested", "unique_id", "ds", "y_hat", "cutoff", "model")


def forecast_stored_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Naive backtest, then rerun only its oldest fold with SeasonalNaive."""
    base_dir = create_scratch_dir(spark, "folds")
    rerun_lag = LAGS[-1]
    train, test, output = (
        join(base_dir, name) for name in ("train", "test", "forecasts")
    )
    stages.prepare_backtest(
        spark, table_path(data_dir, "daily_series"), train, test, "D", LAGS
    )
    stages.forecast_folds(spark, train, output, make_daily_settings("Naive"))
    stages.forecast_fold(
        spark, fold_path(train, rerun_lag), output, make_daily_settings("SeasonalNaive")
    )
    stages.evaluate_forecasts(
        spark, output, test, fold_path(train, rerun_lag), base_dir, [rerun_lag]
    )
    return read_folds(spark, output)


def advance_fitted_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update four-week-old model states and return forecasts with the original fit parameters."""
    daily = read_table(spark, data_dir, "daily_series")
    store, holdout = _fit_models_with_holdout(daily)
    fitted_models = store.table.read()
    store.advance(holdout)

    is_modelled = col("model") == model_states.MODEL
    param_cols = [
        when(is_modelled, col(name)).alias(name) for name in model_states.FITTED_COLUMNS
    ]
    forecasts = store.forecast(HORIZON).join(fitted_models, "unique_id", "left")
    return forecasts.select("unique_id", "ds", "y_hat", "model", *param_cols)


def refit_stale_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift metrics for models fitted four weeks ago and refit the stale ones."""
    daily = read_table(spark, data_dir, "daily_series")
    store, holdout = _fit_models_with_holdout(daily)
    metrics = ("tracking_signal", "relative_error")
    return store.refresh(holdout, daily).withColumns(
        {name: F.round(name, 6) for name in metrics}
    )


def forecast_model_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored models' daily and cumulative forecasts with 90% prediction intervals."""
    store, holdout = _fit_models_with_holdout(
        read_table(spark, data_dir, "daily_series")
    )
    return store.ranges(holdout, HORIZON)


def nowcast_store_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported and nowcast daily store units, as of the last sale date, to final totals."""
    raw_scans = read_table(spark, data_dir, "till_scans")
    arrivals = materialize(nowcast.aggregate_store_arrivals(raw_scans), "arrivals")
    nowcasts = nowcast.nowcast_daily_sales(arrivals, time_bounds(arrivals).last)
    final_totals = arrivals.groupBy("unique_id", "ds").agg(F.sum("y").alias("y_final"))
    comparison = nowcasts.join(final_totals, ["unique_id", "ds"], "left").fillna(
        0, "y_final"
    )
    return comparison.withColumnRenamed("unique_id", "store_id")


def backtest_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each peer group's leave-one-out forecast accuracy by category."""
    tables = read_tables(spark, data_dir, "daily_series", "series_attributes")
    return score_peer_groups(*tables, HORIZON, by=["cat_id"])


def forecast_new_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast cold-start series (attributes but no history) from their nearest peer group."""
    tables = read_tables(spark, data_dir, "daily_series", "series_attributes")
    return forecast_from_peers(*tables, HORIZON).withColumn(
        "y_hat", F.round("y_hat", 9)
    )


def forecast_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month with the default settings, repeating each series' last complete month."""
    return forecast(_load_complete_months(spark, data_dir), ForecastSettings()).drop(
        "model"
    )


def forecast_seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next year by repeating each series' last twelve complete months."""
    settings = ForecastSettings("SeasonalNaive", horizon=12, freq="M", season_length=12)
    return forecast(_load_complete_months(spark, data_dir), settings)


def forecast_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's hourly units for next week by repeating the last week."""
    hourly = scans.hourly_store_panel(
        read_table(spark, data_dir, "till_scans"), HOURS_PER_WEEK
    )
    settings = ForecastSettings("SeasonalNaive", HOURS_PER_WEEK, "h", HOURS_PER_WEEK)
    return forecast(hourly, settings).selectExpr(
        "unique_id AS store_id", "ds", "y_hat", "cutoff"
    )


def forecast_multi_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose hourly store units into trend and daily/weekly seasonality (last week held out)."""
    hourly = scans.hourly_store_panel(read_table(spark, data_dir, "till_scans"))
    components = decompose(
        hourly, [HOURS_PER_DAY, HOURS_PER_WEEK], "h", held_out=HOURS_PER_WEEK
    )
    return components.toDF(
        "store_id", "ds", "held_out", "y", "trend", "daily", "weekly", "y_hat"
    )


def forecast_intermittent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Croston forecasts with the smoothed demand size and inter-demand interval."""
    return _fit_and_forecast(
        spark, data_dir, "CrostonClassic", "n_sales", "sale_size", "sale_wait"
    )


def ets_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the candidate ETS specifications for each series and flag the selected one."""
    return ets.compare_specs(
        training_set(_load_latest_fold(spark, data_dir), make_daily_settings("AutoETS"))
    )


def forecast_holt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Holt linear trend forecasts with fitted smoothing parameters and initial states."""
    return _fit_and_forecast(
        spark, data_dir, "Holt", "alpha", "beta", "level0", "trend0", "sse"
    )


def forecast_holt_winters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Holt-Winters forecasts with weekly seasonality, including all fitted parameters."""
    param_exprs = ("alpha", "beta", "gamma", "level0", "trend0", "season0", "sse")
    return _fit_and_forecast(spark, data_dir, "HoltWinters", *param_exprs)


def forecast_seasonal_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seasonal exponential smoothing forecasts with each weekday's alpha and SSE."""
    param_exprs = ("alphas[step - 1] AS alpha", "sses[step - 1] AS sse")
    return _fit_and_forecast(
        spark, data_dir, "SeasonalExponentialSmoothingOptimized", *param_exprs
    )


def forecast_theta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standard Theta forecasts with each day's seasonal factor."""
    return _fit_and_forecast(
        spark,
        data_dir,
        "Theta",
        "factors[step - 1] AS factor",
        "alpha",
        "level0",
        "slope",
    )


def forecast_auto_theta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series with its best-fitting Theta variant."""
    return _fit_and_forecast(
        spark, data_dir, "AutoTheta", "model", "variant", "theta", "alpha", "sse"
    )


def forecast_auto_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seasonal ARIMA forecasts with each series' selected orders and coefficients."""
    return _fit_and_forecast(
        spark, data_dir, "AutoARIMA", "orders", "intercept", "ar", "ma"
    )


def arima_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stepwise ARIMA search trial for each series and flag the selected model."""
    fold = _load_latest_fold(spark, data_dir)
    base_dir = create_scratch_dir(spark, "order-search")
    trials = stages.search_arima_orders(
        fold, base_dir, make_daily_settings("StepwiseARIMA")
    )
    order_indices = {"p": 0, "q": 2, "sp": 3, "sq": 5, "d": 1, "sd": 4}
    return trials.select(
        "unique_id",
        *(col("orders")[index].alias(name) for name, index in order_indices.items()),
        col("step").alias("round"),
        *("m", "intercept", "ar", "ma", "mse", "aicc", "chosen"),
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by their error on the last four weeks to select one for production."""
    fold = _load_latest_fold(spark, data_dir)
    forecasts = [
        forecast(fold, make_daily_settings(name)).withColumn("model", lit(name))
        for name in COMPARED_MODELS
    ]
    actuals = read_table(spark, data_dir, "daily_series")
    return selection.leaderboard(reduce(DataFrame.union, forecasts), actuals)


def forecast_global_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual retail units and global model forecasts for the last four weeks."""
    return pooled.forecast_holdout(
        *read_retail_inputs(spark, data_dir, "parquet"), HORIZON
    )


def per_series_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a custom forecast function to each series, falling back to Naive on failure."""
    return apply_per_series(
        read_table(spark, data_dir, "daily_series"),
        _exponential_smoothing_forecast,
        "ds date, y_hat double, model string",
        fallback=_naive_forecast,
    )


def _exponential_smoothing_forecast(history: pd.DataFrame) -> pd.DataFrame:
    """Apply simple exponential smoothing (alpha=0.5), rejecting negative values (refunds)."""
    if history["y"].min() < 0:
        raise ValueError("The history has negative values")
    level = history["y"].ewm(alpha=0.5, adjust=False).mean().iloc[-1]
    return _flat_forecast(history, level, "Custom")


def _naive_forecast(history: pd.DataFrame) -> pd.DataFrame:
    return _flat_forecast(history, history["y"].iloc[-1], "Naive")


def _flat_forecast(history: pd.DataFrame, value: float, model: str) -> pd.DataFrame:
    days = pd.date_range(history["ds"].iloc[-1], periods=HORIZON + 1)[1:]
    return pd.DataFrame({"ds": days.date, "y_hat": value, "model": model})


def _load_latest_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wholesale training fold that holds out the last ``HORIZON`` days."""
    return training_folds(read_table(spark, data_dir, "daily_series"), "D", [HORIZON])[
        HORIZON
    ]


def _fit_and_forecast(
    spark: SparkSession, data_dir: str, model: str, *param_exprs: str
) -> DataFrame:
    forecasts = forecast_with_parameters(
        _load_latest_fold(spark, data_dir), make_daily_settings(model)
    )
    return forecasts.selectExpr("unique_id", "ds", "y_hat", *param_exprs)


def _load_complete_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return resample(read_table(spark, data_dir, "daily_series"), "M").where(
        col("complete")
    )


def _fit_models_with_holdout(daily: DataFrame) -> tuple[ModelStore, DataFrame]:
    """Fit models on all but the last four weeks and return the model store and holdout rows."""
    train_end = train_ends(daily, ["D"], [HORIZON]).first().train_end
    store = ModelStore(
        daily.sparkSession, create_scratch_dir(daily.sparkSession, "models")
    )
    store.fit(training_fold(daily, train_end), make_daily_settings(model_states.MODEL))
    return store, (
        daily.where(daily.ds > time_literal(train_end, "date")) if train_end else daily
    )
