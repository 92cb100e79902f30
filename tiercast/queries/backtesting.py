"""Queries that plan, build and write backtest folds, or run backtests without stored folds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, datediff, expr

from tiercast.functions.literals import time_literal
from tiercast.operators import backtest, metrics, panel, sales
from tiercast.operators.forecast import ForecastSettings, forecast
from tiercast.operators.hierarchy import RETAIL_HIERARCHY, Hierarchy, roll_up
from tiercast.operators.salting import join_dimensions
from tiercast.plans import bucketed_backtest, stages
from tiercast.queries.defaults import HORIZON, LAGS, DAYS_PER_WEEK, make_daily_settings
from tiercast.runtime import materialize, create_scratch_dir
from tiercast.sources.filesystem import join
from tiercast.sources.folds import read_folds, replace_folds
from tiercast.sources.retail import read_retail_inputs
from tiercast.sources.tables import read_table, read_tables, table_path

CALENDAR_FREQS = ("D", "W", "W-FRI", "MS", "QS", "YS", "M", "Q", "Y")
PLANNED_LAGS = (0, 1, 3, 28, 35)
WEEKLY_LAGS = range(28, 365, DAYS_PER_WEEK)
N_BUCKETS = 16

ORDER_HIERARCHY = Hierarchy.from_spec(
    [["p_type"], ["r_name", "n_name"]], attributes=["p_type", "n_name", "r_name"]
)


def prepare_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 3 on the wholesale series and return the stored training folds."""
    work_dir = create_scratch_dir(spark, "backtest")
    paths = (
        table_path(data_dir, "daily_series"),
        join(work_dir, "train"),
        join(work_dir, "test"),
    )
    return stages.prepare_backtest(spark, *paths, "D", LAGS)


def backtest_bucketed_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a bucketed panel once, then score seasonal naive forecasts per fold and series."""
    work_dir = create_scratch_dir(spark, "bucketed")
    settings = make_daily_settings("SeasonalNaive")
    path = join(work_dir, "panel")
    bucketed_backtest.write_bucketed_panel(
        read_table(spark, data_dir, "daily_series"), path, N_BUCKETS
    )
    return bucketed_backtest.run_bucketed_backtest(
        spark, path, work_dir, LAGS, settings
    )


def backtest_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training end date and training set size for a range of frequencies and lags."""
    daily_series = read_table(spark, data_dir, "daily_series")
    return backtest.fold_sizes(daily_series, ("3D", *CALENDAR_FREQS), PLANNED_LAGS)


def future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next three forecast dates for each series and frequency."""
    return panel.future_dates(
        read_table(spark, data_dir, "daily_series"), 3, CALENDAR_FREQS
    )


def replace_forecast_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the issued forecast folds, overwrite those rerun by ``depot_tool`` and return all."""
    table_names = ("issued_forecasts", "candidate_forecasts", "daily_series")
    issued, candidates, actuals = read_tables(spark, data_dir, *table_names)
    rerun = candidates.filter("model = 'depot_tool'").drop("model")
    lag = datediff(time_literal(panel.time_bounds(actuals).last, "date"), "cutoff") + 1
    forecast_dir = join(create_scratch_dir(spark, "folds"), "forecasts")
    for forecasts in (issued, rerun):
        replace_folds(forecasts.distinct().withColumn("lag", lag), forecast_dir)
    return read_folds(spark, forecast_dir)


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline accuracy per retail hierarchy level over a year of weekly origins."""
    wide, prices, calendar = read_retail_inputs(spark, data_dir, "parquet")
    # The baseline has a one-week lookback, so prune day columns before the earliest lookback.
    days = sales.sales_days(wide, calendar)[-(max(WEEKLY_LAGS) + DAYS_PER_WEEK) :]
    revenue = sales.node_histories(wide, prices, days, RETAIL_HIERARCHY)
    return backtest.rolling_origin_accuracy(
        revenue, WEEKLY_LAGS, HORIZON, DAYS_PER_WEEK
    )


def order_revenue_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest seasonal naive on monthly order revenue, by part type and supplier location."""
    settings = ForecastSettings(
        "SeasonalNaive", horizon=12, freq="MS", season_length=12
    )
    revenue = _load_monthly_order_revenue(spark, data_dir)
    node_panel = roll_up(revenue, ORDER_HIERARCHY, ["ds"], F.sum("y").alias("y"))
    node_panel = materialize(node_panel.select("unique_id", "ds", "y"), "orders")

    bounds = panel.time_bounds(node_panel)
    filled_panel = panel.fill_gaps(
        node_panel, settings.freq, start=bounds.first, end=bounds.last
    )
    partial_month = time_literal(bounds.last, "date")
    actuals = materialize(filled_panel.filter(col("ds") < partial_month), "months")
    train = actuals.filter(col("ds") < add_months(partial_month, -settings.horizon))

    forecasts = forecast(train, settings).filter(col("model") == settings.model)
    scores = metrics.score(
        forecasts, actuals, train, metrics.ScoringSettings(null_on_zero=True)
    )
    return scores.select("unique_id", "mae", "wape", "mase")


def _load_monthly_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    table_names = ("lineitem", "part", "supplier", "nation", "region")
    line_items, parts, suppliers, nations, regions = read_tables(
        spark, data_dir, *table_names
    )
    dimensions = {
        "l_partkey": parts.selectExpr("p_partkey AS l_partkey", "p_type"),
        "l_suppkey": suppliers.selectExpr("s_suppkey AS l_suppkey", "s_nationkey"),
    }
    shipped_items = line_items.dropna(subset=["l_shipdate", *dimensions])
    return (
        join_dimensions(shipped_items, dimensions, "inner")
        .groupBy(
            "p_type", "s_nationkey", expr("trunc(date(l_shipdate), 'month') AS ds")
        )
        .agg(F.sum("l_extendedprice").alias("y"))
        .join(nations, expr("s_nationkey = n_nationkey"))
        .join(regions, expr("n_regionkey = r_regionkey"))
    )
