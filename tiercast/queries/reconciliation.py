"""Queries that reconcile wholesale forecasts across all hierarchy levels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tiercast.operators import least_squares, reconcile
from tiercast.operators.hierarchy import RETAIL_HIERARCHY
from tiercast.operators.sales import ITEM_STORE_KEYS
from tiercast.queries.defaults import DAYS_PER_WEEK
from tiercast.sources.tables import read_tables

BASE_DAYS = 5 * DAYS_PER_WEEK
SHARE_DAYS = 4 * DAYS_PER_WEEK


def reconcile_bottom_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the issued bottom-level forecasts to every node."""
    forecasts, series = read_tables(
        spark, data_dir, "issued_forecasts", "series_attributes"
    )
    return reconcile.bottom_up(forecasts, series, RETAIL_HIERARCHY)


def coherence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between each node's base forecast for next week and its bottom-up sum."""
    series, _, base = _build_base_forecasts(spark, data_dir)
    comparison = reconcile.with_bottom_sum(
        base, series, RETAIL_HIERARCHY, ITEM_STORE_KEYS
    )
    return comparison.drop("size").withColumn(
        "gap", expr("round(base - bottom_sum, 4)")
    )


def reconcile_top_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disaggregate next week's total forecast by each node's share of the last four weeks."""
    _, recent_actuals, base = _build_base_forecasts(spark, data_dir)
    return reconcile.top_down(base, recent_actuals, RETAIL_HIERARCHY, SHARE_DAYS)


def reconcile_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile next week's base forecasts for all nodes using least squares."""
    series, _, base = _build_base_forecasts(spark, data_dir)
    return least_squares.reconcile_least_squares(
        base, series, RETAIL_HIERARCHY, ITEM_STORE_KEYS
    )


def _build_base_forecasts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return series attributes, the last five weeks' node actuals and weekday-median forecasts."""
    daily, series = read_tables(spark, data_dir, "daily_series", "series_attributes")
    recent_actuals = reconcile.recent_node_values(
        daily, series, RETAIL_HIERARCHY, BASE_DAYS
    )
    return (
        series,
        recent_actuals,
        reconcile.seasonal_median_base(recent_actuals, DAYS_PER_WEEK),
    )
