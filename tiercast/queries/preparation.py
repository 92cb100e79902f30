"""Queries that validate, reshape and update the input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tiercast.functions.identifiers import RETAIL_SPEC
from tiercast.operators import audits, nodes, panel, sales, scans, segments
from tiercast.operators.autocorrelation import correlogram
from tiercast.operators.forecast import training_set
from tiercast.operators.outliers import clean_outliers
from tiercast.operators.stationarity import build_stationarity_report
from tiercast.plans import stages, upkeep
from tiercast.queries.defaults import make_daily_settings
from tiercast.runtime import create_scratch_dir
from tiercast.sources.filesystem import join
from tiercast.sources.retail import read_retail_inputs
from tiercast.sources.tables import read_table, read_tables

TRIAL_MAX_SERIES = 1000
MAX_DAYS_PER_YEAR = 366


def prepare_sales_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 1 as a trial: prepare daily sales and prices for the first 1,000 series by ID."""
    output_dir = create_scratch_dir(spark, "trial")
    long_table = stages.prepare_sales(
        spark, data_dir, output_dir, max_series=TRIAL_MAX_SERIES, input_format="parquet"
    )
    return long_table.select(
        "unique_id", "i", "date", "unit_sales", "sell_price", "dollar_sales"
    )


def series_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retail series with its attributes and summing matrix column index."""
    return nodes.with_bottom_index(
        sales.series_table(read_table(spark, data_dir, "wide_units"))
    )


def audit_raw_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and sales without a price for each retail series."""
    return audits.audit_sales(*read_retail_inputs(spark, data_dir, "parquet"))


def audit_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range, gaps, nulls, duplicates and staleness of each wholesale series."""
    return audits.audit_panel(
        *read_tables(spark, data_dir, "daily_series", "series_attributes")
    )


def audit_hierarchy_nesting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items, departments and stores with a null parent or multiple parents."""
    return audits.audit_nesting(read_table(spark, data_dir, "wide_units"), RETAIL_SPEC)


def fill_panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill each series' missing daily values from its first date to the panel's last date."""
    daily = read_table(spark, data_dir, "daily_series")
    return panel.fill_gaps(daily, end=panel.time_bounds(daily).last)


def resample_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to weekly, monthly and quarterly totals."""
    daily = read_table(spark, data_dir, "daily_series")
    panels = [
        panel.resample(daily, freq).select(lit(freq).alias("freq"), "*")
        for freq in "WMQ"
    ]
    return reduce(DataFrame.union, panels)


def scans_to_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate till scans into a gap-filled daily panel by item and store, with prices."""
    tables = read_tables(
        spark, data_dir, "till_scans", "sell_prices", "retail_calendar"
    )
    base_dir = create_scratch_dir(spark, "scans")
    return upkeep.load_scans(
        *tables, join(base_dir, "panel"), join(base_dir, "quarantine")
    )


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active series per store and week to size a forecasting run."""
    raw_scans, calendar = read_tables(spark, data_dir, "till_scans", "retail_calendar")
    return scans.approx_active_series(raw_scans, calendar)


def load_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded price line's validation status and, if valid, its parsed values."""
    lines = read_table(spark, data_dir, "price_uploads")
    base_dir = create_scratch_dir(spark, "uploads")
    return upkeep.load_price_files(
        lines, join(base_dir, "prices"), join(base_dir, "quarantine")
    )


def merge_price_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploaded prices into the price table and return the updated table."""
    prices, lines = read_tables(spark, data_dir, "sell_prices", "price_uploads")
    table = upkeep.store_prices(prices, create_scratch_dir(spark, "prices"))
    upkeep.merge_price_uploads(table, lines)
    return table.read()


def merge_unit_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections into the long-format unit sales table and return the updated table."""
    table_names = ("unit_corrections", "wide_units", "retail_calendar")
    corrections, wide, calendar = read_tables(spark, data_dir, *table_names)
    base_dir = create_scratch_dir(spark, "units")
    table = upkeep.store_units(wide, calendar, join(base_dir, "table"))
    upkeep.merge_unit_corrections(
        table, corrections, wide, calendar, join(base_dir, "quarantine")
    )
    return table.read().drop("received_at")


def clean_panel_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip wholesale outliers to bounds computed from the same weekday in preceding weeks."""
    cleaned = clean_outliers(read_table(spark, data_dir, "daily_series"))
    return cleaned.withColumns(
        {name: F.round(name, 6) for name in ("usual", "spread", "y_clean")}
    )


def segment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each retail series by demand pattern and revenue tier."""
    wide, prices, calendar = read_retail_inputs(spark, data_dir, "parquet")
    priced_series = sales.priced_series(wide, prices, sales.sales_days(wide, calendar))
    return segments.assign_revenue_tiers(
        segments.classify_demand_patterns(priced_series)
    )


def series_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wholesale series' correlogram for lags of up to one year."""
    acf_stats = correlogram(
        read_table(spark, data_dir, "daily_series"), MAX_DAYS_PER_YEAR
    )
    return acf_stats.withColumns(
        {name: F.round(name, 9) for name in ("acf", "pacf", "ljung_box")}
    )


def series_stationarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly seasonal strength, KPSS tests and differencing orders per wholesale series."""
    daily = read_table(spark, data_dir, "daily_series")
    training = training_set(daily, make_daily_settings("AutoARIMA"))
    histories = training.histories().select("unique_id", "n", "history")
    report = build_stationarity_report(histories, training.season_length)
    statistics = ("seasonal_strength", "kpss", "kpss_after")
    return report.withColumns({name: F.round(name, 9) for name in statistics})
