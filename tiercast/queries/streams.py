"""Queries that run each streaming job until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.operators.hierarchy import RETAIL_HIERARCHY
from tiercast.plans.upkeep import REVENUE_DECIMALS
from tiercast.queries.defaults import make_daily_settings
from tiercast.runtime import create_scratch_dir
from tiercast.sources.retail import read_retail_inputs
from tiercast.sources.tables import read_feed, read_table, read_tables, table_path
from tiercast.streaming import feeds
from tiercast.streaming.job import StreamJob


def stream_prepare_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the long-format priced sales table incrementally from incoming wide-format files."""
    wide_sales, prices, calendar = read_retail_inputs(spark, data_dir, "parquet")
    job = _create_job(spark)
    sales_stream = read_feed(
        spark, table_path(data_dir, "wide_units"), wide_sales.schema
    )
    path = feeds.append_priced_sales(job, sales_stream, prices, calendar)
    job.wait()
    return spark.read.parquet(path)


def stream_daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily units per item and store, handling duplicate and late-arriving scans."""
    job = _create_job(spark)
    table = feeds.maintain_daily_units(
        job, _read_table_stream(spark, data_dir, "till_scans")
    )
    job.wait()
    return table.read()


def stream_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue per hierarchy node from the scan stream."""
    job = _create_job(spark)
    inputs = read_retail_inputs(spark, data_dir, "parquet")
    scans = _read_table_stream(spark, data_dir, "till_scans")
    table = feeds.maintain_node_revenue(job, scans, inputs, RETAIL_HIERARCHY)
    job.wait()
    return table.read().withColumn("y", F.round("y", REVENUE_DECIMALS))


def stream_unit_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest unit correction per series and day, regardless of arrival order."""
    job = _create_job(spark)
    corrections = _read_table_stream(spark, data_dir, "unit_corrections")
    wide_sales, calendar = read_tables(spark, data_dir, "wide_units", "retail_calendar")
    table = feeds.maintain_latest_corrections(job, corrections, wide_sales, calendar)
    job.wait()
    return table.read()


def stream_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each series' seasonal naive forecast as its actuals arrive."""
    job = _create_job(spark)
    actuals = _read_table_stream(spark, data_dir, "daily_series")
    table = feeds.maintain_forecasts(job, actuals, make_daily_settings("SeasonalNaive"))
    job.wait()
    return table.read()


def stream_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running accuracy per series and vintage from streams of forecasts and actuals."""
    job = _create_job(spark)
    forecasts = _read_table_stream(spark, data_dir, "issued_forecasts")
    table = feeds.maintain_accuracy(
        job, forecasts, _read_table_stream(spark, data_dir, "daily_series")
    )
    job.wait()
    return table.read().drop("spans")


def _create_job(spark: SparkSession) -> StreamJob:
    return StreamJob(spark, create_scratch_dir(spark, "stream"))


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_feed(
        spark, table_path(data_dir, name), read_table(spark, data_dir, name).schema
    )
