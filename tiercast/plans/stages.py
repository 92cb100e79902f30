"""The five pipeline stages, each of which reads the output of earlier stages.

Each stage creates its output directory, overwrites its previous output and returns its main table
as read back from storage.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType

from tiercast.functions.frequency import Frequency
from tiercast.functions.identifiers import RETAIL_SPEC
from tiercast.models.arima_search import search_orders
from tiercast.operators import backtest, metrics, nodes, sales
from tiercast.operators.forecast import (
    ForecastSettings,
    forecast,
    training_set,
    explode_paths,
    with_fallback,
)
from tiercast.operators.hierarchy import (
    RETAIL_HIERARCHY,
    Hierarchy,
    aggregate_hierarchy,
)
from tiercast.operators.panel import deduplicate_panel
from tiercast.runtime import run_in_background
from tiercast.sources.csv_files import read_csv, write_csv
from tiercast.sources.filesystem import join
from tiercast.sources.folds import lag_of, list_folds, read_folds, write_fold
from tiercast.sources.retail import read_retail_inputs
from tiercast.sources.specs import read_named_specs, read_spec, write_spec
from tiercast.sources.tables import read_tables, write_table

# Output file names, relative to each stage's output directory.
LONG_TABLE = "data.parquet"
SERIES_TABLE = "data_ids.parquet"
SPEC_FILE = "hierarchy_spec.json"
NODE_PANEL = "hts.parquet"
NODE_TABLE = "hts_ids.parquet"
SUMMING_MATRIX = "summing_matrix.parquet"
FORECAST_TABLE = "forecasts.parquet"
TRIAL_TABLE = "trials.parquet"
METRICS_TABLE = "metrics.parquet"
METRICS_SUMMARY = "overall_metrics.csv"


def prepare_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    max_series: int | None = None,
    input_format: str = "csv",
) -> DataFrame:
    """Stage 1: write long-format sales with prices, the series table and the hierarchy spec."""
    wide, prices, calendar = read_retail_inputs(spark, input_dir, input_format)
    wide = sales.cap_series(wide, max_series)
    series = write_table(sales.series_table(wide), join(output_dir, SERIES_TABLE))
    if max_series:
        prices = sales.filter_prices_by_series(prices, series, max_series)
    long_table = write_table(
        sales.long_sales(wide, prices, calendar), join(output_dir, LONG_TABLE)
    )
    write_spec(spark, RETAIL_SPEC, join(output_dir, SPEC_FILE))
    return long_table


def build_hierarchy(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    spec_name: str | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Stage 2: write the node table, the sparse summing matrix and the node panel.

    Reads the stage 1 output by default. For data already in long format, pass ``spec_name`` to read
    the ``daily_series``, ``series_attributes`` and ``hierarchy_specs`` tables instead. Set
    ``ordered`` to sort the output (see ``sort_node_panel``); no downstream stage requires it.
    """
    if spec_name is None:
        panel = sales.revenue_panel(spark.read.parquet(join(input_dir, LONG_TABLE)))
        series = members = spark.read.parquet(join(input_dir, SERIES_TABLE))
        spec = read_spec(spark, join(input_dir, SPEC_FILE))
    else:
        panel, series = read_tables(
            spark, input_dir, "daily_series", "series_attributes"
        )
        members = nodes.with_unlisted(series, panel)
        spec = read_named_specs(spark, input_dir)[spec_name]
    hierarchy = Hierarchy.from_spec(spec, series.drop("unique_id").columns)
    clustered = spec_name is None
    node_panel = aggregate_hierarchy(panel, series, hierarchy, clustered=clustered)
    return _write_hierarchy(
        node_panel, series, members, hierarchy, output_dir, ordered, clustered
    )


def build_hierarchy_from_raw(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    max_series: int | None = None,
    input_format: str = "csv",
    ordered: bool = False,
) -> DataFrame:
    """Stages 1 and 2 combined: write all outputs except the long table, by far the largest."""
    wide, prices, calendar = read_retail_inputs(spark, input_dir, input_format)
    wide, days = sales.cap_series(wide, max_series), sales.sales_days(wide, calendar)
    series = write_table(sales.series_table(wide), join(output_dir, SERIES_TABLE))
    write_spec(spark, RETAIL_SPEC, join(output_dir, SPEC_FILE))
    node_panel = sales.node_revenue(wide, prices, days, RETAIL_HIERARCHY)
    return _write_hierarchy(
        node_panel,
        series,
        series,
        RETAIL_HIERARCHY,
        output_dir,
        ordered,
        clustered=True,
    )


def prepare_backtest(
    spark: SparkSession,
    panel_path: str,
    train_dir: str,
    test_path: str,
    freq: str,
    lags: Iterable[int],
    *,
    drop_copies: bool = True,
) -> DataFrame:
    """Stage 3: write the full panel as the test set, and one training fold per lag.

    Existing folds for other lags are left unchanged. If the panel is known to have no duplicate
    rows, like the stage 2 output, set ``drop_copies=False`` to skip deduplication and avoid
    shuffling it.
    """
    lags = backtest.check_lags(lags)
    Frequency.parse(freq)
    panel = spark.read.parquet(panel_path)
    test_set = write_table(
        deduplicate_panel(panel) if drop_copies else panel, test_path
    )
    write_training_folds(test_set, train_dir, freq, lags)
    return read_folds(spark, train_dir, lags)


def write_training_folds(
    panel: DataFrame, train_dir: str, freq: str, lags: Iterable[int]
) -> None:
    """Stage 3: write the folds of a stored, deduplicated panel that can serve as the test set."""
    for lag, fold in backtest.training_folds(panel, freq, lags).items():
        write_fold(fold, train_dir, lag)


def forecast_folds(
    spark: SparkSession,
    train_dir: str,
    output_dir: str,
    settings: ForecastSettings,
    lags: Iterable[int] | None = None,
    *,
    clustered: bool = False,
) -> DataFrame:
    """Stage 4: forecast every series in the training folds and write one forecast fold per lag.

    Processes all folds unless ``lags`` is given. Set ``clustered`` if the folds are clustered by
    series, which greatly reduces the shuffle size.
    """
    lags = list(list_folds(spark, train_dir) if lags is None else lags)
    forecasts = forecast(
        read_folds(spark, train_dir, lags), settings, clustered=clustered
    )
    for lag in lags:
        write_fold(forecasts.filter(f"lag = {lag}"), output_dir, lag)
    return read_folds(spark, output_dir, lags)


def forecast_fold(
    spark: SparkSession, train_path: str, output_dir: str, settings: ForecastSettings
) -> DataFrame:
    """Stage 4: forecast the single fold at ``train_path``, parsing its lag from the path suffix.

    Overwrites the forecasts for that lag. No other fold is read or written.
    """
    lag = lag_of(train_path)
    write_fold(forecast(spark.read.parquet(train_path), settings), output_dir, lag)
    return read_folds(spark, output_dir, [lag])


def search_arima_orders(
    panel: DataFrame, output_dir: str, settings: ForecastSettings
) -> DataFrame:
    """Stage 4 with ``StepwiseARIMA``: write the forecasts and all trials, and return the trials."""
    if settings.model != "StepwiseARIMA":
        raise ValueError(
            f"Only StepwiseARIMA searches orders step by step, not {settings.model}"
        )
    training = training_set(panel, settings)
    trials, forecast_paths = search_orders(training, **settings.model_options)
    forecasts = explode_paths(
        with_fallback(forecast_paths, training, settings), settings.freq
    )
    forecasts = forecasts.select(*training.keys, "ds", "y_hat", "model")
    write_table(forecasts, join(output_dir, FORECAST_TABLE))
    return write_table(trials, join(output_dir, TRIAL_TABLE))


def evaluate_forecasts(
    spark: SparkSession,
    forecast_path: str,
    test_path: str,
    train_path: str | None,
    output_dir: str,
    lags: Iterable[int] | None = None,
    scoring: metrics.ScoringSettings = metrics.ScoringSettings(),
    *,
    clustered: bool = False,
) -> DataFrame:
    """Stage 5: write per-series metrics and a single CSV file with their median and mean.

    Pools all forecasts under ``forecast_path`` except retired folds, or only the folds in ``lags``
    if given. The scale for scaled errors is computed from ``train_path`` or, if that is None, from
    the test set before the earliest cutoff. Set ``clustered`` if the history is clustered by
    series, which greatly reduces the shuffle size.
    """
    if lags is None and not list_folds(spark, forecast_path, retired=True):
        forecasts = spark.read.parquet(forecast_path)
    else:
        forecasts = read_folds(spark, forecast_path, lags)
    test = spark.read.parquet(test_path)
    if train_path is None:
        train = metrics.history_before(forecasts, test)
    else:
        train = spark.read.parquet(train_path)

    scores = metrics.score(forecasts, test, train, scoring, clustered=clustered)
    scores = write_table(scores, join(output_dir, METRICS_TABLE))
    write_csv(metrics.summarize_scores(scores), join(output_dir, METRICS_SUMMARY))
    return scores


def read_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the stage 5 metrics summary, preserving NaN and infinite values."""
    return read_csv(
        spark, join(output_dir, METRICS_SUMMARY), {"agg": StringType()}, DoubleType()
    )


def _write_hierarchy(
    node_panel: DataFrame,
    series: DataFrame,
    members: DataFrame,
    hierarchy: Hierarchy,
    output_dir: str,
    ordered: bool,
    clustered: bool = False,
) -> DataFrame:
    def write(df: DataFrame, name: str, *sort_cols: str) -> DataFrame:
        return write_table(
            df.orderBy(*sort_cols) if ordered else df, join(output_dir, name)
        )

    def write_catalog_and_matrix() -> None:
        catalog = write(
            nodes.node_catalog(members, hierarchy), NODE_TABLE, "node_index"
        )
        matrix = nodes.summing_matrix(series, catalog, hierarchy)
        write(matrix, SUMMING_MATRIX, "node_index", "bottom_index")

    with run_in_background(series.sparkSession, write_catalog_and_matrix):
        if ordered:
            sizes = nodes.node_sizes(series, hierarchy)
            node_panel = nodes.sort_node_panel(
                node_panel, sizes, clustered=clustered, numbered=False
            )
        return write_table(
            node_panel.select("unique_id", "ds", "y"), join(output_dir, NODE_PANEL)
        )
