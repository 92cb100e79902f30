"""Queries that evaluate issued forecasts and compare candidate models."""

from pyspark.sql import DataFrame, SparkSession

from tiercast.operators import charts, metrics, reports, selection
from tiercast.operators.hierarchy import RETAIL_HIERARCHY
from tiercast.plans import publishing, stages
from tiercast.queries.defaults import HORIZON, DAYS_PER_WEEK
from tiercast.runtime import create_scratch_dir
from tiercast.sources.tables import read_table, read_tables, table_path

CHART_POINTS = 100
N_WORST_SERIES = 10
ERROR_PERCENTILES = (50, 90, 99)


def evaluate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 5 and return the eight stored error metrics per series, across all vintages."""
    scores = _evaluate(spark, data_dir, create_scratch_dir(spark, "metrics"))
    return scores.select("unique_id", *metrics.METRICS)


def overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 5 and return its CSV summary: each metric's median and mean across all series."""
    output_dir = create_scratch_dir(spark, "metrics")
    _evaluate(spark, data_dir, output_dir)
    return stages.read_summary(spark, output_dir)


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row-level forecast errors for drilling down to individual days."""
    return metrics.forecast_errors(*_read_issued_and_actuals(spark, data_dir))


def insample_naive_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' in-sample one-step naive errors, used to scale the error metrics."""
    return metrics.naive_scale(read_table(spark, data_dir, "daily_series"))


def metrics_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each vintage on its own scale, flooring percentage error denominators at one unit."""
    scoring = metrics.ScoringSettings(floor=1.0, null_on_zero=True)
    scores = metrics.score_by_vintage(
        *_read_issued_and_actuals(spark, data_dir), scoring
    )
    return scores.drop("n_pairs", "abs_actual")


def metrics_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of forecasts aggregated to each hierarchy level."""
    return reports.accuracy_by_level(
        *_load_pairs_and_series(spark, data_dir), RETAIL_HIERARCHY
    )


def metrics_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error and bias by category and horizon step."""
    return reports.accuracy_by_horizon(
        *_load_pairs_and_series(spark, data_dir), "cat_id"
    )


def metrics_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy by store and calendar event type, including days with no event."""
    calendar = read_table(spark, data_dir, "retail_calendar")
    return reports.accuracy_by_event(
        *_load_pairs_and_series(spark, data_dir), calendar, "store_id"
    )


def weighted_rmsse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue-weighted root mean squared scaled error per vintage and level."""
    tables = read_tables(
        spark, data_dir, "issued_forecasts", "daily_series", "series_attributes"
    )
    return reports.weighted_rmsse(*tables, RETAIL_HIERARCHY)


def worst_series_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten series with the highest MASE in each store."""
    issued, actuals = _read_issued_and_actuals(spark, data_dir)
    scores = metrics.score(issued, actuals, metrics.history_before(issued, actuals))
    series = read_table(spark, data_dir, "series_attributes")
    return reports.worst_series(scores, series, "store_id", N_WORST_SERIES)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the absolute error, per store and overall."""
    pairs, series = _load_pairs_and_series(spark, data_dir)
    return reports.error_quantiles(pairs, series, "store_id", ERROR_PERCENTILES)


def forecast_value_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' forecasts against a weekly seasonal naive baseline."""
    return reports.value_added(
        *_read_issued_and_actuals(spark, data_dir), DAYS_PER_WEEK
    )


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each vintage covers the full horizon for every active series."""
    return reports.coverage(*_read_issued_and_actuals(spark, data_dir), HORIZON)


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how forecasts for the same date change between consecutive vintages."""
    return reports.revisions(read_table(spark, data_dir, "issued_forecasts"))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 90% conformal intervals for the latest vintage from each series' past errors."""
    return selection.conformal_intervals(
        *_read_issued_and_actuals(spark, data_dir), percent=90
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate models on the dates for which all of them have a forecast."""
    return selection.leaderboard(*_read_candidates_and_actuals(spark, data_dir))


def best_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest forecast from the model with the lowest past MAE on it."""
    return selection.best_source_forecast(
        *_read_candidates_and_actuals(spark, data_dir)
    )


def ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the optimal ensemble weights of the candidate models for each store."""
    series = read_table(spark, data_dir, "series_attributes")
    return selection.blend_weights(
        *_read_candidates_and_actuals(spark, data_dir), series, "store_id"
    )


def actual_forecast_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 points of combined actuals and forecasts per series for plotting."""
    issued, actuals = _read_issued_and_actuals(spark, data_dir)
    return charts.latest_points(
        charts.stack_actuals_and_forecasts(actuals, issued), CHART_POINTS
    )


def publish_forecasts_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export issued forecasts to CSV for planners, one column per day ahead, and read them back."""
    tables = read_tables(spark, data_dir, "issued_forecasts", "series_attributes")
    return publishing.publish_wide(
        *tables, create_scratch_dir(spark, "published"), HORIZON
    )


def series_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all actuals and forecasts for the first, middle and last series, ordered by ID."""
    issued, actuals = _read_issued_and_actuals(spark, data_dir)
    return charts.select_series_by_index(
        actuals, issued, lambda count: (0, count // 2, count - 1)
    )


def _evaluate(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    forecasts, test = (
        table_path(data_dir, name) for name in ("issued_forecasts", "daily_series")
    )
    return stages.evaluate_forecasts(spark, forecasts, test, None, output_dir)


def _read_issued_and_actuals(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "issued_forecasts", "daily_series")


def _read_candidates_and_actuals(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "candidate_forecasts", "daily_series")


def _load_pairs_and_series(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    pairs = metrics.scorable_pairs(*_read_issued_and_actuals(spark, data_dir))
    return pairs, read_table(spark, data_dir, "series_attributes")
