"""Stages 3 to 5 on a bucketed panel, for repeated backtests over the same history.

The panel is shuffled once, on write. After that, folds are just filters, and models and metrics run
directly on the buckets. Only the forecasts are shuffled, to join them with the actuals. Each bucket
is one task, so the bucket count also sets the parallelism of model fitting.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, try_divide

from tiercast.functions.literals import array_literal
from tiercast.operators.backtest import check_lags, train_ends
from tiercast.operators.forecast import ForecastSettings, forecast
from tiercast.operators.metrics import error_aggregates
from tiercast.operators.panel import deduplicate_panel
from tiercast.plans.run import FORECAST_FOLDS
from tiercast.plans.stages import METRICS_TABLE
from tiercast.runtime import override_session_settings
from tiercast.sources.bucketed import (
    LAYOUT_SETTINGS,
    BucketedPanel,
    read_bucketed,
    write_bucketed,
)
from tiercast.sources.filesystem import join
from tiercast.sources.folds import read_folds, write_fold
from tiercast.sources.tables import write_table


def write_bucketed_panel(panel: DataFrame, path: str, n_buckets: int) -> None:
    """Deduplicate a panel, keeping null values, and write it bucketed by series."""
    if n_buckets < 1:
        raise ValueError(f"Expected at least one bucket, not {n_buckets}")
    write_bucketed(deduplicate_panel(panel, n_buckets), path, n_buckets)


def run_bucketed_backtest(
    spark: SparkSession,
    panel_path: str,
    output_dir: str,
    lags: Iterable[int],
    settings: ForecastSettings,
) -> DataFrame:
    """Write one fold of forecasts per lag, and the metrics of each series in each fold.

    The metrics are the series' ``bucket`` and ``n_rows``, the number of forecast-actual pairs
    (``n_pairs``), and their ``mae``, ``rmse`` and ``mase``. The MASE scale is computed per fold,
    and division by zero returns null.
    """
    lags, folds_dir = check_lags(lags), join(output_dir, FORECAST_FOLDS)
    with override_session_settings(spark, LAYOUT_SETTINGS):
        panel = read_bucketed(spark, panel_path)
        fold_ends = [
            row.asDict()
            for row in train_ends(panel.rows, [settings.freq], lags).collect()
        ]
        fold_type = f"struct<lag: int, train_end: {dict(panel.rows.dtypes)['ds']}>"
        fold = inline(array_literal(fold_ends, fold_type))

        train_df = panel.rows.select("*", fold).filter("ds <= train_end")
        forecasts = forecast(train_df, settings, in_place=True)
        for lag in lags:
            write_fold(forecasts.filter(f"lag = {lag}"), folds_dir, lag)
        scores = _score_folds(panel, fold, read_folds(spark, folds_dir, lags))
        return write_table(scores, join(output_dir, METRICS_TABLE))


def _score_folds(panel: BucketedPanel, fold: Column, forecasts: DataFrame) -> DataFrame:
    """Compute the MASE scales and error metrics of all folds in one pass over the buckets."""
    diff = col("y") - F.lag("y").over(Window.partitionBy("unique_id").orderBy("ds"))
    actuals = panel.rows.withColumn("change", diff).select("*", fold)
    joined = actuals.join(forecasts.hint("merge"), ["unique_id", "ds", "lag"], "left")
    metrics = joined.groupBy("unique_id", "lag").agg(
        expr("any(ds <= train_end) AS is_in_fold"),
        expr("count(*) AS n_rows"),
        expr("count(y - y_hat) AS n_pairs"),
        expr("avg(if(ds <= train_end, abs(change), NULL)) AS scale"),
        *error_aggregates("mae", "rmse"),
    )
    bucket = panel.bucket().alias("bucket")
    mase = try_divide("mae", "scale").alias("mase")
    scored = metrics.filter("is_in_fold")
    return scored.select(
        "lag", "unique_id", bucket, "n_rows", "n_pairs", "mae", "rmse", mase
    )
