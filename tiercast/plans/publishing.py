"""Export forecasts for planners as CSV, with one row per series and one column per day ahead."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tiercast.functions.literals import time_literal
from tiercast.operators.hierarchy import with_attributes
from tiercast.operators.metrics import days_ahead, distinct_cutoffs
from tiercast.runtime import materialize
from tiercast.sources.csv_files import read_written_csv, write_csv
from tiercast.sources.vintages import vintage_path


def pivot_forecasts(forecasts: DataFrame, series: DataFrame, horizon: int) -> DataFrame:
    """Pivot to one row per vintage and series, with attributes and forecasts ``f1``, ``f2``, ...

    ``f1`` is the forecast for the cutoff date. A missing day is null and does not shift later
    columns. Days outside the horizon are dropped.
    """
    if horizon < 1:
        raise ValueError(f"The horizon must be at least 1, not {horizon}")
    day_cols = {
        f"f{k}": expr(f"max(if(step = {k}, y_hat, NULL))")
        for k in range(1, horizon + 1)
    }
    by_series = forecasts.select("*", days_ahead()).groupBy("cutoff", "unique_id")
    wide_df = by_series.agg(*(value.alias(name) for name, value in day_cols.items()))
    return with_attributes(wide_df, series).select("cutoff", *series.columns, *day_cols)


def publish_wide(
    forecasts: DataFrame, series: DataFrame, output_dir: str, horizon: int
) -> DataFrame:
    """Write each vintage to a ``cutoff=DATE`` partition and return all data in ``output_dir``.

    Republishing a vintage overwrites its partition and leaves the others unchanged.
    """
    wide_df = pivot_forecasts(forecasts, series, horizon)
    # Sort before materializing, so that filtering on one cutoff skips the other vintages' files.
    sorted_df = materialize(wide_df.orderBy("cutoff", "unique_id"), "wide-forecasts")
    for cutoff in distinct_cutoffs(sorted_df):
        vintage_df = sorted_df.filter(col("cutoff") == time_literal(cutoff, "date"))
        write_csv(vintage_df.drop("cutoff"), vintage_path(output_dir, cutoff))
    return read_written_csv(wide_df.sparkSession, output_dir, wide_df.schema)
