"""Data preparation for charts of actuals and forecasts."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, map_from_arrays, row_number

from tiercast.functions.literals import array_literal
from tiercast.operators.ordering import with_position
from tiercast.operators.panel import deduplicate_panel
from tiercast.runtime import get_task_count


def stack_actuals_and_forecasts(actuals: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union deduplicated actuals and forecasts as ``y``, labelled by ``type`` and ``cutoff``."""
    observed = deduplicate_panel(actuals).selectExpr(
        "unique_id", "ds", "y", "'actual' AS type"
    )
    predicted = forecasts.selectExpr(
        "unique_id", "ds", "y_hat y", "'forecast' AS type", "cutoff"
    )
    # Co-partition both sides so that per-series windows over the union avoid a shuffle.
    predicted = predicted.distinct().repartition(
        get_task_count(actuals.sparkSession), "unique_id"
    )
    return observed.unionByName(predicted, allowMissingColumns=True)


def latest_points(stacked: DataFrame, n_points: int) -> DataFrame:
    """Return the latest ``n_points`` rows of each series, ranked by ``recency``.

    ``stacked`` is the output of ``stack_actuals_and_forecasts``.
    """
    sort_keys = [desc("ds"), "type", desc("cutoff")]
    recency = row_number().over(Window.partitionBy("unique_id").orderBy(*sort_keys))
    ranked = stacked.select(
        "unique_id", recency.alias("recency"), "ds", "y", "type", "cutoff"
    )
    return ranked.filter(f"recency <= {n_points}")


def select_series_by_index(
    actuals: DataFrame,
    forecasts: DataFrame,
    get_indices: Callable[[int], Iterable[int]],
) -> DataFrame:
    """Stack actuals and forecasts for a few series, selected by ``series_index`` in id order.

    ``get_indices`` receives the number of series. The id filter is pushed down to both scans.
    """
    ids = with_position(
        actuals.select("unique_id").distinct(), ["unique_id"], "series_index"
    )
    index_by_id = dict(
        ids.filter(col("series_index").isin(*get_indices(ids.count()))).collect()
    )
    index_map = map_from_arrays(
        array_literal(index_by_id, "string"),
        array_literal(index_by_id.values(), "bigint"),
    )
    selected = stack_actuals_and_forecasts(actuals, forecasts).filter(
        col("unique_id").isin(*index_by_id)
    )
    return selected.select(index_map[col("unique_id")].alias("series_index"), "*")
