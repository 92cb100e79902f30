"""Model ranking, selection, blending and prediction intervals based on historical errors.

*Candidates* are forecasts from several models, identified by a ``model`` column.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    size,
    sort_array,
    struct,
    when,
)

from tiercast.functions.literals import time_literal
from tiercast.models.batching import run_kernel
from tiercast.models.kernels.blending import solve_blend_weights
from tiercast.operators.metrics import error_aggregates, scorable_pairs, with_actuals
from tiercast.operators.panel import time_bounds

# Errors within this tolerance of each other count as a tie.
TIE_TOLERANCE = 1e-9


def leaderboard(candidates: DataFrame, actuals: DataFrame) -> DataFrame:
    """Return each model's accuracy, series won and rank (``place``) on points all models cover."""
    point_keys = ["unique_id", "cutoff", "ds"]
    forecasts = candidates.filter("y_hat IS NOT NULL").groupBy(*point_keys, "model")
    forecasts = forecasts.agg(F.max("y_hat").alias("y_hat"))
    pairs = with_actuals(forecasts, actuals, time_bounds(candidates))
    with_counts = pairs.withColumn(
        "n_sources", count("*").over(Window.partitionBy(*point_keys))
    )
    n_sources = candidates.select("model").distinct().count()
    points = with_counts.filter(f"y IS NOT NULL AND n_sources = {n_sources}")
    series_metrics = points.groupBy("unique_id", "model").agg(
        *error_aggregates("n_pairs", "mae", "abs_error", "squared_error", "abs_actual")
    )
    is_best = (
        col("mae") <= F.min("mae").over(Window.partitionBy("unique_id")) + TIE_TOLERANCE
    )
    model_metrics = (
        series_metrics.withColumn("wins", is_best)
        .groupBy("model")
        .agg(
            expr("sum(n_pairs) AS n_points"),
            expr("sum(abs_error) / sum(n_pairs) AS mae"),
            expr("sqrt(sum(squared_error) / sum(n_pairs)) AS rmse"),
            expr("try_divide(sum(abs_error), sum(abs_actual)) AS wape"),
            expr("count_if(wins) AS wins"),
        )
    )
    collected = model_metrics.agg(collect_list(struct("*")).alias("board"))
    rank = expr(f"1 + size(filter(board, rival -> rival.mae < mae - {TIE_TOLERANCE}))")
    return (
        collected.select("board", inline("board"))
        .withColumn("place", rank)
        .drop("board")
    )


def best_source_forecast(candidates: DataFrame, actuals: DataFrame) -> DataFrame:
    """Return the latest vintage of each series from the model with the lowest historical MAE.

    Models with no error history rank last, and ties are broken by ascending model name.
    """
    latest, past = _get_latest_forecasts_and_past_pairs(candidates, actuals)
    keys = ["unique_id", "model"]
    past_errors = past.groupBy(*keys).agg(expr("avg(abs(y - y_hat)) AS past_mae"))
    series_window = Window.partitionBy("unique_id")
    min_mae = F.min("past_mae").over(series_window)
    is_best = min_mae.isNull() | (col("past_mae") <= min_mae + TIE_TOLERANCE)
    return (
        latest.join(past_errors, keys, "left")
        .withColumn("contender", when(is_best, col("model")))
        .withColumn("chosen", F.min("contender").over(series_window))
        .filter("model = chosen")
        .select("unique_id", "ds", "y_hat", "model", "past_mae")
    )


def blend_weights(
    candidates: DataFrame, actuals: DataFrame, series: DataFrame, attribute: str
) -> DataFrame:
    """Compute the convex model weights that minimize squared error per value of ``attribute``.

    Only days before the latest cutoff are used. Each group, whatever its size, is aggregated to a
    small second-moment matrix of model errors, from which the weights are solved.
    """
    past = candidates.filter(
        (col("ds") < _latest_cutoff(candidates)) & isnotnull("y_hat")
    )
    points = past.groupBy("unique_id", "cutoff", "ds")
    points = points.agg(collect_set(struct("model", "y_hat")).alias("sources"))
    complete = points.filter(
        size("sources") == candidates.select("model").distinct().count()
    )
    observed = with_actuals(complete, actuals, time_bounds(past)).filter(
        "y IS NOT NULL"
    )

    pairs = observed.join(series, "unique_id").withColumn("a", explode("sources"))
    pairs = pairs.withColumn("b", explode("sources"))
    moments = pairs.groupBy(attribute, "a.model", col("b.model").alias("other")).agg(
        expr("count(*) AS n_points"),
        expr("avg((y - a.y_hat) * (y - b.y_hat)) AS moment"),
    )
    groups = moments.groupBy(attribute, "n_points").agg(
        sort_array(collect_list(struct("model", "other", "moment"))).alias("cells")
    )
    schema = "weight array<double>, model_mse array<double>, blend_mse double"
    solved = groups.withColumn(
        "blend", run_kernel(solve_blend_weights, schema, "cells.moment")
    )
    per_model = arrays_zip(
        array_distinct("cells.model").alias("model"), "blend.weight", "blend.model_mse"
    )
    return solved.select(
        attribute, "n_points", "blend.blend_mse", inline(per_model)
    ).select(attribute, "model", "weight", "n_points", "model_mse", "blend_mse")


def conformal_intervals(
    forecasts: DataFrame, actuals: DataFrame, percent: int = 90
) -> DataFrame:
    """Return the latest vintage with prediction intervals from each series' past absolute errors.

    The radius is the k-th smallest of n errors, with k = ceil((n + 1) * percent / 100) as in split
    conformal prediction. It is null if a series has fewer than k errors.
    """
    if not 0 < percent < 100:
        raise ValueError(
            f"The coverage must lie between 0 and 100 percent, not {percent}"
        )
    latest, past = _get_latest_forecasts_and_past_pairs(forecasts, actuals)
    rank = f"int(((count(*) + 1) * {percent} + 99) DIV 100)"
    radii = past.groupBy("unique_id").agg(
        expr("count(*) AS n_errors"),
        expr(f"get(sort_array(collect_list(abs(y - y_hat))), {rank} - 1) AS radius"),
    )
    return latest.join(radii, "unique_id", "left").selectExpr(
        "unique_id",
        "ds",
        "y_hat",
        "coalesce(n_errors, 0) AS n_errors",
        "radius",
        "y_hat - radius AS y_lo",
        "y_hat + radius AS y_hi",
    )


def _latest_cutoff(forecasts: DataFrame) -> Column:
    return time_literal(
        time_bounds(forecasts, "cutoff").last, forecasts.schema["cutoff"].dataType
    )


def _get_latest_forecasts_and_past_pairs(
    forecasts: DataFrame, actuals: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the latest vintage and the forecast-actual pairs dated before its cutoff."""
    cutoff = _latest_cutoff(forecasts)
    latest = forecasts.filter((col("cutoff") == cutoff) & isnotnull("y_hat")).distinct()
    return latest, scorable_pairs(forecasts.filter(col("ds") < cutoff), actuals)
