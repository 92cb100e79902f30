"""Prediction intervals from stored ETS models, for single periods and cumulative totals.

Each error updates the model state and so propagates to every later period (Hyndman et al., 2008).
Errors in successive periods are therefore correlated, and covering a lead time takes more stock
than independent errors would suggest. If ``c(j)`` is the weight of an error j periods later, with
``c(0) = 1``, period h has variance ``sigma^2 * sum(c(j)^2 for j < h)``. For a cumulative total,
each error's weights are summed across all periods before squaring.

This is exact for additive models with normal errors. With multiplicative seasonality, errors are
assumed to scale with the seasonal factor, and the intervals are a first-order approximation.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    expr,
    get,
    inline_outer,
    lit,
    reverse,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tiercast.functions.arrays import let, sum_of_squares
from tiercast.operators import model_states
from tiercast.operators.forecast import ForecastSettings, explode_paths

STEPS_TYPE = "array<struct<total: double, spread: double, total_spread: double>>"


def forecast_intervals(
    states: DataFrame,
    new_data: DataFrame,
    settings: ForecastSettings,
    coverage: float = 0.9,
    min_errors: int = 7,
) -> DataFrame:
    """Compute forecasts and prediction intervals for each series with new values in ``new_data``.

    ``lower`` and ``upper`` bound a period's value with probability ``coverage``; ``total_lower``
    and ``total_upper`` do the same for the cumulative ``total``. Interval widths scale with
    ``sigma``, the out-of-sample one-step RMSE on the new values. ``sigma`` and the intervals are
    null for a series without a model or with fewer than ``min_errors`` new values.
    """
    if not 0 < coverage < 1 or min_errors < 1:
        raise ValueError(
            "Expected a coverage between 0 and 1, and at least one error to go by"
        )
    updated_states = model_states.with_new_values(states, new_data, settings).select(
        *("unique_id", "last_ds", "last_value", *model_states.PARAMETER_COLUMNS),
        size("new_values").alias("n_errors"),
        inline_outer(array(model_states.one_step_errors())),
    )
    n_errors = col("n_errors")
    has_interval = (col("model") == model_states.MODEL) & (n_errors >= min_errors)
    paths = model_states.with_paths(updated_states, settings).withColumns(
        {
            "sigma": when(has_interval, sqrt(col("squares") / n_errors)),
            "steps": _step_statistics(settings),
        }
    )
    forecasts = explode_paths(paths, settings.freq)
    step_stats = get("steps", col("step") - 1)
    y_hat = col("y_hat")
    base_margin = _student_quantile((1 + coverage) / 2, n_errors) * col("sigma")
    margin = base_margin * step_stats["spread"]
    total_margin = base_margin * step_stats["total_spread"]
    return forecasts.select(
        *("unique_id", "ds", "model", "sigma", "y_hat"),
        (y_hat - margin).alias("lower"),
        (y_hat + margin).alias("upper"),
        step_stats["total"].alias("total"),
        (step_stats["total"] - total_margin).alias("total_lower"),
        (step_stats["total"] + total_margin).alias("total_upper"),
    )


def _step_statistics(settings: ForecastSettings) -> Column:
    """Compute the cumulative ``total`` and standard errors for each step of ``path``.

    The standard errors, ``spread`` and ``total_spread``, are in units of sigma.
    """
    seasonal = "if(step % size(season) = 0, gamma, 0)"
    weight_sql = f"if(step = 0, 1D, alpha + beta * {model_states.TREND_MULTIPLIER_SQL} + {seasonal})"
    weights = expr(
        f"transform(sequence(0, {settings.horizon - 1}), step -> {weight_sql})"
    )
    initial = struct(
        array().cast("array<double>").alias("loads"),
        array().cast(STEPS_TYPE).alias("done"),
    )

    def accumulate_steps(model: Column) -> Column:
        def add_step(acc: Column, y_hat: Column) -> Column:
            step_index = size(acc["done"])
            scale = get(model["scales"], step_index % size(model["scales"]))
            reversed_weights = reverse(F.slice(model["shares"], 1, step_index + 1))
            total = (
                coalesce(get(acc["done"], step_index - 1)["total"], lit(0.0)) + y_hat
            )
            std_error = scale * sqrt(sum_of_squares(reversed_weights))

            def next_accumulator(cumulative_weights: Column) -> Column:
                total_std_error = sqrt(sum_of_squares(cumulative_weights)).alias(
                    "total_spread"
                )
                step = struct(
                    total.alias("total"), std_error.alias("spread"), total_std_error
                )
                steps = concat(acc["done"], array(step))
                return struct(cumulative_weights.alias("loads"), steps.alias("done"))

            def add_weight(cumulative_weight: Column, weight: Column) -> Column:
                return coalesce(cumulative_weight, lit(0.0)) + scale * weight

            return let(
                zip_with(acc["loads"], reversed_weights, add_weight), next_accumulator
            )

        return aggregate("path", initial, add_step, lambda acc: acc["done"])

    return let(
        struct(weights.alias("shares"), _error_scales().alias("scales")),
        accumulate_steps,
    )


def _error_scales() -> Column:
    """Return the error scale at each position of ``season``, normalized to a mean square of 1."""

    def normalize(rms: Column) -> Column:
        is_scaled = (col("season_type") == "M") & (rms > 0)
        return transform(
            "season", lambda s: when(is_scaled, F.abs(s) / rms).otherwise(1.0)
        )

    return let(
        sqrt(try_divide(sum_of_squares(col("season")), size("season"))), normalize
    )


def _student_quantile(probability: float, n: Column) -> Column:
    """Approximate the t quantile by Fisher's expansion, for a sigma estimated from ``n`` errors."""
    z = NormalDist().inv_cdf(probability)
    return z + (z**3 + z) / 4 / n + (5 * z**5 + 16 * z**3 + 3 * z) / 96 / n / n
