"""Seasonal strength, stationarity tests and selection of differencing orders.

Everything is computed with array expressions over one row per series, so it needs no Python worker
and no shuffle beyond the one that collects the histories. Histories must not contain nulls.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    col,
    concat,
    expr,
    greatest,
    least,
    lit,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from tiercast.functions.arrays import centred, let, sum_of_squares, total

# Seasonal strength above which seasonal differencing is applied (Wang, Smith and Hyndman, 2006).
SEASONAL_STRENGTH_THRESHOLD = 0.64

# The 5% critical value of the KPSS test of level stationarity (Kwiatkowski et al., 1992).
KPSS_CRITICAL_VALUE = 0.463

# A standard deviation below this fraction of the history's magnitude is treated as rounding error.
ROUNDING_TOLERANCE = 1e-10

MIN_SEASONS = 3


def build_stationarity_report(
    histories: DataFrame, season_length: int, max_differences: int = 2
) -> DataFrame:
    """Replace each row's ``history`` with its stationarity statistics and differencing orders.

    ``seasonal_strength`` is the fraction of detrended variance explained by seasonality, and
    ``kpss`` is the KPSS statistic of the original history. ``kpss_after`` is the statistic after
    ``sd`` seasonal and ``d`` non-seasonal differences. If it exceeds ``KPSS_CRITICAL_VALUE``, the
    series needs more than ``max_differences``. A statistic is null when its input has no variance,
    and the strength is also null for fewer than three seasonal cycles.
    """
    history = col("history")
    scaled = col("scaled")
    with_orders = histories.select(
        "*",
        choose_differences(history, season_length, max_differences).alias("chosen"),
        _rescale(history).alias("scaled"),
    )
    differenced = apply_differences(
        scaled, get_difference_lags(col("chosen"), season_length)
    )
    return with_orders.select(
        *histories.drop("history").columns,
        _seasonal_strength(scaled, season_length).alias("seasonal_strength"),
        _kpss_statistic(scaled).alias("kpss"),
        col("chosen.seasonal").alias("sd"),
        col("chosen.plain").alias("d"),
        _kpss_statistic(differenced).alias("kpss_after"),
    )


def choose_differences(
    history: Column, season_length: int, max_differences: int = 2
) -> Column:
    """Select the non-seasonal (``plain``) and ``seasonal`` differencing orders for stationarity.

    A seasonal difference is applied first if seasonality is strong. Non-seasonal differences follow
    while the KPSS test rejects stationarity.
    """
    if season_length < 1 or max_differences < 0:
        raise ValueError(
            "The season length must be positive and the differences not negative"
        )

    def choose_nonseasonal_order(values: Column, max_order: Column) -> Column:
        def step(state: Column, order: Column) -> Column:
            differenced = _difference(state["values"], lit(1)).alias("values")
            can_difference = (state["count"] == order) & (order < max_order)
            return when(
                can_difference
                & (_kpss_statistic(state["values"]) > KPSS_CRITICAL_VALUE),
                struct(differenced, (order + 1).alias("count")),
            ).otherwise(state)

        initial = struct(values, lit(0)).cast(
            "struct<values: array<double>, count: int>"
        )
        return aggregate(sequence(lit(0), lit(max_differences)), initial, step)["count"]

    def choose_orders(values: Column) -> Column:
        def build_orders(seasonal: Column) -> Column:
            adjusted = apply_differences(
                values, array_repeat(lit(season_length), seasonal)
            )
            nonseasonal = choose_nonseasonal_order(adjusted, max_differences - seasonal)
            return struct(nonseasonal.alias("plain"), seasonal.alias("seasonal"))

        is_seasonal = (
            _seasonal_strength(values, season_length) > SEASONAL_STRENGTH_THRESHOLD
        )
        return let(
            when(is_seasonal, min(1, max_differences)).otherwise(0), build_orders
        )

    return when(history.isNotNull(), let(_rescale(history), choose_orders))


def get_difference_lags(orders: Column, season_length: int) -> Column:
    """Expand differencing orders into an array with one lag per difference."""
    return concat(
        array_repeat(lit(season_length), orders["seasonal"]),
        array_repeat(lit(1), orders["plain"]),
    )


def apply_differences(history: Column, lags: Column) -> Column:
    """Difference a history once at each of the ``lags``, shortening it by their sum."""
    return aggregate(lags, history, _difference)


def _difference(values: Column, lag: Column) -> Column:
    n = size(values) - lag
    current = F.slice(values, lag + 1, n)
    lagged = F.slice(values, 1, n)
    return zip_with(current, lagged, lambda curr, prev: curr - prev)


def _rescale(history: Column) -> Column:
    """Scale the history to [-1, 1], so that its squares neither overflow nor underflow."""
    magnitude = greatest(array_max(history), -array_min(history))
    divisor = when(magnitude > 0, magnitude).otherwise(1.0)
    return let(divisor, lambda scale: transform(history, lambda y: y / scale))


def _seasonal_strength(values: Column, m: int) -> Column:
    """Compute the fraction of detrended variance explained by a season of length ``m``.

    ``values`` is evaluated once per element, so it must be a column reference or a bound value.
    """
    window_size = m + 1 - m % 2

    def detrend(start: Column) -> Column:
        window_sum = total(F.slice(values, start + 1, window_size))
        if m % 2 == 0:
            window_sum -= (values[start] + values[start + m]) / 2
        return values[start + m // 2] - window_sum / m

    def explained_variance_ratio(detrended: Column) -> Column:
        def explained_squares(phase: Column) -> Column:
            indices = sequence(phase, size(detrended) - 1, lit(m))
            return F.pow(total(indices, lambda k: detrended[k]), 2) / size(indices)

        phases = sequence(lit(0), lit(m - 1))
        return when(
            _has_variance(detrended),
            total(phases, explained_squares) / sum_of_squares(detrended),
        )

    detrended = centred(
        transform(sequence(lit(0), size(values) - window_size), detrend)
    )
    return when(
        lit(m > 1) & (size(values) >= MIN_SEASONS * m),
        let(detrended, explained_variance_ratio),
    )


def _kpss_statistic(values: Column) -> Column:
    """Compute the KPSS statistic, using squared moving sums for the Bartlett long-run variance."""

    def accumulate(state: Column, value: Column) -> Column:
        cumsum = state["reached"] + value
        squares = state["squares"] + cumsum * cumsum
        return struct(cumsum.alias("reached"), squares.alias("squares"))

    def compute_statistic(deviations: Column) -> Column:
        n = size(deviations)
        window = (3 * sqrt(n) / 13).cast("int") + 1

        def squared_moving_sum(end: Column) -> Column:
            length = least(window, end)
            return F.pow(total(F.slice(deviations, end - length + 1, length)), 2)

        long_run_squares = (
            total(sequence(lit(1), n + window - 1), squared_moving_sum) / window
        )
        cumsum_squares = aggregate(
            deviations, expr("(0D reached, 0D squares)"), accumulate
        )["squares"]
        return when(_has_variance(deviations), cumsum_squares / n / long_run_squares)

    return let(centred(values), compute_statistic)


def _has_variance(deviations: Column) -> Column:
    return sum_of_squares(deviations) > size(deviations) * ROUNDING_TOLERANCE**2
