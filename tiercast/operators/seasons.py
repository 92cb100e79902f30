"""Multi-seasonal time series decomposition, using backfitting over window functions.

The trend is the centred moving average of the seasonally adjusted series, with the longest season
as its window. Where that average is undefined (at both ends and in the future), it is extrapolated
linearly at its overall slope. Each seasonal component is the mean residual per seasonal position
after removing the trend and the other components. No window spans more than one series, so an
iteration sorts but does not shuffle.
"""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lag, lead, lit, try_divide, when

from tiercast.functions.frequency import Frequency
from tiercast.operators.forecast import ForecastSettings, training_set
from tiercast.runtime import materialize, state_materializer

# A series has converged once an iteration reduces its squared error by less than this fraction.
MIN_IMPROVEMENT = 1e-6
# It has also converged once its squared error is at most this fraction of its sum of squares.
NOISE_FLOOR = 1e-14


def decompose(
    panel: DataFrame,
    season_lengths: Iterable[int],
    freq: str,
    horizon: int = 0,
    held_out: int = 0,
) -> DataFrame:
    """Decompose each series into ``trend`` and a ``season_N`` per length N, summed as ``y_hat``.

    Each series spans its first row to ``horizon`` periods after its last, with gaps and nulls
    filled with 0. Its last ``held_out`` values are flagged and, like future periods, excluded from
    the fit. All components are null if the training data covers fewer than two cycles of the
    longest season.

    Each seasonal component has zero mean, both overall and at every position of any shorter season
    whose length divides its own.
    """
    lengths = sorted(set(season_lengths))
    if not lengths or lengths[0] < 2 or min(horizon, held_out) < 0:
        raise ValueError(
            "Expected seasons of at least 2 periods, and no negative stretch"
        )
    series = training_set(panel.drop("lag"), ForecastSettings(freq=freq)).histories()
    padded = expr(
        f"posexplode(concat(history, array_repeat(NULL, {horizon}))) AS (t, y)"
    )
    ds = Frequency.parse(freq).after(col("last_ds"), expr("t + 1 - n"))
    df = series.select("unique_id", "last_ds", "n", padded).select(
        "unique_id",
        "t",
        "y",
        ds.cast(panel.schema["ds"].dataType).alias("ds"),
        expr(f"n - {held_out} AS n_fitted"),
        expr(
            f"if(t < n - {held_out} AND n - {held_out} >= {2 * lengths[-1]}, y, NULL) AS known"
        ),
        *(lit(0.0).alias(_season_column_name(length)) for length in lengths),
    )
    # Seasons that divide the longest cancel out in its moving average, so one iteration is exact.
    is_nested = all(lengths[-1] % length == 0 for length in lengths)
    fitted = (
        _backfit(df, lengths) if is_nested else _backfit_until_converged(df, lengths)
    )
    return _normalize_components(fitted, lengths).select(
        "unique_id",
        "ds",
        expr("t >= n_fitted AS held_out"),
        "y",
        "trend",
        *map(_season_column_name, lengths),
        _sum_components(lengths).alias("y_hat"),
    )


def _backfit_until_converged(df: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Backfit until convergence, checked per series so that series do not affect each other."""
    series_window = Window.partitionBy("unique_id")
    converged_dfs = []
    error = F.sum((col("known") - _sum_components(lengths)) ** 2).over(series_window)
    floor = NOISE_FLOOR * F.sum(col("known") ** 2).over(series_window)
    improved = (
        (error < (1 - MIN_IMPROVEMENT) * col("error")) & (error > floor)
    ).eqNullSafe(True)
    df = df.withColumn("error", lit(math.inf))
    with state_materializer(df.sparkSession, "backfitting") as save_state:
        while not (converged_dfs and df.isEmpty()):
            fitted = save_state(
                _backfit(df, lengths).withColumns({"error": error, "gains": improved})
            )
            converged_dfs.append(materialize(fitted.filter("NOT gains"), "seasons"))
            df = fitted.filter("gains")
    return reduce(DataFrame.unionByName, converged_dfs)


def _backfit(df: DataFrame, lengths: Sequence[int]) -> DataFrame:
    df = _with_trend(df, lengths)
    residual = col("known") - _sum_components(lengths)
    for length in lengths:
        name = _season_column_name(length)
        df = df.withColumn(
            name, col(name) + avg(residual).over(_seasonal_window(length))
        )
    return df


def _with_trend(df: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Add the moving-average ``trend``. Cumulative sums keep its cost independent of its width."""
    width = lengths[-1]
    series_window = Window.partitionBy("unique_id")
    ordered_window = series_window.orderBy("t")
    short_half = (width - 1) // 2
    long_half = width // 2
    adjusted = col("known") - sum(
        col(_season_column_name(length)) for length in lengths
    )
    cumsum = F.sum(adjusted).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    moving_sum = sum(
        lead("so_far", following).over(ordered_window)
        - lag("so_far", preceding + 1, 0.0).over(ordered_window)
        for preceding, following in ((short_half, long_half), (long_half, short_half))
    )
    t = col("t")
    start = lit(long_half)
    stop = col("n_fitted") - 1 - long_half
    endpoints = {
        name: F.max(when(t == index, col("average"))).over(series_window)
        for name, index in (("first", start), ("last", stop))
    }
    slope = try_divide(col("last") - col("first"), stop - start)
    extrapolated = col("first") + slope * (t - start)
    return (
        df.withColumn("so_far", cumsum)
        .withColumn("average", moving_sum / (2 * width))
        .withColumns(endpoints)
        .withColumn(
            "trend",
            when(t.between(start, stop), col("average")).otherwise(extrapolated),
        )
        .drop("so_far", "average", *endpoints)
    )


def _normalize_components(df: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Move effects shared by nested seasons to the shorter one, and seasonal means to the trend."""
    for longer, shorter in combinations([*reversed(lengths), 1], 2):
        if longer % shorter == 0:
            source = _season_column_name(longer)
            target = _season_column_name(shorter) if shorter > 1 else "trend"
            first_cycle = when(col("t") < longer, col(source))
            offset = avg(first_cycle).over(_seasonal_window(shorter))
            df = df.withColumns(
                {source: col(source) - offset, target: col(target) + offset}
            )
    return df


def _sum_components(lengths: Sequence[int]) -> Column:
    return sum((col(_season_column_name(length)) for length in lengths), col("trend"))


def _seasonal_window(length: int) -> WindowSpec:
    return Window.partitionBy("unique_id", *([col("t") % length] if length > 1 else []))


def _season_column_name(length: int) -> str:
    return f"season_{length}"
