"""Clip outliers before model fitting using a trailing seasonal Hampel filter."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    size,
    when,
)

from tiercast.functions.arithmetic import array_median
from tiercast.functions.frequency import Frequency
from tiercast.operators.panel import deduplicate_panel


@dataclass(frozen=True)
class OutlierRule:
    """Lookback window and thresholds for outlier clipping.

    Attributes:
        freq: The panel's frequency.
        season_length: Number of periods in one season.
        n_seasons: Number of previous seasons to look back over, at the same seasonal position.
        min_values: Minimum number of historical values required for clipping.
        n_spreads: Maximum distance from the median, in median absolute deviations (MADs).
        least_spread: Minimum MAD required for clipping, which preserves intermittent demand.
    """

    freq: str = "D"
    season_length: int = 7
    n_seasons: int = 12
    min_values: int = 6
    n_spreads: float = 6.0
    least_spread: float = 1e-6

    def __post_init__(self) -> None:
        if self.season_length < 1 or not 0 < self.min_values <= self.n_seasons:
            raise ValueError("Expected a season, and from 1 to n_seasons as min_values")
        if self.n_spreads < 0:
            raise ValueError(
                f"The number of spreads must not be negative, but is {self.n_spreads}"
            )
        Frequency.parse(self.freq)


def clean_outliers(panel: DataFrame, rule: OutlierRule = OutlierRule()) -> DataFrame:
    """Deduplicate the panel and add ``usual``, ``spread`` and the clipped target ``y_clean``.

    ``usual`` is the exact median of the lookback window and ``spread`` is its median absolute
    deviation. The window is time-based, so gaps and nulls reduce the sample rather than extend the
    lookback. It uses only earlier, unclipped values, so the result can be split into
    cross-validation folds without leakage.
    """
    m = rule.season_length
    frequency = Frequency.parse(rule.freq)
    deduplicated = deduplicate_panel(panel).withColumn(
        "period", frequency.period(col("ds"))
    )
    seasonal_window = Window.partitionBy("unique_id", pmod("period", lit(m))).orderBy(
        "period"
    )
    history = collect_list("y").over(
        seasonal_window.rangeBetween(-rule.n_seasons * m, -m)
    )

    threshold = rule.n_spreads * col("spread")
    clipped = least(greatest("y", col("usual") - threshold), col("usual") + threshold)
    can_clip = isnotnull("y") & (col("spread") >= rule.least_spread)
    return (
        deduplicated.withColumn("past", history)
        .withColumn("past", when(size("past") >= rule.min_values, col("past")))
        .withColumn("usual", array_median(col("past")))
        .withColumn("distances", expr("transform(past, value -> abs(value - usual))"))
        .withColumn("spread", array_median(col("distances")))
        .withColumn("y_clean", when(can_clip, clipped).otherwise(col("y")))
        .select("unique_id", "ds", "y", "usual", "spread", "y_clean")
    )
