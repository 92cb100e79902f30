"""Drift detection for stored models, so that only stale models are refitted.

Models are evaluated on their out-of-sample one-step errors. These come from the same fold that
updates the model state, so evaluation needs neither the history nor a Python worker.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, size, when

from tiercast.functions.arrays import sum_of_squares
from tiercast.operators.forecast import ForecastSettings
from tiercast.operators.model_states import one_step_errors, with_new_values
from tiercast.operators.stationarity import apply_differences

# Errors below this fraction of the values count as 0: even a perfect model has fitting tolerance.
NEGLIGIBLE_ERROR = 1e-6

STALE_VERDICTS = ("no_model", "biased", "beaten")


@dataclass(frozen=True)
class DriftThresholds:
    """Thresholds for flagging a model as stale.

    Attributes:
        min_values: The minimum number of new observations needed to evaluate a model.
        max_tracking_signal: The limit on the magnitude of ``sum(errors) / sqrt(sum(errors^2))``.
            This statistic is approximately standard normal for a well-specified model, and is
            bounded by the square root of the number of errors.
        max_relative_error: The limit on the model's RMSE, as a multiple of the seasonal naive
            forecast's RMSE.
    """

    min_values: int = 14
    max_tracking_signal: float = 3.0
    max_relative_error: float = 1.25

    def __post_init__(self) -> None:
        if min(self.min_values, self.max_tracking_signal, self.max_relative_error) <= 0:
            raise ValueError("The limits of the drift rules must be positive")


def detect_model_drift(
    states: DataFrame,
    new_data: DataFrame,
    settings: ForecastSettings,
    thresholds: DriftThresholds,
) -> DataFrame:
    """Return a drift ``verdict`` for each series with ``n_new`` unseen values in ``new_data``.

    The first matching verdict is used: ``no_model`` if the model is missing or fails on the new
    values, ``too_early`` if there are too few, ``biased`` if ``tracking_signal`` exceeds its
    threshold, ``beaten`` if ``relative_error`` does, and ``sound`` otherwise. A positive signal
    means the model underforecasts. Both statistics are 0 for a model without errors. The relative
    error is null until there is more than a season of new values, and infinite if the seasonal
    naive forecast is exact but the model is not.
    """
    m = settings.season_length
    values = col("new_values")
    seasonal_diffs = apply_differences(values, array(lit(m)))
    error_sums = with_new_values(states, new_data, settings).select(
        "unique_id",
        size(values).alias("n_new"),
        one_step_errors().alias("errors"),
        (sum_of_squares(values) * NEGLIGIBLE_ERROR**2).alias("negligible"),
        when(size(values) > m, sum_of_squares(seasonal_diffs)).alias("naive_squares"),
    )
    is_exact = "errors.squares <= negligible"
    relative_error = f"""CASE
        WHEN naive_squares IS NULL OR errors.squares IS NULL THEN NULL
        WHEN {is_exact} THEN 0
        WHEN naive_squares = 0 THEN double('Infinity')
        ELSE sqrt(errors.squares / n_new / (naive_squares / (n_new - {m})))
    END"""
    drift_stats = error_sums.selectExpr(
        "unique_id",
        "n_new",
        f"if({is_exact}, 0, errors.total / sqrt(errors.squares)) AS tracking_signal",
        f"{relative_error} AS relative_error",
    )
    signal = col("tracking_signal")
    verdict = (
        when(signal.isNull() | signal.isNaN(), "no_model")
        .when(col("n_new") < thresholds.min_values, "too_early")
        .when(F.abs(signal) > thresholds.max_tracking_signal, "biased")
        .when(col("relative_error") > thresholds.max_relative_error, "beaten")
        .otherwise("sound")
    )
    return drift_stats.withColumn("verdict", verdict)
