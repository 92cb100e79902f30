"""Registry of per-series models, keyed by name."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tiercast.models import arima, arima_search, baseline, ets, theta
from tiercast.models.training import TrainingSet

FALLBACK_MODEL = "Naive"

MODELS: dict[str, Callable[[TrainingSet], DataFrame]] = {
    "Naive": baseline.naive,
    "SeasonalNaive": baseline.seasonal_naive,
    "CrostonClassic": baseline.croston,
    "AutoETS": ets.auto_ets,
    "Holt": ets.holt,
    "HoltWinters": ets.holt_winters,
    "SeasonalExponentialSmoothingOptimized": ets.seasonal_smoothing,
    "AutoTheta": theta.theta,
    "Theta": partial(theta.theta, variants=[theta.STANDARD]),
    "OptimizedTheta": partial(theta.theta, variants=[theta.OPTIMIZED]),
    "DynamicTheta": partial(theta.theta, variants=[theta.DYNAMIC]),
    "DynamicOptimizedTheta": partial(theta.theta, variants=[theta.DYNAMIC_OPTIMIZED]),
    "AutoARIMA": arima.auto_arima,
    "StepwiseARIMA": arima_search.stepwise_arima,
}
