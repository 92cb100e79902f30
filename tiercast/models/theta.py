"""Theta models: exponential smoothing of the seasonally adjusted series, plus weighted drift."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, transform, when

from tiercast.functions.literals import array_literal
from tiercast.models.batching import run_kernel_per_spec
from tiercast.models.kernels.theta import fit_theta
from tiercast.models.training import TrainingSet, with_best_fit

# Smoothing weight, initial level, drift and error variance.
N_PARAMETERS = 4


class Variant(NamedTuple):
    """``optimized`` fits the drift weight; ``dynamic`` re-estimates the drift at every step."""

    name: str
    optimized: bool
    dynamic: bool


STANDARD = Variant("standard", optimized=False, dynamic=False)
OPTIMIZED = Variant("optimized", optimized=True, dynamic=False)
DYNAMIC = Variant("dynamic", optimized=False, dynamic=True)
DYNAMIC_OPTIMIZED = Variant("dynamic_optimized", optimized=True, dynamic=True)
VARIANTS = (STANDARD, OPTIMIZED, DYNAMIC, DYNAMIC_OPTIMIZED)


def theta(training: TrainingSet, variants: Sequence[Variant] = VARIANTS) -> DataFrame:
    """Forecast each series with the variant that has the lowest one-step squared error."""
    specs = array_literal(
        (variant._asdict() for variant in variants),
        "struct<name: string, optimized: boolean, dynamic: boolean>",
    )
    fits = run_kernel_per_spec(
        fit_theta,
        "path array<double>, factors array<double>, alpha double, level0 double, slope double,"
        " theta double, sse double",
        "history",
        transform("forms", lambda spec: spec.dropFields("name")),
        season_length=training.season_length,
        horizon=training.horizon,
    )
    has_min_history = col("n") >= training.min_history(N_PARAMETERS)
    series = training.batched_histories().withColumn(
        "forms", when(has_min_history, specs)
    )
    best = with_best_fit(series.withColumn("fits", fits), lambda _, fit: fit.sse)
    fit_columns = (
        "fit.factors",
        "fit.alpha",
        "fit.level0",
        "fit.slope",
        "fit.theta",
        "fit.sse",
    )
    return training.result(
        best, col("fit.path"), expr("form.name AS variant"), *fit_columns
    )
