"""Exponential smoothing with model selection by AICc (Hyndman and Khandakar, 2008).

A model spec (``form``) has three components: an additive (A) or multiplicative (M) error; no (N),
additive (A) or damped (Ad) trend; and no (N), additive (A) or multiplicative (M) seasonality.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    greatest,
    isnotnull,
    lit,
    transform,
    when,
)

from tiercast.functions.literals import array_literal
from tiercast.models.batching import Kernel, run_kernel_per_spec
from tiercast.models.kernels.smoothing import final_states, fit_ets, fit_slot_level
from tiercast.models.training import TrainingSet, aicc, is_constant, with_best_fit

ModelSpec = tuple[str, str, str]

# Additive error with multiplicative seasonality is excluded because it is numerically unstable.
# Each spec follows the specs nested in it, so that it can warm-start from their optima.
MODEL_SPECS: tuple[ModelSpec, ...] = tuple(
    (error, trend, season)
    for error in ("A", "M")
    for trend in ("N", "A", "Ad")
    for season in ("N", "A", "M")
    if (error, season) != ("A", "M")
)

# Any alpha fits a constant history. Store this value so the model can adapt to later changes.
CONSTANT_ALPHA = 0.1

_TREND_FIELDS = "alpha double, beta double, level0 double, trend0 double, sse double"


def auto_ets(training: TrainingSet) -> DataFrame:
    """Forecast with the best of ``MODEL_SPECS``. Constant series are repeated without fitting."""
    path = coalesce(
        "fit.path", when(_use_constant_forecast(training), training.repeat_last())
    )
    return training.result(
        _select_best_spec(training), path, "form", expr("scores[best] AS aicc")
    )


def fit_ets_states(training: TrainingSet) -> DataFrame:
    """Return the smoothing parameters and final states of the best spec for each series."""
    param_fields = "alpha double, beta double, gamma double, phi double"
    state_fields = "level double, trend double, season array<double>"
    series = _select_best_spec(
        training, param_fields, state_fields, kernel=_fit_with_final_states
    )
    fitted_state = expr(
        "(form.season AS season_type, fit.alpha, fit.beta, fit.gamma, fit.phi,"
        " fit.level, fit.trend, fit.season)"
    )
    # Evaluates to NaN for a non-finite constant, which makes all states undefined.
    zero = "(last_value - last_value)"
    constant_state = expr(
        f"('N' AS season_type, {CONSTANT_ALPHA}D AS alpha, 0D AS beta, 0D AS gamma, 1D AS phi,"
        f" last_value + {zero} AS level, {zero} AS trend,"
        f" array_repeat({zero}, {training.season_length}) AS season)"
    )
    state = when(isnotnull("fit"), fitted_state).when(
        _use_constant_forecast(training), constant_state
    )
    series = series.withColumn("state", state)
    return series.select(*training.keys, "last_ds", "last_value", "state.*")


def compare_specs(training: TrainingSet) -> DataFrame:
    """Return scores and a ``chosen`` flag for each series and spec that ``auto_ets`` evaluates."""
    trials = "posexplode(arrays_zip(forms, fits, scores)) AS (position, tried)"
    return (
        _select_best_spec(training)
        .selectExpr("*", trials)
        .selectExpr(
            *training.keys,
            "tried.forms.error AS error_type",
            "tried.forms.trend AS trend_type",
            "tried.forms.season AS season_type",
            "bigint(n) AS n",
            "tried.forms.k",
            "tried.fits.loss",
            "tried.scores AS aicc",
            "position <=> best AS chosen",
        )
    )


def holt(training: TrainingSet) -> DataFrame:
    """Forecast using exponential smoothing with a linear trend."""
    return _fit_single_spec(training, ("A", "A", "N"), _TREND_FIELDS)


def holt_winters(training: TrainingSet) -> DataFrame:
    """Forecast using exponential smoothing with a linear trend and additive seasonality."""
    fields = f"{_TREND_FIELDS}, gamma double, season0 array<double>"
    return _fit_single_spec(training, ("A", "A", "A"), fields)


def seasonal_smoothing(training: TrainingSet) -> DataFrame:
    """Smooth each seasonal position separately. ``alphas`` and ``sses`` are per forecast step."""
    m = training.season_length
    fits = run_kernel_per_spec(
        fit_slot_level,
        "level double, alpha double, sse double",
        expr(f"if(n < {m}, NULL, history)"),
        array_literal(({"slot": slot} for slot in range(m)), "struct<slot: int>"),
        season_length=m,
    )
    fits_by_step = (
        f"transform(sequence(n, n + {training.horizon - 1}), t -> fits[t % {m}])"
    )
    steps = expr(f"if(exists(fits, fit -> fit IS NULL), NULL, {fits_by_step})")
    series = training.histories().withColumn("fits", fits).withColumn("steps", steps)
    fit_cols = (expr("steps.alpha AS alphas"), expr("steps.sse AS sses"))
    return training.result(series, col("steps.level"), *fit_cols)


def _use_constant_forecast(training: TrainingSet) -> Column:
    min_length = training.min_history(
        _parameter_count("N", "N", training.season_length)
    )
    return expr(f"constant AND n >= {min_length}")


def _select_best_spec(
    training: TrainingSet, *fields: str, kernel: Kernel | None = None
) -> DataFrame:
    series = training.batched_histories().withColumn("constant", is_constant())
    specs = when(~col("constant"), _eligible_specs(MODEL_SPECS, training))
    fits = _fit_specs(training, ", ".join(["loss double", *fields]), kernel)
    series = series.withColumn("forms", specs).withColumn("fits", fits)
    return with_best_fit(series, lambda form, fit: aicc(fit.loss, form.k, col("n")))


def _fit_single_spec(training: TrainingSet, form: ModelSpec, fields: str) -> DataFrame:
    """Fit one spec, fitting its nested specs first to warm-start from their optima."""
    nested = [
        spec for spec in MODEL_SPECS if all(a in ("N", b) for a, b in zip(spec, form))
    ]
    series = training.batched_histories().withColumn(
        "forms", _eligible_specs(nested, training)
    )
    series = series.withColumn(
        "fit", get(_fit_specs(training, fields), len(nested) - 1)
    )
    return series.select(*training.keys, "last_ds", "last_value", "fit.*")


def _eligible_specs(specs: Sequence[ModelSpec], training: TrainingSet) -> Column:
    """Filter specs by history length. Multiplicative specs also require all-positive values."""
    season_length = training.season_length
    candidates = [
        {
            "error": e,
            "trend": t,
            "season": s,
            "k": _parameter_count(t, s, season_length),
        }
        for e, t, s in specs
        if s == "N" or season_length > 1
    ]

    def is_eligible(form: Column) -> Column:
        is_additive = (form.error == "A") & (form.season != "M")
        return (
            (col("n") >= greatest(lit(training.min_history(0)), form.k + 2))
            & ((form.season == "N") | expr(f"n >= {2 * season_length}"))
            & (is_additive | expr("array_min(history) > 0"))
        )

    spec_type = "struct<error: string, trend: string, season: string, k: int>"
    return F.filter(array_literal(candidates, spec_type), is_eligible)


def _fit_specs(
    training: TrainingSet, fields: str, kernel: Kernel | None = None
) -> Column:
    return run_kernel_per_spec(
        kernel or _fit_with_all_parameters,
        f"path array<double>, {fields}",
        "history",
        transform("forms", lambda form: form.dropFields("k")),
        takes_notes=True,
        season_length=training.season_length,
        horizon=training.horizon,
    )


def _fit_with_all_parameters(
    histories: Sequence[np.ndarray], **form
) -> dict[str, np.ndarray]:
    """Run ``fit_ets`` and fill in neutral defaults for components missing from the spec."""
    fit = fit_ets(histories, **form)
    zeros = np.zeros((len(histories), form["season_length"]))
    defaults = dict.fromkeys(("beta", "gamma", "trend0"), zeros[:, 0]) | {
        "phi": 1 + zeros[:, 0]
    }
    return defaults | fit | {"season0": fit.get("offsets0", fit.get("factors0", zeros))}


def _fit_with_final_states(
    histories: Sequence[np.ndarray], **form
) -> dict[str, np.ndarray]:
    fit = _fit_with_all_parameters(histories, **form)
    return fit | final_states(histories, fit, form["season"])


def _parameter_count(trend: str, season: str, season_length: int) -> int:
    """Count the smoothing and damping parameters, free initial states and error variance."""
    return (
        3 + {"N": 0, "A": 2, "Ad": 3}[trend] + (0 if season == "N" else season_length)
    )
