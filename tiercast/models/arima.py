"""Automatic seasonal ARIMA (Hyndman and Khandakar, 2008).

Statistical tests select the differencing orders first. Every ARMA order within the limits is then
fitted to the differenced history, and the model with the lowest AICc is selected.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    get,
    isnotnull,
    size,
    transform,
    when,
)

from tiercast.functions.literals import array_literal
from tiercast.models.batching import run_kernel_per_spec
from tiercast.models.kernels.arima import describe_arma, estimate_arma
from tiercast.models.training import TrainingSet, aicc, is_constant, with_best_fit
from tiercast.operators.stationarity import (
    apply_differences,
    choose_differences,
    get_difference_lags,
)

# Differencing and seasonal lags consume the first weeks of a daily series.
MIN_ARIMA_WEEKS = 4


def auto_arima(
    training: TrainingSet,
    max_order: int = 2,
    max_seasonal_order: int = 1,
    max_differences: int = 2,
) -> DataFrame:
    """Forecast with the best model and return its expanded coefficients, including differencing.

    The model is ``y(t) = intercept + sum(ar[j] * y(t-j)) + sum(ma[j] * e(t-j)) + e(t)`` with j
    starting at 1, and ``orders`` is ``[p, d, q, P, D, Q]``. The limits apply to p and q, P and Q,
    and d + D respectively, and are configured through ``ForecastSettings.model_options``.
    """
    m = training.season_length
    fits = run_kernel_per_spec(
        estimate_arma,
        "loss double, optimum array<double>",
        "stationary",
        transform("forms", lambda form: form.dropFields("k", "reach")),
        season_length=m,
    )
    # Compute coefficients and shocks only for the best model: they are much larger than an optimum.
    equation = run_kernel_per_spec(
        describe_arma,
        "intercept double, ar array<double>, ma array<double>, shocks array<double>",
        concat("fit.optimum", "stationary"),
        when(isnotnull("fit"), array(col("form").dropFields("k", "reach"))),
        season_length=m,
        horizon=training.horizon,
    )
    series = (
        difference_series(training, max_order + m * max_seasonal_order, max_differences)
        .withColumn(
            "forms",
            F.filter(
                _candidate_specs(m, max_order, max_seasonal_order), _is_valid_spec
            ),
        )
        .withColumn("fits", fits)
    )
    best = with_best_fit(series, lambda form, fit: aicc(fit.loss, form.k, col("rest")))
    best = best.withColumn("fit", get(equation, 0))

    orders = (
        "array(form.p, d.plain, form.q, form.seasonal_p, d.seasonal, form.seasonal_q)"
    )
    return training.result(
        best.withColumn("ar", ar_with_differences()),
        recursive_forecast(training),
        expr(f"if(fit IS NULL, NULL, {orders}) AS orders"),
        "fit.intercept",
        "ar",
        "fit.ma",
    )


def ar_with_differences() -> Column:
    """Return the fitted AR coefficients after multiplying by ``1 - B^lag`` for each of ``lags``."""
    multiply_by_difference = (
        "(weights, lag) -> zip_with(weights, concat(array_repeat(0D, lag), weights),"
        " (now, earlier) -> coalesce(now, 0D) - earlier)"
    )
    polynomial = (
        f"aggregate(lags, concat(array(-1D), fit.ar), {multiply_by_difference})"
    )
    return expr(f"filter({polynomial}, (weight, lag) -> lag > 0)")


def recursive_forecast(training: TrainingSet) -> Column:
    """Forecast recursively from the ``recent`` values. Constant series repeat their last value."""
    ar_terms = "transform(ar, (weight, lag) -> weight * past[lag])"
    next_value = (
        f"aggregate({ar_terms}, fit.intercept + shock, (total, term) -> total + term)"
    )
    extended = f"aggregate(fit.shocks, recent, (past, shock) -> array_prepend(past, {next_value}))"
    fallback = when(expr("constant AND long_enough"), training.repeat_last())
    return coalesce(
        expr(f"reverse(slice({extended}, 1, {training.horizon}))"), fallback
    )


def difference_series(
    training: TrainingSet, max_ar_lag: int, max_differences: int
) -> DataFrame:
    """Difference each history to produce the ``stationary`` array of length ``rest``.

    ``d`` holds the differencing orders and ``lags`` the corresponding lags. ``recent`` holds the
    lagged values needed for forecasting, newest first.
    """
    m = training.season_length
    orders = choose_differences(col("history"), m, max_differences)
    return (
        training.histories()
        .withColumn("constant", is_constant())
        .withColumn("long_enough", col("n") >= training.min_history(2, MIN_ARIMA_WEEKS))
        .withColumn("d", when(expr("long_enough AND NOT constant"), orders))
        .select(
            "*",
            get_difference_lags(col("d"), m).alias("lags"),
            expr(f"n - {m} * d.seasonal - d.plain AS rest"),
        )
        .select(
            "*",
            apply_differences(col("history"), col("lags")).alias("stationary"),
            expr(f"slice(reverse(history), 1, n - rest + {max_ar_lag}) AS recent"),
        )
    )


def _candidate_specs(
    season_length: int, max_order: int, max_seasonal_order: int
) -> Column:
    """List all specs with and without a constant, simplest first. ``reach`` is the maximum lag."""
    regular = range(max_order + 1)
    seasonal = range(max_seasonal_order + 1 if season_length > 1 else 1)
    specs = [
        {
            **{
                "p": p,
                "q": q,
                "seasonal_p": sp,
                "seasonal_q": sq,
                "constant": constant,
            },
            "k": p + q + sp + sq + constant + 1,
            "reach": max(p + season_length * sp, q + season_length * sq),
        }
        for p, q, sp, sq, constant in product(
            regular, regular, seasonal, seasonal, (False, True)
        )
    ]
    order_fields = "p: int, q: int, seasonal_p: int, seasonal_q: int"
    spec_type = f"struct<{order_fields}, constant: boolean, k: int, reach: int>"
    return array_literal(sorted(specs, key=lambda form: form["k"]), spec_type)


def _is_valid_spec(form: Column) -> Column:
    """Check that the spec's constant term is allowed and the series is long enough to fit it.

    An undifferenced series requires a mean, one difference allows drift, and two allow neither.
    """
    n_differences = size("lags")
    is_allowed = when(form.constant, n_differences <= 1).otherwise(n_differences >= 1)
    return is_allowed & (col("rest") > form.reach + form.k + 1)
