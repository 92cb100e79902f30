"""Stepwise search for seasonal ARIMA orders (Hyndman and Khandakar, 2008).

Each series starts from four sets of orders, then evaluates the untried neighbours of its current
best until none remain. Each step is one Spark job over the series that have not converged. Only a
small fraction of the grid is fitted, so the limits can be much higher than for ``auto_arima``.

All fits of a series use the same differencing and are scored on the same last ``m`` values, with
earlier residuals set to 0, so their AICc values are comparable. A constant is fitted unless the
series is differenced twice.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    col,
    concat,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    log,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tiercast.functions.literals import array_literal
from tiercast.models import arima
from tiercast.models.batching import run_kernel_per_spec
from tiercast.models.kernels.arima import fit_arma
from tiercast.models.training import TrainingSet, aicc
from tiercast.runtime import materialize, step_materializer, get_task_count

# Orders are arrays [p, q, P, Q]. An offset changes p and q, or P and Q, by at most 1 each.
INITIAL_ORDERS = ((2, 2, 1, 1), (0, 0, 0, 0), (1, 0, 1, 0), (0, 1, 0, 1))
NEIGHBOUR_OFFSETS = [
    delta for delta in product((-1, 0, 1), repeat=4) if any(delta[:2]) != any(delta[2:])
]

# Floor for the mean squared error: all fits below it get the same loss.
MIN_MSE = 1e-12


class OrderSearchResult(NamedTuple):
    """The ``trials`` for all series, and the forecast ``paths`` from each series' best trial.

    Each trial has its ``orders`` as ``[p, d, q, P, D, Q]``, the search ``step``, ``m``, the
    coefficients as in ``auto_arima``, ``mse``, ``aicc`` and a ``chosen`` flag. Coefficients and
    scores are null if the fit failed or the history is too short for the orders.
    """

    trials: DataFrame
    paths: DataFrame


def stepwise_arima(
    training: TrainingSet,
    max_order: int = 5,
    max_seasonal_order: int = 2,
    max_differences: int = 2,
) -> DataFrame:
    """Forecast with orders chosen by stepwise search. See ``auto_arima`` for columns and limits."""
    return search_orders(training, max_order, max_seasonal_order, max_differences).paths


def search_orders(
    training: TrainingSet,
    max_order: int = 5,
    max_seasonal_order: int = 2,
    max_differences: int = 2,
) -> OrderSearchResult:
    """Run the stepwise search on every non-constant series with enough history."""
    spark = training.observations.sparkSession
    keys = list(training.keys)
    m = training.season_length
    limits = [max_order] * 2 + [max_seasonal_order if m > 1 else 0] * 2
    max_ar_lag = limits[0] + m * limits[2]
    series = arima.difference_series(training, max_ar_lag, max_differences).drop(
        "history"
    )
    series = series.withColumn("skip", expr(f"int(least({max_ar_lag}, rest DIV 2))"))
    series = materialize(
        series.withColumn("m", expr("bigint(rest - skip)")), "differenced"
    )

    initial = array_literal(
        sorted({(*map(min, orders, limits),) for orders in INITIAL_ORDERS}),
        "array<int>",
    )
    active = series.filter("d IS NOT NULL").select(*keys, initial.alias("pending"))
    rank_key = expr("if(aicc IS NULL, NULL, (aicc, orders)) AS best")
    with step_materializer(spark, "order-search") as materialize_step:
        fits = []
        for step in count():
            batch = active.select(*keys, "pending").join(series, keys)
            fits.append(
                materialize_step(
                    _fit_pending(batch, training).withColumn("step", lit(step))
                )
            )
            updates = fits[-1].select(*keys, rank_key, array("orders").alias("tried"))
            state = active.unionByName(updates, allowMissingColumns=True).groupBy(*keys)
            state = state.agg(
                expr("min(best) best"), expr("flatten(array_agg(tried)) tried")
            )
            pending = array_except(
                _neighbour_orders(col("best.orders"), limits), "tried"
            )
            active = materialize_step(state.withColumn("pending", pending)).filter(
                "size(pending) > 0"
            )
            if active.isEmpty():
                break
        trials = reduce(DataFrame.union, fits)
        best = (
            trials.select(*keys, rank_key)
            .groupBy(*keys)
            .agg(F.min("best").alias("best"))
        )
        trials = trials.join(best, keys).withColumn(
            "chosen", expr("orders <=> best.orders")
        )
        full_orders = expr(
            "array(orders[0], d.plain, orders[1], orders[2], d.seasonal, orders[3])"
        )
        trials = materialize(
            trials.withColumn("orders", full_orders).drop("best", "d"), "trials"
        )

    best_fits = series.join(
        trials.filter("chosen").select(*keys, "orders", "fit", "ar"), keys, "left"
    )
    coef_cols = ("fit.intercept", "ar", "fit.ma")
    return OrderSearchResult(
        trials.select(
            *keys, "orders", "step", "m", *coef_cols, "mse", "aicc", "chosen"
        ),
        training.result(
            best_fits, arima.recursive_forecast(training), "orders", *coef_cols
        ),
    )


def _fit_pending(series: DataFrame, training: TrainingSet) -> DataFrame:
    """Fit the ``pending`` orders, returning one row per series and set of orders.

    Rows are partitioned by spec, because the kernel fits one spec to many series at almost the
    cost of a single series.
    """
    spec = expr(
        "(orders[0] p, orders[1] q, orders[2] seasonal_p, orders[3] seasonal_q,"
        " size(lags) < 2 AS constant, skip)"
    )
    candidates = series.select("*", explode("pending").alias("orders")).withColumn(
        "form", spec
    )
    partition_keys = [xxhash64("form"), *training.keys]
    partitioned = candidates.repartitionByRange(
        get_task_count(series.sparkSession), *partition_keys
    )
    is_valid_ar_lag = f"form.p + {training.season_length} * form.seasonal_p <= skip"
    n_coefs = "form.p + form.q + form.seasonal_p + form.seasonal_q"
    fit = run_kernel_per_spec(
        fit_arma,
        "sse double, intercept double, ar array<double>, ma array<double>, shocks array<double>",
        expr(f"if({is_valid_ar_lag} AND m > {n_coefs} + 2, stationary, NULL)"),
        array("form"),
        season_length=training.season_length,
        horizon=training.horizon,
    )
    m, k = col("m"), col("k")
    loss = m * log(greatest("mse", lit(MIN_MSE)))
    return (
        partitioned.sortWithinPartitions(*partition_keys)
        .withColumn("fit", fit[0])
        .withColumn("k", expr(f"{n_coefs} + 1 + int(fit.intercept <> 0)"))
        .withColumn("fit", when(m > k + 1, col("fit")))
        .withColumns({"ar": arima.ar_with_differences(), "mse": col("fit.sse") / m})
        .withColumn("aicc", when(isnotnull("fit"), aicc(loss, k, m)))
        .select(*training.keys, "orders", "d", "m", "fit", "ar", "mse", "aicc")
    )


def _neighbour_orders(orders: Column, limits: Sequence[int]) -> Column:
    def is_within_limits(candidate: Column) -> Column:
        slack = zip_with(
            array_literal(limits, "int"), candidate, lambda limit, order: limit - order
        )
        return array_min(concat(candidate, slack)) >= 0

    offsets = array_literal(NEIGHBOUR_OFFSETS, "array<int>")
    neighbours = transform(
        offsets, lambda offset: zip_with(orders, offset, lambda a, b: a + b)
    )
    return F.filter(neighbours, is_within_limits)
