"""Forecast errors and the eight accuracy metrics.

Forecasts are rows ``(unique_id, ds, y_hat, cutoff)``. Those that share a ``cutoff``, their first
forecast day, were issued together and form a *vintage*. Ratios are fractions, not percentages.
"""

import datetime
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    lead,
    lit,
    sqrt,
    try_divide,
)
from pyspark.sql.types import DateType

from tiercast.functions.arithmetic import ieee_divide
from tiercast.functions.literals import array_literal, lookup_by_day, time_literal
from tiercast.operators.ordering import exact_medians
from tiercast.operators.panel import (
    TimeBounds,
    change_totals,
    row_changes,
    time_bounds,
    filter_time_range,
)
from tiercast.runtime import collect_bounded, get_task_count

METRICS = ("mse", "mae", "rmse", "mape", "smape", "wape", "mase", "rmsse")
MAX_VINTAGES = 10_000


@dataclass(frozen=True)
class ScoringSettings:
    """How the metrics treat small divisors.

    Attributes:
        floor: The least divisor in ``mape`` and ``smape``.
        null_on_zero: Whether dividing by 0 gives null, which means skip. Otherwise it gives NaN
            or infinity, which carry into the means.
        squared_scale: Whether ``rmsse`` divides by the root mean squared change, as in the M5
            competition. Otherwise it shares the mean absolute change with ``mase``.
    """

    floor: float = 0.0
    null_on_zero: bool = False
    squared_scale: bool = False

    def divide(self, numerator: Column, denominator: Column) -> Column:
        """Divide under these rules."""
        return (try_divide if self.null_on_zero else ieee_divide)(
            numerator, denominator
        )

    def error_terms(self) -> dict[str, Column]:
        """A pair's error, absolute percentage error and symmetric one (from 0 to 1)."""
        error = expr("y - y_hat")
        floor = lit(float(self.floor))
        return {
            "err": error,
            "ape": self.divide(F.abs(error), greatest(F.abs("y"), floor)),
            "sape": self.divide(
                F.abs(error), greatest(expr("abs(y) + abs(y_hat)"), floor)
            ),
        }


def error_aggregates(*names: str, forecast: str = "y_hat") -> list[Column]:
    """Named summaries of a group's pairs; ``wape`` is null if all its actuals are 0."""
    error = f"(y - {forecast})"
    formulas = {
        "n_pairs": "count(*)",
        "bias": f"avg({error})",
        "mae": f"avg(abs({error}))",
        "mse": f"avg({error} * {error})",
        "rmse": f"sqrt(avg({error} * {error}))",
        "wape": f"try_divide(sum(abs({error})), sum(abs(y)))",
        "abs_error": f"sum(abs({error}))",
        "squared_error": f"sum({error} * {error})",
        "abs_actual": "sum(abs(y))",
    }
    return [expr(f"{formulas[name]} AS {name}") for name in names]


def distinct_cutoffs(forecasts: DataFrame) -> list[datetime.date]:
    """The distinct cutoffs in ascending order."""
    cutoffs = collect_bounded(
        forecasts.select("cutoff").distinct(), MAX_VINTAGES, "cutoffs"
    )
    return sorted(row.cutoff for row in cutoffs)


def with_actuals(rows: DataFrame, actuals: DataFrame, period: TimeBounds) -> DataFrame:
    """The ``rows`` whose series has an actual at their time, with its ``y``.

    Only the actuals inside ``period`` are read, which is a sliver of a long history.
    """
    current = (
        filter_time_range(actuals, period)
        .groupBy("unique_id", "ds")
        .agg(F.max("y").alias("y"))
    )
    # Panels compress so well that millions of rows would pass for a broadcastable file.
    return rows.join(current.hint("merge"), ["unique_id", "ds"])


def scorable_pairs(
    forecasts: DataFrame, actuals: DataFrame, *, clustered: bool = False
) -> DataFrame:
    """Each distinct forecast with its actual, where neither value is null.

    Tables that are ``clustered`` by series meet in one shuffle, which keeps a series' rows together
    so that its id compresses away. Aggregates by series need no further one.
    """
    if clustered:
        current = filter_time_range(actuals, time_bounds(forecasts)).select(
            "unique_id", "ds", "y"
        )
        rows = forecasts.unionByName(current, allowMissingColumns=True)
        rows = rows.repartition(get_task_count(forecasts.sparkSession), "unique_id")
        pairs = rows.withColumn(
            "y", F.max("y").over(Window.partitionBy("unique_id", "ds"))
        )
        known = (f"{name} IS NOT NULL" for name in ("unique_id", "ds", "y", "y_hat"))
        return pairs.filter(" AND ".join(known)).distinct()
    pairs = with_actuals(forecasts.distinct(), actuals, time_bounds(forecasts))
    return pairs.filter("y IS NOT NULL AND y_hat IS NOT NULL")


def forecast_errors(
    forecasts: DataFrame,
    actuals: DataFrame,
    scoring: ScoringSettings = ScoringSettings(),
) -> DataFrame:
    """The error terms of every daily forecast that has an actual row, with its ``step`` ahead."""
    pairs = with_actuals(forecasts.distinct(), actuals, time_bounds(forecasts))
    pairs = pairs.select("unique_id", "cutoff", "ds", days_ahead(), "y", "y_hat")
    return pairs.withColumns(scoring.error_terms())


def days_ahead() -> Column:
    """A daily forecast's ``step``, which is 1 on the day of its cutoff."""
    return expr("datediff(ds, cutoff) + 1 AS step")


def naive_scale(train: DataFrame, *, clustered: bool = False) -> DataFrame:
    """Per series, the mean absolute (``scale``) and mean squared change between its rows.

    Gaps are not filled, and changes to or from a null are skipped. See ``row_changes``.
    """
    if clustered and isinstance(train.schema["ds"].dataType, DateType):
        means = (
            "try_divide(absolute, n) AS scale",
            "try_divide(squared, n) AS squared_scale",
        )
        return change_totals(train).selectExpr("unique_id", *means)
    by_series = row_changes(train).groupBy("unique_id")
    return by_series.agg(
        expr("avg(abs(change)) AS scale"), expr("avg(change * change) AS squared_scale")
    )


def naive_scale_by_vintage(
    history: DataFrame, cutoffs: Sequence[datetime.date], *, clustered: bool = False
) -> DataFrame:
    """``naive_scale`` per series and ``cutoff``, over the daily history before that cutoff.

    A change is added up once, under the first cutoff after it, and running sums carry it on to the
    later ones. The history is thus read and summed once however many vintages there are.
    """
    cutoffs = sorted(cutoffs)
    first = min(cutoffs, default=None)
    last = max(cutoffs, default=None)
    passed = lookup_by_day(
        col("ds"), first, last, partial(bisect_right, cutoffs), "int"
    )
    earlier = history.filter(col("ds") < time_literal(last, "date"))
    changes = row_changes(earlier, clustered=clustered)
    sums = changes.groupBy("unique_id", coalesce(passed, lit(0)).alias("vintage")).agg(
        expr("count(change) AS n"),
        expr("sum(abs(change)) AS scale"),
        expr("sum(change * change) AS squared_scale"),
    )
    so_far = Window.partitionBy("unique_id").orderBy("vintage")
    n_changes = F.sum("n").over(so_far)
    means = {
        m: try_divide(F.sum(m).over(so_far), n_changes)
        for m in ("scale", "squared_scale")
    }
    n_served = lead("vintage", 1, len(cutoffs)).over(so_far) - col("vintage")
    served = F.slice(array_literal(cutoffs, "date"), col("vintage") + 1, "n_served")
    scales = sums.withColumns({**means, "n_served": n_served})
    return scales.select("unique_id", explode(served).alias("cutoff"), *means)


def score(
    forecasts: DataFrame,
    actuals: DataFrame,
    train: DataFrame,
    scoring: ScoringSettings = ScoringSettings(),
    *,
    clustered: bool = False,
) -> DataFrame:
    """The eight metrics per series over all vintages pooled, scaled by its rows in ``train``.

    ``n_pairs``, ``scale`` and ``abs_actual`` come along, so that scores can be pooled further.
    """
    scales = naive_scale(train, clustered=clustered)
    pairs = scorable_pairs(forecasts, actuals, clustered=clustered)
    return _score_pairs(pairs, scales, ["unique_id"], scoring)


def score_by_vintage(
    forecasts: DataFrame,
    actuals: DataFrame,
    scoring: ScoringSettings = ScoringSettings(),
    *,
    clustered: bool = False,
) -> DataFrame:
    """The eight metrics per vintage and series, each scaled by the actuals before its cutoff."""
    scales = naive_scale_by_vintage(
        actuals, distinct_cutoffs(forecasts), clustered=clustered
    )
    return _score_pairs(
        scorable_pairs(forecasts, actuals), scales, ["cutoff", "unique_id"], scoring
    )


def history_before(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """The actuals before the earliest cutoff: the history that no vintage is scored on."""
    first = time_bounds(forecasts, "cutoff").first
    return actuals.filter(
        col("ds") < time_literal(first, actuals.schema["ds"].dataType)
    )


def summarize_scores(scores: DataFrame) -> DataFrame:
    """Two rows, told apart by ``agg``: the exact median and then the mean of every metric."""
    medians = exact_medians(scores, [], METRICS).withColumn("agg", lit("median"))
    means = scores.agg(
        *(avg(name).alias(name) for name in METRICS), lit("mean").alias("agg")
    )
    return medians.unionByName(means).coalesce(1).sortWithinPartitions(desc("agg"))


def _score_pairs(
    pairs: DataFrame, scales: DataFrame, keys: list[str], scoring: ScoringSettings
) -> DataFrame:
    totals = (
        pairs.withColumns(scoring.error_terms())
        .groupBy(*keys)
        .agg(
            *error_aggregates(
                "n_pairs", "abs_actual", "abs_error", "mse", "mae", "rmse"
            ),
            avg("ape").alias("mape"),
            avg("sape").alias("smape"),
        )
    )
    rmsse_scale = sqrt("squared_scale") if scoring.squared_scale else col("scale")
    ratios = {
        "wape": scoring.divide(col("abs_error"), col("abs_actual")),
        "mase": scoring.divide(col("mae"), col("scale")),
        "rmsse": scoring.divide(col("rmse"), rmsse_scale),
    }
    scored = totals.join(scales, keys, "left").withColumns(ratios)
    return scored.select(*keys, "n_pairs", "scale", "abs_actual", *METRICS)
