"""Accuracy and health reports on daily forecasts."""

import datetime
from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    isnull,
    lag,
    lit,
    percentile_approx,
    row_number,
    try_divide,
    when,
)

from tiercast.functions.identifiers import ALL, coalesce_unknown
from tiercast.functions.literals import array_literal, lookup_by_day
from tiercast.operators.calendar import calendar_lookup
from tiercast.operators.hierarchy import (
    Hierarchy,
    aggregate_hierarchy,
    roll_up,
    with_attributes,
)
from tiercast.operators.metrics import (
    days_ahead,
    error_aggregates,
    naive_scale_by_vintage,
    scorable_pairs,
    distinct_cutoffs,
)
from tiercast.operators.ordering import exact_medians
from tiercast.operators.panel import TimeBounds, time_bounds, filter_time_range
from tiercast.operators.reconcile import bottom_up
from tiercast.runtime import materialize

# Scales and weights at or below this tolerance are rounding noise; their nodes are not scored.
NEGLIGIBLE_ERROR = 1e-6


def accuracy_by_horizon(
    pairs: DataFrame, series: DataFrame, attribute: str
) -> DataFrame:
    """Compute bias and error metrics by ``attribute`` and forecast horizon in days."""
    grouped = with_attributes(pairs, series).groupBy(
        coalesce_unknown(attribute), days_ahead()
    )
    return grouped.agg(*error_aggregates("n_pairs", "bias", "mae", "rmse", "wape"))


def accuracy_by_event(
    pairs: DataFrame, series: DataFrame, calendar: DataFrame, attribute: str
) -> DataFrame:
    """Compute bias and error metrics by ``attribute`` and event type (``none`` if no event)."""
    types = array_distinct(array_compact(array("event_type_1", "event_type_2")))
    events = calendar_lookup(
        calendar, col("date").alias("ds"), explode(types).alias("type")
    )
    with_events = with_attributes(pairs, series).join(events, "ds", "left")
    event_type = coalesce("type", lit("none")).alias("event_type")
    grouped = with_events.groupBy(coalesce_unknown(attribute), event_type)
    return grouped.agg(*error_aggregates("n_pairs", "bias", "mae", "wape"))


def accuracy_by_level(
    pairs: DataFrame, series: DataFrame, hierarchy: Hierarchy
) -> DataFrame:
    """Roll pairs up to each node, then compute the mean and exact median node error per level."""
    sums = [F.sum(name).alias(name) for name in ("y", "y_hat")]
    node_pairs = roll_up(
        with_attributes(pairs, series), hierarchy, ["cutoff", "ds"], *sums
    )
    node_errors = node_pairs.groupBy("level", "unique_id").agg(
        *error_aggregates("mae", "wape")
    )
    node_errors = materialize(node_errors.drop("unique_id"), "node-errors")

    means = node_errors.groupBy("level").agg(
        count("*").alias("n_nodes"),
        *(avg(m).alias(f"mean_{m}") for m in ("mae", "wape")),
    )
    return means.join(
        exact_medians(node_errors, ["level"], ["mae", "wape"]), "level"
    ).selectExpr(
        "level",
        "n_nodes",
        "mean_mae",
        "mae AS median_mae",
        "mean_wape",
        "wape AS median_wape",
    )


def weighted_rmsse(
    forecasts: DataFrame,
    actuals: DataFrame,
    series: DataFrame,
    hierarchy: Hierarchy,
    weight_days: int = 28,
) -> DataFrame:
    """Compute the M5 competition's WRMSSE per vintage and level for bottom-up forecasts.

    Each node's error is scaled by its mean squared first difference before the cutoff, and weighted
    by its total over the ``weight_days`` before the cutoff.
    """
    cutoffs = distinct_cutoffs(forecasts)
    keys = ["unique_id", "cutoff"]
    scales = naive_scale_by_vintage(
        aggregate_hierarchy(actuals, series, hierarchy), cutoffs
    )

    totals = (
        _actuals_before_cutoffs(actuals, cutoffs, weight_days)
        .groupBy(*keys)
        .agg(F.sum("y").alias("y"))
    )
    weight = F.sum("y").alias("weight")
    weights = roll_up(with_attributes(totals, series), hierarchy, ["cutoff"], weight)

    observed = aggregate_hierarchy(
        filter_time_range(actuals, time_bounds(forecasts)), series, hierarchy
    )
    pairs = bottom_up(forecasts, series, hierarchy).join(
        observed, ["unique_id", "level", "ds"]
    )
    errors = pairs.groupBy(*keys, "level").agg(*error_aggregates("mse"))

    nodes = errors.join(scales, keys).join(weights.select(*keys, "weight"), keys)
    return (
        nodes.filter(
            (col("squared_scale") > NEGLIGIBLE_ERROR)
            & (col("weight") > NEGLIGIBLE_ERROR)
        )
        .withColumn("rmsse", expr("sqrt(mse / squared_scale)"))
        .groupBy("cutoff", "level")
        .agg(
            expr("count(*) AS n_nodes"),
            expr("avg(rmsse) AS mean_rmsse"),
            expr("sum(weight * rmsse) / sum(weight) AS wrmsse"),
        )
    )


def worst_series(
    scores: DataFrame, series: DataFrame, attribute: str, top_n: int
) -> DataFrame:
    """Return the ``top_n`` entries of ``series`` by highest finite ``mase`` per ``attribute``.

    Spark applies the rank limit before the shuffle, so large groups do not cause task skew.
    """
    finite_scores = scores.filter(col("mase") < float("inf")).join(series, "unique_id")
    worst_first = Window.partitionBy(attribute).orderBy(
        F.round("mase", 9).desc(), "unique_id"
    )
    ranked = finite_scores.withColumn("place", row_number().over(worst_first))
    return ranked.filter(f"place <= {top_n}").select(
        attribute, "place", "unique_id", "mae", "mase"
    )


def error_quantiles(
    pairs: DataFrame,
    series: DataFrame,
    attribute: str,
    percentiles: Sequence[int],
    accuracy: int = 1_000,
) -> DataFrame:
    """Compute approximate percentiles of the absolute error, by ``attribute`` and overall.

    The relative rank error is at most ``1 / accuracy``.
    """
    errors = with_attributes(pairs, series).select(
        coalesce_unknown(attribute), "y", "y_hat"
    )
    approx = percentile_approx(
        expr("abs(y - y_hat)"), [p / 100 for p in percentiles], accuracy
    )
    summary = errors.rollup(attribute).agg(
        count("*").alias("n_pairs"), approx.alias("abs_error")
    )
    by_percentile = arrays_zip(
        array_literal(percentiles, "int").alias("pct"), "abs_error"
    )
    exploded = summary.fillna(ALL).select(attribute, "n_pairs", inline(by_percentile))
    return exploded.select(attribute, "pct", "n_pairs", "abs_error")


def value_added(
    forecasts: DataFrame, actuals: DataFrame, season_length: int = 7
) -> DataFrame:
    """Compute each series' forecast MAE relative to a seasonal naive baseline at each cutoff."""
    season_index = expr(f"pmod(datediff(ds, cutoff), {season_length}) AS slot")
    last_season = _actuals_before_cutoffs(
        actuals, distinct_cutoffs(forecasts), season_length
    ).filter("y IS NOT NULL")
    naive = last_season.select(
        "unique_id", "cutoff", season_index, col("y").alias("baseline")
    )
    pairs = scorable_pairs(forecasts, actuals).select("*", season_index)
    return (
        pairs.join(naive, ["unique_id", "cutoff", "slot"])
        .groupBy("unique_id")
        .agg(
            *error_aggregates("n_pairs", "mae"),
            expr("avg(abs(y - baseline)) AS baseline_mae"),
        )
        .withColumn("relative_mae", try_divide("mae", "baseline_mae"))
    )


def coverage(
    forecasts: DataFrame, actuals: DataFrame, horizon: int = 28, active_days: int = 28
) -> DataFrame:
    """Classify forecasts by vintage and series as complete, partial, missing or unexpected.

    A forecast is expected for a series with a row in the ``active_days`` before the cutoff.
    """
    keys = ["cutoff", "unique_id"]
    recent_actuals = _actuals_before_cutoffs(
        actuals, distinct_cutoffs(forecasts), active_days
    )
    active_series = recent_actuals.select(*keys, lit(True).alias("active")).distinct()
    counts = forecasts.distinct().groupBy(*keys)
    counts = counts.agg(
        expr("count(y_hat) n_values"), expr("count_if(y_hat IS NULL) n_nulls")
    )
    status = (
        when(isnull("active"), "unexpected")
        .when(col("n_values") == 0, "missing")
        .when(col("n_values") == horizon, "complete")
        .otherwise("partial")
    )
    joined = counts.join(active_series, keys, "full").fillna(0)
    return joined.select(*keys, "n_values", "n_nulls", status.alias("status"))


def revisions(forecasts: DataFrame) -> DataFrame:
    """Summarize changes from the previous forecast for each date, by series and vintage."""
    valid_forecasts = forecasts.filter("y_hat IS NOT NULL").distinct()
    prev_y_hat = lag("y_hat").over(
        Window.partitionBy("unique_id", "ds").orderBy("cutoff")
    )
    return (
        valid_forecasts.withColumn("revision", col("y_hat") - prev_y_hat)
        .filter("revision IS NOT NULL")
        .groupBy("unique_id", "cutoff")
        .agg(
            expr("count(*) AS n_days"),
            expr("count_if(revision > 0) AS n_up"),
            expr("count_if(revision < 0) AS n_down"),
            expr("avg(abs(revision)) AS mean_abs_revision"),
            expr("max(abs(revision)) AS max_abs_revision"),
        )
    )


def _actuals_before_cutoffs(
    actuals: DataFrame, cutoffs: Sequence[datetime.date], n_days: int
) -> DataFrame:
    """Pair each of the sorted ``cutoffs`` with the distinct actuals in the preceding ``n_days``."""
    lookback = datetime.timedelta(n_days)

    def get_cutoffs_after(day: datetime.date) -> Sequence[datetime.date]:
        return cutoffs[
            bisect_right(cutoffs, day) : bisect_right(cutoffs, day + lookback)
        ]

    bounds = (
        TimeBounds(cutoffs[0] - lookback, cutoffs[-1])
        if cutoffs
        else TimeBounds(None, None)
    )
    matches = lookup_by_day(col("ds"), *bounds, get_cutoffs_after, "array<date>")
    return (
        filter_time_range(actuals, bounds)
        .distinct()
        .withColumn("cutoff", explode(matches))
    )
