"""Pooled regression across all retail series.

History is split into horizon-length windows. Like the holdout days, each training day is predicted
from data available before its window starts, plus its own price and calendar features.
Demand is multiplicative, so every effect is scaled by the series' recent level. The model stays
linear in its coefficients, and one pass over the daily rows yields its normal equations.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    explode,
    expr,
    lit,
    transform,
    try_divide,
    when,
)

from tiercast.functions.literals import array_literal
from tiercast.operators.calendar import MAX_CALENDAR_DAYS, calendar_lookup
from tiercast.operators.sales import (
    ITEM_STORE_KEYS,
    Day,
    day_field,
    normalize_calendar,
    priced_series,
    sales_days,
)
from tiercast.runtime import collect_bounded, materialize

MAX_CONDITION_PATTERNS = 100_000

# Lookback lengths, in windows, for the trailing means of units and prices.
UNIT_SPANS = {"recent": 1, "medium": 3, "long": 13}
PRICE_SPAN = 2

# Numeric regression terms. Each indicator condition adds another: the level if true, else 0.
_NUMERIC_TERMS = (
    "1D",
    "last_week",
    *UNIT_SPANS,
    "level * price_move",
    # This term is negligible except at extreme prices, giving them a separate coefficient.
    "level * pow(price_move, 5)",
    # Series without recent sales get separate intercepts to avoid biasing the shared one.
    "double(level = 0)",
    "double(level = 0 AND price IS NOT NULL)",
)


def forecast_holdout(
    sales: DataFrame, prices: DataFrame, calendar: DataFrame, horizon: int
) -> DataFrame:
    """Train on all non-null sales before the last ``horizon`` days, and forecast those days."""
    days = sales_days(sales, calendar)
    if not 0 < horizon < len(days):
        raise ValueError(f"Cannot hold out {horizon} of {len(days)} days")

    series = priced_series(sales, prices, days)
    windows = materialize(_window_features(series, len(days), horizon), "windows")
    calendar_df, n_events = _calendar_features(calendar)
    features = _daily_features(windows, days, calendar_df)
    conditions = _indicator_conditions(n_events)
    coefficients = _fit_weighted_least_squares(
        features.filter(f"stop < {len(days)} AND y IS NOT NULL"), conditions
    )

    terms = [
        *_NUMERIC_TERMS,
        *(f"if({condition}, level, 0D)" for condition in conditions),
    ]
    predictor = " + ".join(
        f"{value}D * {term}" for value, term in zip(coefficients, terms)
    )
    holdout = features.filter(f"stop = {len(days)}")
    return holdout.selectExpr(
        "unique_id", "date AS ds", "y", f"greatest({predictor}, 0D) AS y_hat"
    )


def _fit_weighted_least_squares(
    features: DataFrame, conditions: Sequence[str]
) -> np.ndarray:
    """Fit least squares with weights 1 / (1 + level), since count variance grows with the level.

    For rows that meet the same conditions, every term is zero or one of a few variables. Spark can
    therefore sum just their cross products per condition pattern, avoiding a wide feature vector.
    """
    variables = [*_NUMERIC_TERMS, "level", "y"]
    pattern = ", ".join(f"({condition}) IS TRUE" for condition in conditions)
    upper = np.triu_indices(len(variables))
    sums = (
        features.selectExpr(
            f"array({pattern}) AS pattern",
            "1 / (1 + level) AS weight",
            *(
                f"coalesce(double({variable}), 0D) AS x{k}"
                for k, variable in enumerate(variables)
            ),
        )
        .groupBy("pattern")
        .agg(*(expr(f"sum(weight * x{j} * x{k})") for j, k in zip(*upper)))
    )

    *numeric, level, target = np.eye(len(variables))
    moments = np.zeros((len(numeric) + len(conditions) + 1,) * 2)
    for flags, *products in collect_bounded(sums, MAX_CONDITION_PATTERNS, "patterns"):
        gram = np.zeros((len(variables),) * 2)
        gram[upper] = gram.T[upper] = products
        interactions = [level * flag for flag in flags]
        to_terms = np.array([*numeric, *interactions, target])
        moments += to_terms @ gram @ to_terms.T
    return np.linalg.lstsq(moments[:-1, :-1], moments[:-1, -1], rcond=1e-10)[0]


def _calendar_features(calendar: DataFrame) -> tuple[DataFrame, int]:
    """Return a daily lookup of event flags and SNAP states, and the number of event types."""
    types = array("event_type_1", "event_type_2").cast("array<string>")
    all_types = calendar.select(explode(types)).dropna().distinct()
    all_types = sorted(
        row[0]
        for row in collect_bounded(all_types, 2 * MAX_CALENDAR_DAYS, "event types")
    )
    events = transform(
        array_literal(all_types, "string"), lambda t: array_position(types, t) > 0
    )
    flags = [name for name in calendar.columns if name.startswith("snap_")]
    snap_states = [
        when(col(flag) == 1, flag.removeprefix("snap_").upper()) for flag in flags
    ]
    columns = (
        events.alias("events"),
        array(*snap_states).cast("array<string>").alias("paying"),
    )
    lookup = calendar_lookup(
        normalize_calendar(calendar), "i", "date", "wday", "month", *columns
    )
    return lookup, len(all_types)


def _indicator_conditions(n_events: int) -> list[str]:
    """Return the indicators' SQL predicates; ``delisted`` means no price in the entire window."""
    return [
        "price IS NULL",
        "delisted",
        "array_contains(paying, state_id)",
        *(f"wday = {wday}" for wday in range(2, 8)),
        *(f"month = {month}" for month in range(2, 13)),
        *(f"events[{k}]" for k in range(n_events)),
    ]


def _window_features(series: DataFrame, n_days: int, horizon: int) -> DataFrame:
    """Return one row per series and window, with its units, prices and trailing means."""
    sliced = series.withColumn(
        "stop", explode(array_literal(range(n_days, 0, -horizon), "int"))
    )
    sliced = sliced.withColumn(
        "start", expr(f"greatest(stop - {horizon}, 0)")
    ).withColumns(
        {
            name: expr(f"slice({name}, start + 1, stop - start)")
            for name in ("units", "prices")
        }
    )
    with_totals = sliced.selectExpr(
        "*",
        *_sum_and_count("slice(reverse(units), 1, 7)", "week"),
        *_sum_and_count("units", "units"),
        *_sum_and_count("prices", "prices"),
    )
    with_means = with_totals.withColumns(
        {
            "last_week": _trailing_mean("week", 1),
            **{
                name: _trailing_mean("units", span) for name, span in UNIT_SPANS.items()
            },
            "usual_price": _trailing_mean("prices", PRICE_SPAN),
        }
    )
    # A null mean falls back to the next longer lookback.
    names = ["last_week", *UNIT_SPANS]
    filled = {name: coalesce(*names[k:], lit(0.0)) for k, name in enumerate(names)}
    return with_means.withColumns(filled).selectExpr(
        *(
            "unique_id",
            "state_id",
            "start",
            "stop",
            "units",
            "prices",
            "usual_price",
            *names,
        ),
        "greatest((recent + medium) / 2, 0D) AS level",
        "array_max(prices) IS NULL AS delisted",
    )


def _sum_and_count(values: str, name: str) -> tuple[str, str]:
    total = f"aggregate({values}, 0D, (total, value) -> total + coalesce(value, 0))"
    return f"{total} AS {name}_sum", f"size(array_compact({values})) AS {name}_count"


def _trailing_mean(name: str, span: int) -> Column:
    """Return the mean over the preceding ``span`` windows, using ``_sum_and_count`` columns."""
    # Series are already partitioned by item and store, so this window needs no shuffle.
    frame = (
        Window.partitionBy(*ITEM_STORE_KEYS, "unique_id")
        .orderBy("stop")
        .rowsBetween(-span, -1)
    )
    return try_divide(
        F.sum(f"{name}_sum").over(frame), F.sum(f"{name}_count").over(frame)
    )


def _daily_features(
    windows: DataFrame, days: Sequence[Day], calendar_df: DataFrame
) -> DataFrame:
    """Explode windows into daily rows with every column the regression terms need.

    ``price_move`` ranges smoothly from -1 for a free item, through 0 at the usual price, towards 1.
    """
    price_change = (
        "try_divide(cell.prices - usual_price, abs(cell.prices) + abs(usual_price))"
    )
    daily_df = windows.selectExpr(
        "*", "posexplode(arrays_zip(units, prices)) AS (k, cell)"
    ).select(
        "*",
        day_field(days, "i", expr("start + k")).alias("i"),
        expr("cell.units AS y"),
        expr("cell.prices AS price"),
        expr(f"coalesce({price_change}, 0D) AS price_move"),
    )
    return daily_df.join(calendar_df, "i", "left")
