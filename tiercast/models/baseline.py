"""Baseline models with no fitted weights, using only built-in Spark expressions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, expr

from tiercast.models.training import TrainingSet

CROSTON_WEIGHT = 0.1

# Above this length, one aggregate per seasonal position exceeds Spark's codegen limits.
MAX_AGGREGATED_SEASON = 24


def naive(training: TrainingSet) -> DataFrame:
    """Repeat each series' last value."""
    series = training.observations.groupBy(*training.keys).agg(
        expr("max(ds) AS last_ds"),
        expr("coalesce(max_by(y, period), 0D) AS last_value"),
    )
    return training.result(series, training.repeat_last())


def seasonal_naive(training: TrainingSet) -> DataFrame:
    """Repeat each series' last season, if it has a full season of history.

    The only state is the latest row per seasonal position. It is unaffected by duplicates and
    row order, so the same aggregation also works on streaming input.
    """
    m = training.season_length
    steps = f"sequence(0, {training.horizon - 1})"
    if m > MAX_AGGREGATED_SEASON and not training.observations.isStreaming:
        path = (
            f"if(n >= {m}, transform({steps}, k -> history[n - {m} + k % {m}]), NULL)"
        )
        return training.result(training.histories(), expr(path))

    slot_periods = [f"if(slot = {slot}, period, NULL)" for slot in range(m)]
    periods = ", ".join(f"max({period})" for period in slot_periods)
    values = ", ".join(f"max_by(y, {period})" for period in slot_periods)
    series = (
        training.observations.withColumn("slot", expr(f"pmod(period, {m})"))
        .groupBy(*training.keys)
        .agg(
            expr("max(ds) AS last_ds"),
            expr("coalesce(max_by(y, period), 0D) AS last_value"),
            expr("min(period) AS first"),
            expr("max(period) AS last"),
            expr(f"array({periods}) AS periods"),
            expr(f"array({values}) AS values"),
        )
    )
    source_periods = f"transform({steps}, k -> last - {m} + 1 + k % {m})"
    value = f"coalesce(if(periods[pmod(p, {m})] = p, values[pmod(p, {m})], NULL), 0D)"
    path = (
        f"if(last - first + 1 >= {m}, transform({source_periods}, p -> {value}), NULL)"
    )
    return training.result(series, expr(path))


def croston(training: TrainingSet) -> DataFrame:
    """Forecast with Croston's method (1972): smoothed demand size divided by smoothed interval."""

    def ewma_sql(values: str) -> str:
        update = f"(state, value) -> state + {CROSTON_WEIGHT}D * (value - state)"
        return f"aggregate({values}, double(get({values}, 0)), {update})"

    sale_days = "array_compact(transform(history, (y, k) -> if(y > 0, k + 1, NULL)))"
    intervals = (
        "transform(sale_days, (day, k) -> day - coalesce(get(sale_days, k - 1), 0))"
    )
    series = (
        training.histories()
        .withColumn("sale_days", expr(sale_days))
        .selectExpr(
            "*", "filter(history, y -> y > 0) AS sizes", f"{intervals} AS waits"
        )
        .selectExpr(
            "*",
            f"{ewma_sql('sizes')} AS sale_size",
            f"{ewma_sql('waits')} AS sale_wait",
        )
    )
    path = array_repeat(expr("coalesce(sale_size / sale_wait, 0D)"), training.horizon)
    n_sales = expr("bigint(size(sizes)) AS n_sales")
    return training.result(series, path, n_sales, "sale_size", "sale_wait")
