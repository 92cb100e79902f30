"""Expanding-window backtests. A *lag* is the number of trailing grid points held out."""

import datetime
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
)

from tiercast.functions.frequency import Frequency
from tiercast.functions.literals import array_literal, time_literal
from tiercast.operators import blocks
from tiercast.operators.metrics import error_aggregates


def check_lags(lags: Iterable[int]) -> list[int]:
    """Return the sorted, deduplicated lags. Raise if there are none or any is negative."""
    distinct_lags = sorted(set(lags))
    if not distinct_lags or distinct_lags[0] < 0:
        raise ValueError(
            f"Expected one or more lags of at least 0, but got {distinct_lags}"
        )
    return distinct_lags


def train_ends(
    panel: DataFrame, freqs: Sequence[str], lags: Iterable[int]
) -> DataFrame:
    """Compute one ``train_end`` per frequency and lag, shared by all series.

    Lag 0 ends at the panel's latest ``ds``, even if that is off the grid. A lag that reaches
    before the start of the grid gets a null ``train_end``.
    """
    first = col("first")
    last = col("last")
    lag = col("lag")
    fold_structs = []
    for freq in dict.fromkeys(freqs):
        frequency = Frequency.parse(freq)
        position = frequency.grid_size(first, last) - 1 - lag
        grid_point = frequency.grid_point(first, position).cast(
            panel.schema["ds"].dataType
        )
        train_end = when(lag == 0, last).when(position >= 0, grid_point)
        fold_structs.append(
            struct(lit(freq).alias("freq"), lag, train_end.alias("train_end"))
        )
    bounds = panel.agg(F.min("ds").alias("first"), F.max("ds").alias("last"))
    by_lag = bounds.withColumn("lag", explode(array_literal(check_lags(lags), "int")))
    return by_lag.select(inline(array(*fold_structs)))


def training_fold(panel: DataFrame, train_end: datetime.date | None) -> DataFrame:
    """Keep rows up to and including ``train_end`` and add it as a column. None yields no rows."""
    end_literal = time_literal(train_end, panel.schema["ds"].dataType)
    return panel.filter(col("ds") <= end_literal).withColumn("train_end", end_literal)


def training_folds(
    panel: DataFrame, freq: str, lags: Iterable[int]
) -> dict[int, DataFrame]:
    """Return the training folds, keyed by lag."""
    fold_ends = train_ends(panel, [freq], lags).collect()
    return {row.lag: training_fold(panel, row.train_end) for row in fold_ends}


def fold_sizes(
    panel: DataFrame, freqs: Sequence[str], lags: Iterable[int]
) -> DataFrame:
    """Return ``train_ends`` with each fold's distinct row count and series count.

    The panel is aggregated to counts per ``ds`` once, regardless of the number of folds.
    """
    folds = [row.asDict() for row in train_ends(panel, freqs, lags).collect()]
    time_type = panel.schema["ds"].dataType.simpleString()
    fold = inline(
        array_literal(folds, f"struct<freq: string, lag: int, train_end: {time_type}>")
    )

    presence = blocks.to_blocks(panel, ["unique_id"], "ds", lit(1))
    row_counts = blocks.from_blocks(
        presence.groupBy("ds").agg(*blocks.sum_slots()), [], "ds", "n_rows"
    )
    series_starts = panel.groupBy("unique_id").agg(F.min("ds").alias("ds"))
    series_starts = series_starts.groupBy("ds").agg(count("*").alias("n_starts"))
    counts = row_counts.unionByName(series_starts, allowMissingColumns=True)
    return (
        counts.select("*", fold)
        .groupBy("freq", "lag", "train_end")
        .agg(
            expr("coalesce(sum(if(ds <= train_end, n_rows, 0)), 0) AS train_rows"),
            expr("coalesce(sum(if(ds <= train_end, n_starts, 0)), 0) AS train_series"),
        )
    )


def rolling_origin_accuracy(
    nodes: DataFrame, lags: Iterable[int], horizon: int, season_length: int
) -> DataFrame:
    """Compute seasonal naive accuracy per lag and level from nodes' daily ``values`` up to ``ds``.

    All forecast origins are evaluated from the same array, so extra lags add no I/O. Lags that
    leave less than one season of training data are skipped.
    """
    origins = (
        nodes.withColumn("lag", explode(array_literal(check_lags(lags), "int")))
        .withColumn("n_train", size("values") - col("lag"))
        .filter(f"n_train >= {season_length}")
    )
    steps = origins.withColumn("step", explode(array_literal(range(horizon), "int")))
    predictions = steps.filter("step < lag").selectExpr(
        "lag",
        "level",
        "step",
        "date_sub(ds, lag) AS train_end",
        "values[n_train + step] AS y",
        f"values[n_train - {season_length} + step % {season_length}] AS y_hat",
    )
    return predictions.groupBy("lag", "level", "train_end").agg(
        expr("count_if(step = 0) AS n_nodes"), *error_aggregates("mae", "rmse", "wape")
    )
