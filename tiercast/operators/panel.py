"""Clean, gap-fill and resample panels.

Rows with the same series and timestamp are treated as duplicates and counted once.
"""

import datetime
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    isnan,
    isnull,
    lag,
    least,
    lit,
    nanvl,
    posexplode,
    sequence,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import DateType

from tiercast.functions.frequency import CalendarFrequency, Frequency
from tiercast.functions.literals import time_literal
from tiercast.operators import blocks, strands
from tiercast.runtime import materialize, get_task_count


class TimeBounds(NamedTuple):
    """The earliest and latest timestamps in a table; both are None if it is empty."""

    first: datetime.date | None
    last: datetime.date | None


def time_bounds(df: DataFrame, column: str = "ds") -> TimeBounds:
    """Collect a table's time bounds, so that filters built from them can skip whole files."""
    return TimeBounds(*df.agg(F.min(column), F.max(column)).first())


def filter_time_range(
    df: DataFrame, bounds: TimeBounds, column: str = "ds"
) -> DataFrame:
    """Return the rows whose timestamp is within ``bounds``, inclusive."""
    start, end = (time_literal(bound, df.schema[column].dataType) for bound in bounds)
    return df.filter(col(column).between(start, end))


def filter_series(panel: DataFrame, series_ids: DataFrame) -> DataFrame:
    """Filter a clustered, null-free daily panel to ``series_ids``, preserving its clustering."""
    packed = strands.pack_daily_rows(panel, ["unique_id"], col("y"))
    matched = packed.join(series_ids, "unique_id", "left_semi")
    return strands.unpack_to_daily_rows(matched, "y").select("unique_id", "ds", "y")


def filter_series_days(panel: DataFrame, series_days: DataFrame) -> DataFrame:
    """Filter a clustered, null-free daily panel to the (series, date) pairs in ``series_days``."""
    days = series_days.groupBy("unique_id").agg(collect_set("ds").alias("days"))
    packed = strands.pack_daily_rows(panel, ["unique_id"], col("y"))
    rows = strands.unpack_to_daily_rows(
        packed.join(days.hint("merge"), "unique_id"), "y"
    )
    return rows.filter("array_contains(days, ds)").select("unique_id", "ds", "y")


def deduplicate_panel(panel: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Deduplicate the panel, partition it by series and sort each series by time.

    Downstream windows and aggregations by series need no further shuffle.
    """
    return _blocks_to_panel(
        _panel_to_blocks(panel, n_partitions).sortWithinPartitions("unique_id", "ds"),
        "y",
    )


def row_changes(panel: DataFrame, *, clustered: bool = False) -> DataFrame:
    """Compute each deduplicated series' first differences as ``change``; null if either y is null.

    A date-indexed panel that is ``clustered`` by series is shuffled in packed form (``strands``).
    """
    has_dates = isinstance(panel.schema["ds"].dataType, DateType)
    if has_dates and clustered:
        dated = panel.filter("ds IS NOT NULL")
        packed = strands.pack_daily_rows(
            dated, ["unique_id"], coalesce("y", lit(math.nan))
        )
        diffs = strands.unpack_to_daily_rows(
            strands.gather(packed, ["unique_id"]), "change", strands.changes
        )
        return diffs.selectExpr(
            "unique_id", "ds", "if(isnan(change), NULL, change) AS change"
        )
    if has_dates:
        return _blocks_to_panel(
            blocks.difference(_panel_to_blocks(panel), ["unique_id"], "ds"), "change"
        )
    prev_y = lag("y").over(Window.partitionBy("unique_id").orderBy("ds"))
    return deduplicate_panel(panel).select(
        "unique_id", "ds", (col("y") - prev_y).alias("change")
    )


def change_totals(panel: DataFrame) -> DataFrame:
    """Aggregate ``row_changes`` per series for a clustered, date-indexed panel.

    The count ``n`` and the sums ``absolute`` and ``squared`` are pre-aggregated map-side. A series'
    rows are shuffled only if its runs overlap in time.
    """
    dated = panel.filter("ds IS NOT NULL")
    value = coalesce("y", lit(math.nan))
    window = Window.partitionBy("unique_id").orderBy("first")
    boundary_diff = nanvl(
        F.abs(col("opening") - lag("closing").over(window)), lit(None)
    )
    overlaps = col("first") <= lag("last").over(window)
    totals = (
        strands.summarize_runs(dated, ["unique_id"], unix_date("ds"), value)
        .withColumns({"jump": boundary_diff, "overlaps": overlaps})
        .groupBy("unique_id")
        .agg(
            expr("sum(n) + count(jump) AS n"),
            expr("sum(absolute + coalesce(jump, 0D)) AS absolute"),
            expr("sum(squared + coalesce(jump * jump, 0D)) AS squared"),
            (count_if("overlaps") > 0).alias("tangled"),
        )
    )
    totals = materialize(totals, "changes")
    valid_totals = totals.filter("NOT tangled").drop("tangled")
    overlap_ids = totals.filter("tangled").selectExpr("unique_id AS tangled_id")
    if overlap_ids.isEmpty():
        return valid_totals
    diffs = row_changes(
        dated.join(overlap_ids, expr("unique_id <=> tangled_id"), "left_semi")
    )
    aggs = (
        "count(change) AS n",
        "sum(abs(change)) AS absolute",
        "sum(change * change) AS squared",
    )
    return valid_totals.unionByName(diffs.groupBy("unique_id").agg(*map(expr, aggs)))


def fill_gaps(
    panel: DataFrame,
    freq: str = "D",
    *,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
    keys: Sequence[str] = ("unique_id",),
    value: str = "y",
) -> DataFrame:
    """Return one row per series and period, with missing values set to 0 and flagged ``filled``.

    Each series covers its own time range, extended to ``start`` and ``end`` if provided. A series
    must have at most one distinct timestamp per period.
    """
    frequency = Frequency.parse(freq)
    time_type = panel.schema["ds"].dataType
    series = blocks.pack(
        panel, keys, frequency.period(col("ds")), col(value), keep_max=["ds"]
    )

    last_observed = frequency.period(col("ds"))
    first_period = least("start", frequency.period(time_literal(start, time_type)))
    last_period = greatest(
        last_observed, frequency.period(time_literal(end, time_type))
    )
    padded = concat(
        array_repeat(lit(None), col("start") - first_period),
        "values",
        array_repeat(lit(None), last_period - last_observed),
    )
    exploded = series.withColumn("_steps", first_period - last_observed).select(
        *keys, "ds", "_steps", posexplode(padded).alias("_position", value)
    )
    return exploded.select(
        *keys,
        frequency.after(col("ds"), expr("_steps + _position"))
        .cast(time_type)
        .alias("ds"),
        coalesce(value, lit(0)).alias(value),
        isnull(value).alias("filled"),
    )


def resample(panel: DataFrame, freq: str) -> DataFrame:
    """Sum a daily panel into weeks, months, quarters or years, including empty periods.

    ``n_days`` counts the period's non-null days, and ``complete`` indicates whether the period
    falls entirely within the series' date range.
    """
    frequency = Frequency.parse(freq)
    if not isinstance(frequency, CalendarFrequency) or frequency.multiple != 1:
        raise ValueError(
            f"Cannot resample to {freq!r}; use weeks, months, quarters or years"
        )
    series = blocks.pack(
        panel, ["unique_id"], unix_date("ds"), col("y"), keep_max=["ds"]
    )
    series = series.selectExpr(
        "unique_id", "values", "date_from_unix_date(start) first", "ds last"
    )

    first_label = frequency.label(col("first"))
    last_step = frequency.period(frequency.label(col("last"))) - frequency.period(
        first_label
    )
    periods = series.withColumn("step", explode(sequence(lit(0), last_step)))
    start, end = frequency.days_of(col("ds"))
    period_values = (
        "slice(values, greatest(opens, 0) + 1, closes + 1 - greatest(opens, 0))"
    )
    periods = (
        periods.withColumn("ds", frequency.after(first_label, col("step")))
        .withColumns(
            {"opens": datediff(start, "first"), "closes": datediff(end, "first")}
        )
        .withColumn("days", expr(period_values))
    )
    return periods.selectExpr(
        "unique_id",
        "ds",
        "aggregate(days, 0D, (total, y) -> total + coalesce(y, 0D)) AS y",
        "size(array_compact(days)) AS n_days",
        "opens >= 0 AND closes < size(values) AS complete",
    )


def future_dates(panel: DataFrame, horizon: int, freqs: Sequence[str]) -> DataFrame:
    """Generate the next ``horizon`` timestamps per frequency after each series' last row."""
    if horizon < 1:
        raise ValueError(f"The horizon must be at least 1, not {horizon}")
    time_type = panel.schema["ds"].dataType
    last_ds = col("last_ds")
    step = col("step")
    points = [
        struct(
            lit(freq).alias("freq"),
            step,
            Frequency.parse(freq).after(last_ds, step).cast(time_type).alias("ds"),
        )
        for freq in dict.fromkeys(freqs)
    ]
    last_dates = panel.groupBy("unique_id").agg(F.max("ds").alias("last_ds"))
    steps = last_dates.withColumn("step", explode(sequence(lit(1), lit(horizon))))
    return steps.select("unique_id", inline(array(*points)))


def _panel_to_blocks(panel: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Pack into blocks partitioned by series. Null y becomes NaN, as an empty slot means no row."""
    packed = blocks.to_blocks(panel, ["unique_id"], "ds", coalesce("y", lit(math.nan)))
    return packed.repartition(
        n_partitions or get_task_count(panel.sparkSession), "unique_id"
    )


def _blocks_to_panel(packed: DataFrame, value_col: str) -> DataFrame:
    rows = blocks.from_blocks(packed, ["unique_id"], "ds", value_col)
    return rows.withColumn(value_col, when(~isnan(value_col), col(value_col)))
