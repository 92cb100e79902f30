"""From wide unit sales, weekly prices and a calendar to priced daily rows.

Everything that needs a shuffle happens while a series is still one row of arrays. The long table,
a thousand times as many rows, is produced last and never shuffled.
"""

import datetime
import re
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_position,
    array_repeat,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    expr,
    flatten,
    get,
    lit,
    posexplode,
    transform,
)

from tiercast.functions.identifiers import (
    ATTRIBUTES,
    day_index,
    coalesce_unknown,
    series_id,
)
from tiercast.functions.literals import array_literal, time_literal
from tiercast.operators import blocks
from tiercast.operators.hierarchy import Hierarchy, aggregate_arrays, node_arrays
from tiercast.runtime import collect_bounded, materialize, get_task_count
from tiercast.sources.tables import require_columns

ID_COLUMNS = ("id", *ATTRIBUTES)
ITEM_STORE_KEYS = ("item_id", "store_id")
PRICE_KEYS = ("store_id", "item_id", "wm_yr_wk")
MAX_BROADCAST_SERIES = 100_000

_DAY_LABEL = re.compile(r"d_([0-9]+)")


class Day(NamedTuple):
    """A day column of the wide table; ``date`` and ``wm_yr_wk`` are None if it is not scheduled."""

    label: str
    i: int
    date: datetime.date | None
    wm_yr_wk: int | None


def sales_days(sales: DataFrame, calendar: DataFrame) -> list[Day]:
    """Check the wide table's layout, and look its day columns up in the calendar, in date order."""
    require_columns(sales, ID_COLUMNS, "sales")
    require_columns(calendar, ("d", "date", "wm_yr_wk"), "calendar")
    labels = {
        name: _DAY_LABEL.fullmatch(name)
        for name in sales.columns
        if name not in ID_COLUMNS
    }
    misnamed = [name for name, match in labels.items() if not match]
    if misnamed or not labels:
        raise ValueError(
            f"The sales table needs day columns named d_N, but has {misnamed}"
        )

    wanted = calendar.filter(array_contains(array_literal(labels, "string"), col("d")))
    wanted = wanted.select("d", col("date").cast("date"), "wm_yr_wk")
    rows = collect_bounded(wanted, len(labels), "calendar rows for the day columns")
    scheduled = {label: (date, week) for label, date, week in rows}
    days = [
        Day(d, int(match[1]), *scheduled.get(d, (None, None)))
        for d, match in labels.items()
    ]
    return sorted(days, key=lambda day: (day.date or datetime.date.min, day.i))


def series_table(sales: DataFrame) -> DataFrame:
    """Each series' ``unique_id`` and attributes."""
    return sales.select(series_id("id").alias("unique_id"), *ATTRIBUTES)


def normalize_calendar(calendar: DataFrame) -> DataFrame:
    """Key the calendar by day number ``i``, and drop the weekday name that ``wday`` repeats."""
    keyed = calendar.withColumns(
        {"i": day_index("d"), "date": col("date").cast("date")}
    )
    return keyed.drop("d", "weekday")


def cap_series(sales: DataFrame, max_series: int | None) -> DataFrame:
    """Keep the ``max_series`` whole series with the smallest ids; None or 0 keeps all."""
    if not max_series:
        return sales
    if max_series < 0:
        raise ValueError(f"The series cap must not be negative, but is {max_series}")
    kept = series_table(sales).orderBy("unique_id").limit(max_series)
    return sales.filter(series_id("id") <= lit(kept.agg(F.max("unique_id")).first()[0]))


def filter_prices_by_series(
    prices: DataFrame, series: DataFrame, max_series: int
) -> DataFrame:
    """The prices of ``series``, a table of at most ``max_series`` rows."""
    shelves = series.select(*ITEM_STORE_KEYS)
    if max_series <= MAX_BROADCAST_SERIES:
        shelves = broadcast(shelves)
    return prices.join(shelves, list(ITEM_STORE_KEYS), "left_semi")


def unit_series(sales: DataFrame, days: Sequence[Day]) -> DataFrame:
    """One row per series, with its ids, its attributes and an array of ``units`` over ``days``."""
    # Inside transform the array is interpreted, which spares compiling code for every column.
    units = expr(
        f"transform(array({', '.join(day.label for day in days)}), n -> bigint(n))"
    )
    return sales.select(
        series_id("id").alias("unique_id"), *ID_COLUMNS, units.alias("units")
    )


def priced_series(
    sales: DataFrame, prices: DataFrame, days: Sequence[Day], *, ordered: bool = False
) -> DataFrame:
    """``unit_series`` plus an array of each day's ``prices``, null where its week has none.

    The rows are spread evenly over tasks, and if ``ordered`` they come by ``unique_id``.
    """
    require_columns(prices, (*PRICE_KEYS, "sell_price"), "price")
    weeks = _week_spans(days)
    tasks = get_task_count(sales.sparkSession)
    keys = [day.wm_yr_wk for day in days if day.wm_yr_wk is not None]
    current = prices.filter(
        col("wm_yr_wk").between(min(keys, default=0), max(keys, default=0))
    )
    week_number = array_position(weeks["wm_yr_wk"], col("wm_yr_wk")).cast("int")
    weekly = blocks.pack(current, ITEM_STORE_KEYS, week_number, col("sell_price"))
    if sales.isStreaming:
        # Otherwise every micro-batch would pack the whole price table again.
        weekly = materialize(weekly, "prices")

    # Units that all fit in a byte cross the shuffles and sorts as bytes.
    are_small = "array_min(units) >= -128 AND array_max(units) <= 127"
    narrowed = {
        "units": expr(f"if({are_small}, NULL, units)"),
        "small_units": expr(f"if({are_small}, CAST(units AS array<tinyint>), NULL)"),
    }
    series = (
        unit_series(sales, days)
        .withColumns(narrowed)
        .repartition(tasks, *ITEM_STORE_KEYS)
    )
    # Prices compress so well that their file size would pass for a broadcastable table.
    series = series.join(weekly.hint("merge"), list(ITEM_STORE_KEYS), "left")
    if ordered:
        series = series.repartitionByRange(tasks, "unique_id").sortWithinPartitions(
            "unique_id"
        )

    def repeated(week: Column) -> Column:
        return array_repeat(get("values", week.number - col("start")), week.n_days)

    daily = flatten(transform(weeks, repeated))
    restored = {"units": coalesce("units", "small_units"), "prices": daily}
    return series.withColumns(restored).drop("small_units", "start", "values")


def day_field(
    days: Sequence[Day], field: str, position: Column | str = "position"
) -> Column:
    """The ``i``, ``date`` or ``wm_yr_wk`` of the day at an array position."""
    values = [getattr(day, field) for day in days]
    return get(array_literal(values, "date" if field == "date" else "bigint"), position)


def explode_priced_series(
    priced: DataFrame, days: Sequence[Day], *columns: Column | str
) -> DataFrame:
    """One row per series and day, in the order of ``priced`` and then by date."""
    cell = posexplode(arrays_zip("units", "prices")).alias("position", "cell")
    return priced.select("*", cell).select(
        *columns,
        day_field(days, "i").alias("i"),
        day_field(days, "date").alias("date"),
        expr("cell.units AS unit_sales"),
        expr("cell.prices AS sell_price"),
        expr("cell.units * cell.prices AS dollar_sales"),
    )


def long_sales(sales: DataFrame, prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every cell with its calendar columns, price and revenue, ordered by series and date."""
    days = sales_days(sales, calendar)
    priced = priced_series(sales, prices, days, ordered=True)
    cells = explode_priced_series(priced, days, "unique_id").drop("date")

    # At most one row per day column, as sales_days has checked. A broadcast keeps the row order.
    labels = array_literal((day.label for day in days), "string")
    schedule = normalize_calendar(calendar.filter(array_contains(labels, col("d"))))
    calendar_columns = [name for name in schedule.columns if name != "i"]
    return cells.join(broadcast(schedule), "i", "left").select(
        "unique_id", "i", "unit_sales", *calendar_columns, "sell_price", "dollar_sales"
    )


def revenue_panel(long_table: DataFrame) -> DataFrame:
    """Priced cells as a panel whose target is revenue."""
    return long_table.selectExpr("unique_id", "date AS ds", "dollar_sales AS y")


def node_revenue(
    sales: DataFrame, prices: DataFrame, days: Sequence[Day], hierarchy: Hierarchy
) -> DataFrame:
    """Every node's revenue on ``days``, straight from the raw tables."""
    nodes = aggregate_arrays(
        priced_series(sales, prices, days), hierarchy, _daily_revenue()
    )
    return nodes.select("unique_id", "level", day_field(days, "date").alias("ds"), "y")


def node_histories(
    sales: DataFrame,
    prices: DataFrame,
    days: Sequence[Day],
    hierarchy: Hierarchy,
    n_partitions: int | None = None,
) -> DataFrame:
    """``node_revenue`` as one row per node, with its daily ``values`` up to the date ``ds``."""
    dates = [day.date for day in days]
    if None in dates or (dates[-1] - dates[0]).days != len(dates) - 1:
        raise ValueError("The day columns must be consecutive days of the calendar")
    priced = priced_series(sales, prices, days)
    nodes = node_arrays(priced, hierarchy, _daily_revenue(), n_partitions)
    return nodes.withColumn("ds", time_literal(dates[-1], "date"))


def level_revenue(
    sales: DataFrame, prices: DataFrame, calendar: DataFrame, level: Sequence[str]
) -> DataFrame:
    """Daily revenue by the attributes of a single level."""
    days = sales_days(sales, calendar)
    priced = priced_series(sales, prices, days)
    folded = blocks.split(
        priced, [*map(coalesce_unknown, level)], "position", _daily_revenue()
    )
    summed = folded.groupBy(*level, "position").agg(*blocks.sum_slots())
    rows = blocks.from_blocks(summed, level, "position", "y")
    return rows.select(*level, day_field(days, "date").alias("ds"), "y")


def weekly_node_units(
    sales: DataFrame, calendar: DataFrame, hierarchy: Hierarchy
) -> DataFrame:
    """Units per node and retail week, with the week's first date and its number of day columns."""
    days = [day for day in sales_days(sales, calendar) if day.wm_yr_wk is not None]
    weeks = _week_spans(days)

    def week_total(week: Column) -> Column:
        units = array_compact(F.slice("units", week.first_day, week.n_days))
        return aggregate(units, lit(0).cast("long"), lambda total, n: total + n)

    series = unit_series(sales, days).repartition(
        get_task_count(sales.sparkSession), *ITEM_STORE_KEYS
    )
    nodes = aggregate_arrays(series, hierarchy, transform(weeks, week_total))
    return nodes.withColumn("week", get(weeks, "position")).selectExpr(
        "unique_id", "week.wm_yr_wk", "level", "week.ds", "week.n_days", "y AS units"
    )


def deduplicate_prices(prices: DataFrame) -> DataFrame:
    """One ``sell_price`` per store, item and week."""
    return prices.groupBy(*PRICE_KEYS).agg(F.max("sell_price").alias("sell_price"))


def with_week_price(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the ``sell_price`` of each row's store, item and week; prices never carry forward."""
    return rows.join(deduplicate_prices(prices), list(PRICE_KEYS), "left")


def _week_spans(days: Sequence[Day]) -> Column:
    """The runs of ``days`` that share a retail week. ``number`` and ``first_day`` count from 1."""
    weeks, numbers, first_day = [], {}, 1
    for key, members in groupby(days, key=lambda day: day.wm_yr_wk):
        dates = [day.date for day in members]
        week = {
            "wm_yr_wk": key,
            "number": numbers.setdefault(key, len(weeks) + 1),
            "ds": dates[0],
        }
        weeks.append(week | {"first_day": first_day, "n_days": len(dates)})
        first_day += len(dates)
    fields = "wm_yr_wk: bigint, number: int, ds: date, first_day: int, n_days: int"
    return array_literal(weeks, f"struct<{fields}>")


def _daily_revenue() -> Column:
    return expr("zip_with(units, prices, (n, price) -> coalesce(n * price, 0D))")
