"""Corrections to daily unit sales: validation, deduplication and revenue impact."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    expr,
    get,
    isnull,
    lit,
    when,
)

from tiercast.functions.identifiers import ATTRIBUTES
from tiercast.functions.literals import array_literal
from tiercast.operators.calendar import calendar_lookup
from tiercast.operators.deduplicate import latest_per_key
from tiercast.operators.hierarchy import Hierarchy, roll_up
from tiercast.operators.sales import sales_days, unit_series, with_week_price
from tiercast.operators.salting import join_dimensions

# When a cell has multiple corrections, keep the one that sorts last by these columns.
PRECEDENCE_COLUMNS = ("received_at", "correction_id")


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each ``id`` and day label ``d``, without validating it."""
    projected = corrections.select(
        "id", "d", "unit_sales", "correction_id", "received_at"
    )
    return latest_per_key(projected, ["id", "d"], PRECEDENCE_COLUMNS)


def filter_valid_corrections(
    winners: DataFrame, sales: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Filter the output of ``latest_corrections`` to rows whose series and day exist."""
    in_calendar = winners.join(calendar_lookup(calendar, "d"), "d", "left_semi")
    return in_calendar.join(sales.select("id"), "id", "left_semi")


def invalid_corrections(
    corrections: DataFrame, sales: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return distinct invalid corrections with a ``fault``: ``unknown_id`` or ``unknown_day``."""
    known_ids = sales.select("id", lit(True).alias("_known_id"))
    known_days = calendar_lookup(calendar, "d", lit(True).alias("_known_day"))
    joined = join_dimensions(corrections, {"id": known_ids}, "left").join(
        known_days, "d", "left"
    )
    reason = when(isnull("_known_id"), "unknown_id").when(
        isnull("_known_day"), "unknown_day"
    )
    flagged = joined.select(*corrections.columns, reason.alias("fault"))
    return flagged.filter("fault IS NOT NULL").distinct()


def revenue_adjustments(
    corrections: DataFrame,
    sales: DataFrame,
    prices: DataFrame,
    calendar: DataFrame,
    hierarchy: Hierarchy,
) -> DataFrame:
    """Compute each node's daily revenue delta and corrected cell count from the latest corrections.

    Only corrected cells are priced and rolled up, so cost scales with the number of corrections.
    """
    days = sales_days(sales, calendar)
    date_lookup = calendar_lookup(
        calendar, "d", col("date").cast("date").alias("ds"), "wm_yr_wk"
    )
    latest = latest_corrections(corrections).join(date_lookup, "d")

    position = array_position(
        array_literal((day.label for day in days), "string"), col("d")
    )
    original_units = get("units", (position - 1).cast("int"))
    added_units = coalesce("unit_sales", lit(0)) - coalesce(original_units, lit(0))
    cells = unit_series(sales, days).join(latest.hint("merge"), "id")
    cells = cells.select(
        *ATTRIBUTES, "ds", "wm_yr_wk", added_units.alias("added_units")
    )

    adjustment = expr("coalesce(sum(added_units * sell_price), 0D) AS adjustment")
    n_cells = count("*").alias("n_cells")
    nodes = roll_up(
        with_week_price(cells, prices), hierarchy, ["ds"], n_cells, adjustment
    )
    return nodes.select("unique_id", "ds", "n_cells", "adjustment")
