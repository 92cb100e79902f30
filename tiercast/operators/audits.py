"""Data quality checks to run on the inputs before launching expensive jobs."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    expr,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
)

from tiercast.functions.identifiers import ATTRIBUTES
from tiercast.functions.literals import time_literal
from tiercast.operators.panel import time_bounds
from tiercast.operators.sales import explode_priced_series, priced_series, sales_days

_DAY_COUNT_CONDITIONS = {
    "n_days": "true",
    "null_days": "y IS NULL",
    "zero_days": "y = 0",
    "negative_days": "y < 0",
}


def audit_sales(sales: DataFrame, prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Report null attributes, null cells, negative sales and unpriced sales for each wide row."""
    days = sales_days(sales, calendar)
    null_count = expr(" + ".join(f"int({name} IS NULL)" for name in ATTRIBUTES))
    priced = priced_series(sales, prices, days).withColumn(
        "null_attributes", null_count
    )
    is_unpriced = "unit_sales != 0 AND sell_price IS NULL"
    return (
        explode_priced_series(priced, days, "id", "null_attributes")
        .groupBy("id", "null_attributes")
        .agg(
            expr("count_if(unit_sales IS NULL) AS null_cells"),
            expr("count_if(unit_sales < 0) AS negative_cells"),
            expr("min(if(unit_sales > 0, date, NULL)) AS first_sale"),
            expr("max(if(unit_sales > 0, date, NULL)) AS last_sale"),
            expr(f"count_if({is_unpriced}) AS unpriced_days"),
            expr(f"sum(if({is_unpriced}, unit_sales, 0)) AS unpriced_units"),
        )
    )


def audit_panel(panel: DataFrame, series: DataFrame) -> DataFrame:
    """Report the date range, gaps, duplicates and staleness of each series.

    Covers every series that appears in either the daily panel or its series table.
    """
    # Count distinct days with 64-day bitmaps, so duplicate rows do not affect the counts.
    day_bit = "shiftleft(1L, pmod(unix_date(ds), 64))"
    bitmaps = panel.groupBy("unique_id", expr("shiftright(unix_date(ds), 6)")).agg(
        expr("min(ds) AS first_ds"),
        expr("max(ds) AS last_ds"),
        expr("count(*) AS n_rows"),
        *(
            expr(f"bit_or(if({condition}, {day_bit}, 0L)) AS {name}")
            for name, condition in _DAY_COUNT_CONDITIONS.items()
        ),
    )
    series_stats = bitmaps.groupBy("unique_id").agg(
        expr("min(first_ds) AS first_ds"),
        expr("max(last_ds) AS last_ds"),
        expr("sum(n_rows) AS n_rows"),
        *(expr(f"sum(bit_count({name})) AS {name}") for name in _DAY_COUNT_CONDITIONS),
    )
    listed_ids = series.select("unique_id", lit(True).alias("listed"))
    report = series_stats.join(listed_ids, "unique_id", "full").fillna(0).fillna(False)
    return report.select(
        "unique_id",
        "listed",
        "first_ds",
        "last_ds",
        "n_days",
        expr("n_rows - n_days AS repeated_rows"),
        expr("coalesce(datediff(last_ds, first_ds) + 1 - n_days, 0) AS missing_days"),
        "null_days",
        "zero_days",
        "negative_days",
        datediff(time_literal(time_bounds(panel).last, "date"), "last_ds").alias(
            "stale_days"
        ),
    )


def audit_nesting(series: DataFrame, dimensions: Sequence[Sequence[str]]) -> DataFrame:
    """Find attribute values that have multiple parents or a null parent."""
    edges = [
        struct(lit(c).alias("attribute"), col(c).alias("child"), col(p).alias("parent"))
        for dimension in dimensions
        for p, c in pairwise(dimension)
    ]
    return (
        series.select(inline(array(*edges)))
        .filter("child IS NOT NULL")
        .groupBy("attribute", "child")
        .agg(
            sort_array(collect_set("parent")).alias("parents"),
            count("*").alias("n_series"),
            count_if(isnull("parent")).alias("null_parents"),
        )
        .filter("size(parents) > 1 OR null_parents > 0")
    )
