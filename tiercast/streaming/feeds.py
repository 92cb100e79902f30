"""Streaming jobs, built from the same operators as their batch counterparts.

Each starts its queries on a ``StreamJob``. No watermark is used, because rows and duplicates may
arrive arbitrarily late. Final tables are independent of arrival order and micro-batch boundaries.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, inline, struct

from tiercast.operators import corrections, sales, scans
from tiercast.operators.forecast import ForecastSettings, forecast_paths, explode_paths
from tiercast.operators.hierarchy import Hierarchy
from tiercast.operators.metrics import error_aggregates
from tiercast.sources.keyed_table import KeyedTable
from tiercast.sources.retail import RetailInputs
from tiercast.streaming.job import StreamJob

# Output names within a job's directory.
TABLE = "table"
QUARANTINE = "quarantine"

STREAMING_MODELS = ("Naive", "SeasonalNaive")

# Number of days of a series' forecasts and actuals grouped into one state row.
SPAN_DAYS = 28


def append_priced_sales(
    job: StreamJob, wide: DataFrame, prices: DataFrame, calendar: DataFrame
) -> str:
    """Price, unpivot and append incoming wide-format sales rows, and return the output path."""
    days = sales.sales_days(wide, calendar)
    priced = sales.priced_series(wide, prices, days)
    return job.append(sales.explode_priced_series(priced, days, "unique_id"), TABLE)


def maintain_daily_units(job: StreamJob, feed: DataFrame) -> KeyedTable:
    """Upsert unit and scan counts per item, store and sale date, and quarantine invalid scans."""
    job.upsert(feed, QUARANTINE, ["scan_id"], reduce=scans.skipped_scans)
    daily_units = scans.daily_units(scans.counted_scans(feed))
    return job.upsert(daily_units, TABLE, [*sales.ITEM_STORE_KEYS, "ds"])


def maintain_node_revenue(
    job: StreamJob, feed: DataFrame, inputs: RetailInputs, hierarchy: Hierarchy
) -> KeyedTable:
    """Incrementally update daily revenue for every hierarchy node.

    New scans are aggregated per item, store and day before they are priced and rolled up. Each
    micro-batch reads prices and existing revenue only for the dates it affects. Prices and
    attributes are fixed at job start.
    """
    keys = ["unique_id", "ds"]
    lookups = scans.ScanLookups.prepare(*inputs)

    def accumulate_revenue(daily_units: DataFrame) -> DataFrame:
        table = job.tables[TABLE]
        date_filter = scans.is_on_days_of(daily_units)
        revenue = scans.scanned_node_revenue(
            daily_units, date_filter, lookups, hierarchy
        )
        if table.version() is None:
            return revenue
        existing = table.read().filter(date_filter).selectExpr(*keys, "y AS so_far")
        total = expr("y + coalesce(so_far, 0D)")
        return (
            revenue.join(existing, keys, "left").withColumn("y", total).drop("so_far")
        )

    new_scans = scans.counted_scans(feed)
    return job.upsert(
        new_scans,
        TABLE,
        keys,
        reduce=scans.daily_units,
        finish=accumulate_revenue,
        partition_by=["ds"],
    )


def maintain_latest_corrections(
    job: StreamJob, feed: DataFrame, wide: DataFrame, calendar: DataFrame
) -> KeyedTable:
    """Upsert the latest correction per series and day, and quarantine invalid corrections."""
    filter_invalid = partial(
        corrections.invalid_corrections, sales=wide, calendar=calendar
    )
    filter_valid = partial(
        corrections.filter_valid_corrections, sales=wide, calendar=calendar
    )
    job.upsert(feed, QUARANTINE, ["correction_id"], finish=filter_invalid)
    return job.upsert(
        corrections.latest_corrections(feed), TABLE, ["id", "d"], finish=filter_valid
    )


def maintain_forecasts(
    job: StreamJob, actuals: DataFrame, settings: ForecastSettings
) -> KeyedTable:
    """Refresh each daily series' baseline forecast whenever new or late actuals arrive for it."""
    if settings.model not in STREAMING_MODELS or settings.freq != "D":
        raise ValueError(f"Streams take daily forecasts by one of {STREAMING_MODELS}")
    forecasts = explode_paths(forecast_paths(actuals, settings), settings.freq)
    return job.upsert(
        forecasts.select("unique_id", "ds", "y_hat", "model"), TABLE, ["unique_id"]
    )


def maintain_accuracy(
    job: StreamJob, forecasts: DataFrame, actuals: DataFrame
) -> KeyedTable:
    """Upsert accuracy metrics per series and vintage, whether forecasts or actuals arrive first.

    A stream-stream join would keep one state row per input row. Instead, one state row holds a
    series' forecasts and actuals for a span of days. The forecast horizon is unbounded: a vintage's
    row stores per-span error sums in ``spans``, and its metrics are computed from their totals.
    """
    keys = ["unique_id", "cutoff"]
    span_expr = f"floor(unix_date(ds) / {SPAN_DAYS}) AS span"
    predicted = forecasts.filter("y_hat IS NOT NULL")
    predicted = predicted.selectExpr(
        "unique_id", span_expr, "(cutoff, ds, y_hat) AS forecast"
    )
    observed = actuals.filter("y IS NOT NULL").selectExpr(
        "unique_id", span_expr, "(ds, y) AS actual"
    )
    spans = (
        predicted.unionByName(observed, allowMissingColumns=True)
        .groupBy("unique_id", "span")
        .agg(
            expr("collect_set(forecast) AS forecasts"),
            expr("map_from_entries(collect_set(actual)) AS actuals"),
        )
    )

    def sum_errors(updated_spans: DataFrame) -> DataFrame:
        pairs = updated_spans.selectExpr("*", "inline(forecasts)").withColumn(
            "y", expr("actuals[ds]")
        )
        agg_exprs = error_aggregates(
            "n_pairs", "abs_error", "squared_error", "abs_actual"
        )
        by_span = pairs.filter("y IS NOT NULL").groupBy(*keys, "span")
        return by_span.agg(F.max("ds").alias("last_ds"), *agg_exprs)

    def recompute_metrics(error_sums: DataFrame) -> DataFrame:
        table = job.tables[TABLE]
        if table.version() is not None:
            existing = (
                table.read()
                .join(error_sums, keys, "left_semi")
                .select(*keys, inline("spans"))
            )
            error_sums = error_sums.unionByName(
                existing.join(error_sums, [*keys, "span"], "left_anti")
            )
        return error_sums.groupBy(*keys).agg(
            expr("sum(n_pairs) AS n_pairs"),
            expr("max(last_ds) AS last_ds"),
            expr("sum(abs_error) / sum(n_pairs) AS mae"),
            expr("sqrt(sum(squared_error) / sum(n_pairs)) AS rmse"),
            expr("try_divide(sum(abs_error), sum(abs_actual)) AS wape"),
            collect_list(struct(*error_sums.drop(*keys).columns)).alias("spans"),
        )

    return job.upsert(spans, TABLE, keys, reduce=sum_errors, finish=recompute_metrics)
