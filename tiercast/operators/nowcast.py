"""Nowcast recent daily sales from a feed with late-arriving data.

Without correction, incomplete days look like a drop in sales and bias every forecast downward.
Two kinds of late data are handled:

- *Routine delays* affect every day. Long delays cannot be observed yet for recent days, so each
  delay is estimated only from days old enough to show it. This is the chain ladder method, or the
  product-limit estimator for right-truncated data (Lynden-Bell, 1971).
- An *outage* delays almost all of a day's rows. It is not representative of routine delays and
  leaves too few rows to extrapolate from, so the day is imputed from the preceding weeks.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    desc,
    expr,
    greatest,
    lit,
    product,
    size,
    struct,
    try_divide,
    when,
)

from tiercast.functions.arithmetic import array_median
from tiercast.functions.literals import time_literal

# A day counts as an outage when less than 1 / OUTAGE_RATIO of its expected rows have arrived.
OUTAGE_RATIO = 10
# Number of preceding weeks used to impute an outage day from the same weekday.
BASELINE_WEEKS = 4


def aggregate_store_arrivals(scans: DataFrame) -> DataFrame:
    """Aggregate ``n_rows`` and units ``y`` by store, sale date ``ds`` and date ``received_on``.

    Scans are deduplicated, and those with a null sale time or null units are dropped.
    """
    valid_scans = scans.filter("sold_at IS NOT NULL AND units IS NOT NULL").selectExpr(
        "scan_id",
        "store_id AS unique_id",
        "date(sold_at) AS ds",
        "date(received_at) AS received_on",
        "units",
    )
    grouped = valid_scans.distinct().groupBy("unique_id", "ds", "received_on")
    return grouped.agg(count("*").alias("n_rows"), expr("double(sum(units)) AS y"))


def nowcast_daily_sales(
    arrivals: DataFrame, as_of: datetime.date | None, grace_days: int = 14
) -> DataFrame:
    """Estimate each series' final daily sales from the data received by the end of ``as_of``.

    ``arrivals`` is the output of ``aggregate_store_arrivals``; later arrivals are ignored.
    ``n_rows`` and ``y`` are the totals received so far, and ``completeness`` is the fraction of a
    day's rows expected by its age. ``y_expected`` is ``y / completeness``, or null if completeness
    is 0. Days flagged ``is_outage`` use the median of the same weekday instead. After
    ``grace_days``, a day without rows is treated as a store closure. Empty days are returned only
    for outages, and rows received before their sale date have a delay of 0.

    Windows run over counts by day and delay, so their size does not depend on the scan volume.
    """
    if grace_days < 1:
        raise ValueError(f"The patience must be at least 1 day, not {grace_days}")
    as_of_date = time_literal(as_of, "date")
    received = arrivals.filter(
        (col("ds") <= as_of_date) & (col("received_on") <= as_of_date)
    )
    delay = greatest(datediff("received_on", "ds"), lit(0))
    received = received.withColumns(
        {"delay": delay, "day_age": datediff(as_of_date, "ds")}
    )
    daily = _with_completeness(
        _with_delay_evidence(received.repartition("unique_id")), grace_days
    )

    weekday_window = Window.partitionBy("unique_id", col("age") % 7).orderBy("age")

    def baseline(name: str) -> Column:
        estimates = collect_list(
            when(col("n_rows") > 0, try_divide(name, "completeness"))
        )
        history = estimates.over(weekday_window.rangeBetween(1, 7 * BASELINE_WEEKS))
        return when(size(history) > 0, array_median(history)).otherwise(0.0)

    n_expected = F.round(col("completeness") * col("usual_rows"), 6)
    # Add one row so that a slow day in a low-volume series is not flagged as an outage.
    is_outage = (col("age") < grace_days) & (
        OUTAGE_RATIO * (col("n_rows") + 1) <= n_expected
    )
    with_baselines = daily.withColumns(
        {"usual_rows": baseline("n_rows"), "usual_y": baseline("y")}
    )
    return with_baselines.filter((col("n_rows") > 0) | is_outage).select(
        "unique_id",
        date_sub(as_of_date, "age").alias("ds"),
        *("n_rows", "y", "completeness"),
        is_outage.alias("is_outage"),
        when(is_outage, col("usual_y"))
        .otherwise(try_divide("y", "completeness"))
        .alias("y_expected"),
    )


def _with_delay_evidence(arrivals: DataFrame) -> DataFrame:
    """Add ``evidence``: the row count, or 0 if too little of the day arrived by the modal delay."""
    by_series = Window.partitionBy("unique_id")
    by_day = Window.partitionBy("unique_id", "ds")
    negated_count = -F.sum("n_rows").over(Window.partitionBy("unique_id", "delay"))
    modal_delay = F.min(struct("rarity", "delay")).over(by_series)
    n_on_time = F.sum(expr("if(delay <= commonest.delay, n_rows, 0)")).over(by_day)
    had_outage = OUTAGE_RATIO * n_on_time < F.sum("n_rows").over(by_day)
    return (
        arrivals.withColumn("rarity", negated_count)
        .withColumn("commonest", modal_delay)
        .withColumn("evidence", when(had_outage, 0).otherwise(col("n_rows")))
    )


def _with_completeness(arrivals: DataFrame, n_recent: int) -> DataFrame:
    """Estimate completeness by series and ``age``, always including the last ``n_recent`` days."""
    measures = ("n_starting", "n_ending", "n_rows", "y")
    # A row is in the risk set of every delay from its own up to the age of its sale date.
    endpoints = (
        "stack(2, delay, evidence, 0L, 0L, 0D, day_age, 0L, evidence, n_rows, y)"
    )
    events = arrivals.selectExpr(
        "unique_id", f"{endpoints} AS (age, {', '.join(measures)})"
    )
    recent_ages = expr(f"explode(sequence(0, {n_recent - 1}))")
    age_spine = arrivals.select("unique_id").distinct().withColumn("age", recent_ages)
    padded = events.unionByName(age_spine, allowMissingColumns=True).fillna(
        0, list(measures)
    )
    by_age = padded.groupBy("unique_id", "age").agg(
        *(F.sum(c).alias(c) for c in measures)
    )

    oldest_first = Window.partitionBy("unique_id").orderBy(desc("age"))
    older_days = oldest_first.rowsBetween(Window.unboundedPreceding, -1)
    n_spanning = coalesce(F.sum(expr("n_ending - n_starting")).over(older_days), lit(0))
    share_before = 1 - try_divide("n_starting", col("n_ending") + n_spanning)
    completeness = coalesce(product("share_before").over(older_days), lit(1.0))
    return by_age.withColumn("share_before", share_before).withColumn(
        "completeness", completeness
    )
