"""Segment series by demand pattern and revenue, to guide model selection and prioritization."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, when

from tiercast.operators.ordering import with_position
from tiercast.operators.salting import join_dimensions
from tiercast.runtime import materialize

# Cutoffs for irregular demand intervals and sizes (Syntetos, Boylan and Croston, 2005).
ADI_THRESHOLD = 1.32
CV2_THRESHOLD = 0.49

# Exclusive upper bound on ``share_above`` for each ABC tier, and the tier for all other series.
TIER_LIMITS = {"A": 0.8, "B": 0.95}
LAST_TIER = "C"

# Revenues are ranked and summed in this type, so that ties and shares are exact.
MONEY_TYPE = "decimal(28, 4)"


def classify_demand_patterns(priced_df: DataFrame) -> DataFrame:
    """Compute the demand ``pattern`` and total ``revenue`` for each row of ``priced_series``.

    ``n_sales`` is the number of days with positive units. ``adi`` (average demand interval) is the
    number of recorded days from the first sale through the last, divided by ``n_sales``. ``cv2`` is
    the squared coefficient of variation of the positive units. The pattern is smooth, erratic
    (irregular sizes), intermittent (irregular intervals), lumpy (both), or none (no sales).
    """
    sales_stats = priced_df.selectExpr(
        "unique_id",
        "filter(units, n -> n > 0) AS sales",
        "transform(array_compact(units), n -> n > 0) AS sold",
        "zip_with(units, prices, (n, price) -> coalesce(n * price, 0D)) AS takings",
    ).selectExpr(
        "unique_id",
        "bigint(size(sales)) AS n_sales",
        "size(sold) + 2 - array_position(sold, true) - array_position(reverse(sold), true) AS span",
        "aggregate(sales, 0D, (total, n) -> total + n) AS total",
        "aggregate(sales, 0D, (total, n) -> total + double(n) * n) AS squares",
        "aggregate(takings, 0D, (total, amount) -> total + amount) AS revenue",
    )
    metrics = sales_stats.withColumns(
        {
            "adi": expr("try_divide(span, n_sales)"),
            "cv2": expr("try_divide(n_sales * squares - total * total, total * total)"),
            "revenue": col("revenue").cast(MONEY_TYPE),
        }
    )
    is_low_adi = F.round("adi", 9) < ADI_THRESHOLD
    is_low_cv2 = F.round("cv2", 9) < CV2_THRESHOLD
    pattern = (
        when(col("n_sales") == 0, "none")
        .when(is_low_adi, when(is_low_cv2, "smooth").otherwise("erratic"))
        .otherwise(when(is_low_cv2, "intermittent").otherwise("lumpy"))
    ).alias("pattern")
    return metrics.select("unique_id", "n_sales", "adi", "cv2", pattern, "revenue")


def assign_revenue_tiers(
    series: DataFrame, limits: Mapping[str, float] = TIER_LIMITS
) -> DataFrame:
    """Add ``tier`` and ``share_above``, the share of positive revenue from higher-ranked series.

    Tied series get the same values. A series without positive revenue gets a null share and the
    last tier. Only distinct revenues are sorted, using range partitioning, and skewed revenue keys
    are salted when joining back to the series.
    """
    series = materialize(
        series.withColumn("revenue", col("revenue").cast(MONEY_TYPE)), "revenues"
    )
    positive_df = series.filter("revenue > 0")
    by_revenue = positive_df.groupBy("revenue").agg(F.sum("revenue").alias("together"))
    ranked = with_position(by_revenue, [desc("revenue")], "above", weight="together")
    total = float(positive_df.agg(F.sum("revenue")).first()[0] or 1)
    shares = ranked.select(
        "revenue", (col("above").cast("double") / total).alias("share_above")
    )

    sorted_names = sorted(limits, key=limits.get)
    tiers = [when(col("share_above") < limits[name], name) for name in sorted_names]
    joined = join_dimensions(series, {"revenue": shares}, "left")
    return joined.select(*series.columns, "share_above").withColumns(
        {
            "revenue": col("revenue").cast("double"),
            "tier": coalesce(*tiers, lit(LAST_TIER)),
        }
    )
