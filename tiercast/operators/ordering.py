"""Compute global row positions and exact medians without a single-partition shuffle."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from tiercast.functions.literals import array_literal
from tiercast.runtime import materialize

# The search for a group's median is first narrowed to a block of this many sorted values.
MEDIAN_BLOCK = 65_536

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
SERIAL_ROW_BITS = 33


def with_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Add each row's zero-based position when sorted by ``order_by``; ties are broken arbitrarily.

    With a ``weight`` column, each row occupies that many positions and is assigned the first. Rows
    are range-partitioned and numbered within each partition. The partitions are materialized first
    because their bounds are randomly sampled and would change if recomputed after executor loss.
    """
    ranged = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    ranged = materialize(
        ranged.withColumn("_serial", monotonically_increasing_id()), "ranges"
    )
    ranged = ranged.withColumn(
        "_range", shiftright("_serial", SERIAL_ROW_BITS).cast("int")
    )

    size = lit(1) if weight is None else col(weight)
    partition_totals = ranged.groupBy("_range").agg(F.sum(size))
    sizes, (_, total_type) = (
        dict(partition_totals.collect()),
        partition_totals.dtypes[1],
    )
    offsets = accumulate(
        (sizes.get(k, 0) for k in range(max(sizes, default=0))), initial=0
    )

    if weight is None:
        local_position = col("_serial") % 2**SERIAL_ROW_BITS
    else:
        local_position = (
            F.sum(size).over(Window.partitionBy("_range").orderBy("_serial")) - size
        )
    position = get(array_literal(offsets, total_type), "_range") + local_position
    return ranged.withColumn(output_col, position).drop("_range", "_serial")


def with_stored_position(table: DataFrame, output_col: str) -> DataFrame:
    """Add each row's zero-based position in a Parquet table, ordered by file name and row index."""
    rows = table.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _row"
    )
    file_offsets = with_position(
        rows.groupBy("_file").count(), ["_file"], "_first", weight="count"
    )
    # Safe to broadcast: one row per file is no larger than the file listing Spark already holds.
    joined = rows.join(broadcast(file_offsets.drop("count")), "_file")
    return joined.select(
        *table.columns, (col("_first") + col("_row")).alias(output_col)
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the exact median of each column per key, ignoring nulls; NaN sorts above infinity.

    Spark's built-in ``median`` buffers a group's values in a single task. This function instead
    counts each distinct value, sorts the values across the cluster and keeps only the middle ones.
    """
    group_cols = [*keys, "_column"]
    values = df.unpivot(list(keys), list(columns), "_column", "_value")
    runs = values.filter("_value IS NOT NULL").groupBy(*group_cols, "_value").count()
    runs = with_position(runs, [*group_cols, "_value"], "_first", weight="count")
    runs = runs.withColumn(
        "_block", struct(*group_cols, expr(f"_first DIV {MEDIAN_BLOCK} AS n"))
    )

    blocks = runs.groupBy(*group_cols, "_block").agg(
        F.min("_first").alias("_first"), F.sum("count").alias("count")
    )
    group_window = Window.partitionBy(*group_cols)
    midpoint = (
        F.min("_first").over(group_window) + (F.sum("count").over(group_window) - 1) / 2
    )
    has_median = "_middle > _first - 1 AND _middle < _first + count"
    midpoints = (
        blocks.withColumn("_middle", midpoint)
        .filter(has_median)
        .select("_block", "_middle")
    )
    medians = [avg(when(col("_column") == c, col("_value"))).alias(c) for c in columns]
    return (
        runs.join(midpoints, "_block").filter(has_median).groupBy(*keys).agg(*medians)
    )
