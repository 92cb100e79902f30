"""Compact series layouts that reduce shuffle size.

Long format repeats a string key for every value. Pivoting ``BLOCK_WIDTH`` adjacent values into one
row before the shuffle reduces the keys to hash and transfer by that factor, and deduplicates rows
map-side. The slots are plain columns, so sums over them stay in whole-stage codegen.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    collect_list,
    expr,
    flatten,
    isnotnull,
    lag,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import DateType, IntegralType

from tiercast.runtime import get_task_count

BLOCK_WIDTH = 16
SLOTS = tuple(f"slot_{k}" for k in range(BLOCK_WIDTH))


def to_blocks(
    df: DataFrame,
    keys: Sequence[str],
    index_col: str,
    value: Column,
    *aggregates: Column,
) -> DataFrame:
    """Pivot ``value`` into ``SLOTS``; ``index_col`` becomes each block's start position.

    ``index_col`` is an integer, date or timestamp column. For timestamps, slots are one day apart.
    """
    offset = f"int(pmod({_ordinal(df, index_col)}, {BLOCK_WIDTH}))"
    slotted = df.withColumns(
        {
            "_value": value,
            "_slot": expr(offset),
            index_col: _shift_position(df, index_col, f"-{offset}"),
        }
    )
    slot_aggs = [
        expr(f"max(if(_slot = {k}, _value, NULL)) AS {s}") for k, s in enumerate(SLOTS)
    ]
    return slotted.groupBy(*keys, index_col).agg(*slot_aggs, *aggregates)


def split(
    series: DataFrame, keys: Sequence[Column | str], index_col: str, values: Column
) -> DataFrame:
    """Split each row's array into blocks; ``index_col`` holds each block's zero-based offset."""
    arrays = series.select(*keys, values.alias("_values"))
    starts = f"explode(sequence(0, greatest(size(_values) - 1, 0), {BLOCK_WIDTH})) AS {index_col}"
    slot_exprs = [
        f"get(_values, {index_col} + {k}) AS {slot}" for k, slot in enumerate(SLOTS)
    ]
    return arrays.selectExpr("*", starts).selectExpr("*", *slot_exprs).drop("_values")


def sum_slots() -> list[Column]:
    """Return a sum aggregate for each slot; a slot that is null in every block stays null."""
    return [expr(f"sum({slot}) AS {slot}") for slot in SLOTS]


def difference(blocks: DataFrame, keys: Sequence[str], index_col: str) -> DataFrame:
    """Compute first differences within each key; the first value becomes NaN.

    ``index_col`` must be an integer or a date, so that blocks do not interleave.
    """
    prev_last = lag(coalesce(*reversed(SLOTS))).over(
        Window.partitionBy(*keys).orderBy(index_col)
    )
    lookback = [*reversed(SLOTS), "_carried", "double('NaN')"]
    diff_exprs = [
        f"{slot} - coalesce({', '.join(lookback[BLOCK_WIDTH - k :])}) AS {slot}"
        for k, slot in enumerate(SLOTS)
    ]
    return blocks.withColumn("_carried", prev_last).selectExpr(
        *keys, index_col, *diff_exprs
    )


def from_blocks(
    blocks: DataFrame, keys: Sequence[str], index_col: str, value_col: str
) -> DataFrame:
    """Unpivot blocks into one row ``(*keys, index_col, value_col)`` per non-null slot."""
    exploded = blocks.select(
        *keys, index_col, posexplode(_slot_array()).alias("_slot", value_col)
    )
    position = _shift_position(blocks, index_col, "_slot").alias(index_col)
    return exploded.filter(isnotnull(value_col)).select(*keys, position, value_col)


def concatenate(
    blocks: DataFrame,
    keys: Sequence[str],
    index_col: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Merge blocks into one ``values`` array per key; undoes ``split`` for arrays without nulls."""
    sorted_blocks = sort_array(
        collect_list(struct(index_col, _slot_array().alias("slots")))
    )
    partitioned = blocks.repartition(
        n_partitions or get_task_count(blocks.sparkSession), *keys
    )
    return partitioned.groupBy(*keys).agg(
        array_compact(flatten(sorted_blocks["slots"])).alias("values")
    )


def pack(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    value: Column,
    *,
    keep_max: Sequence[str] = (),
    n_partitions: int | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Collect each key's rows into one ``values`` array, from its ``start`` position to its last.

    Missing positions are null. Each column in ``keep_max`` is aggregated to its maximum. The data
    is repartitioned by key to balance tasks, unless ``in_place`` is set.
    """
    max_aggs = [F.max(name).alias(name) for name in keep_max]
    indexed = df.withColumns({"_block": position, "_at": position})
    bounds = [expr("min(_at) AS start"), expr("max(_at) AS stop")]
    blocks = to_blocks(indexed, keys, "_block", value, *bounds, *max_aggs)

    if not in_place:
        blocks = blocks.repartition(
            n_partitions or get_task_count(df.sparkSession), *keys
        )
    block = struct("_block", _slot_array().alias("slots"))
    series = blocks.groupBy(*keys).agg(
        sort_array(collect_list(block)).alias("blocks"),
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
        *max_aggs,
    )
    gap_size = f"int(if(k = 0, 0, b._block - blocks[k - 1]._block - {BLOCK_WIDTH}))"
    padded = f"flatten(transform(blocks, (b, k) -> concat(array_repeat(NULL, {gap_size}), b.slots)))"
    values = (
        f"slice({padded}, int(pmod(start, {BLOCK_WIDTH})) + 1, int(stop - start) + 1)"
    )
    return series.select(*keys, "start", expr(values).alias("values"), *keep_max)


def _slot_array() -> Column:
    return expr(f"array({', '.join(SLOTS)})")


def _ordinal(df: DataFrame, index_col: str) -> str:
    if isinstance(df.schema[index_col].dataType, IntegralType):
        return index_col
    return f"unix_date(date({index_col}))"


def _shift_position(df: DataFrame, index_col: str, offset: str) -> Column:
    if isinstance(df.schema[index_col].dataType, IntegralType | DateType):
        return expr(f"{index_col} + {offset}")
    return expr(f"timestampadd(DAY, {offset}, CAST({index_col} AS timestamp_ntz))")
