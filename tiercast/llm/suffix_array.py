"""A distributed suffix array over many sequences, and the repeats that it reveals.

Sequences come as one row per element. ``suffix`` is the element's address, consecutive within its
sequence; ``remaining`` counts the elements from it to the sequence's end; ``symbol`` is an integer.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
)

from tiercast.operators.ordering import with_position
from tiercast.runtime import Materializer

# One lookup of a common prefix compares 2 ** 4 ranks, and so stands for four levels.
LEVELS_PER_LOOKUP = 4
# Intervals are closed in blocks of this many suffixes, and then in ever larger groups of blocks.
SUFFIXES_PER_BLOCK = 2**14
BLOCKS_PER_GROUP = 2**8


def with_increasing_ids(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add distinct ids that follow ``order``, with gaps. They hold only once they are stored."""
    return rows.orderBy(*order).withColumn(name, monotonically_increasing_id())


def build_suffix_array(elements: DataFrame, store: Materializer) -> DataFrame:
    """Each ``suffix`` with its ``position`` in sorted order and its ``lcp``.

    That is the length of the longest prefix it has in common with the suffix before it. A suffix
    ends with its sequence, and equal ones are ordered by address.
    """
    levels = _build_rank_levels(elements, store)
    ordered = with_position(levels[-1], ["rank", "suffix"], "position")
    before = ordered.select(
        (col("position") + 1).alias("position"),
        *(col(name).alias(f"other_{name}") for name in ("suffix", "remaining", "rank")),
    )
    # Ranks compress so well that whole levels would pass for broadcastable, and fill every task.
    pairs = ordered.join(before.hint("merge"), "position", "left").withColumn(
        "lcp", lit(0)
    )
    for level in reversed(range(0, len(levels) - 1, LEVELS_PER_LOOKUP)):
        pairs = _extend_prefixes(pairs, levels[level], 2**level)
    lcp = expr("int(if(rank = other_rank, remaining, lcp))")
    return pairs.select("position", "suffix", lcp.alias("lcp"))


def find_longest_earlier_matches(
    array: DataFrame, store: Materializer, block_size: int = SUFFIXES_PER_BLOCK
) -> DataFrame:
    """Each ``suffix`` that starts like one of a lower address, and the longest such ``length``.

    Suffixes that share a prefix form an interval of the array. Its earliest member holds the first
    copy and stands for the interval in the one around it; the other members are later copies.
    Blocks close the intervals inside them, and hand on two suffixes per distinct length at most.
    """
    unsettled = store(array)
    n_suffixes, settled = unsettled.count(), None
    while True:
        is_whole = block_size >= n_suffixes
        blocks = unsettled.withColumn("block", expr(f"position DIV {block_size}"))
        closed = store(_resolve_blocks(blocks, is_whole))
        copies = closed.filter("position IS NULL AND lcp > 0").selectExpr(
            "suffix", "lcp AS length"
        )
        settled = copies if settled is None else settled.union(copies)
        if is_whole:
            return settled
        unsettled = closed.filter("position IS NOT NULL")
        block_size *= BLOCKS_PER_GROUP


def _lead_rank(distance: int) -> Column:
    sequence = Window.partitionBy(col("suffix") + col("remaining")).orderBy("suffix")
    return lead("rank", distance).over(sequence)


def _build_rank_levels(elements: DataFrame, store: Materializer) -> list[DataFrame]:
    """Prefix doubling: level k ranks the suffixes by their first 2 ** k symbols.

    A doubling that tells no further suffixes apart shows that the order is final.
    """
    levels = [elements.select("suffix", "remaining", col("symbol").alias("rank"))]
    n_ranks = elements.select("symbol").distinct().count()
    while True:
        second_half = coalesce(_lead_rank(2 ** (len(levels) - 1)), lit(-(2**63)))
        halves = levels[-1].withColumn("second", second_half)
        distinct = halves.select("rank", "second").distinct()
        ranks = store(with_increasing_ids(distinct, ["rank", "second"], "doubled"))
        n_before, n_ranks = n_ranks, ranks.count()
        if n_ranks == n_before:
            return levels
        doubled = halves.join(ranks, ["rank", "second"])
        levels.append(
            store(doubled.selectExpr("suffix", "remaining", "doubled AS rank"))
        )


def _extend_prefixes(pairs: DataFrame, level: DataFrame, stride: int) -> DataFrame:
    """Lengthen each ``lcp`` by as many whole strides as have equal ranks in both suffixes."""
    strides = F.array(*(_lead_rank(k * stride) for k in range(2**LEVELS_PER_LOOKUP)))
    lookup = level.select(col("suffix").alias("at"), strides.alias("ranks")).hint(
        "merge"
    )
    for side in ("suffix", "other_suffix"):
        pairs = pairs.withColumn("at", col(side) + col("lcp"))
        pairs = pairs.join(
            lookup.withColumnRenamed("ranks", f"{side}_ranks"), "at", "left"
        )
    equal = "zip_with(suffix_ranks, other_suffix_ranks, (a, b) -> (a = b) IS TRUE)"
    matched = f"if(lcp < least(remaining, other_remaining), array_position({equal}, false) - 1, 0)"
    extended = pairs.withColumn("lcp", expr(f"lcp + {stride} * coalesce({matched}, 0)"))
    return extended.drop("at", "suffix_ranks", "other_suffix_ranks")


def _resolve_blocks(blocks: DataFrame, is_whole: bool) -> DataFrame:
    def close(rows: pa.Table) -> pa.Table:
        return _resolve_lcp_intervals(rows, is_whole)

    return blocks.groupBy("block").applyInArrow(
        close, "position long, suffix long, lcp long"
    )


def _resolve_lcp_intervals(rows: pa.Table, is_whole: bool) -> pa.Table:
    """The suffixes still open, and without a position the later copies with their lengths."""
    columns = rows.sort_by("position").select(["position", "suffix", "lcp"]).to_pydict()
    stack, copies = [], []

    def close_deeper_than(next_lcp: int) -> None:
        while len(stack) > 1 and stack[-1][2] >= max(next_lcp, stack[-2][2]):
            (_, right, depth), (position, left, lcp) = stack.pop(), stack.pop()
            stack.append((position, min(left, right), lcp))
            copies.append((None, max(left, right), depth))

    for position, suffix, lcp in zip(*columns.values()):
        close_deeper_than(lcp)
        stack.append((position, suffix, lcp))
    if is_whole:
        close_deeper_than(0)
    return pa.table(
        [pa.array(column, pa.int64()) for column in zip(*stack, *copies)], list(columns)
    )
