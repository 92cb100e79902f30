"""Least-squares reconciliation with structural scaling (Athanasopoulos et al., 2017).

The normal matrix is a sum of one averaging projection per level, including the identity, so its
eigenvalues lie between 1 and the number of levels regardless of the data. Chebyshev iteration
therefore converges in a few dozen precomputed steps, and the matrix is never materialized. Each
step propagates the node residuals down to the series and aggregates their adjustments back up.
Series stay partitioned by *tile* (a hash bucket) throughout, so a step shuffles one row per node
and tile rather than one per node and series.
"""

import math
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    explode_outer,
    expr,
    get,
    monotonically_increasing_id,
    struct,
)

from tiercast.functions.literals import array_literal
from tiercast.operators.hierarchy import Hierarchy, Level
from tiercast.operators.nodes import memberships
from tiercast.operators.reconcile import MAX_HORIZON, with_bottom_sum
from tiercast.operators.salting import NodeSalting
from tiercast.runtime import (
    checkpoint,
    collect_bounded,
    materialize,
    override_session_settings,
)

STEPS_PER_CHECKPOINT = 4
SERIES_PER_TILE = 50_000

# These settings preserve partitioning across checkpoints and let joins on (tile, node) reuse it.
TILE_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def reconcile_least_squares(
    base: DataFrame,
    series: DataFrame,
    hierarchy: Hierarchy,
    bottom_level: Level,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Add the coherent ``y_hat`` that minimizes ``(y_hat - base)^2 / size`` summed over all nodes.

    Every ``y_hat`` is within ``tolerance`` of the exact solution.
    """
    initial = materialize(
        with_bottom_sum(base, series, hierarchy, bottom_level), "base"
    )
    # Upper bound on the distance between any node's bottom-up sum and its exact solution.
    error_bound = expr("sqrt(max(size) * sum(pow(bottom_sum - base, 2) / size))")
    bounds = dict(
        collect_bounded(initial.groupBy("ds").agg(error_bound), MAX_HORIZON, "days")
    )
    step_sizes = _chebyshev_step_sizes(
        len(hierarchy.levels), max(bounds.values(), default=0) / tolerance
    )
    if not step_sizes:
        return initial.selectExpr(
            "unique_id", "ds", "level", "base", "bottom_sum AS y_hat"
        )

    # Solve all days at once, with one column per day and compact numeric surrogate keys for nodes.
    days = range(len(bounds))
    dates = array_literal(bounds, "date")
    initial = initial.withColumn("day", array_position(dates, col("ds")) - 1)
    residuals = [
        expr(f"max(if(day = {k}, base - bottom_sum, NULL)) AS gap_{k}") for k in days
    ]
    nodes = initial.groupBy("unique_id", "size").agg(*residuals)
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "nodes"
    )

    salting = NodeSalting.for_nodes(nodes)
    members = salting.spread(memberships(series, hierarchy))
    spark = series.sparkSession
    n_tiles = max(
        spark.sparkContext.defaultParallelism, series.count() // SERIES_PER_TILE + 1
    )
    edges = _build_edges(
        members, salting.replicate(nodes), hierarchy.level_number(bottom_level), n_tiles
    )
    with override_session_settings(
        spark, TILE_SETTINGS | {"spark.sql.shuffle.partitions": str(n_tiles)}
    ):
        shifts = _descend(nodes, edges, days, step_sizes).join(nodes, "node")

    y_hat = f"bottom_sum + array({', '.join(f'shift_{k}' for k in days)})[day] AS y_hat"
    return initial.join(shifts, "unique_id").selectExpr(
        "unique_id", "ds", "level", "base", y_hat
    )


def _build_edges(
    members: DataFrame, nodes: DataFrame, bottom_level: int, n_tiles: int
) -> DataFrame:
    """Build one row per series and node, with the node's residuals.

    ``above`` lists all nodes that contain the series. Each series is assigned a ``tile`` by hashing
    its smallest multi-series node, so that this node spans few tiles.
    """
    joined = members.join(nodes, ["unique_id", "salt"])
    joined = joined.withColumn("is_bottom", expr(f"int(level = {bottom_level})"))
    edge = struct(
        *joined.drop("unique_id", "bottom_id", "level", "size", "salt").columns
    )
    smallest_shared_node = "min(if(size > 1, (size, unique_id, salt), NULL))"
    tile = expr(f"int(pmod(xxhash64({smallest_shared_node}), {n_tiles})) AS tile")
    by_series = joined.groupBy("bottom_id").agg(collect_list(edge).alias("links"), tile)
    return by_series.selectExpr("tile", "links.node AS above", "inline(links)")


def _descend(
    nodes: DataFrame, edges: DataFrame, days: range, step_sizes: Sequence[float]
) -> DataFrame:
    """Run one gradient step per step size and return each node's shift from its bottom-up sum.

    A series' shift equals that of its bottom node, so each step depends only on the previous one.
    The step number is stored in a column so that all steps reuse the same generated code.
    """
    step_size = get(array_literal(step_sizes, "double"), "step")
    shift_cols = [f"shift_{k}" for k in days]
    updates = [
        f"is_bottom * shift_{k} + rate * (gap_{k} - shift_{k}) / size" for k in days
    ]
    series_aggs = [
        expr("max(step) + 1 step"),
        *(expr(f"sum({u}) {c}") for u, c in zip(updates, shift_cols)),
    ]
    node_aggs = [
        expr("count(*) size"),
        expr("max(step) step"),
        *(F.sum(c).alias(c) for c in shift_cols),
    ]

    edges = checkpoint(edges.repartition("tile").sortWithinPartitions("tile", "node"))
    tiles = edges.select("node", "tile").distinct()
    tiles = checkpoint(tiles.repartition("node").sortWithinPartitions("node"))
    shifts = nodes.selectExpr(
        "node", "size", "0 AS step", *(f"0D AS {name}" for name in shift_cols)
    )
    for batch in batched(step_sizes, STEPS_PER_CHECKPOINT):
        for _ in batch:
            tile_shifts = shifts.join(tiles.hint("merge"), "node").repartition("tile")
            joined = tile_shifts.join(edges.hint("merge"), ["tile", "node"]).withColumn(
                "rate", step_size
            )
            by_series = joined.groupBy("tile", "above").agg(*series_aggs)
            shifts = (
                by_series.withColumn("node", explode_outer("above"))
                .groupBy("node")
                .agg(*node_aggs)
            )
        shifts = checkpoint(shifts)
    return shifts


def _chebyshev_step_sizes(lambda_max: int, reduction: float) -> list[float]:
    """Return step sizes that shrink the error by ``reduction`` for eigenvalues in [1, lambda_max].

    Leja ordering keeps the partial products small enough to avoid loss of precision.
    """
    if reduction <= 1 or lambda_max == 1:
        return []
    n_steps = math.ceil(
        math.acosh(reduction) / math.acosh((lambda_max + 1) / (lambda_max - 1))
    )
    angles = [math.pi * (k + 0.5) / n_steps for k in range(n_steps)]
    remaining = [
        (lambda_max + 1 + (lambda_max - 1) * math.cos(angle)) / 2 for angle in angles
    ]
    ordered: list[float] = []
    while remaining:
        ordered.append(
            max(remaining, key=lambda x: math.prod(abs(x - root) for root in ordered))
        )
        remaining.remove(ordered[-1])
    return [1 / root for root in ordered]
