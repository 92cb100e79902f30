"""Tables that describe a hierarchy: its nodes, their members and the summing matrix."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    get,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
)

from tiercast.functions.literals import array_literal
from tiercast.operators import strands
from tiercast.operators.hierarchy import Hierarchy, roll_up
from tiercast.operators.ordering import with_position
from tiercast.operators.salting import NodeSalting
from tiercast.runtime import collect_bounded

MEMBER_PAGE_SIZE = 65_536
MAX_DENSE_NODES = 10_000


def node_sizes(series: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    """Return one row per node, with its level, attributes and number of series."""
    return roll_up(series, hierarchy, [], count("unique_id").alias("size"))


def with_unlisted(series: DataFrame, panel: DataFrame) -> DataFrame:
    """Add a null row if ``panel`` has ids not in ``series``, so their nodes exist with size 0."""
    unmatched_ids = (
        panel.select("unique_id").distinct().join(series, "unique_id", "left_anti")
    )
    return series.unionByName(unmatched_ids.select().limit(1), allowMissingColumns=True)


def node_catalog(series: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    """Return ``node_sizes`` with ``node_index``, each node's row index in the summing matrix."""
    return with_position(
        node_sizes(series, hierarchy), _size_descending_order(), "node_index"
    )


def with_bottom_index(series: DataFrame) -> DataFrame:
    """Add ``bottom_index``, each series' column index in the summing matrix."""
    return with_position(series, ["unique_id"], "bottom_index")


def level_sizes(series: DataFrame, hierarchies: Mapping[str, Hierarchy]) -> DataFrame:
    """Return the node count and maximum node size for every level of each named hierarchy."""
    merged = Hierarchy.covering(hierarchies.values())
    specs_by_level: list[list[dict]] = [[] for _ in merged.levels]
    for name, hierarchy in hierarchies.items():
        for level_number, level in enumerate(hierarchy.levels):
            spec = {"spec_name": name, "level": level_number, "level_columns": level}
            specs_by_level[merged.level_number(level)].append(spec)
    specs_type = (
        "array<struct<spec_name: string, level: int, level_columns: array<string>>>"
    )

    sizes = node_sizes(series, merged).groupBy(col("level").alias("shared_level"))
    return sizes.agg(
        count("*").alias("n_nodes"), F.max("size").alias("max_size")
    ).select(
        inline(get(array_literal(specs_by_level, specs_type), "shared_level")),
        "n_nodes",
        "max_size",
    )


def memberships(series: DataFrame, hierarchy: Hierarchy, *columns: str) -> DataFrame:
    """Return a row ``(bottom_id, *columns, level, unique_id)`` per series and containing node."""
    node = posexplode(hierarchy.node_ids()).alias("level", "unique_id")
    return series.withColumnRenamed("unique_id", "bottom_id").select(
        "bottom_id", *columns, node
    )


def summing_matrix(
    series: DataFrame, catalog: DataFrame, hierarchy: Hierarchy
) -> DataFrame:
    """Return the non-zero entries of the matrix that maps bottom series to ``catalog`` nodes."""
    salting = NodeSalting.for_nodes(catalog)
    entries = memberships(with_bottom_index(series), hierarchy, "bottom_index")
    nodes = salting.replicate(catalog.select("unique_id", "size", "node_index"))
    indexed = salting.spread(entries).join(nodes, ["unique_id", "salt"])
    return indexed.select(
        "node_index", "bottom_index", "unique_id", "bottom_id", lit(1.0).alias("weight")
    )


def dense_summing_matrix(
    series: DataFrame, hierarchy: Hierarchy, max_nodes: int = MAX_DENSE_NODES
) -> DataFrame:
    """Return the summing matrix including zeros, for coarse levels with few nodes.

    Raises an error if there are more than ``max_nodes`` nodes; use ``summing_matrix`` instead.
    """
    nodes = node_sizes(series, hierarchy).select("level", "unique_id")
    nodes = [
        row.asDict()
        for row in collect_bounded(nodes, max_nodes, "nodes in a dense matrix")
    ]
    entries = series.select(
        col("unique_id").alias("bottom_id"), hierarchy.node_ids().alias("above")
    ).select("*", inline(array_literal(nodes, "struct<level: int, unique_id: string>")))
    return entries.selectExpr(
        "unique_id", "bottom_id", "double(above[level] = unique_id) AS weight"
    )


def member_pages(
    series: DataFrame, hierarchy: Hierarchy, page_size: int = MEMBER_PAGE_SIZE
) -> DataFrame:
    """Return each node's member indices, ascending, with one row per ``page_size`` index range."""
    members = memberships(with_bottom_index(series), hierarchy, "bottom_index")
    page = expr(f"bottom_index DIV {page_size}").alias("page")
    return members.groupBy("unique_id", "level", page).agg(
        sort_array(collect_list("bottom_index")).alias("members")
    )


def sort_node_panel(
    panel: DataFrame,
    sizes: DataFrame,
    *,
    clustered: bool = False,
    numbered: bool = True,
) -> DataFrame:
    """Sort a node panel by size, id and time, all descending; ``numbered`` adds ``row_index``.

    The global sort handles only one row per node, with its observations packed into an array, or
    into ``strands`` if ``clustered`` (which requires a daily panel without null values). Nodes
    missing from ``sizes`` get size 0.
    """
    if clustered:
        packed = strands.pack_daily_rows(panel, ["unique_id"], col("y"))
        nodes = strands.gather(packed, ["unique_id"], F.sum("n_rows").alias("n_rows"))
    else:
        observations = sort_array(collect_list(struct("ds", "y")), asc=False).alias(
            "days"
        )
        nodes = panel.groupBy("unique_id").agg(observations, count("*").alias("n_rows"))
    nodes = nodes.join(sizes.select("unique_id", "size"), "unique_id", "left").fillna(
        {"size": 0}
    )
    if numbered:
        nodes = with_position(
            nodes, _size_descending_order(), "first_row", weight="n_rows"
        )
    nodes = nodes.orderBy(*_size_descending_order())
    if clustered:
        rows = strands.unpack_to_daily_rows(nodes, "y", strands.sort_descending)
    else:
        rows = nodes.select("*", posexplode_outer("days").alias("place", "day"))
        rows = rows.select("*", "day.*")
    row_index = ["first_row + place AS row_index"] if numbered else []
    return rows.selectExpr("unique_id", "ds", "y", "size", *row_index)


def _size_descending_order() -> list[Column]:
    return [desc("size"), desc("unique_id")]
