"""Levels of a crossed hierarchy, and aggregation across all levels in a single shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    grouping_id,
    lit,
)

from tiercast.functions.identifiers import (
    ALL,
    ATTRIBUTES,
    ID_SEPARATOR,
    RETAIL_SPEC,
    coalesce_unknown,
)
from tiercast.functions.literals import array_literal
from tiercast.operators import blocks, strands
from tiercast.runtime import get_task_count

Level = tuple[str, ...]


@dataclass(frozen=True)
class Hierarchy:
    """Grouping levels for series. A *level* is a set of attributes; the empty set is the total.

    A *node* is one combination of a level's values. Its id concatenates all ``attributes`` in
    order, with a placeholder for those outside the level. Levels are numbered by their index in
    ``levels``.
    """

    levels: tuple[Level, ...]
    attributes: tuple[str, ...] = ATTRIBUTES

    def __post_init__(self) -> None:
        unknown = {name for level in self.levels for name in level} - set(
            self.attributes
        )
        if unknown:
            raise ValueError(
                f"Unknown columns {sorted(unknown)}; expected {list(self.attributes)}"
            )
        if not self.levels or len(set(map(frozenset, self.levels))) < len(self.levels):
            raise ValueError(
                "A hierarchy needs at least one level, and each level only once"
            )

    @classmethod
    def from_levels(
        cls, levels: Iterable[Sequence[str]], attributes: Sequence[str] = ATTRIBUTES
    ) -> "Hierarchy":
        """Build a hierarchy from ``levels``, keeping the first occurrence of any duplicate."""
        distinct: dict[frozenset[str], Level] = {}
        for level in levels:
            distinct.setdefault(frozenset(level), tuple(level))
        return cls(tuple(distinct.values()), tuple(attributes))

    @classmethod
    def from_spec(
        cls, dimensions: Sequence[Sequence[str]], attributes: Sequence[str] = ATTRIBUTES
    ) -> "Hierarchy":
        """Build a hierarchy: the dimensions' cross product, then each column, then the total."""
        names = [name for dimension in dimensions for name in dimension]
        if not dimensions or not all(dimensions) or len(set(names)) < len(names):
            raise ValueError(
                f"Dimensions must not be empty or share a column: {dimensions}"
            )
        crossed: list[Level] = [()]
        for dimension in dimensions:
            crossed = [(*prefix, name) for prefix in crossed for name in dimension]
        return cls.from_levels([*crossed, *((name,) for name in names), ()], attributes)

    @classmethod
    def covering(cls, hierarchies: Iterable["Hierarchy"]) -> "Hierarchy":
        """Merge hierarchies that have the same attributes, deduplicating their levels."""
        hierarchies = list(hierarchies)
        levels = [level for hierarchy in hierarchies for level in hierarchy.levels]
        return cls.from_levels(levels, hierarchies[0].attributes)

    def level_number(self, columns: Iterable[str]) -> int:
        """Return the index of the level with these columns, ignoring column order."""
        return [set(level) for level in self.levels].index(set(columns))

    def node_id(self, level: Level) -> Column:
        """Return a row's node id at ``level``. The row must have all attribute columns."""
        id_parts = [
            coalesce_unknown(name) if name in level else lit(ALL)
            for name in self.attributes
        ]
        return concat_ws(ID_SEPARATOR, *id_parts)

    def node_ids(self) -> Column:
        """Return the ids of all nodes that a row belongs to, as an array indexed by level."""
        return array(*map(self.node_id, self.levels))


RETAIL_HIERARCHY = Hierarchy.from_spec(RETAIL_SPEC)


def roll_up(
    facts: DataFrame, hierarchy: Hierarchy, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate rows with attribute columns by node and ``keys``, at every level.

    The result has ``unique_id``, ``level``, the node's attributes, the keys and the aggregates.
    Map-side partial aggregation prevents the total node from becoming a hot key.
    """
    group_attrs = [
        name
        for name in hierarchy.attributes
        if any(name in lv for lv in hierarchy.levels)
    ]
    # Fill null attributes first, so that null in the output always means "rolled up".
    filled = facts.withColumns({name: coalesce_unknown(name) for name in group_attrs})
    columns = {name: col(name) for name in [*keys, *group_attrs]}
    grouping_sets = [
        [columns[name] for name in (*keys, *level)] for level in hierarchy.levels
    ]
    nodes = filled.groupingSets(grouping_sets, *columns.values()).agg(
        grouping_id().alias("_set"), *aggregates
    )

    grouping_ids = [
        sum(
            1 << bit
            for bit, name in enumerate(reversed(group_attrs))
            if name not in level
        )
        for level in hierarchy.levels
    ]
    level = (
        array_position(array_literal(grouping_ids, "bigint"), col("_set")) - 1
    ).cast("int")
    id_parts = {
        name: coalesce(name, lit(ALL)) if name in group_attrs else lit(ALL)
        for name in hierarchy.attributes
    }
    return nodes.select(
        concat_ws(ID_SEPARATOR, *id_parts.values()).alias("unique_id"),
        level.alias("level"),
        *(part.alias(name) for name, part in id_parts.items()),
        *(name for name in nodes.columns if name not in (*group_attrs, "_set")),
    )


def with_attributes(facts: DataFrame, series: DataFrame) -> DataFrame:
    """Left join each series' attributes; they are null for ids missing from ``series``."""
    return facts.join(series, "unique_id", "left")


def aggregate_hierarchy(
    panel: DataFrame,
    series: DataFrame,
    hierarchy: Hierarchy,
    *,
    clustered: bool = False,
) -> DataFrame:
    """Sum a panel of bottom-level series into ``(unique_id, level, ds, y)`` for every node.

    A node has a row for each ``ds`` at which any member has one. Nulls count as 0 and duplicates
    count once. A daily panel that is ``clustered`` by series is shuffled as packed arrays
    (``strands``), and the output is clustered by node.
    """
    if clustered:
        dated_rows = panel.filter("ds IS NOT NULL")
        packed = strands.pack_daily_rows(
            dated_rows, ["unique_id"], coalesce("y", lit(0))
        )
        members = with_attributes(strands.gather(packed, ["unique_id"]), series)
        nodes = _node_chunks(members, hierarchy, col("strands"))
        return strands.unpack_to_daily_rows(nodes, "y", strands.sum_by_position).select(
            "unique_id", "level", "ds", "y"
        )
    block_rows = blocks.to_blocks(panel, ["unique_id"], "ds", coalesce("y", lit(0)))
    repartitioned = block_rows.repartition(
        get_task_count(panel.sparkSession), "unique_id"
    )
    return _sum_blocks(with_attributes(repartitioned, series), hierarchy, "ds")


def aggregate_arrays(
    series: DataFrame, hierarchy: Hierarchy, values: Column
) -> DataFrame:
    """Sum per-series arrays into ``(unique_id, level, position, y)`` for every node.

    Arrays of doubles are shuffled as ``strands``, and their output is clustered by node.
    """
    if series.select(values).dtypes[0][1] == "array<double>":
        sums = strands.unpack_to_rows(
            _node_chunks(series, hierarchy, values), "y", strands.sum_by_position
        )
        return sums.select("unique_id", "level", "position", "y")
    block_rows = blocks.split(series, hierarchy.attributes, "position", values)
    return _sum_blocks(block_rows, hierarchy, "position")


def node_arrays(
    series: DataFrame,
    hierarchy: Hierarchy,
    values: Column,
    n_partitions: int | None = None,
) -> DataFrame:
    """Sum null-free per-series arrays into ``(unique_id, level, values)`` for every node."""
    block_rows = blocks.split(series, hierarchy.attributes, "position", values)
    summed = roll_up(block_rows, hierarchy, ["position"], *blocks.sum_slots())
    return blocks.concatenate(summed, ["unique_id", "level"], "position", n_partitions)


def aggregate_hierarchies(
    panel: DataFrame, series: DataFrame, hierarchies: Mapping[str, Hierarchy]
) -> DataFrame:
    """Aggregate a panel over several named hierarchies, summing shared levels only once.

    The panel must have one row per series and timestamp.
    """
    merged = Hierarchy.covering(hierarchies.values())
    specs_by_level: list[list[str]] = [[] for _ in merged.levels]
    for name, hierarchy in hierarchies.items():
        for level in hierarchy.levels:
            specs_by_level[merged.level_number(level)].append(name)
    total = coalesce(F.sum("y"), lit(0.0)).alias("y")
    nodes = roll_up(with_attributes(panel, series), merged, ["ds"], total)
    spec_name = explode(get(array_literal(specs_by_level, "array<string>"), "level"))
    return nodes.select(spec_name.alias("spec_name"), "unique_id", "ds", "y")


def _node_chunks(series: DataFrame, hierarchy: Hierarchy, values: Column) -> DataFrame:
    partial_sums = strands.compute_partial_sums(series, hierarchy.node_ids(), values)
    return strands.gather(partial_sums, ["unique_id", "level"])


def _sum_blocks(
    block_rows: DataFrame, hierarchy: Hierarchy, index_col: str
) -> DataFrame:
    summed = roll_up(block_rows, hierarchy, [index_col], *blocks.sum_slots())
    return blocks.from_blocks(summed, ["unique_id", "level"], index_col, "y")
