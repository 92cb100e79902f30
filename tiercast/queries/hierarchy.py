"""Structure and rollup queries for the product and location hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import last_day

from tiercast.operators import nodes, sales
from tiercast.operators.hierarchy import (
    RETAIL_HIERARCHY,
    Hierarchy,
    aggregate_hierarchies,
    aggregate_hierarchy,
)
from tiercast.operators.panel import deduplicate_panel
from tiercast.plans import stages, upkeep
from tiercast.runtime import create_scratch_dir
from tiercast.sources.filesystem import join
from tiercast.sources.retail import read_retail_inputs
from tiercast.sources.specs import read_named_specs, read_spec, write_spec
from tiercast.sources.tables import read_table, read_tables, write_table

# Levels without items or stores, so the node count stays fixed as those are added.
COARSE_LEVELS = (
    ("cat_id", "state_id"),
    ("dept_id", "state_id"),
    ("cat_id",),
    ("dept_id",),
    ("state_id",),
    (),
)


def build_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 2: aggregate the wholesale series to every node of the standard spec."""
    output_dir = create_scratch_dir(spark, "hierarchy")
    return stages.build_hierarchy(spark, data_dir, output_dir, spec_name="standard")


def hierarchy_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nodes per level of each named spec, loading the spec from JSON as a stage would."""
    base_dir = create_scratch_dir(spark, "specs")
    hierarchies = {}
    for index, (name, spec) in enumerate(read_named_specs(spark, data_dir).items()):
        path = join(base_dir, f"spec_{index}.json")
        write_spec(spark, spec, path)
        hierarchies[name] = Hierarchy.from_spec(read_spec(spark, path))
    return nodes.level_sizes(
        read_table(spark, data_dir, "series_attributes"), hierarchies
    )


def node_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every node with its level, attributes, size and summing matrix row index."""
    return nodes.node_catalog(
        read_table(spark, data_dir, "series_attributes"), RETAIL_HIERARCHY
    )


def node_member_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's bottom-level series indices, paginated to bound the row size."""
    return nodes.member_pages(
        read_table(spark, data_dir, "series_attributes"), RETAIL_HIERARCHY
    )


def summing_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the sparse summing matrix that maps series to their nodes."""
    series = read_table(spark, data_dir, "series_attributes")
    catalog = nodes.node_catalog(series, RETAIL_HIERARCHY)
    path = join(create_scratch_dir(spark, "matrix"), stages.SUMMING_MATRIX)
    return write_table(nodes.summing_matrix(series, catalog, RETAIL_HIERARCHY), path)


def summing_matrix_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dense summing matrix for the coarse levels."""
    series = read_table(spark, data_dir, "series_attributes")
    matrix = nodes.dense_summing_matrix(series, Hierarchy.from_levels(COARSE_LEVELS))
    return write_table(
        matrix, join(create_scratch_dir(spark, "matrix"), stages.SUMMING_MATRIX)
    )


def sort_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the node panel sorted by node size, node ID and date, all descending."""
    daily, series = read_tables(spark, data_dir, "daily_series", "series_attributes")
    node_panel = aggregate_hierarchy(daily, series, RETAIL_HIERARCHY)
    sorted_panel = nodes.sort_node_panel(
        node_panel, nodes.node_sizes(series, RETAIL_HIERARCHY)
    )
    return write_table(
        sorted_panel, join(create_scratch_dir(spark, "export"), stages.NODE_PANEL)
    )


def aggregate_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily retail revenue by department and store, skipping the other levels."""
    inputs = read_retail_inputs(spark, data_dir, "parquet")
    return sales.level_revenue(*inputs, ("dept_id", "store_id"))


def aggregate_weekly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unit sales by node and retail week."""
    wide, calendar = read_tables(spark, data_dir, "wide_units", "retail_calendar")
    return sales.weekly_node_units(wide, calendar, RETAIL_HIERARCHY)


def aggregate_custom_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly node panels for every named spec."""
    daily, series = read_tables(spark, data_dir, "daily_series", "series_attributes")
    by_month = deduplicate_panel(daily).groupBy("unique_id", last_day("ds").alias("ds"))
    specs = read_named_specs(spark, data_dir)
    hierarchies = {name: Hierarchy.from_spec(spec) for name, spec in specs.items()}
    return aggregate_hierarchies(
        by_month.agg(F.sum("y").alias("y")), series, hierarchies
    )


def refresh_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply unit corrections and return the old and new revenue per affected node and day."""
    inputs = read_retail_inputs(spark, data_dir, "parquet")
    table = upkeep.store_node_revenue(
        inputs, RETAIL_HIERARCHY, create_scratch_dir(spark, "revenue")
    )
    corrections = read_table(spark, data_dir, "unit_corrections")
    return upkeep.refresh_hierarchy(table, corrections, inputs, RETAIL_HIERARCHY)
