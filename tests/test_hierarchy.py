"""Tests for hierarchy levels, nodes, the summing matrix and stage 2 (build_hierarchy)."""

import numpy as np
import pandas as pd
import pytest

from tests.builders import list_data_files, write_tiny_retail_csv
from tiercast.operators import nodes
from tiercast.operators.hierarchy import RETAIL_HIERARCHY, Hierarchy
from tiercast.plans import stages
from tiercast.sources.tables import read_table

TOTAL_ID = "<...>_<...>_<...>_<...>_<...>"


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("hierarchy")
    stages.prepare_sales(
        spark, write_tiny_retail_csv(output_dir / "raw"), str(output_dir)
    )
    stages.build_hierarchy(spark, str(output_dir), str(output_dir), ordered=True)
    return output_dir


@pytest.fixture
def series(spark, odd_dir):
    return read_table(spark, odd_dir, "series_attributes")


def test_levels_are_ordered_cross_product_then_single_column_then_total():
    levels = Hierarchy.from_spec([["a", "b"], ["x"]], "abx").levels
    assert levels == (("a", "x"), ("b", "x"), ("a",), ("b",), ("x",), ())
    assert Hierarchy.from_spec([["a", "b"]], "ab").levels == (("a",), ("b",), ())


@pytest.mark.parametrize("spec", [[["colour"]], [], [[]], [["cat_id"], ["cat_id"]]])
def test_invalid_specs_are_rejected(spec):
    with pytest.raises(ValueError):
        Hierarchy.from_spec(spec)


def test_node_table_has_expected_level_sizes_and_order(built):
    node_table = pd.read_parquet(built / stages.NODE_TABLE).set_index("node_index")
    assert list(node_table.groupby("level").size()) == [
        3,
        4,
        4,
        4,
        4,
        4,
        2,
        3,
        3,
        2,
        3,
        1,
    ]
    assert list(node_table.unique_id[[0, 1, 2, 36]]) == [
        TOTAL_ID,
        "<...>_<...>_A_<...>_<...>",
        "<...>_<...>_<...>_<...>_CA",
        "<...>_<...>_<...>_<...>_TX",
    ]


def test_ordered_panel_starts_with_latest_day_of_total_node(built):
    panel = pd.concat(
        map(pd.read_parquet, sorted(list_data_files(built / stages.NODE_PANEL)))
    )
    node_table = pd.read_parquet(built / stages.NODE_TABLE).sort_values("node_index")
    assert list(panel.unique_id) == list(node_table.unique_id.repeat(10))
    assert list(panel.y[:10]) == [24.5, 8, 19, 6, 8, 6, 4, 8, 4, 4]


def test_summing_matrix_times_bottom_series_equals_node_panel(built):
    entries = pd.read_parquet(built / stages.SUMMING_MATRIX)
    matrix = entries.pivot(
        index="unique_id", columns="bottom_id", values="weight"
    ).fillna(0)
    long_table = pd.read_parquet(built / stages.LONG_TABLE)
    bottom = long_table.pivot(
        index="unique_id", columns="date", values="dollar_sales"
    ).fillna(0)
    panel = pd.read_parquet(built / stages.NODE_PANEL).pivot(
        index="unique_id", columns="ds"
    )
    assert len(entries) == 48
    np.testing.assert_array_equal(matrix @ bottom, panel)


def test_node_table_includes_nodes_of_unlisted_series(spark, odd_dir, tmp_path):
    stages.build_hierarchy(spark, odd_dir, str(tmp_path), spec_name="location")
    sizes = pd.read_parquet(tmp_path / stages.NODE_TABLE).set_index("unique_id")["size"]
    assert set(pd.read_parquet(tmp_path / stages.NODE_PANEL).unique_id) <= set(
        sizes.index
    )
    assert sizes["<...>_<...>_<...>_<null>_<...>"] == 0


def test_member_pages_concatenate_to_full_member_list(series):
    pages = nodes.member_pages(series, RETAIL_HIERARCHY, page_size=5)
    root_pages = [
        row.members
        for row in pages.where(f"unique_id = '{TOTAL_ID}'").orderBy("page").collect()
    ]
    assert max(map(len, root_pages)) == 5
    assert sum(root_pages, []) == list(range(series.count()))


def test_dense_summing_matrix_raises_above_max_nodes(series):
    with pytest.raises(ValueError, match="at most 5 nodes"):
        nodes.dense_summing_matrix(series, RETAIL_HIERARCHY, max_nodes=5)
