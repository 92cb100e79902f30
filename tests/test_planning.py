"""Tests for single-plan runs, sorted output, single folds and forecast exports for planners."""

import numpy as np
import pandas as pd
import pytest

from tests.builders import list_data_files, day, create_df
from tests.compare import connect
from tiercast.plans import publishing, stages
from tiercast.queries.common_sql import RETAIL_NODES_CTE
from tiercast.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def revenue(data_dir):
    with connect(data_dir) as conn:
        nodes = conn.sql(f"WITH {RETAIL_NODES_CTE} FROM retail_nodes").df()
    return nodes.pivot(index="unique_id", columns="ds", values="y")


def pivot_by_node_and_day(df):
    return df.toArrow().to_pandas().pivot(index="unique_id", columns="ds")


def test_publish_preserves_special_characters_and_overwrites_only_its_cutoff_partition(
    spark, tmp_path
):
    series_ids = ["", " a ", "A", "#b", 'c,"d"\\', "e\nf", "g\r\nh\r", "null", "茶\t"]
    series_df = create_df(
        spark,
        [(series_id, series_id or None) for series_id in series_ids],
        "unique_id string, dept string",
    )

    def publish(rows):
        forecasts_df = create_df(spark, rows, SCHEMAS["issued_forecasts"])
        return sorted(
            publishing.publish_wide(forecasts_df, series_df, str(tmp_path), 3).collect()
        )

    assert publish([]) == []
    values = {-1: 5.0, 0: 0.1 + 0.2, 2: -1e-300, 3: 5.0}
    initial_rows = [
        (series_id, day(t), y, day(0))
        for series_id in series_ids
        for t, y in values.items()
    ]
    expected_rows = [
        (day(0), series_id, series_id or None, 0.1 + 0.2, None, -1e-300)
        for series_id in sorted(series_ids)
    ]
    assert (
        publish([*initial_rows, *initial_rows, ("A", day(8), 1.0, day(7))])[:-1]
        == expected_rows
    )

    original_files = list_data_files(tmp_path / f"cutoff={day(0)}")
    replacement_row = (day(7), "unlisted", None, None, None, None)
    assert publish([("unlisted", day(7), None, day(7))]) == [
        *expected_rows,
        replacement_row,
    ]
    assert original_files and original_files <= list_data_files(tmp_path)
