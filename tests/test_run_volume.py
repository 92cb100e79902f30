"""Tests that pipeline steps keep shuffle and storage sizes small without losing data."""

import numpy as np
import pytest

from tests.builders import (
    PANEL_SCHEMA,
    list_data_files,
    day,
    create_df,
    get_physical_plan,
)
from tiercast.operators import metrics, sales, strands
from tiercast.runtime import override_session_settings
from tiercast.sources.tables import SCHEMAS, write_table


@pytest.mark.parametrize("n_distinct", [4, 255, 256, 900])
def test_pack_unpack_round_trip_is_lossless(n_distinct):
    values = np.resize([0.0, -0.0, np.nan, np.inf, *np.arange(4, n_distinct) / 7], 900)
    positions = np.arange(900, dtype=np.int32)[::-1] * 3
    decoded_positions, decoded_values = strands._unpack(
        [strands._pack(positions, values)], None
    )
    assert (
        list(decoded_positions) == list(positions)
        and decoded_values.tobytes() == values.tobytes()
    )


def test_low_cardinality_series_packs_to_about_half_a_byte_per_value():
    revenue = np.random.default_rng(0).poisson(3, 1000) * 2.37
    assert len(strands._pack(np.arange(1000), revenue)) < 650


def test_write_table_compresses_dates_repeated_across_series(spark, tmp_path):
    columns = ("id DIV 1061 AS unique_id", "date_from_unix_date(int(id % 1061)) AS ds")
    write_table(
        spark.range(500_000, numPartitions=1).selectExpr(*columns), f"{tmp_path}/panel"
    )
    assert sum(file.stat().st_size for file in list_data_files(tmp_path)) < 60_000


def test_small_unit_counts_are_shuffled_as_bytes_without_data_loss(spark):
    units = {
        "a": [-128, 127],
        "b": [0, 128],
        "c": [-129, None],
        "d": [None] * 2,
        "e": [None, 2],
    }
    rows = [
        (*[name] * len(sales.ID_COLUMNS), *counts) for name, counts in units.items()
    ]
    id_schema = ", ".join(f"{name} string" for name in sales.ID_COLUMNS)
    wide_df = create_df(spark, rows, f"{id_schema}, d_1 long, d_2 long")
    prices_df = create_df(spark, [("a", "a", 1, 2.5)], SCHEMAS["sell_prices"])
    priced_df = sales.priced_series(
        wide_df, prices_df, [sales.Day(f"d_{i}", i, day(i), 1) for i in (1, 2)]
    )
    assert "small_units" in get_physical_plan(priced_df).split("Exchange")[1]
    assert dict(priced_df.dtypes)["units"] == "array<bigint>"
    assert dict(priced_df.select("id", "units").collect()) == units


@pytest.mark.parametrize("n_copies", [0, 3])
def test_clustered_naive_scale_does_not_assemble_full_histories(
    spark, monkeypatch, n_copies
):
    rows = [
        (series_id, day(t), float(t * t % 7))
        for series_id in (None, "a")
        for t in range(0, 40, 2)
    ]
    rows += [("b", day(t), None if t in (25, 41) else t / 4) for t in range(45, 20, -1)]
    rows += [
        *rows[19 : 19 + n_copies],
        ("a", day(50), 1.0),
        ("c", day(2), 0.5),
        ("c", None, 9.0),
    ]
    panel = create_df(spark, rows, PANEL_SCHEMA)
    expected = set(metrics.naive_scale(panel.dropna(subset="ds")).collect())

    monkeypatch.delattr(strands, "gather")
    with override_session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "11"}
    ):
        actual = metrics.naive_scale(panel, clustered=True).collect()
    assert len(actual) == 4 and set(actual) == expected
