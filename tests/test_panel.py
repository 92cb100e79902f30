"""Tests for panel deduplication, gap filling and packing series into arrays."""

import datetime as dt

import pytest
from pyspark.sql.functions import col

from tests.builders import PANEL_SCHEMA, create_daily_panel, day, create_df
from tests.compare import assert_same_rows
from tiercast.operators import blocks, panel


def test_pack_leaves_nulls_in_gaps_that_span_whole_blocks(spark):
    values = {-20: 1.0, -1: None, 0: 2.0, 70: 3.0}
    df = create_df(
        spark,
        [("a", t, y) for t, y in values.items()] * 3,
        "key string, t int, y double",
    )
    packed = blocks.pack(df, ["key"], col("t"), col("y")).first()
    assert packed.start == -20
    assert packed["values"] == [values.get(t) for t in range(-20, 71)]


def test_deduplicate_panel_preserves_nulls_and_timestamps(spark):
    times = [dt.datetime(2024, 3, 9, 1, 30) + dt.timedelta(hours=k) for k in range(60)]
    rows = [
        ("a", time, None if k % 5 == 0 else float(k)) for k, time in enumerate(times)
    ]
    hourly_df = create_df(
        spark, rows * 2, "unique_id string, ds timestamp_ntz, y double"
    )
    assert sorted(map(tuple, panel.deduplicate_panel(hourly_df).collect())) == rows


@pytest.mark.parametrize("time_type", ["date", "timestamp_ntz"])
def test_row_changes_span_gaps_and_propagate_nulls(spark, time_type):
    values = {0: 1.0, 1: 4.0, 90: 2.0, 91: None, 92: 8.0, 95: 9.0}
    df = create_df(
        spark, [("a", day(t), y) for t, y in values.items()] * 2, PANEL_SCHEMA
    )
    changes_df = panel.row_changes(
        df.withColumn("ds", col("ds").cast(time_type))
    ).orderBy("ds")
    assert [row.change for row in changes_df.collect()] == [None, 3, -2, None, None, 1]


def test_fill_gaps_extends_to_the_given_bounds_and_is_idempotent(spark):
    sparse_df = create_df(
        spark,
        [("a", day(2), 5.0), ("a", day(3), None), ("a", day(5), 7.0)],
        PANEL_SCHEMA,
    )
    filled_df = panel.fill_gaps(sparse_df, start=day(1), end=day(6))
    rows = filled_df.orderBy("ds").collect()
    assert [row.ds for row in rows] == [day(k) for k in range(1, 7)]
    assert [row.y for row in rows] == [0, 5, 0, 0, 7, 0]
    assert [row.filled for row in rows] == [True, False, True, True, False, True]
    assert_same_rows(panel.fill_gaps(filled_df).drop("filled"), filled_df)


@pytest.mark.parametrize("freq", ["D", "2W"])
def test_resample_rejects_unsupported_frequencies(spark, freq):
    with pytest.raises(ValueError, match="Cannot resample"):
        panel.resample(create_daily_panel(spark, {"a": [1.0]}), freq)


def test_future_dates_requires_positive_horizon(spark):
    with pytest.raises(ValueError, match="at least 1"):
        panel.future_dates(create_daily_panel(spark, {"a": [1.0]}), 0, ["D"])
