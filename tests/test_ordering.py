"""Tests for global row positions and exact medians across multiple partitions."""

import math
import random
import statistics

import pytest
from pyspark.sql.functions import desc

from tests.builders import create_df
from tiercast.operators.ordering import exact_medians, with_position

pytestmark = pytest.mark.usefixtures("spread_out")


def test_positions_follow_code_point_order(spark):
    names = ["a", "B", "a ", "", "Ｔ", "\U0001f375", *map(str, range(300))]
    df = create_df(spark, [(name,) for name in names], "name string")
    actual = dict(with_position(df, [desc("name")], "position").collect())
    assert actual == {name: k for k, name in enumerate(sorted(names, reverse=True))}


def test_weighted_position_is_sum_of_preceding_weights(spark):
    df = create_df(spark, [(k, k) for k in range(50)], "key int, weight long")
    for key, _, position in with_position(
        df, ["key"], "position", weight="weight"
    ).collect():
        assert position == sum(range(key))


def test_exact_medians_match_statistics_median(spark):
    rng = random.Random(1)
    groups = {
        "odd": [rng.random() for _ in range(301)],
        "even": [rng.random() for _ in range(200)],
        "ties": [1.0] * 100 + [2.0] * 100,
        "single": [5.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_df(spark, rows, "key string, x double")
    actual = dict(exact_medians(df, ["key"], ["x"]).collect())
    assert actual == {key: statistics.median(values) for key, values in groups.items()}


def test_nan_sorts_above_infinity_and_all_null_column_has_null_median(spark):
    rows = [
        (math.nan, math.nan, None),
        (math.inf, math.nan, None),
        (1.0, math.inf, None),
    ]
    df = create_df(spark, rows, "a double, b double, c double")
    a, b, c = exact_medians(df, [], ["a", "b", "c"]).first()
    assert a == math.inf and math.isnan(b) and c is None


def test_medians_of_many_groups_across_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr("tiercast.operators.ordering.MEDIAN_BLOCK", 4)
    rng = random.Random(2)
    groups = {
        key or None: rng.choices(range(9), k=rng.randint(1, 12)) for key in range(1_500)
    }
    df = create_df(
        spark,
        [(k, float(x)) for k, xs in groups.items() for x in xs],
        "key int, x double",
    )
    actual = dict(exact_medians(df, ["key"], ["x"]).collect())
    assert actual == {key: statistics.median(values) for key, values in groups.items()}
