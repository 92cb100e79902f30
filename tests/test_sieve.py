"""Tests that Bloom filtering before an anti-join reduces shuffling without changing the result."""

from collections import Counter

import pytest

from tests.builders import create_df, get_physical_plan
from tiercast.operators import sieve
from tiercast.sources.keyed_table import KeyedTable


@pytest.mark.parametrize(
    ("words", "key_type"), [(1, "long"), (2**21, "long"), (2**21, "int")]
)
def test_bloom_anti_join_matches_left_anti_join(spark, monkeypatch, words, key_type):
    monkeypatch.setattr(sieve, "FILTER_WORDS", words)
    df = create_df(
        spark, [(k, "x") for k in (*range(500), 1, 3, None)], "k long, v string"
    )
    excluded_df = create_df(
        spark, [(k,) for k in (*range(0, 900, 3), 3, None)], f"k {key_type}"
    )
    expected = df.join(excluded_df, "k", "left_anti").collect()
    assert Counter(sieve.bloom_anti_join(df, excluded_df, ["k"]).collect()) == Counter(
        expected
    )


def test_keyed_table_read_does_not_shuffle_unchanged_rows(spark, spread_out, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(100).selectExpr("id", "0 AS v"))
    table.upsert(spark.range(98, 102).selectExpr("id", "1 AS v"))
    assert "Exchange" not in get_physical_plan(table.read()).split("FileScan")[0]
    assert sorted(table.read().collect()) == [(k, int(k >= 98)) for k in range(102)]
