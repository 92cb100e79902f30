"""Tests for keyed table upserts, compaction and recovery from failed writes."""

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from tests.builders import create_df
from tiercast.operators import sales
from tiercast.queries.preparation_sql import CORRECTED_UNITS_SQL, MERGED_PRICES_SQL
from tiercast.sources.keyed_table import KeyedTable
from tiercast.sources.retail import read_retail_inputs
from tiercast.sources.tables import read_table


def create_key_value_df(spark, *rows):
    return create_df(spark, rows, "key string, value int")


@pytest.mark.parametrize(("rewrite_share", "superseded"), [(0, 4), (100, 3)])
def test_upsert_replaces_all_rows_with_matching_keys_across_compactions(
    spark, tmp_path, monkeypatch, rewrite_share, superseded
):
    monkeypatch.setattr("tiercast.sources.keyed_table.REWRITE_SHARE", rewrite_share)
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=3)
    table.upsert(create_key_value_df(spark, ("a", 1), ("a", 2), ("b", 1)))
    table.upsert(create_key_value_df(spark, ("a", 3), ("c", 1)))
    table.upsert(create_key_value_df(spark, ("c", None), ("c", 5)))
    expected = {("a", 3), ("b", 1), ("c", None), ("c", 5)}
    assert set(table.read().collect()) == expected and table.superseded_paths() == []

    table.upsert(create_key_value_df(spark))
    table.upsert(create_key_value_df(spark, ("d", 1)))
    assert (
        set(table.read().collect()) == expected | {("d", 1)}
        and table.read().count() == 5
    )
    assert (table.version(), len(table.superseded_paths())) == (4, superseded)


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(create_key_value_df(spark, ("a", 1)))
    with pytest.raises(PySparkException, match="lost"):
        table.upsert(
            spark.range(1).selectExpr("'a' AS key", "int(raise_error('lost')) AS value")
        )
    (tmp_path / "0000000001-changes").mkdir(exist_ok=True)
    pd.DataFrame({"key": ["z"]}).to_parquet(
        tmp_path / "0000000001-changes" / "part-0.parquet"
    )
    assert table.read().collect() == [("a", 1)]

    table.upsert(create_key_value_df(spark, ("a", 2)))
    assert table.read().collect() == [("a", 2)]
