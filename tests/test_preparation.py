"""Tests for sales preparation (stage 1) and its input validation."""

import json
import shutil

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError

from tests.builders import list_data_files, write_tiny_retail_csv
from tests.compare import assert_same_rows
from tests.odd_tables import SALES_DAYS
from tiercast.operators import audits
from tiercast.plans import stages
from tiercast.queries import preparation
from tiercast.sources import retail
from tiercast.sources.csv_files import write_csv
from tiercast.sources.tables import read_table


def test_prepare_sales_converts_csv_to_sorted_long_table_with_prices(spark, tmp_path):
    output_dir = tmp_path / "new" / "folder"
    long_df = stages.prepare_sales(
        spark, write_tiny_retail_csv(tmp_path / "raw"), str(output_dir)
    )
    assert dict(long_df.dtypes)["wday"] == "bigint"

    stored = pd.concat(
        map(pd.read_parquet, sorted(list_data_files(output_dir / stages.LONG_TABLE)))
    )
    revenue = stored.dollar_sales
    assert (len(revenue), revenue.isna().sum(), revenue.sum()) == (40, 7, 91.5)
    keys = list(zip(stored.unique_id, stored.date))
    assert keys == sorted(keys)
    assert set(pd.read_parquet(output_dir / stages.SERIES_TABLE).unique_id) == set(
        stored.unique_id
    )
    spec = json.loads((output_dir / stages.SPEC_FILE).read_text())
    assert spec == [["cat_id", "dept_id", "item_id"], ["state_id", "store_id"]]


def test_csv_round_trip_preserves_special_characters(spark, odd_dir, tmp_path):
    tables = retail.read_retail_inputs(spark, odd_dir, "parquet")
    for df, filename in zip(
        tables, (retail.SALES_CSV, retail.PRICES_CSV, retail.CALENDAR_CSV)
    ):
        write_csv(df, str(tmp_path / filename))
    for df, reloaded_df in zip(
        tables, retail.read_retail_inputs(spark, str(tmp_path), "csv")
    ):
        assert_same_rows(reloaded_df, df)


def test_multiline_csv_allows_newlines_in_quoted_fields(spark, tmp_path):
    raw_dir = write_tiny_retail_csv(tmp_path)
    for file in (tmp_path / retail.SALES_CSV, tmp_path / retail.PRICES_CSV):
        file.write_text(file.read_text().replace(",B_1_001,", ',"B\n1",'))
    long_df = stages.prepare_sales(
        spark, raw_dir, f"{raw_dir}/out", input_format="multiline-csv"
    )
    assert long_df.groupBy().sum("dollar_sales").first()[0] == 91.5


def test_malformed_csv_record_fails_the_stage(spark, tmp_path):
    raw_dir = write_tiny_retail_csv(tmp_path / "raw")
    with open(f"{raw_dir}/{retail.PRICES_CSV}", "a") as prices_file:
        prices_file.write("CA_1,B_1_001,11101,free\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        stages.prepare_sales(spark, raw_dir, str(tmp_path / "out"))


def test_rerun_with_max_series_overwrites_output_with_complete_series(
    spark, odd_dir, tmp_path
):
    def prepare_and_count(max_series):
        long_df = stages.prepare_sales(
            spark, odd_dir, str(tmp_path), max_series=max_series, input_format="parquet"
        )
        return dict(long_df.groupBy("unique_id").count().collect())

    expected_ids = sorted(prepare_and_count(0))[:3]
    assert prepare_and_count(3) == dict.fromkeys(expected_ids, SALES_DAYS)
    assert (
        sorted(pd.read_parquet(tmp_path / stages.SERIES_TABLE).unique_id)
        == expected_ids
    )


def test_unit_sales_are_preserved_for_day_missing_from_calendar(spark, tmp_path):
    raw_dir = write_tiny_retail_csv(tmp_path / "raw")
    calendar_path = tmp_path / "raw" / retail.CALENDAR_CSV
    calendar_path.write_text("\n".join(calendar_path.read_text().splitlines()[:-1]))
    last_day_rows = (
        stages.prepare_sales(spark, raw_dir, str(tmp_path / "out"))
        .where("i = 10")
        .collect()
    )
    assert sorted(row.unit_sales for row in last_day_rows) == [0, 1, 2, 4]
    assert {(row.date, row.sell_price) for row in last_day_rows} == {(None, None)}


def test_audit_fails_fast_on_invalid_schema(spark, odd_dir):
    sales_df, prices_df, calendar_df = retail.read_retail_inputs(
        spark, odd_dir, "parquet"
    )
    with pytest.raises(
        ValueError, match=r"sales table lacks the columns \['dept_id'\]"
    ):
        audits.audit_sales(sales_df.drop("dept_id"), prices_df, calendar_df)
    with pytest.raises(ValueError, match="day_3"):
        audits.audit_sales(
            sales_df.withColumnRenamed("d_3", "day_3"), prices_df, calendar_df
        )
    with pytest.raises(ValueError, match="sell_price"):
        audits.audit_sales(sales_df, prices_df.drop("sell_price"), calendar_df)


@pytest.mark.parametrize(
    "query", [preparation.audit_raw_inputs, preparation.prepare_sales_capped]
)
def test_rejects_price_file_missing_sell_price_column(spark, odd_dir, tmp_path, query):
    shutil.copytree(odd_dir, tmp_path, dirs_exist_ok=True)
    prices = pd.read_parquet(tmp_path / "sell_prices.parquet")
    prices.rename(columns={"sell_price": "price"}).to_parquet(
        tmp_path / "sell_prices.parquet"
    )
    with pytest.raises(
        ValueError, match=r"sell_prices table lacks the columns \['sell_price'\]"
    ):
        query(spark, str(tmp_path))
