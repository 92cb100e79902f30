"""The three raw retail inputs: wide-format unit sales, weekly prices and the calendar."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DateType, DoubleType, LongType, StringType

from tiercast.functions.identifiers import ATTRIBUTES
from tiercast.sources import filesystem
from tiercast.sources.csv_files import read_csv
from tiercast.sources.tables import read_tables

# File names used by the public M5 competition dataset.
SALES_CSV = "sales_train_evaluation.csv"
PRICES_CSV = "sell_prices.csv"
CALENDAR_CSV = "calendar.csv"

FILE_FORMATS = ("csv", "multiline-csv", "parquet")

_CSV_TYPES = {
    **dict.fromkeys(["id", *ATTRIBUTES, "d", "weekday"], StringType()),
    **dict.fromkeys(
        ["event_name_1", "event_type_1", "event_name_2", "event_type_2"], StringType()
    ),
    "date": DateType(),
    "wm_yr_wk": LongType(),
    "sell_price": DoubleType(),
}


class RetailInputs(NamedTuple):
    """``sales`` has one row per item and store, and one ``d_N`` column per calendar day."""

    sales: DataFrame
    prices: DataFrame
    calendar: DataFrame


def read_retail_inputs(
    spark: SparkSession, data_dir: str, file_format: str
) -> RetailInputs:
    """Read the inputs from three CSV files or three Parquet tables.

    Use ``multiline-csv`` for files with line breaks in quoted fields, which are not splittable.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"Unknown file format {file_format!r}; use one of {FILE_FORMATS}"
        )
    if file_format == "parquet":
        table_names = ("wide_units", "sell_prices", "retail_calendar")
        return RetailInputs(*read_tables(spark, data_dir, *table_names))

    def read_input_csv(file_name: str, default_type: DataType | None) -> DataFrame:
        path = filesystem.join(data_dir, file_name)
        multiline = file_format == "multiline-csv"
        return read_csv(spark, path, _CSV_TYPES, default_type, multiline=multiline)

    sales = read_input_csv(SALES_CSV, LongType())
    prices = read_input_csv(PRICES_CSV, StringType())
    calendar = read_input_csv(CALENDAR_CSV, None)
    long_casts = {
        name: calendar[name].cast("long")
        for name, dtype in calendar.dtypes
        if dtype == "int"
    }
    return RetailInputs(sales, prices, calendar.withColumns(long_casts))
