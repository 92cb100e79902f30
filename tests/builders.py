"""Helpers for building small test inputs and loading tables into pandas to verify results."""

import datetime as dt
from collections.abc import Mapping, Sequence
from pathlib import Path

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiercast.sources import retail

START = dt.date(2024, 1, 1)
PANEL_SCHEMA = "unique_id string, ds date, y double"

_SALES = """id,item_id,dept_id,cat_id,store_id,state_id,d_1,d_2,d_3,d_4,d_5,d_6,d_7,d_8,d_9,d_10
A_1_001_CA_1_evaluation,A_1_001,A_1,A,CA_1,CA,1,0,2,1,0,3,1,2,0,1
A_1_001_TX_1_evaluation,A_1_001,A_1,A,TX_1,TX,0,1,1,0,2,0,1,1,3,0
A_2_001_CA_2_evaluation,A_2_001,A_2,A,CA_2,CA,4,4,4,4,4,4,4,4,4,4
B_1_001_CA_1_evaluation,B_1_001,B_1,B,CA_1,CA,0,0,0,0,0,0,0,1,0,2
"""

_PRICES = """store_id,item_id,wm_yr_wk,sell_price
CA_1,A_1_001,11101,2.0
CA_1,A_1_001,11102,2.5
TX_1,A_1_001,11101,2.0
TX_1,A_1_001,11102,2.0
CA_2,A_2_001,11101,0.5
CA_2,A_2_001,11102,0.5
CA_1,B_1_001,11102,10.0
"""


def day(offset: int) -> dt.date:
    """Return the date ``offset`` days after ``START``."""
    return START + dt.timedelta(offset)


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_daily_panel(
    spark: SparkSession, series: Mapping[str, Sequence[float | None]]
) -> DataFrame:
    """Create a panel of daily series starting on ``START``, each in descending date order."""
    rows = [
        (series_id, day(t), y)
        for series_id, values in series.items()
        for t, y in enumerate(values)
    ]
    return create_df(spark, rows[::-1], PANEL_SCHEMA)


def write_tiny_retail_csv(output_dir: Path) -> str:
    """Write retail CSVs for four ten-day series, one of which has no price in the first week."""
    dates = pd.date_range("2011-01-29", periods=10)
    calendar_rows = [
        f"{d:%F},{11101 + k // 7},{d:%A},d_{k + 1},{k % 7 + 1}"
        for k, d in enumerate(dates)
    ]
    output_dir.mkdir(exist_ok=True)
    (output_dir / retail.SALES_CSV).write_text(_SALES)
    (output_dir / retail.PRICES_CSV).write_text(_PRICES)
    (output_dir / retail.CALENDAR_CSV).write_text(
        "\n".join(["date,wm_yr_wk,weekday,d,wday", *calendar_rows])
    )
    return str(output_dir)


def read_distinct(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read a Parquet table into pandas and drop duplicate rows."""
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet").drop_duplicates()


def load_training_histories(data_dir: str, lag_days: int) -> dict[str, pd.Series]:
    """Load zero-filled, date-indexed wholesale series up to ``lag_days`` before the latest date."""
    daily_pdf = read_distinct(data_dir, "daily_series")
    train_pdf = daily_pdf[daily_pdf.ds <= daily_pdf.ds.max() - dt.timedelta(lag_days)]
    return {
        series_id: group.set_index(pd.to_datetime(group.ds))
        .y.sort_index()
        .asfreq("D")
        .fillna(0.0)
        for series_id, group in train_pdf.groupby("unique_id")
    }


def group_by_series(forecasts_df: DataFrame) -> dict[str, pd.DataFrame]:
    """Collect forecasts into one pandas DataFrame per series, sorted by date."""
    return dict(
        iter(forecasts_df.toArrow().to_pandas().sort_values("ds").groupby("unique_id"))
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_data_files(directory: Path | str) -> set[Path]:
    """Return the Spark part files under ``directory``. Each write generates new file names."""
    return set(Path(directory).rglob("part-*"))
