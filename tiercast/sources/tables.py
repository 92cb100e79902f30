"""Batch and streaming Parquet I/O, with declared schemas for tables that have fixed columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructType

from tiercast.sources import filesystem

SCHEMAS = {
    "sell_prices": "store_id string, item_id string, wm_yr_wk bigint, sell_price double",
    "price_uploads": "line_id bigint, file_name string, line string",
    "till_scans": (
        "scan_id bigint, store_id string, item_id string, sold_at timestamp_ntz, units bigint,"
        " received_at timestamp_ntz"
    ),
    "unit_corrections": (
        "correction_id bigint, id string, d string, unit_sales bigint,"
        " received_at timestamp_ntz, reason string"
    ),
    "hierarchy_specs": "spec_name string, dimensions array<array<string>>",
    "series_attributes": (
        "unique_id string, item_id string, dept_id string, cat_id string, store_id string,"
        " state_id string"
    ),
    "daily_series": "unique_id string, ds date, y double",
    "issued_forecasts": "unique_id string, ds date, y_hat double, cutoff date",
    "candidate_forecasts": "unique_id string, ds date, y_hat double, cutoff date, model string",
}

# Use large pages: each is compressed independently, so dates shared across series repeat per page.
WRITE_OPTIONS = {
    "parquet.page.row.count.limit": 250_000,
    "parquet.compression.codec.zstd.level": 6,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``, which may be a file or a directory."""
    return filesystem.join(data_dir, f"{name}.parquet")


def require_columns(
    rows: DataFrame, required_columns: Iterable[str], table_name: str
) -> None:
    """Raise a ValueError listing any required columns missing from ``rows``."""
    missing = sorted(set(required_columns) - set(rows.columns))
    if missing:
        raise ValueError(f"The {table_name} table lacks the columns {missing}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared.

    Raise if a declared column is missing from the files, since Spark would read it as all nulls.
    """
    inferred_df = spark.read.parquet(table_path(data_dir, name))
    if name not in SCHEMAS:
        return inferred_df
    declared_df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    require_columns(inferred_df, declared_df.columns, name)
    return declared_df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in names]


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame backed by the written files."""
    filesystem.require_replaceable(rows.sparkSession, path)
    # Don't dictionary-encode doubles: bit-packed indices hide per-series repeats from the codec.
    double_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, DoubleType)
    ]
    options = WRITE_OPTIONS | {
        f"parquet.enable.dictionary#{name}": False for name in double_columns
    }
    rows.write.mode("overwrite").options(**options).parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_feed(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Read a Parquet stream from ``path``, which may be a directory or a single file."""
    # The file stream source requires a directory unless the path is a glob pattern.
    parent, _, name = path.rstrip("/").rpartition("/")
    glob_pattern = filesystem.join(parent or ".", "{" + name + "}")
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(glob_pattern)
