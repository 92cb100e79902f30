"""Read and write CSV files with a header row and RFC 4180 quoting."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from tiercast.sources import filesystem

MAX_COLUMNS = 200_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, DataType],
    default_type: DataType | None = None,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV, matching columns by header name in any order and failing on malformed records.

    Columns missing from ``column_types`` use ``default_type``. If that is None, their types are
    inferred, at the cost of a second pass over the file. ``multiline`` allows line breaks in quoted
    fields, at the cost of reading each file in a single task.
    """
    options = {"maxColumns": MAX_COLUMNS, "mode": "FAILFAST", "multiLine": multiline}
    reader = spark.read.options(**_CSV_OPTIONS, **options)
    file_schema = reader.csv(path, inferSchema=default_type is None).schema
    fields = [
        StructField(f.name, column_types.get(f.name, default_type or f.dataType))
        for f in file_schema
    ]
    return reader.csv(path, schema=StructType(fields), enforceSchema=False)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv`` at ``path``, preserving line breaks and empty strings."""
    # Use a null sentinel that never occurs in the data, so only unquoted empty fields are null.
    options = {
        "maxColumns": MAX_COLUMNS,
        "mode": "FAILFAST",
        "multiLine": True,
        "nullValue": "\0",
    }
    reader = spark.read.options(**_CSV_OPTIONS, **options, lineSep="\n")
    return reader.csv(path, schema=schema, enforceSchema=False).select(*schema.names)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one CSV file per partition, preserving string values exactly."""
    filesystem.require_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
