"""Assertions for comparing Spark and DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        conn.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return conn


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result_df`` has the same columns, types and rows as the DuckDB query result."""
    with connect(data_dir) as conn:
        assert_same_table(result_df.toArrow(), pa.table(conn.sql(sql)))


def assert_same_rows(left_df: DataFrame, right_df: DataFrame) -> None:
    """Assert that two DataFrames contain the same rows, comparing the columns of ``left_df``."""
    assert_same_table(left_df.toArrow(), right_df.select(*left_df.columns).toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert table equality within float tolerance. Null, NaN and infinity must match exactly."""
    assert actual.column_names == expected.column_names
    assert _type_names(actual) == _type_names(expected)
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_nested(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), 1e-9, 1e-7, err_msg=name
            )
        elif pa.types.is_nested(actual_col.type):
            assert (
                actual_col.to_pylist() == expected_col.to_pylist()
            ), f"values differ in {name}"
        else:
            assert actual_col.equals(expected_col), f"values differ in {name}"


def _type_names(table: pa.Table) -> list[str]:
    return [
        f"[{t.value_type}]" if pa.types.is_list(t) else str(t)
        for t in table.schema.types
    ]
