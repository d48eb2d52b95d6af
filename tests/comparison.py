"""Helpers for comparing a DataFrame with the result of a reference SQL query in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from vigilog.schemas import TABLE_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def _column_signatures(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            (value is None, value) for value in row if not isinstance(value, float)
        ],
    )


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the DataFrame and the SQL result have the same schema and rows, in any order. Return the row count."""
    found = result_df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _column_signatures(found) == _column_signatures(
        expected
    ), f"found {_column_signatures(found)}, expected {_column_signatures(expected)}"
    for found_row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"{data_dir}: found {found_row}, expected {expected_row}"
    assert (
        found.num_rows == expected.num_rows
    ), f"{data_dir}: {found.num_rows} rows, expected {expected.num_rows}"
    return found.num_rows
