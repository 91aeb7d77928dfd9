"""Helpers for comparing Spark results with expected tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, (result.select(*columns) if columns else result).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_rows(result: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match ``expected``, given in ``collect_sorted_rows`` order, within rounding error."""

    def approx_if_numeric(value: object) -> object:
        return pytest.approx(value, rel=1e-9) if type(value) in (int, float) else value

    assert collect_sorted_rows(result) == [
        tuple(map(approx_if_numeric, row)) for row in expected
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(table.schema, key=lambda field: field.type == pa.float64())
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_table(result: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles have a tolerance for summation order."""
    actual = result.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for field, actual_col, expected_col in zip(
        actual.schema, _sort_table(actual).columns, _sort_table(expected).columns
    ):
        if field.type == pa.float64():
            assert actual_col.is_null() == expected_col.is_null(), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-12,
                err_msg=field.name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def assert_matches_sql(result: DataFrame, query: str, folder: str | Path) -> None:
    assert_same_table(result, connect_duckdb(folder).sql(query).to_arrow_table())
