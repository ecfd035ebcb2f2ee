"""Helpers for running SQL over a data directory and comparing tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(data_dir, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def read_parquet_rows(data_dir, table_name: str) -> list[dict]:
    """Read the rows of a Parquet table without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert columns, types and rows match, ignoring row order, with a 1e-9 float tolerance."""
    table = actual.toArrow()
    # Spark timestamps are tagged as UTC, while DuckDB's are timezone-naive.
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    assert table.column_names == expected.column_names
    assert types == expected.schema.types
    table = table.cast(pa.schema(zip(table.column_names, types)))
    assert_same_rows(
        *([tuple(row.values()) for row in t.to_pylist()] for t in (table, expected))
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert rows match in any order, comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        rows_match = all(_is_close(a, b, tolerance) for a, b in pairs)
        assert rows_match, f"{actual_row} is not {expected_row}"


def _row_sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return [str(value) for value in row if not isinstance(value, float)], floats


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
