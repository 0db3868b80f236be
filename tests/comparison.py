"""Helpers for comparing Spark results with DuckDB results and rows computed in Python."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from sparestock.sources.schemas import SOURCE_SCHEMAS
from sparestock.sql_checks import build_check_sql


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
    return connection


def run_sql_statement(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL statement in DuckDB and return the result as an Arrow table."""
    with connect(data_dir) as connection:
        return connection.sql(build_check_sql(name)).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    table = _to_arrow_table(result)
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return _sort_rows(zip(*values))


def get_single_row(df: DataFrame) -> dict:
    """Return the DataFrame's only row as a dict."""
    (row,) = df.toArrow().to_pylist()
    return row


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, counting duplicates, within a float tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows."""
    table = _to_arrow_table(actual)
    assert table.column_names == expected.column_names, (
        table.column_names,
        expected.column_names,
    )
    assert table.schema.types == expected.schema.types, (
        table.schema.types,
        expected.schema.types,
    )
    assert_same_rows(collect_sorted_rows(table), collect_sorted_rows(expected))


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (v is not None, round(v, 5) if isinstance(v, float) else v) for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)
