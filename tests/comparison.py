"""Helpers for comparing Spark results with expected rows or DuckDB results, ignoring row order."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from staycast.sources.dataset import TABLE_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return conn


def run_reference_sql(data_dir: str, query: str) -> pa.Table:
    with connect_duckdb(data_dir) as conn:
        return conn.sql(query).to_arrow_table()


def to_comparable_tuples(
    rows: DataFrame | pa.Table | Iterable[Iterable],
) -> list[tuple]:
    """Convert rows to tuples, normalizing NaN so that matching tuples compare equal."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return [
        tuple(math.nan if value != value else value for value in row) for row in rows
    ]


def to_multiset(rows: DataFrame | pa.Table | Iterable[Iterable]) -> Counter:
    return Counter(to_comparable_tuples(rows))


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""
    left = to_multiset(actual)
    right = to_multiset(expected)
    unexpected = sorted((left - right).elements(), key=_sort_key)
    missing = sorted((right - left).elements(), key=_sort_key)
    assert len(unexpected) == len(
        missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"
    for row, expected_row in zip(unexpected, missing):
        assert len(row) == len(expected_row) and all(
            map(_close, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, query: str) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_reference_sql(data_dir, query)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(actual, expected)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float) and left is not right:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left is right or left == right


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6g}" for value in row if isinstance(value, float)]
