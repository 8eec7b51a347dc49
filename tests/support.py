"""Helpers for comparing tables and running reference SQL queries."""

import csv
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

RELATIVE_TOLERANCE = 1e-9


def write_csv_file(path: Path, header: Sequence[str], rows: Iterable[Sequence]) -> str:
    """Write an Excel-style CSV file with a UTF-8 BOM and CRLF line endings."""
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows([header, *rows])
    return str(path)


def run_sql(query: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a directory of Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable, absolute: float = 1e-9
) -> None:
    """Assert rows match in any order, including duplicates. Floats use a tolerance as summation order can vary."""
    actual = _get_sorted_rows(actual)
    expected = _get_sorted_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right), f"{left} != {right}"
        assert all(
            _values_match(a, b, absolute) for a, b in zip(left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _get_sorted_rows(table: DataFrame | Iterable) -> list[tuple]:
    rows = table.collect() if isinstance(table, DataFrame) else table
    return sorted(map(tuple, rows), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected, absolute: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=RELATIVE_TOLERANCE, abs_tol=absolute
        )
    return type(actual) is type(expected) and actual == expected
