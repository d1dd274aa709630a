"""Helpers for comparing Spark results with DuckDB results or expected rows, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def query_export(export_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables of a flat export."""
    with duckdb.connect() as connection:
        for path in Path(export_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples, nulls first, timestamps as epoch microseconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_values = (
        _normalize_timestamps(table[name]).to_pylist()
        for name in columns or table.column_names
    )
    return sorted(zip(*column_values, strict=True), key=_sort_key)


def assert_same_table(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match. Doubles use a tolerance because summation order can vary."""
    actual_table, expected_table = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _columns(actual_table) == _columns(expected_table)
    assert actual_table.num_rows == expected_table.num_rows
    for actual_row, expected_row in zip(
        rows(actual_table), rows(expected_table), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _normalize_timestamps(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (c.name, str(c.type).split("[")[0].removeprefix("large_")) for c in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values before doubles, whose last digits may differ between engines."""
    exact_keys = [
        (0, 0) if v is None else (1, 0) if isinstance(v, float) else (2, v) for v in row
    ]
    double_keys = [
        (1, 0) if math.isnan(v) else (0, v) for v in row if isinstance(v, float)
    ]
    return exact_keys, double_keys


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isclose(found, wanted, rel_tol=1e-9)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return found == wanted
