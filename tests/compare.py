"""Helpers for comparing results with each other and with DuckDB query output."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, counting duplicates and ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _schema_signature(actual) == _schema_signature(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if not all(map(_values_match, a, b))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first {mismatches[0]}"


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list of tuples, or of values for a single column."""
    rows = _sorted_rows((df.select(*columns) if columns else df).toArrow())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(column_type: pa.DataType) -> str:
        if pa.types.is_timestamp(column_type):
            return "instant" if column_type.tz else "local time"
        if pa.types.is_list(column_type):
            return f"list of {normalize_type(column_type.value_type)}"
        return str(column_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows, comparing double columns last so that rounding errors do not change the order."""

    def sort_key(value):
        if isinstance(value, dict):
            value = list(value.values())
        if isinstance(value, list):
            return True, [sort_key(element) for element in value]
        return value is not None, value

    column_order = sorted(
        range(table.num_columns), key=lambda i: table.field(i).type == pa.float64()
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [sort_key(row[i]) for i in column_order])


def _values_match(left, right) -> bool:
    """Compare floats with a tolerance. Integers must match exactly, even when stored as doubles."""
    if isinstance(left, float) and isinstance(right, float):
        if not (left.is_integer() and right.is_integer()):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right
