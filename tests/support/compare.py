"""Helpers for comparing job output with reference SQL results from DuckDB."""

import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa

from ebbline.sources.schemas import SCHEMAS
from ebbline.sql_definitions import SqlDefinitions

DEFINITIONS = SqlDefinitions()


@cache
def sql_session(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with the raw tables in ``data_dir`` as views."""
    conn = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(table)
    return conn


def sql_result(data_dir: str, name: str) -> duckdb.DuckDBPyRelation:
    """Return the DuckDB relation for the named SQL definition."""
    return sql_session(data_dir).sql(DEFINITIONS.statement(name))


def assert_matches_sql(
    actual: pa.Table, conn: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that columns, types and rows match the SQL result, ignoring row order."""
    expected = conn.sql(sql).to_arrow_table()
    actual = actual.cast(
        pa.schema([(f.name, _strip_timezone(f.type)) for f in actual.schema])
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or _is_close(got, wanted), f"{got} != {wanted}"


def _strip_timezone(dtype: pa.DataType) -> pa.DataType:
    return pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so floating-point error cannot change the order."""
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*map(_to_python_values, sorted_table.columns)))


def _to_python_values(column: pa.ChunkedArray) -> list:
    """Convert a column to a list. Dates become strings, as Python has no dates before year 1."""
    return (
        column.cast(pa.string()) if pa.types.is_date(column.type) else column
    ).to_pylist()


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted
