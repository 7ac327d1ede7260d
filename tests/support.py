"""Helpers for building small test tables and comparing results."""

import math
import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from wayside import plain_sql
from wayside.schemas import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}

START = datetime(2025, 3, 1, tzinfo=UTC)


def time_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(**offset)


def to_arrow_type(sql_type: str) -> pa.DataType:
    if sql_type.startswith("decimal"):
        return pa.decimal128(
            *map(int, sql_type.removeprefix("decimal").strip("()").split(","))
        )
    return ARROW_TYPES[sql_type]


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Append one Parquet file to each named table. Columns missing from a row are written as null."""
    for name in SCHEMAS:
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        columns = {}
        for column, sql_type in SCHEMAS[name].columns.items():
            values = [row.get(column) for row in rows]
            if sql_type.startswith("decimal"):
                string_values = [
                    None if value is None else str(value) for value in values
                ]
                columns[column] = pa.array(string_values, pa.string()).cast(
                    to_arrow_type(sql_type)
                )
            else:
                columns[column] = pa.array(values, to_arrow_type(sql_type))
        pq.write_table(
            pa.table(columns),
            folder / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet",
        )
    return str(folder)


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def collect_dicts(result: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timezone-aware timestamps that do not depend on the local time zone."""
    return result.toArrow().to_pylist()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement against the tables in `data_dir` using in-process DuckDB."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.is_file() or any(path.glob("*.parquet")):
                connection.register(name, pq.read_table(path))
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""
    actual_rows = sorted(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]} / {expected_rows[:5]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(
    result: DataFrame, statement_name: str, data_dir: str, tolerance: float = 1e-9
) -> None:
    expected = run_sql(plain_sql.load_statement(statement_name), data_dir)
    actual = result.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_tuples(actual), collect_tuples(expected), tolerance)


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        _to_text(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else _to_text(value)
        for value in row
    ]


def _to_text(value) -> str:
    return str(value.timestamp() if isinstance(value, datetime) else value)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance
        )
    return actual == expected
