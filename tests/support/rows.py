"""Helpers for writing small test exports from dicts and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from daytally.queries import TODAY, sql
from daytally.sources.schemas import TABLE_SCHEMAS

Record = dict[str, Any]

PAST_TIMESTAMP = datetime(2026, 1, 1)
NOON = datetime(2026, 9, 30, 12)

_DEFAULTS = {
    "user_id": 1,
    "habit_id": 1,
    "daily_record_id": 1,
    "habit_name": "Read",
    "schedule": "daily",
    "start_date": PAST_TIMESTAMP.date(),
    "archived": 0,
    "log_date": TODAY,
    "completed": 1,
    "task_name": "Write",
    "category": "work",
    "priority": 2,
    "model_mode": "planning",
    "created_at": PAST_TIMESTAMP,
    "updated_at": PAST_TIMESTAMP,
    "saved_at": PAST_TIMESTAMP,
}


def days_ago(days: int) -> date:
    return TODAY - timedelta(days=days)


def write_export(folder: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write every table as Parquet, empty unless provided. Missing required columns get defaults.

    By default, IDs start at 1 and commands are issued and received in list order.
    """
    folder.mkdir(parents=True, exist_ok=True)
    for name, table_schema in TABLE_SCHEMAS.items():
        rows = []
        for row_id, overrides in enumerate(tables.get(name, []), start=1):
            timestamp = NOON + timedelta(seconds=row_id)
            defaults = _DEFAULTS | {
                table_schema.id_column: row_id,
                "user_name": f"user {row_id}",
                "issued_at": timestamp,
                "received_at": timestamp,
            }
            rows.append(
                {c: defaults.get(c) for c in table_schema.required} | dict(overrides)
            )
        arrow_schema = pa.schema(
            (column, _arrow_type(dtype))
            for column, dtype in table_schema.columns.items()
        )
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table(folder: str, name: str) -> list[Record]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def records(df: DataFrame) -> list[Record]:
    return df.toArrow().to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected = records(df.select(*columns) if columns else df)
    return sorted((tuple(record.values()) for record in selected), key=_sort_key)


def run_reference_sql(folder: str, query: str) -> list[Record]:
    """Run a named query, or a SQL statement that references named queries, in DuckDB."""
    statement = sql.expand_macros(f"FROM @{query}" if query.isidentifier() else query)
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(statement)).to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[Record],
    expected: Iterable[Record],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order: floats within the tolerance, other values exactly."""
    actual = records(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    assert len(actual) == len(expected)

    def row_sort_key(record: Record) -> tuple:
        names = sorted(record, key=lambda name: (name in inexact_columns, name))
        return _sort_key([record[name] for name in names])

    inexact_columns = {
        n for r in actual for n, value in r.items() if isinstance(value, (float, list))
    }
    for left, right in zip(
        sorted(actual, key=row_sort_key), sorted(expected, key=row_sort_key)
    ):
        assert _is_close(left, right, tolerance), f"\n     got {left}\nexpected {right}"


def _sort_key(values: Iterable[Any]) -> tuple:
    return tuple(
        (value is not None, repr(value) if isinstance(value, (list, dict)) else value)
        for value in values
    )


def _is_close(left: Any, right: Any, tolerance: float) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        same_keys = left.keys() == right.keys()
        return same_keys and all(
            _is_close(left[name], right[name], tolerance) for name in left
        )
    if isinstance(left, list) and isinstance(right, list):
        pairs = zip(left, right)
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def _arrow_type(dtype: str) -> pa.DataType:
    if dtype.startswith("struct<"):
        fields = (
            field.split(": ")
            for field in dtype.removeprefix("struct<")[:-1].split(", ")
        )
        return pa.struct((name, _arrow_type(field_type)) for name, field_type in fields)
    return {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "double": pa.float64(),
        "string": pa.string(),
        "date": pa.date32(),
        "timestamp_ntz": pa.timestamp("us"),
        "array<string>": pa.list_(pa.string()),
    }[dtype]
