"""Helpers to build small DataFrames and compare schemas and data, ignoring row order."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.frames import to_nullable_schema


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(to_nullable_schema(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(rows: Iterable[tuple], schema: str) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_arrow_table(rows, schema), to_nullable_schema(schema)
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(folder: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet dataset in ``folder`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*[map(_strip_timezone, column.to_pylist()) for column in table.columns])
    return sorted(rows, key=_sort_key)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert _type_name(actual_field.type) == _type_name(
            expected_field.type
        ), actual_field.name
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def assert_same_rows(actual: DataFrame | list[tuple], expected: list[tuple]) -> None:
    actual = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sorted(actual, key=_sort_key)
    )
    for left, right in zip(actual, sorted(expected, key=_sort_key)):
        assert left == right or _rows_approx_equal(left, right), f"{left} != {right}"
    assert len(actual) == len(expected)


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )


def _strip_timezone(value):
    if isinstance(value, dict):
        return tuple(map(_strip_timezone, value.values()))
    if isinstance(value, list):
        return tuple(map(_strip_timezone, value))
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that rounding errors don't change the row order."""
    exact_key = repr([None if isinstance(value, float) else value for value in row])
    return exact_key, [
        (i, value) for i, value in enumerate(row) if isinstance(value, float)
    ]


def _type_name(kind: pa.DataType) -> str:
    if pa.types.is_list(kind):
        return f"list<{_type_name(kind.value_type)}>"
    if pa.types.is_struct(kind):
        return ",".join(f"{field.name}:{_type_name(field.type)}" for field in kind)
    return "timestamp" if pa.types.is_timestamp(kind) else str(kind)
