"""Helpers to build small tables and to compare results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from reelhouse.sources.schemas import TABLE_SCHEMAS


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named source schema, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark: SparkSession, name: str, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB over a folder of source tables."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted deterministically by value."""
    columns = (column.to_pylist() for column in _as_arrow(result).columns)
    return sort_rows(zip(*columns, strict=True))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values first, so that rounding errors cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            value if isinstance(value, float) else 0.0 for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert all(map(_values_match, left, right)) and len(left) == len(
            right
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame | pa.Table, data_dir: str, query: str) -> None:
    """Assert that a result matches the reference query's column names, types and rows."""
    actual_table = _as_arrow(actual)
    expected_table = run_sql(data_dir, query)
    assert _get_column_types(actual_table) == _get_column_types(
        expected_table
    ), f"{_get_column_types(actual_table)} != {_get_column_types(expected_table)}"
    assert_rows(actual_table, collect_sorted_rows(expected_table))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After execution, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _get_column_types(arrow_table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in arrow_table.schema]


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
