"""Helpers for comparing Spark results with DuckDB reference results."""

import importlib
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa

from airshed.plans.catalog import Query
from airshed.sources.dataset import TABLE_SCHEMAS


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL from the query's companion `_sql` module, or None if it has none."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def run_sql(
    sql: str, data_dir: str, tables: Iterable[str] = tuple(TABLE_SCHEMAS)
) -> pa.Table:
    """Run `sql` in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point error from summation order."""
    actual = _normalize_types(actual)
    expected = _normalize_types(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            assert all(
                _is_close(actual_row[name], expected_row[name]) for name in actual_row
            ), f"{actual_row} is not {expected_row}"


def _normalize_types(table: pa.Table) -> pa.Table:
    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        return (
            pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
        )

    return table.cast(
        pa.schema((field.name, normalize_type(field.type)) for field in table.schema)
    )


def _sorted_rows(table: pa.Table) -> list[dict]:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys]).to_pylist()


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
