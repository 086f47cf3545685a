"""Helpers for comparing job results with DuckDB reference queries."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quirelab.sources.tables import SCHEMAS


def run_sql(data_dir: str, query: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query with the input tables and any ``extra_tables`` registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    for name, table in extra_tables.items():
        connection.register(name, table)
    return pa.table(connection.sql(query))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sorted_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [
        (field.name, "ascending")
        for field in sorted_fields
        if not pa.types.is_nested(field.type)
    ]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name])


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        _assert_same_values(
            name, pc.list_value_length(actual), pc.list_value_length(expected)
        )
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(actual.type):
        arrays = (column.drop_null().to_numpy() for column in (actual, expected))
        np.testing.assert_allclose(
            *arrays, rtol=1e-9, atol=1e-11, equal_nan=False, err_msg=name
        )
    else:
        mismatch_mask = pc.not_equal(actual, expected)
        assert (
            actual.filter(mismatch_mask)[:3].to_pylist()
            == expected.filter(mismatch_mask)[:3].to_pylist()
        ), name
