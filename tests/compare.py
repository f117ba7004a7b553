"""Helpers for comparing results against DuckDB and against each other."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pumpcast.sources.catalog import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared using ``tolerance`` as both the absolute and the relative tolerance.
    """
    actual = _sorted(actual)
    expected = _sorted(expected)
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            name,
            tolerance,
        )


def assert_matches(
    actual: DataFrame, expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Run ``assert_same_rows`` against a list of dicts, each of which must contain every column of ``actual``."""
    table = actual.toArrow()
    assert expected and all(row.keys() >= set(table.column_names) for row in expected)
    assert_same_rows(table, pa.Table.from_pylist(expected, table.schema), tolerance)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def _sorted(result: DataFrame | pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error cannot reorder rows with distinct keys."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(
    actual: pa.Array, expected: pa.Array, name: str, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls of {name} differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"lengths of {name} differ"
        _assert_same_values(actual.flatten(), expected.flatten(), name, tolerance)
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(actual.type):
        actual, expected = (
            values.fill_null(math.nan).to_numpy() for values in (actual, expected)
        )
        np.testing.assert_allclose(
            actual, expected, rtol=tolerance, atol=tolerance, err_msg=name
        )
    else:
        assert actual.equals(expected), f"values of {name} differ"
