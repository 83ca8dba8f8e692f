"""Helpers for order-insensitive result comparison and for running DuckDB reference queries."""

from __future__ import annotations

import re
import tempfile
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.plans.sql import load_sql
from tickloom.sources.schemas import SCHEMAS

Rows = DataFrame | pa.Table


def run_duckdb_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with tempfile.TemporaryDirectory() as spill_dir:
        with duckdb.connect(
            config={"memory_limit": "8GB", "temp_directory": spill_dir}
        ) as conn:
            conn.execute("SET TimeZone = 'UTC'")
            for table in SCHEMAS:
                if (path := Path(data_dir, f"{table}.parquet")).exists():
                    conn.read_parquet(str(path)).create_view(table)
            return conn.sql(query).to_arrow_table()


def get_expected_result(name: str, data_dir: str) -> pa.Table:
    """Run the named DuckDB reference query from the library and return its result."""
    return run_duckdb_sql(load_sql(name), data_dir)


def sort_by_exact_columns(rows: Rows) -> pa.Table:
    """Return an Arrow table sorted by all columns that are neither floating-point nor nested."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    inexact_checks = (pa.types.is_floating, pa.types.is_nested)
    sort_columns = [
        field.name
        for field in table.schema
        if not any(check(field.type) for check in inexact_checks)
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns])


def column_to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert an array column to a matrix, with NaN for null elements."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def _assert_same_column(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray, atol: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_nested(actual.type):
        lengths = pc.list_value_length(actual), pc.list_value_length(expected)
        assert lengths[0].equals(lengths[1]), f"{name}: lengths differ"
        _assert_same_column(
            name, pc.list_flatten(actual), pc.list_flatten(expected), atol
        )
    elif pa.types.is_floating(actual.type):
        values = (
            column.drop_null().cast(pa.float64()).to_numpy()
            for column in (actual, expected)
        )
        np.testing.assert_allclose(
            *values, rtol=1e-9, atol=atol, equal_nan=False, err_msg=name
        )
    else:
        mismatch_mask = pc.not_equal(actual, expected.cast(actual.type))
        samples = [
            column.filter(mismatch_mask)[:3].to_pylist()
            for column in (actual, expected)
        ]
        assert not samples[0], f"{name}: {samples[0]} instead of {samples[1]}"


def assert_parallel_plan(df: DataFrame) -> None:
    """Assert that the physical plan has no cross join or single-partition exchange."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)


def assert_same_rows(actual: Rows, expected: Rows, atol: float = 1e-12) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    actual = sort_by_exact_columns(actual)
    expected = sort_by_exact_columns(expected)
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.column_names:
        _assert_same_column(name, actual[name], expected[name], atol)
