"""Helpers to discover queries, run their reference SQL in DuckDB and compare results."""

from __future__ import annotations

import inspect
import io
from collections.abc import Callable
from contextlib import redirect_stdout

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from itemrank import queries
from itemrank.queries.site import TABLES


def all_queries() -> dict[str, tuple[Callable, str | None]]:
    """Map each query name to its function and its reference SQL, if any."""
    return {
        name: (query, getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
        for name, query in queries.get_queries().items()
    }


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in float_columns:
        assert (
            actual[name].is_null().to_pylist() == expected[name].is_null().to_pylist()
        ), name
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            1e-9,
            1e-12,
            err_msg=name,
        )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
