"""Helpers for comparing DataFrames with each other and with DuckDB results, ignoring row order."""

import contextlib
import io
import os

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from seasonkeep.schemas import TABLE_COLUMNS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            path = os.path.join(data_dir, f"{name}.parquet")
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
        return connection.sql(sql).to_arrow_table()


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``df.explain()`` as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, within a tolerance for floating-point values."""
    actual, expected = [
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    ]
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(expected)
    for name in actual.column_names:
        for index in np.flatnonzero(~_values_match(actual[name], expected[name]))[:1]:
            actual_row = actual.slice(index, 1).to_pylist()
            expected_row = expected.slice(index, 1).to_pylist()
            raise AssertionError(
                f"{name} differs\n   got {actual_row}\nwanted {expected_row}"
            )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list<{_type_name(data_type.value_type)}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Convert list columns to strings and sort by all columns, floating-point columns last."""
    table = pa.table(
        {
            name: (
                pa.array(map(repr, column.to_pylist()), pa.string())
                if pa.types.is_list(column.type)
                else column
            )
            for name, column in zip(table.column_names, table.columns)
        }
    )
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_columns])


def _values_match(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_floating(actual.type):
        return np.isclose(
            actual.to_numpy(), expected.to_numpy(), 1e-9, 1e-9, equal_nan=True
        ) & (actual.is_null().to_numpy() == expected.is_null().to_numpy())
    return pc.coalesce(
        pc.equal(actual, expected), pc.and_(actual.is_null(), expected.is_null())
    ).to_numpy()
