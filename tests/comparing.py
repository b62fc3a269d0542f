"""Helpers for comparing query results, ignoring row order."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stallwatch.queries import sql
from stallwatch.schema import INPUT_TABLES


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return conn.sql(sql.build_statement(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match. Floats use a tolerance, as summation order can vary."""
    actual, expected = (_sort_rows(table) for table in (actual, expected))
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name])


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if pa.types.is_list(actual.type):
        _assert_same_values(
            name, pc.list_value_length(actual), pc.list_value_length(expected)
        )
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
        return
    assert (
        actual.type == expected.type
    ), f"{name} is {actual.type} instead of {expected.type}"
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-9, err_msg=name
        )
    elif not actual.equals(expected):
        mismatches = [
            pair
            for pair in zip(actual.to_pylist(), expected.to_pylist())
            if pair[0] != pair[1]
        ]
        raise AssertionError(
            f"{name} differs in {len(mismatches)} rows, such as {mismatches[:3]}"
        )


def _sort_rows(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    exact_columns = [
        column
        for column in table.columns
        if not pa.types.is_floating(column.type) and not pa.types.is_list(column.type)
    ]
    float32_columns = [
        column.cast(pa.float32())
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate([*exact_columns, *float32_columns])}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
