"""Compare Spark results with DuckDB query results or with each other, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and values match, with a tolerance for floating-point values."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.schema.names:
        actual_col = actual[name]
        expected_col = expected[name]
        is_equal = np.asarray(
            pc.equal(actual_col, expected_col).fill_null(False)
        ) | np.asarray(pc.and_(actual_col.is_null(), expected_col.is_null()))
        if pa.types.is_floating(actual_col.type):
            is_equal |= np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=1e-9
            )
        mismatches = np.flatnonzero(~is_equal)
        assert not len(
            mismatches
        ), f"{name} differs in {len(mismatches)} rows: got {actual_col[mismatches[0]]} in {expected.slice(mismatches[0], 1).to_pylist()}"


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    table = _explode_lists(table)
    table = table.cast(
        pa.schema(
            [(field.name, _normalize_arrow_type(field.type)) for field in table.schema]
        )
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _explode_lists(table: pa.Table) -> pa.Table:
    """Explode list columns into one row per element, with its position. Lists within a row must have equal length."""
    list_columns = [
        field.name for field in table.schema if pa.types.is_list(field.type)
    ]
    if not list_columns:
        return table
    table = table.combine_chunks()
    row_indices = pc.list_parent_indices(table[list_columns[0]]).to_numpy()
    names = table.schema.names
    columns = {
        name: (
            pc.list_flatten(table[name])
            if name in list_columns
            else table[name].take(row_indices)
        )
        for name in names
    }
    return pa.table(columns).append_column(
        "place", [np.arange(len(row_indices)) - row_indices.searchsorted(row_indices)]
    )


def _normalize_arrow_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    return (
        pa.string()
        if pa.types.is_large_string(data_type) or pa.types.is_string_view(data_type)
        else data_type
    )
