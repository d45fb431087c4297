"""Compare Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickwarden.sources.schemas import INPUT_TABLES


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for spec in INPUT_TABLES:
            path = Path(data_dir, f"{spec.name}.parquet")
            connection.read_parquet(str(path)).create_view(spec.name)
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        mismatches = np.flatnonzero(~_values_match(actual[name], expected[name]))
        if len(mismatches):
            actual_row, expected_row = (
                table.slice(mismatches[0], 1).to_pylist()
                for table in (actual, expected)
            )
            raise AssertionError(
                f"{len(mismatches)} rows differ in {name}:\n{actual_row}\nis not\n{expected_row}"
            )


def _values_match(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    both_null = pc.and_(left.is_null(), right.is_null()).to_numpy()
    if pa.types.is_floating(left.type):
        return both_null | np.isclose(
            left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-12
        )
    return both_null | pc.equal(left, right).fill_null(False).to_numpy()


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = pa.table(
        {name: _normalize_column(table[name]) for name in table.column_names}
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray | pa.Array:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us", "UTC"))
    if pa.types.is_list(column.type):
        return pa.array(map(repr, column.to_pylist()), pa.string())
    return column
