"""Helpers for comparing Spark results with DuckDB's, or with each other, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rotorwatch.plans.statements import build_statement


def run_statement(name: str, data_dir: str) -> pa.Table:
    """Run the library's named SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return conn.sql(build_statement(name)).to_arrow_table()


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    exact_columns, float_columns = {}, {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us"))
        (float_columns if pa.types.is_floating(column.type) else exact_columns)[
            name
        ] = column
    columns = exact_columns | float_columns
    sorted_table = pa.table(columns).sort_by([(name, "ascending") for name in columns])
    return sorted_table.select(table.column_names)


def _compare_values(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_floating(left.type):
        is_equal = np.isclose(
            left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
        )
    else:
        is_equal = pc.equal(left, right).fill_null(True).to_numpy()
    return is_equal & pc.equal(left.is_null(), right.is_null()).to_numpy()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and values match, within a floating-point tolerance."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names if actual.num_rows else ():
        mismatches = np.flatnonzero(~_compare_values(actual[name], expected[name]))[:2]
        actual_rows = actual.take(mismatches).to_pylist()
        expected_rows = expected.take(mismatches).to_pylist()
        assert not actual_rows, f"{name}: {actual_rows} != {expected_rows}"
