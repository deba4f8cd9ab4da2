"""Helpers for comparing results with each other and with reference SQL, ignoring row order."""

from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from roomtide.sql_twins import get_reference_sql, with_shared_ctes


def _connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a complete SQL statement in DuckDB against the tables in `data_dir`."""
    with _connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def select(data_dir: str, query: str) -> list[tuple]:
    """Query the tables in `data_dir` and the shared reference SQL CTEs, and return the rows."""
    with _connect(data_dir) as connection:
        return connection.sql(with_shared_ctes(query)).fetchall()


def _normalize_rows(data: DataFrame | pa.Table) -> pa.Table:
    """Strip the UTC time zone from timestamps and sort the rows, by non-float columns first."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    normalized_fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    table = table.cast(pa.schema(normalized_fields))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> int:
    """Assert that schemas and rows match, with floats within `tolerance`. Return the row count."""
    actual = _normalize_rows(actual)
    expected = _normalize_rows(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col, expected_col, rtol=tolerance, atol=tolerance, equal_nan=True
            )
        else:
            matches = np.asarray(
                pc.equal(actual_col, expected_col).fill_null(True), dtype=bool
            )
        matches = matches & np.asarray(
            pc.equal(actual_col.is_null(), expected_col.is_null()), dtype=bool
        )
        mismatch_indices = np.flatnonzero(~matches)[:3]
        assert not mismatch_indices.size, (
            f"{field.name} differs in {np.sum(~matches)} rows:\n"
            f"{actual.take(mismatch_indices).to_pylist()}\nis not\n{expected.take(mismatch_indices).to_pylist()}"
        )
    return actual.num_rows


def assert_matches_reference_sql(
    result_df: DataFrame, job: Callable, data_dir: str
) -> int:
    """Assert that a job's result matches the output of its reference SQL. Return the row count."""
    return assert_same_rows(result_df, run_sql(get_reference_sql(job), data_dir))
