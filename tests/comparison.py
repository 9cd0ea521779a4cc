"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from closebell.queries.common_sql import RETURNS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the result of :func:`run_sql` as a list of tuples."""
    return list(zip(*(column.to_pylist() for column in run_sql(sql, data_dir).columns)))


def compute_normalized_returns(data_dir: str) -> pd.DataFrame:
    """Return a ticker-by-date matrix of L2-normalized log returns, excluding all-zero rows."""
    returns = run_sql(f"FROM {RETURNS}", data_dir).to_pandas()
    matrix = returns.pivot(index="ticker", columns="date", values="log_return").fillna(
        0
    )
    nonzero_returns = matrix[matrix.any(axis=1)]
    return nonzero_returns.div(np.linalg.norm(nonzero_returns, axis=1), axis=0)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, comparing floating-point values with a tolerance."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-10, atol=1e-11, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            row = next(
                i
                for i, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{actual.slice(row, 1).to_pylist()} is not {expected.slice(row, 1).to_pylist()}"
            )


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    sort_keys = [
        (name, "ascending") for name, dtype in fields if not pa.types.is_floating(dtype)
    ]
    return table.cast(pa.schema(fields)).sort_by(sort_keys)
