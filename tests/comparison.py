"""Compare a DataFrame with the result of a DuckDB query, ignoring row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parcel_ledger.schemas import TABLE_SCHEMAS


def connect(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each table in the folder."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(name)
    return conn


def fetch_sql_rows(sql: str, folder: str | Path) -> list[tuple]:
    """Run a query against the folder's tables and return all rows."""
    with connect(folder) as conn:
        return conn.sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that schema and rows match the query result, comparing doubles with a tolerance."""
    with connect(folder) as conn:
        actual, expected = conn.from_arrow(df.toArrow()), conn.sql(sql)
        assert list(zip(actual.columns, map(str, actual.types))) == list(
            zip(expected.columns, map(str, expected.types))
        )
        doubles_last = sorted(df.dtypes, key=lambda column: column[1] == "double")
        order_by = ", ".join(f'"{name}"' for name, _ in doubles_last)
        actual, expected = (
            rel.order(order_by).to_arrow_table() for rel in (actual, expected)
        )

    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-9,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            for actual_row, expected_row in zip(
                actual.to_pylist(), expected.to_pylist()
            ):
                assert (
                    actual_row[name] == expected_row[name]
                ), f"{name} differs: {actual_row} != {expected_row}"
