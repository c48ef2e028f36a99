"""Helpers for comparing a DataFrame with DuckDB results computed from the same Parquet files."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def _normalize_table(table: pa.Table) -> pa.Table:
    """Drop time zones and sort the rows, using floating-point columns as the last sort keys."""
    fields = [
        pa.field(
            f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        )
        for f in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field.type))
    return table.cast(pa.schema(fields)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats with a tolerance."""
    actual_table = _normalize_table(actual.toArrow())
    expected_table = _normalize_table(
        expected.toArrow() if isinstance(expected, DataFrame) else expected
    )
    assert (
        actual_table.schema == expected_table.schema
    ), f"{actual_table.schema}\nis not\n{expected_table.schema}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for name in actual_table.column_names:
        if pa.types.is_floating(actual_table[name].type):
            matches = np.isclose(
                actual_table[name].to_numpy(),
                expected_table[name].to_numpy(),
                rtol=1e-9,
                atol=1e-13,
                equal_nan=True,
            )
            matches &= (
                actual_table[name].is_null().to_numpy()
                == expected_table[name].is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual_table[name], expected_table[name], strict=True
                    )
                ],
                dtype=bool,
            )
        first_mismatch = np.flatnonzero(~matches)[:1]
        assert (
            matches.all()
        ), f"{name}: {actual_table.take(first_mismatch).to_pylist()} is not {expected_table.take(first_mismatch).to_pylist()}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(actual, run_sql(sql, data_dir))
