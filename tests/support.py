"""Helpers shared by the tests."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from reelroute.session import BROADCAST_BYTES, HOT_KEY_ROWS, SEARCH_BLOCK_ROWS
from reelroute.sources.tables import SCHEMAS

# Force small tables through the large-scale code paths: no broadcast joins, hot-key handling, many search tiles.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    BROADCAST_BYTES: 0,
    HOT_KEY_ROWS: 3,
    SEARCH_BLOCK_ROWS: 40,
}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a dataset directory."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            conn.sql(
                f"CREATE VIEW {name} AS FROM read_parquet('{path / '*.parquet' if path.is_dir() else path}')"
            )
        return conn.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic sort order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, allowing for floating-point error from summation order."""
    actual = rows_of(result)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_is_close, got, wanted))
        ), f"{got} is not {wanted}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same column names, types and rows as the reference SQL query."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} is not {_columns(expected)}"
    assert_rows(actual, rows_of(expected))


def read_output_lines(output_dir: Path | str) -> list[str]:
    """Read the lines of all data files in a directory, in filename order."""
    files = sorted(
        file for file in Path(output_dir).iterdir() if file.name[0] not in "._"
    )
    return [
        line for file in files for line in file.read_bytes().decode().split("\n")[:-1]
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(getattr(field.type, "value_type", field.type)))
        for field in table.schema
    ]


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (value is not None, value)
            for value in (0 if isinstance(value, float) else value for value in row)
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
