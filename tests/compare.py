"""Compare results as multisets of rows, with a tolerance for floating-point error only."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from spendwatch.session import session_settings

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Collect rows as tuples. Timestamps are in UTC regardless of the session time zone."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def collect_column(df: DataFrame, column: str) -> list:
    """Collect one column's values, preserving row order."""
    return df.toArrow()[column].to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without truncating its pushed filters."""
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        with redirect_stdout(io.StringIO()) as output:
            df.explain()
    return output.getvalue()


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(
            one, other, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    return one == other


def assert_same_rows(actual, expected) -> None:
    """Assert that actual and expected rows match one-to-one, ignoring order."""
    unmatched_by_key = {}
    for row in collect_rows(expected):
        unmatched_by_key.setdefault(_get_exact_match_key(row), []).append(row)
    unexpected = []
    for row in collect_rows(actual):
        candidates = unmatched_by_key.get(_get_exact_match_key(row), [])
        match_indices = (
            i
            for i, candidate in enumerate(candidates)
            if all(map(_is_close, row, candidate))
        )
        match_index = next(match_indices, None)
        if match_index is None:
            unexpected.append(row)
        else:
            del candidates[match_index]
    missing = [row for rows in unmatched_by_key.values() for row in rows]
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {unexpected[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


def _get_exact_match_key(row: tuple) -> tuple:
    return tuple(float if isinstance(value, float) else value for value in row)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).replace("large_", "")) for field in table.schema
    ]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match a DuckDB query's result. Return the row count."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, expected)
    return actual.num_rows
