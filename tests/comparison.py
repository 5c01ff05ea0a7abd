"""Helpers for comparing a Spark result with a DuckDB query over the same files."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Maps Spark type names to DuckDB type names.
_SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def run_sql(folder: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query an export folder with DuckDB and return the ``(name, type)`` columns and the rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(sql)
        return list(zip(result.columns, map(str, result.types))), result.fetchall()


def to_multiset(rows: Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, rounding floats to ten significant digits."""
    return Counter(
        tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    columns, rows = run_sql(folder, sql)
    assert [(name, _SQL_TYPES[dtype]) for name, dtype in df.dtypes] == columns
    actual = to_multiset(df.collect())
    expected = to_multiset(rows)
    surplus = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not surplus and not missing
    ), f"surplus: {surplus[:3]}, missing: {missing[:3]}"
