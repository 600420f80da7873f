"""Helpers that build small inputs and compare results."""

import csv
import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from textscreen.operators.lookups import create_local_dataframe
from textscreen.schemas import TABLE_SCHEMAS, schema_to_ddl
from textscreen.sources.tables import table_path
from textscreen.streaming.runner import read_parquet_stream


def make_table(spark, name: str, rows) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the named input table."""
    return create_local_dataframe(spark, rows, schema_to_ddl(TABLE_SCHEMAS[name]))


def write_tables(spark, data_dir: Path, **rows_by_table) -> str:
    """Write each table as Parquet under ``data_dir`` and return the directory path."""
    for name, rows in rows_by_table.items():
        make_table(spark, name, rows).coalesce(1).write.parquet(
            table_path(str(data_dir), name)
        )
    return str(data_dir)


def append_to_inbox(df: DataFrame, base_dir: Path) -> DataFrame:
    """Append ``df`` to ``base_dir/inbox`` and return a streaming DataFrame that reads it."""
    inbox = str(base_dir / "inbox")
    df.coalesce(1).write.mode("append").parquet(inbox)
    return read_parquet_stream(df.sparkSession, inbox, dict(df.dtypes))


def delete_last_commit(job_dir: str) -> None:
    """Delete a stopped stream's latest commit to simulate a crash after writing that batch."""
    commits_dir = Path(job_dir, "progress", "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def read_csv_lines(directory: Path | str) -> list[list[str]]:
    """Read the rows of all CSV part files in a directory, in filename order."""
    rows = []
    for part in sorted(Path(directory).glob("part-*.csv")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.reader(csv_file)
    return rows


def read_files_recursively(directory: Path | str) -> dict[Path, bytes]:
    """Return the contents of every file under a directory, keyed by path."""
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = table_path(data_dir, name)
            if os.path.exists(path):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, in a sort order robust to floating-point error."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values, then by their rounded floats, ignoring lists."""

    def sort_key(row):
        exact_values = [
            repr(value) for value in row if not isinstance(value, (float, list))
        ]
        return exact_values, [
            round(value, 12) for value in row if isinstance(value, float)
        ]

    return sorted((tuple(row) for row in rows), key=sort_key)


def approx_equal(left, right) -> bool:
    """Compare values with a floating-point tolerance, recursing into lists and tuples."""
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return left == right or (
            len(left) == len(right) and all(map(approx_equal, left, right))
        )
    return left == right


def assert_rows(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that ``actual`` matches the expected rows, ignoring order and floating-point error."""
    actual = collect_sorted_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert approx_equal(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same columns and rows as DuckDB's result for ``sql``."""
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.column_names
    assert_rows(actual, collect_sorted_rows(expected))
