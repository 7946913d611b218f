"""Helpers for building small test tables and comparing Spark results with DuckDB."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from fallow.sources.schemas import TABLE_SCHEMAS, Columns, to_ddl

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "boolean": pa.bool_(),
    "double": pa.float64(),
}
SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}

at = datetime.fromisoformat


def create_arrow_table(columns: Columns, rows: Iterable[Sequence]) -> pa.Table:
    """Create an Arrow table from rows, padding short rows with nulls."""
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)


def create_dataframe(
    spark: SparkSession, columns: Columns | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame using the given columns or the schema of the named input table."""
    columns = TABLE_SCHEMAS[columns] if isinstance(columns, str) else columns
    return spark.createDataFrame(create_arrow_table(columns, rows), to_ddl(columns))


def write_tables(source_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(columns, tables.get(name, [])),
            source_dir / f"{name}.parquet",
        )
    return str(source_dir)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting a subset of columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def run_sql(source_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the source tables and return its schema (as Spark dtypes) and sorted rows."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        result = conn.sql(sql)
        dtypes = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, dtypes)), sort_rows(result.fetchall())


def fetch_sql_rows(source_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query on the source tables and return its sorted rows."""
    return run_sql(source_dir, sql)[1]


def assert_matches_sql(df: DataFrame, source_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match a DuckDB query, allowing for floating-point rounding."""
    expected_dtypes, expected = run_sql(source_dir, sql)
    assert df.dtypes == expected_dtypes
    actual = collect_sorted_rows(df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v
                for v in expected_row
            )


def list_files(directory: Path) -> set[Path]:
    """Recursively list all files in a directory."""
    return {path for path in directory.rglob("*") if path.is_file()}


def read_output_lines(root: Path, dir_name: str) -> list[str]:
    """Read the lines of Spark's text part files under every directory named `dir_name`, in path order."""
    files = sorted(root.glob(f"**/{dir_name}/**/part-*.txt"))
    return [line for path in files for line in path.read_text().splitlines()]
