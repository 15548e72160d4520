"""Helpers for building small tables and for comparing results with DuckDB."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally.sources.schemas import (
    EXCLUDED_ACCOUNT,
    GAME_STAT,
    LOGS,
    STAGED_STAT,
    Table,
)

TABLES = {
    table.name: table for table in (*LOGS, GAME_STAT, STAGED_STAT, EXCLUDED_ACCOUNT)
}

_DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE",
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
}


class Stopped(Exception):
    """Raised to simulate the process being killed."""


def parse_time(text: str) -> datetime:
    """Parse a string such as "02-29 09:30" as a datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def parse_day(text: str) -> date:
    """Parse a string such as "02-29" as a date in 2024."""
    return parse_time(text).date()


def _to_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows in schema order. Omitted trailing columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_rows(path: Path, table: Table, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file using the table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table.schema, rows), path)


def list_data_files(folder: Path | str) -> set[str]:
    """Return the relative paths of the Parquet files in a table's partitions. Spark names every file it writes uniquely."""
    return {
        str(path.relative_to(folder)) for path in Path(folder).rglob("*=*/*.parquet")
    }


def count_rows_in_files(folder: Path | str, relative_paths: Iterable[str]) -> int:
    """Return the total row count of the given files, whose paths come from `list_data_files`."""
    return sum(pq.read_metadata(Path(folder, path)).num_rows for path in relative_paths)


def corrupt_files(paths: Iterable[Path]) -> int:
    """Overwrite files with invalid bytes so that reading them fails. Return the number of files overwritten."""
    return len([path.write_bytes(b"not parquet") for path in list(paths)])


def get_physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def write_tables(
    folder: Path,
    rows: Mapping[str, Iterable[Sequence]] | None = None,
    **rows_by_table: Iterable[Sequence],
) -> str:
    """Write all source tables to `folder` with the given rows. Unspecified tables are written empty."""
    rows = {**(rows or {}), **rows_by_table}
    assert rows.keys() <= TABLES.keys()
    for name, table in TABLES.items():
        write_rows(folder / f"{name}.parquet", table, rows.get(name, ()))
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `folder`."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def query_duckdb(folder: str, sql: str) -> list[tuple]:
    """Run `sql` in DuckDB against the tables in `folder` and return the rows."""
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).fetchall()


def rows_of(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as a sorted list of tuples, nulls first."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, in any order. Floats are compared with a tolerance."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Assert that `result` has the same schema and rows as `sql` run in DuckDB against the tables in `folder`."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        columns = [(name, _DUCKDB_TYPES[dtype]) for name, dtype in result.dtypes]
        assert columns == list(zip(expected.columns, map(str, expected.types))), columns
        assert_same_rows(result, expected.fetchall())


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
