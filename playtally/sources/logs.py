"""Locate and read input tables.

Jobs specify their input as a *source*, which is one of:

* a directory that contains each table as `<name>.parquet` or `<name>`, given as a path or as
  `Files(path, ...)`;
* `Catalog("db")`, a database that contains each table under its name;
* a mapping from table name to a path, `Files(path, "csv")`, `Catalog("db.table")` or a DataFrame.

If logs are partitioned by event date, pass the partition column as the `date_column` of `Files` or
`Catalog` to enable partition pruning. The column must be a date or a string such as 2024-02-29, and
must be null where the timestamp is null.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructType

from playtally.dates import start_of_day
from playtally.functions.times import date_of, timestamp_ntz_literal
from playtally.session import run_concurrently
from playtally.sources import files
from playtally.sources.manifest import Manifest
from playtally.sources.partitioned import PartitionedTable, partition_label
from playtally.sources.schemas import LOGS, Log, Table

# Partition column of landed logs: the event date as YYYY-MM-DD, or QUARANTINE if the timestamp is null.
# It is used without validation wherever it appears, so its name must not collide with any log column.
# When a log has a `date_column`, that column is copied to this name on read.
LANDED_DATE = "landed_date"
QUARANTINE = "quarantine"


class SourceError(ValueError):
    """Raised when a table is missing or lacks a required column."""


@dataclass(frozen=True)
class Catalog:
    """A name in the Spark catalog: a database when used as the source, or a table when used in a mapping."""

    name: str
    date_column: str | None = None


@dataclass(frozen=True)
class Files:
    """A file path: a directory of tables when used as the source, or a single table when used in a mapping.

    Supports any format that Spark can read. CSV requires the `header` option.
    """

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    date_column: str | None = None


@dataclass(frozen=True)
class ArchiveInfo:
    """A log's archived row count (`rows`) and the exclusive upper bound on those rows' dates (`before`)."""

    rows: int
    before: date


Location = Files | Catalog | DataFrame
Source = (
    str | os.PathLike | Files | Catalog | Mapping[str, Location | str | os.PathLike]
)
AnyTable = TypeVar("AnyTable", bound=Table)

CATALOG_PREFIX = "catalog:"


def parse_location(text: str) -> str | Catalog:
    """Parse `catalog:NAME` as a `Catalog`, and return any other string unchanged as a path."""
    return (
        Catalog(text.removeprefix(CATALOG_PREFIX))
        if text.startswith(CATALOG_PREFIX)
        else text
    )


def with_default_date_column(
    source: Source | Location, date_column: str
) -> Source | Location:
    """Return `source` with `date_column` set on every log that does not specify its own."""
    if isinstance(source, Mapping):
        return {
            name: with_default_date_column(location, date_column)
            for name, location in source.items()
        }
    if isinstance(source, DataFrame):
        return (
            source.withColumn(LANDED_DATE, F.col(date_column))
            if date_column in source.columns
            else source
        )
    location = (
        source if isinstance(source, Files | Catalog) else Files(os.fspath(source))
    )
    return replace(location, date_column=location.date_column or date_column)


def resolve_location(spark: SparkSession, source: Source, table: Table) -> Location:
    """Return the location of `table` in `source`."""
    if isinstance(source, Catalog):
        return replace(source, name=f"{source.name}.{table.name}")
    if isinstance(source, Mapping):
        if table.name not in source:
            raise SourceError(f"no location is given for {table.name}")
        location = source[table.name]
        return (
            location if isinstance(location, Location) else Files(os.fspath(location))
        )
    base_location = source if isinstance(source, Files) else Files(os.fspath(source))
    base_dir = base_location.path.rstrip("/")
    for path in (
        f"{base_dir}/{table.name}.{base_location.format}",
        f"{base_dir}/{table.name}",
    ):
        if files.exists(spark, path):
            return replace(base_location, path=path)
    raise SourceError(f"{table.name} is missing from {base_dir}")


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Validate the required columns and cast to the declared types. Extra columns are left unchanged."""
    actual_types = {column.name.lower(): column.dataType for column in df.schema}
    missing = [name for name in table.required if name not in actual_types]
    if missing:
        raise SourceError(
            f"{table.name} lacks the required column(s) {', '.join(missing)}"
        )
    casts = {
        name: F.col(name).cast(expected)
        for name, expected in table.types.items()
        if name in actual_types
        and actual_types[name] != expected
        and not _is_decimal_price(name, actual_types[name])
    }
    return df.withColumns(casts) if casts else df


def _is_decimal_price(name: str, data_type: DataType) -> bool:
    """Return whether the column is a decimal price, which is left uncast to truncate totals rather than rows."""
    return name == "real_price" and isinstance(data_type, DecimalType)


def read_location(spark: SparkSession, location: Location, table: Table) -> DataFrame:
    """Read `location` with its stored types. A directory with no data files returns an empty DataFrame."""
    if isinstance(location, DataFrame):
        return location
    try:
        if isinstance(location, Catalog):
            return spark.table(location.name)
        return spark.read.load(location.path, location.format, **location.options)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA" and files.has_no_data_files(
            spark, location.path
        ):
            return spark.read.load(
                location.path, location.format, table.schema, **location.options
            )
        if error.getCondition() in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
            raise SourceError(
                f"{table.name} is missing: there is nothing at {location}"
            ) from error
        raise


def read_table(
    spark: SparkSession, source: Source, table: Table, day: date | None = None
) -> DataFrame:
    """Read one table from `source`, cast to its declared types.

    If `day` is given, schema inference for date-partitioned files opens only that date's partition.
    """
    location = resolve_location(spark, source, table)
    if isinstance(location, DataFrame) or not isinstance(table, Log):
        return conform_to_schema(read_location(spark, location, table), table)

    manifest = read_manifest(spark, location)
    if schema := _resolve_stored_schema(spark, location, table, manifest, day):
        df = spark.read.load(location.path, location.format, schema, **location.options)
    else:
        df = read_location(spark, location, table)
    if location.date_column:
        df = _with_landed_date(df, location, table)
    return _exclude_archived(conform_to_schema(df, table), table, manifest)


def read_tables(
    spark: SparkSession,
    source: Source,
    tables: Iterable[AnyTable],
    day: date | None = None,
) -> dict[AnyTable, DataFrame]:
    """Read several tables from `source`, running file listing and schema validation concurrently."""
    tables = list(dict.fromkeys(tables))
    return dict(
        zip(
            tables,
            run_concurrently(
                spark, lambda table: read_table(spark, source, table, day), tables
            ),
        )
    )


def read_logs(
    spark: SparkSession, source: Source, day: date | None = None
) -> dict[Log, DataFrame]:
    """Read all eight logs from `source`, cast to their declared types."""
    return read_tables(spark, source, LOGS, day)


def read_manifest(spark: SparkSession, location: Location) -> Manifest:
    """Read a log's manifest, which is empty unless the log is a directory that was landed or archived."""
    return (
        Manifest.read(spark, location.path)
        if isinstance(location, Files)
        else Manifest()
    )


def get_archive_info(df: DataFrame, log: Log) -> ArchiveInfo | None:
    """Return the archive metadata of the log that `df` was read from, or None if nothing was archived."""
    meta = df.select(log.time).schema[0].metadata
    return (
        ArchiveInfo(meta["archived_rows"], date.fromisoformat(meta["before"]))
        if "archived_rows" in meta
        else None
    )


def get_partitioned_log(
    spark: SparkSession, base_dir: str, log: Log, date_column: str = LANDED_DATE
) -> PartitionedTable:
    """Open a log in `base_dir` for modification. It must be Parquet partitioned only by `date_column`."""
    location = resolve_location(spark, base_dir, log)
    stored_schema = _resolve_stored_schema(
        spark, location, log, read_manifest(spark, location), None
    )
    schema = stored_schema or read_location(spark, location, log).schema
    if not all(
        name.startswith(("_", ".", f"{date_column}="))
        for name in files.children(spark, location.path)
    ):
        raise SourceError(
            f"{log.name} in {base_dir} is not partitioned by {date_column}; land it first"
        )
    if files.list_subfolders_containing(spark, location.path, "*=*"):
        raise SourceError(
            f"{log.name} in {base_dir} is partitioned by more than {date_column}"
        )
    table_schema = StructType(
        [column for column in schema if column.name != date_column]
    ).add(date_column, "string")
    return PartitionedTable(
        spark, location.path, table_schema, date_column, keeps_layout=True
    )


def _resolve_stored_schema(
    spark: SparkSession,
    location: Files | Catalog,
    log: Log,
    manifest: Manifest,
    day: date | None,
) -> StructType | None:
    """Return the stored schema, or None if Spark would have to infer it from an arbitrary file."""
    if manifest.schema:
        return StructType.fromJson(manifest.schema)
    if not (isinstance(location, Files) and location.date_column and day):
        return None
    partition = replace(location, path=f"{location.path}/{location.date_column}={day}")
    if files.exists(spark, partition.path):
        return read_location(spark, partition, log).schema
    return (
        log.schema
        if location.format == "parquet" and files.exists(spark, location.path)
        else None
    )


def _with_landed_date(df: DataFrame, location: Files | Catalog, log: Log) -> DataFrame:
    if location.date_column.lower() in map(str.lower, df.columns):
        return df.withColumn(LANDED_DATE, F.col(location.date_column))
    if isinstance(location, Files) and not df.inputFiles():
        return df
    raise SourceError(f"{log.name} lacks its date column {location.date_column}")


def _exclude_archived(df: DataFrame, log: Log, manifest: Manifest) -> DataFrame:
    """Drop archived rows and record their count in the timestamp column's metadata, which filters preserve."""
    if not manifest.archived_rows:
        return df
    if manifest.moving and LANDED_DATE in df.columns:
        df = df.filter(~partition_label(LANDED_DATE).isin(list(manifest.moving)))
    elif manifest.moving:
        df = df.filter(
            F.col(log.time).isNull() | ~date_of(log.time).isin(list(manifest.moving))
        )
    return df.withMetadata(
        log.time,
        {"archived_rows": manifest.archived_rows, "before": manifest.archived_before},
    )


def stream_log(
    spark: SparkSession, source: Source, log: Log, files_per_batch: int
) -> DataFrame:
    """Read one log from `source` as a stream, cast to its declared types. A file-based log must be a directory.

    Existing files are validated as in a batch read, because a stream would silently read a missing
    column as nulls.
    """
    location = resolve_location(spark, source, log)
    if isinstance(location, DataFrame):
        return conform_to_schema(location, log)
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if isinstance(location, Catalog):
        return conform_to_schema(reader.table(location.name), log)
    schema = read_location(spark, location, log).schema
    return conform_to_schema(
        reader.load(location.path, location.format, schema, **location.options), log
    )


def filter_by_time_range(
    df: DataFrame, log: Log, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Keep the rows with a timestamp in [start, end). Either bound may be None.

    Date-partitioned logs use partition pruning, and need no row filter if the bounds fall on midnight.
    Other logs require a full scan, since Spark cannot skip row groups on a TIMESTAMP_NTZ predicate.
    """
    if LANDED_DATE in df.columns:
        first_day = (start or datetime.min).date()
        last_day = ((end or datetime.max) - timedelta.resolution).date()
        df = df.filter(
            F.col(LANDED_DATE).between(first_day.isoformat(), last_day.isoformat())
        )
        if all(
            bound is None or bound == start_of_day(bound.date())
            for bound in (start, end)
        ):
            return df
    event_time = F.col(log.time)
    predicate = (
        event_time.isNotNull()
        if end is None
        else event_time < timestamp_ntz_literal(end)
    )
    if start is not None:
        predicate &= event_time >= timestamp_ntz_literal(start)
    return df.filter(predicate)


def filter_by_dates(df: DataFrame, log: Log, days: Sequence[date]) -> DataFrame:
    """Keep the rows whose event date is in `days`. Date-partitioned logs use partition pruning."""
    if LANDED_DATE in df.columns:
        return df.filter(
            F.col(LANDED_DATE).cast("string").isin([day.isoformat() for day in days])
        )
    return df.filter(date_of(log.time).isin(list(days)))
