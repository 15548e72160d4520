"""The statistics table: long-form metric rows, partitioned by report date."""

from __future__ import annotations

import os
from collections.abc import Iterable
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.times import timestamp_ntz_literal
from playtally.session import materialize
from playtally.sources import files
from playtally.sources.logs import Catalog, parse_location
from playtally.sources.named import CatalogTable
from playtally.sources.partitioned import PartitionedTable, create_empty_df
from playtally.sources.schemas import (
    GAME_STAT,
    REPORT_COLUMNS,
    STAT_KEY,
    STAT_VALUE_COLUMNS,
)
from playtally.validation import require_date, require_naive_datetime


class InvalidKeyError(ValueError):
    """Raised when rows to be upserted into the statistics table have null or duplicate keys."""


def has_null_key() -> Column:
    """Return a condition that is true when any key column of a statistics row is null."""
    return F.expr(" OR ".join(f"{name} IS NULL" for name in STAT_KEY))


def merge_stats(
    existing_df: DataFrame, updates_df: DataFrame, refresh_time: datetime
) -> DataFrame:
    """Upsert `updates_df`, which must have one row per key, into `existing_df`.

    Every matched row gets `refresh_time` and has all four value columns overwritten, even with nulls.
    Unmatched updates are inserted. No rows are deleted, and a null key column never matches.
    """
    update_columns = [*STAT_VALUE_COLUMNS, "refresh_time"]
    new_values = F.struct(
        *STAT_VALUE_COLUMNS, timestamp_ntz_literal(refresh_time).alias("refresh_time")
    )
    new_df = updates_df.select(*STAT_KEY, new_values.alias("new"))
    old_df = existing_df.select(*STAT_KEY, F.struct(*update_columns).alias("old"))
    merged_df = old_df.join(new_df, list(STAT_KEY), "full").select(
        *STAT_KEY, F.coalesce("new", "old").alias("kept")
    )
    return merged_df.select(
        *[
            f"kept.{name}" if name in update_columns else name
            for name in GAME_STAT.types
        ]
    )


class StatsStore:
    """The statistics table, located by path or by catalog name (`Catalog("db.table")` or "catalog:db.table").

    The table is created on the first write.
    """

    def __init__(self, spark: SparkSession, location: str | os.PathLike | Catalog):
        self.spark = spark
        self.location = (
            location
            if isinstance(location, Catalog)
            else parse_location(os.fspath(location).rstrip("/"))
        )

    @cached_property
    def _table(self) -> PartitionedTable:
        if isinstance(self.location, Catalog):
            return CatalogTable.open(
                self.spark, self.location.name, GAME_STAT.schema, "created_date"
            )
        return PartitionedTable(
            self.spark,
            self.location,
            GAME_STAT.schema,
            "created_date",
            small_partitions=True,
        )

    @property
    def path(self) -> str:
        """The table's root directory."""
        return self._table.path

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read all stored rows, or only those for `days`, without deduplicating.

        The result includes the staged rows of an interrupted upsert.
        """
        if isinstance(self.location, Catalog) and not self.spark.catalog.tableExists(
            self.location.name
        ):
            return create_empty_df(self.spark, GAME_STAT.schema)
        return self._table.read(
            None if days is None else [require_date(day, "day") for day in days]
        )

    def load(self, rows: DataFrame) -> None:
        """Load the rows of an existing statistics table into an empty store, as is and without validation."""
        self.require_empty()
        self._table.replace(rows)

    def complete(self, rows: DataFrame) -> None:
        """Load `rows` like `load`, but allow the store to already contain a subset of them."""
        self.recover()
        if not self._table.labels():
            self.require_empty()
        if not self.read().exceptAll(rows.select(*GAME_STAT.types)).isEmpty():
            raise ValueError(
                f"the store at {self.path} is not empty, and holds other rows"
            )
        self._table.replace(rows)

    def require_empty(self) -> None:
        """Raise an error if the store contains data, so that a wrong path cannot overwrite an existing table."""
        self.recover()
        if not files.has_no_data_files(self.spark, self.path):
            raise ValueError(f"the store at {self.path} is not empty")

    def upsert(self, updates_df: DataFrame, refresh_time: datetime) -> list[date]:
        """Merge `updates_df` into the store, and return the dates that were rewritten.

        The updates are materialized and validated first, so a failure in either step leaves the store unchanged.
        """
        require_naive_datetime(refresh_time, "refresh_time")
        updates_df = materialize(
            updates_df.select(
                *[
                    F.col(name).cast(data_type)
                    for name, data_type in REPORT_COLUMNS.items()
                ]
            )
        )
        days = _validate_keys_and_get_dates(updates_df)
        self._table.update(
            days, lambda existing_df: merge_stats(existing_df, updates_df, refresh_time)
        )
        return days

    def recover(self) -> None:
        """Complete an interrupted write. Every upsert runs this before writing."""
        self._table.recover()


def _validate_keys_and_get_dates(updates_df: DataFrame) -> list[date]:
    """Validate that the keys of `updates_df` are non-null and unique, and return its distinct dates in order."""
    key_counts_df = updates_df.groupBy(*STAT_KEY).count()
    per_date_df = key_counts_df.groupBy("created_date").agg(
        F.bool_or(has_null_key() | (F.col("count") > 1)).alias("invalid")
    )
    is_invalid_by_date = dict(per_date_df.collect())
    invalid_dates = sorted(
        str(day) for day, is_invalid in is_invalid_by_date.items() if is_invalid
    )
    if invalid_dates:
        raise InvalidKeyError(
            f"null or repeated keys among the rows for {', '.join(invalid_dates)}"
        )
    return sorted(is_invalid_by_date)
