"""Import an existing statistics table into a store, and read statistics from a store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.sources.logs import Source, read_table
from playtally.sources.schemas import GAME_STAT
from playtally.sources.stats_store import StatsStore


def import_stats(spark: SparkSession, source: Source, store_path: str) -> None:
    """Copy the `game_stat` table from `source`, unchanged, into a new store."""
    StatsStore(spark, store_path).load(read_table(spark, source, GAME_STAT))


def read_stats(
    spark: SparkSession, store_path: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Read the stored rows for `days` (default: all dates). The result is empty if the store has not been written."""
    return StatsStore(spark, store_path).read(days)
