"""Entry points for running and reading live tables by name."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.sources.logs import Source
from playtally.streaming.closures import WithdrawalState
from playtally.streaming.concurrency import CcuWindows
from playtally.streaming.daily_stats import DailyStats
from playtally.streaming.live import LiveTable
from playtally.streaming.logins import AccountDays, LoginVisits
from playtally.streaming.purchases import EarlyPurchases, HourlyRevenue

LIVE_TABLES = {
    "account-days": AccountDays,
    "login-visits": LoginVisits,
    "hourly-revenue": HourlyRevenue,
    "early-purchases": EarlyPurchases,
    "ccu-windows": CcuWindows,
    "withdrawal-state": WithdrawalState,
}


def keep_table_current(
    spark: SparkSession,
    source: Source,
    table: str,
    path: str,
    checkpoint_path: str,
    every: str | None = None,
) -> None:
    """Incrementally update a live table from the log directories of `source`.

    `table` is account-days, login-visits, hourly-revenue, early-purchases, ccu-windows or
    withdrawal-state. `every` is the trigger interval, such as "5 minutes". If it is omitted, the stream
    processes all available data and stops.
    """
    _get_live_table_class(table)(spark, path, checkpoint_path).start(
        source, every
    ).awaitTermination()


def read_live_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read the latest version of each row from a table that `keep_table_current` maintains at `path`."""
    return _get_live_table_class(table)(spark, path, checkpoint_path="").read()


def keep_stats_current(
    spark: SparkSession,
    source: Source,
    store_path: str,
    checkpoint_path: str,
    first_day: date,
    last_day: date | None = None,
    every: str | None = None,
) -> None:
    """Incrementally update the daily statistics from the log directories of `source`.

    Covers `first_day` to `last_day`, which defaults to today. `every` is the trigger interval, such as
    "5 minutes". If it is omitted, the stream processes all available data and stops.
    """
    DailyStats(spark, store_path, checkpoint_path, first_day, last_day).start(
        source, every
    ).awaitTermination()


def _get_live_table_class(table: str) -> type[LiveTable]:
    if table not in LIVE_TABLES:
        raise ValueError(
            f"table must be one of {', '.join(LIVE_TABLES)}, got {table!r}"
        )
    return LIVE_TABLES[table]
