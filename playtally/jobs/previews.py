"""Dry runs of the report and store jobs that leave the user's tables unchanged.

Each function takes a source and runs the real job against a temporary store in the cluster's shared
directory. If the job needs existing statistics, the store is seeded from the source's `game_stat`. The
default dates cover the first quarter of 2024; pass other dates to preview a planned run.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from playtally import defaults
from playtally.jobs.archive import RETENTION_DAYS, archive_old_logs, archive_summary
from playtally.jobs.erasure import GRACE_PERIOD_DAYS, erase_closed_accounts
from playtally.jobs.landing import land_logs_by_day
from playtally.jobs.late_rows import refresh_late_rows
from playtally.jobs.migration import import_stats, read_stats
from playtally.jobs.refresh import (
    backfill_daily_stats,
    catch_up_missed_days,
    refresh_daily_stats,
)
from playtally.jobs.repair import repair_stored_stats
from playtally.jobs.staged import rejected_batches, upsert_stats
from playtally.plans.daily.report import backfill_report, daily_report
from playtally.session import scratch_path
from playtally.sources.logs import Source, read_table
from playtally.sources.schemas import STAGED_STAT


def preview_daily_report(
    spark: SparkSession, source: Source, now: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Return the sixteen rows that a run at `now` would write."""
    return daily_report(spark, source, now)


def preview_backfill_report(
    spark: SparkSession,
    source: Source,
    first_day: date = defaults.FIRST_DAY,
    last_day: date = defaults.BACKFILL_END,
) -> DataFrame:
    """Return the rows that a backfill of the date range would write."""
    return backfill_report(spark, source, first_day, last_day)


def preview_read_stats(
    spark: SparkSession, source: Source, days: Sequence[date] = defaults.LOOKUP_DAYS
) -> DataFrame:
    """Return the rows for `days` from a store seeded from `game_stat`."""
    return read_stats(spark, _create_temp_stats(spark, source), days)


def preview_refresh(
    spark: SparkSession,
    source: Source,
    now: datetime = defaults.RUN_TIME,
    refresh_time: datetime = defaults.REFRESH_TIME,
    runs: int = 2,
) -> DataFrame:
    """Return the full store after running the scheduled job `runs` times (by default, one run and one rerun)."""
    store_path = _create_temp_stats(spark, source)
    for _ in range(runs):
        refresh_daily_stats(spark, source, store_path, now, refresh_time)
    return read_stats(spark, store_path)


def preview_backfill(
    spark: SparkSession,
    source: Source,
    first_day: date = defaults.FIRST_DAY,
    last_day: date = defaults.BACKFILL_END,
    refresh_time: datetime = defaults.REFRESH_TIME,
) -> DataFrame:
    """Return the full store after backfilling the date range."""
    store_path = _create_temp_stats(spark, source)
    backfill_daily_stats(spark, source, store_path, first_day, last_day, refresh_time)
    return read_stats(spark, store_path)


def preview_catch_up(
    spark: SparkSession,
    source: Source,
    first_day: date = defaults.FIRST_DAY,
    last_day: date = defaults.LAST_DAY,
    refresh_time: datetime = defaults.REFRESH_TIME,
) -> DataFrame:
    """Return the rows that a catch-up run over the date range inserts or updates."""
    return catch_up_missed_days(
        spark,
        source,
        _create_temp_stats(spark, source),
        first_day,
        last_day,
        refresh_time,
    )


def preview_late_rows(
    spark: SparkSession,
    source: Source,
    first_run: datetime = defaults.RUN_TIME,
    second_run: datetime = defaults.REFRESH_TIME,
    first_day: date = defaults.FIRST_DAY,
    last_day: date = defaults.LAST_DAY,
) -> DataFrame:
    """Return a new store after two incremental runs. The first reads only rows loaded before `first_run`.

    The `refresh_time` column shows which dates the second run had to write.
    """
    store_path = scratch_path(spark, "stats")
    refresh_late_rows(
        spark, source, store_path, first_run, first_day, loaded_before=first_run
    )
    refresh_late_rows(spark, source, store_path, second_run, first_day, last_day)
    return read_stats(spark, store_path)


def preview_upsert(
    spark: SparkSession, source: Source, refresh_time: datetime = defaults.REFRESH_TIME
) -> DataFrame:
    """Return the full store after upserting the valid batches of `staged_stat`."""
    store_path = _create_temp_stats(spark, source)
    upsert_stats(
        spark, source, store_path, scratch_path(spark, "rejects"), refresh_time
    )
    return read_stats(spark, store_path)


def preview_rejected_batches(spark: SparkSession, source: Source) -> DataFrame:
    """Return the batches of `staged_stat` that an upsert would reject, with the reason for each."""
    return rejected_batches(read_table(spark, source, STAGED_STAT))


def preview_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rows that remain after repairing `game_stat`."""
    store_path = _create_temp_stats(spark, source)
    return repair_stored_stats(
        spark,
        store_path,
        scratch_path(spark, "repaired"),
        scratch_path(spark, "quarantine"),
    )


def preview_landing(spark: SparkSession, source: Source) -> DataFrame:
    """Return the size and time range of each partition written by the landing job."""
    return land_logs_by_day(spark, source, scratch_path(spark, "landed"))


def preview_erasure(
    spark: SparkSession,
    source: Source,
    now: datetime = defaults.HOUSEKEEPING_TIME,
    waiting_days: int = GRACE_PERIOD_DAYS,
) -> DataFrame:
    """Report what is changed and retained when closed accounts are erased from a landed copy of the logs."""
    return erase_closed_accounts(
        spark, _create_temp_logs(spark, source), now, waiting_days
    )


def preview_archiving(
    spark: SparkSession,
    source: Source,
    first_run: datetime = defaults.RUN_TIME,
    second_run: datetime = defaults.HOUSEKEEPING_TIME,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Summarize a landed copy of the logs and its archive after two runs and a rerun of the second."""
    logs_path = _create_temp_logs(spark, source)
    archive_path = scratch_path(spark, "archive")
    for now in (first_run, second_run, second_run):
        archive_old_logs(spark, logs_path, archive_path, now, retention_days)
    return archive_summary(spark, logs_path, archive_path, second_run)


def _create_temp_logs(spark: SparkSession, source: Source) -> str:
    logs_path = scratch_path(spark, "landed")
    land_logs_by_day(spark, source, logs_path)
    return logs_path


def _create_temp_stats(spark: SparkSession, source: Source) -> str:
    store_path = scratch_path(spark, "stats")
    import_stats(spark, source, store_path)
    return store_path
