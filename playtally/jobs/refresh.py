"""Scheduled, backfill and catch-up jobs that compute and store daily reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.dates import date_range, resolve_refresh_time
from playtally.functions.times import timestamp_ntz_literal
from playtally.operators.calendar import DATE, collect_distinct_dates
from playtally.plans.daily.metrics import METRICS
from playtally.plans.daily.report import daily_report, build_daily_reports
from playtally.plans.stored import filter_overall_stats
from playtally.session import materialize
from playtally.sources.logs import Catalog, Source, with_default_date_column, read_logs
from playtally.sources.schemas import STAT_KEY
from playtally.sources.stats_store import StatsStore
from playtally.validation import require_positive

logger = logging.getLogger(__name__)

DAYS_PER_WRITE = 100


def refresh_daily_stats(
    spark: SparkSession,
    source: Source,
    store_path: str,
    now: datetime,
    refresh_time: datetime | None = None,
) -> list[date]:
    """Run the scheduled job: upsert the report for the day before `now` and return that date in a list.

    A rerun overwrites the same sixteen keys, so it picks up late-arriving log rows without adding duplicates.
    """
    refresh_time = resolve_refresh_time(refresh_time)
    return StatsStore(spark, store_path).upsert(
        daily_report(spark, source, now), refresh_time
    )


def refresh_warehouse_tables(
    spark: SparkSession,
    source: Source,
    date_column: str,
    stats_table: str,
    now: datetime,
    refresh_time: datetime | None = None,
) -> list[date]:
    """Run the scheduled job on warehouse logs partitioned by `date_column`, writing to a catalog table.

    The logs are read in place. A run scans only the partitions for the report date, the next date of the
    withdrawal log and earlier dates of the signup log. `stats_table` is created if missing, partitioned by date,
    and queries by table name see each completed run. If a run is interrupted, the next one completes the write.
    """
    report = daily_report(spark, with_default_date_column(source, date_column), now)
    return StatsStore(spark, Catalog(stats_table)).upsert(
        report, resolve_refresh_time(refresh_time)
    )


def backfill_daily_stats(
    spark: SparkSession,
    source: Source,
    store_path: str,
    first_day: date,
    last_day: date,
    refresh_time: datetime | None = None,
    days_per_write: int = DAYS_PER_WRITE,
    resume: bool = False,
) -> list[date]:
    """Rebuild every date from `first_day` to `last_day` in the store, and return the dates written.

    Dates are written in batches of `days_per_write`, so an interruption loses only the current batch.
    Rerunning is always safe. With `resume` and the interrupted run's `refresh_time`, dates already
    written with that timestamp are skipped.
    """
    days = date_range(first_day, last_day)
    refresh_time = resolve_refresh_time(refresh_time)
    require_positive(days_per_write, "days_per_write")
    store = StatsStore(spark, store_path)
    if resume:
        store.recover()
        days = find_incomplete_dates(
            store.read(days).filter(
                F.col("refresh_time") == timestamp_ntz_literal(refresh_time)
            ),
            days,
        )

    logs = read_logs(spark, source, last_day)
    for start in range(0, len(days), days_per_write):
        batch_days = days[start : start + days_per_write]
        store.upsert(build_daily_reports(logs, batch_days), refresh_time)
        logger.info("stored %s to %s", batch_days[0], batch_days[-1])
    return days


def catch_up_missed_days(
    spark: SparkSession,
    source: Source,
    store_path: str,
    first_day: date,
    last_day: date,
    refresh_time: datetime | None = None,
) -> DataFrame:
    """Upsert reports for only the dates in the range that are missing or partially written.

    Returns the rows written, with an `action` column set to 'inserted' or 'updated'.
    """
    days = date_range(first_day, last_day)
    refresh_time = resolve_refresh_time(refresh_time)
    store = StatsStore(spark, store_path)
    store.recover()
    incomplete_days = find_incomplete_dates(store.read(days), days)
    existing_df = store.read(incomplete_days)
    if not incomplete_days:
        return existing_df.drop("refresh_time").withColumn(
            "action", F.lit(None).cast("string")
        )

    existing_keys = existing_df.select(
        *STAT_KEY, F.lit("updated").alias("action")
    ).distinct()
    report = build_daily_reports(
        read_logs(spark, source, incomplete_days[-1]), incomplete_days
    )
    upserts_df = materialize(
        report.join(existing_keys, list(STAT_KEY), "left").fillna(
            {"action": "inserted"}
        )
    )
    store.upsert(upserts_df, refresh_time)
    logger.info("caught up on %d dates", len(incomplete_days))
    return upserts_df.select(*report.columns, "action")


def find_incomplete_dates(stats: DataFrame, days: Sequence[date]) -> list[date]:
    """Return the dates in `days` for which `stats` is missing the overall row of at least one metric."""
    metric_counts = (
        filter_overall_stats(stats)
        .groupBy(DATE)
        .agg(F.count_distinct("type").alias("types"))
    )
    complete_days = set(
        collect_distinct_dates(metric_counts.filter(F.col("types") == len(METRICS)))
    )
    return [day for day in days if day not in complete_days]
