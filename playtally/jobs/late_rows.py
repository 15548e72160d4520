"""Incremental refresh: compute new dates and recompute only the past dates affected by late-arriving rows."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.dates import ONE_DAY, date_range, start_of_day
from playtally.functions.times import timestamp_ntz_literal
from playtally.operators.calendar import DATE
from playtally.operators.combine import union_by_name
from playtally.plans.daily.metrics import METRIC_CODES, METRICS_BY_NAME
from playtally.plans.daily.report import (
    compute_metrics,
    build_daily_reports,
    get_report_date_and_delay,
)
from playtally.plans.events import get_timed_events
from playtally.sources import files
from playtally.sources.logs import (
    Source,
    resolve_location,
    read_logs,
    read_manifest,
    filter_by_time_range,
    filter_by_dates,
)
from playtally.sources.schemas import ALL, REPORT_COLUMNS, SIGNUP_LOG, STAT_KEY, Log
from playtally.sources.stats_store import StatsStore
from playtally.validation import require_naive_datetime

logger = logging.getLogger(__name__)

_PROGRESS_FOLDER = "_progress"
_PROGRESS_SCHEMA = (
    "run_no int, loaded_before timestamp_ntz, first_day date, last_day date"
)


@dataclass(frozen=True)
class Progress:
    """Checkpoint of a completed run: `first_day` to `last_day` reflect all log rows loaded before `loaded_before`."""

    run_no: int
    loaded_before: datetime
    first_day: date
    last_day: date


def refresh_late_rows(
    spark: SparkSession,
    source: Source,
    store_path: str,
    now: datetime,
    first_day: date,
    last_day: date | None = None,
    loaded_before: datetime | None = None,
) -> list[date]:
    """Incrementally refresh `first_day` to `last_day` (default: yesterday) and return the dates written.

    A date is skipped if the previous run covered it and no row loaded since then affects it. Written
    rows are timestamped with `now`. Rows loaded at or after `loaded_before`, if given, are deferred to
    a later run; set it slightly in the past if loads take time to become visible. Rows with a null
    `load_time` are included whenever their date is computed, but never trigger a recompute.

    The job checks for new rows from `first_day` onward, and for new signups on earlier dates too. For landed
    logs, it reads only partitions with a newer load time in the manifest. If a date is affected only by an
    earlier signup, total users is recomputed and the other fifteen metrics are reused from the store.

    Progress is saved last, so the next run retries the work of an interrupted run.
    """
    yesterday, _ = get_report_date_and_delay(now)
    days = date_range(first_day, last_day or yesterday)
    logs = read_logs(spark, source, days[-1])
    if loaded_before is not None:
        cutoff = timestamp_ntz_literal(
            require_naive_datetime(loaded_before, "loaded_before")
        )
        is_loaded = F.col("load_time").isNull() | (F.col("load_time") < cutoff)
        logs = {log: df.filter(is_loaded) for log, df in logs.items()}

    store = StatsStore(spark, store_path)
    store.recover()
    last_run = read_progress(store)
    processed_days = [
        day
        for day in days
        if last_run and last_run.first_day <= day <= last_run.last_day
    ]
    affected_days = (
        _find_affected_dates(
            spark, source, logs, processed_days, last_run.loaded_before
        )
        if processed_days
        else {}
    )
    first_late_signup_day = min(
        (day for day, has_signup in affected_days.items() if has_signup),
        default=date.max,
    )
    full_refresh_days = sorted(
        set(days).difference(processed_days) | affected_days.keys() & set(days)
    )
    total_users_only_days = [
        day
        for day in processed_days
        if day > first_late_signup_day and day not in affected_days
    ]

    report_dfs = (
        [build_daily_reports(logs, full_refresh_days)] if full_refresh_days else []
    )
    report_dfs += (
        [_recompute_total_users(store, logs, total_users_only_days)]
        if total_users_only_days
        else []
    )
    written_days = store.upsert(union_by_name(report_dfs), now) if report_dfs else []
    _save_progress(
        store,
        Progress(
            last_run.run_no + 1 if last_run else 1,
            loaded_before or now,
            days[0],
            days[-1],
        ),
    )
    logger.info("wrote %d of %d dates", len(written_days), len(days))
    return written_days


def _find_affected_dates(
    spark: SparkSession,
    source: Source,
    logs: Mapping[Log, DataFrame],
    days: Sequence[date],
    loaded_since: datetime,
) -> dict[date, bool]:
    """Find rows loaded at or after `loaded_since` that affect `days`.

    Returns a mapping from each of their event dates to whether any of those rows on that date is a signup.
    """
    start = start_of_day(days[0])
    end = start_of_day(days[-1]) + ONE_DAY

    def get_late_rows(log: Log) -> DataFrame:
        df = filter_by_time_range(
            logs[log], log, None if log is SIGNUP_LOG else start, end
        )
        if (
            latest_loads := read_manifest(
                spark, resolve_location(spark, source, log)
            ).latest_loads
        ) is not None:
            updated_partitions = [
                day
                for day, load_time in latest_loads.items()
                if datetime.fromisoformat(load_time) >= loaded_since
            ]
            df = filter_by_dates(
                df, log, list(map(date.fromisoformat, updated_partitions))
            )
        late_df = get_timed_events(
            df.filter(F.col("load_time") >= timestamp_ntz_literal(loaded_since)),
            log.time,
        )
        return late_df.select(DATE, F.lit(log is SIGNUP_LOG).alias("is_signup"))

    return dict(
        union_by_name(map(get_late_rows, logs))
        .groupBy(DATE)
        .agg(F.bool_or("is_signup"))
        .collect()
    )


def _recompute_total_users(
    store: StatsStore, logs: Mapping[Log, DataFrame], days: Sequence[date]
) -> DataFrame:
    """Return the stored reports for `days` with total users recomputed. No log other than signups is read."""
    metric = METRICS_BY_NAME["total_users"]
    is_report_row = (
        (F.col("location") == ALL)
        & (F.col("app_store") == ALL)
        & F.col("type").isin(METRIC_CODES)
    )
    stored_df = store.read(days).filter(is_report_row).dropDuplicates(list(STAT_KEY))
    updated_value = F.when(F.col("type") == metric.code, F.col(metric.name)).otherwise(
        F.col(metric.slot)
    )
    return (
        stored_df.join(compute_metrics(logs, [metric], days), DATE)
        .withColumn(metric.slot, updated_value)
        .select(*REPORT_COLUMNS)
    )


def read_progress(store: StatsStore) -> Progress | None:
    """Return the checkpoint of the last completed run, or None if no run has completed."""
    path = f"{store.path}/{_PROGRESS_FOLDER}/runs"
    if files.has_no_data_files(store.spark, path):
        return None
    last_run = (
        store.spark.read.schema(_PROGRESS_SCHEMA)
        .parquet(path)
        .orderBy(F.desc("run_no"))
        .first()
    )
    return Progress(**last_run.asDict())


def _save_progress(store: StatsStore, progress: Progress) -> None:
    progress_df = store.spark.range(1, numPartitions=1).select(
        F.lit(progress.run_no).alias("run_no"),
        timestamp_ntz_literal(progress.loaded_before).alias("loaded_before"),
        F.lit(progress.first_day).alias("first_day"),
        F.lit(progress.last_day).alias("last_day"),
    )
    progress_df.write.mode("append").parquet(f"{store.path}/{_PROGRESS_FOLDER}/runs")
