"""One query per metric, each reading only the logs that it needs.

Every function returns `created_date` and one column named after the metric. With `now`, the result is
the single row that a run at that time would report. Without it, there is a row for every date from the
first to the last in the metric's logs, as reported by a run at 06:00 the next morning. Rows with a null
timestamp are excluded, and duplicate rows are not removed.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.calendar import DATE, fill_missing_dates
from playtally.operators.combine import full_outer_join
from playtally.plans.daily.measures import (
    group_measures_by_log,
    aggregate_measures_by_date,
)
from playtally.plans.daily.metrics import METRICS_BY_NAME
from playtally.plans.daily.report import compute_metrics, get_report_date_and_delay
from playtally.sources.logs import Source, read_tables

DEFAULT_RUN_DELAY = timedelta(hours=6)


def metric_series(
    spark: SparkSession,
    source: Source,
    name: str,
    run_delay: timedelta = DEFAULT_RUN_DELAY,
) -> DataFrame:
    """Compute a metric over the full date range of its logs, as reported by runs `run_delay` after each midnight."""
    if not timedelta(0) <= run_delay < timedelta(days=1):
        raise ValueError(f"run_delay must be a time of day, got {run_delay}")
    metric = METRICS_BY_NAME[name]
    measures_by_log = group_measures_by_log(metric.measures)
    logs = read_tables(spark, source, measures_by_log)
    daily_df = full_outer_join(
        [
            aggregate_measures_by_date(df, measures_by_log[log], run_delay)
            for log, df in logs.items()
        ],
        DATE,
    )
    return fill_missing_dates(daily_df).select(DATE, metric.column())


def _compute_metric(
    spark: SparkSession, source: Source, name: str, now: datetime | None
) -> DataFrame:
    if now is None:
        return metric_series(spark, source, name)
    report_date, run_delay = get_report_date_and_delay(now)
    metric = METRICS_BY_NAME[name]
    return compute_metrics(
        read_tables(spark, source, group_measures_by_log(metric.measures), report_date),
        [metric],
        [report_date],
        run_delay,
    )


def total_users(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Return the cumulative count of signup rows at the end of each date. Closed accounts are not subtracted."""
    return _compute_metric(spark, source, "total_users", now)


def daily_signups(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Count signup rows per date, without deduplication."""
    return _compute_metric(spark, source, "daily_signups", now)


def daily_active_users(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Count distinct accounts in each date's login snapshot, i.e. the rows timestamped exactly at midnight."""
    return _compute_metric(spark, source, "daily_active_users", now)


def daily_paying_users(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Count distinct accounts with a purchase on each date, regardless of price."""
    return _compute_metric(spark, source, "daily_paying_users", now)


def daily_revenue(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Sum purchase prices per date, including negative prices."""
    return _compute_metric(spark, source, "daily_revenue", now)


def avg_ccu(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Return the mean of each date's concurrent-user samples, truncated toward zero and not time-weighted."""
    return _compute_metric(spark, source, "avg_ccu", now)


def peak_ccu(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Return the maximum concurrent-user sample per date."""
    return _compute_metric(spark, source, "peak_ccu", now)


def peak_ccu_time(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Return the latest timestamp of each date's peak, or midnight if the date has no samples."""
    return _compute_metric(spark, source, "peak_ccu_time", now)


def daily_withdrawals(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Count account closures from the start of each date until the next morning's run."""
    return _compute_metric(spark, source, "daily_withdrawals", now)


def daily_withdrawal_cancellations(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Count cancelled closures from the start of each date until the next morning's run."""
    return _compute_metric(spark, source, "daily_withdrawal_cancellations", now)


def daily_signup_devices(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Count distinct signup devices per date. Devices are not deduplicated across dates."""
    return _compute_metric(spark, source, "daily_signup_devices", now)


def daily_play_seconds(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Sum reported play time per date. Each session is attributed entirely to its logout date."""
    return _compute_metric(spark, source, "daily_play_seconds", now)


def sessions_per_user(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Return each date's logins per active user, as a string with two decimal places."""
    return _compute_metric(spark, source, "sessions_per_user", now)


def avg_session_minutes(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Return each date's minutes of play per login, as a string with two decimal places."""
    return _compute_metric(spark, source, "avg_session_minutes", now)


def daily_effective_signups(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Count signups that the game classifies as real players, by the date on which they qualified."""
    return _compute_metric(spark, source, "daily_effective_signups", now)


def daily_sessions(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Count logins per date, with or without a matching logout."""
    return _compute_metric(spark, source, "daily_sessions", now)
