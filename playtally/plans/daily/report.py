"""The daily report for a single date, a date range or any set of dates, all using the same query plan.

Each log is filtered at the scan and aggregated to one row per date before it is joined to other logs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.dates import ONE_DAY, date_range, has_gaps, start_of_day
from playtally.operators.calendar import (
    DATE,
    build_date_spine,
    fill_missing_dates,
    is_in_dates,
)
from playtally.operators.combine import full_outer_join
from playtally.plans.daily.measures import (
    NO_DELAY,
    Measure,
    group_measures_by_log,
    aggregate_measures_by_date,
)
from playtally.plans.daily.metrics import (
    METRICS,
    Metric,
    get_required_measures,
    to_long_form,
)
from playtally.sources.logs import (
    Source,
    get_archive_info,
    read_logs,
    filter_by_time_range,
    filter_by_dates,
)
from playtally.sources.schemas import SIGNUP_LOG, WITHDRAWAL_LOG, Log
from playtally.validation import require_date_range, require_naive_datetime


def daily_report(spark: SparkSession, source: Source, now: datetime) -> DataFrame:
    """Return the sixteen statistics rows for the date before `now`.

    Account closures and their cancellations are counted up to `now`; all other metrics end at the preceding midnight.
    """
    report_date, run_delay = get_report_date_and_delay(now)
    return to_long_form(
        compute_metrics(
            read_logs(spark, source, report_date), METRICS, [report_date], run_delay
        )
    )


def backfill_report(
    spark: SparkSession, source: Source, first_day: date, last_day: date
) -> DataFrame:
    """Return the daily report for each date from `first_day` to `last_day`, as if run at the following midnight."""
    days = date_range(first_day, last_day)
    return build_daily_reports(read_logs(spark, source, last_day), days)


def build_daily_reports(
    logs: Mapping[Log, DataFrame], days: Sequence[date]
) -> DataFrame:
    """Build the daily report for each of `days`, as if run at the following midnight."""
    return to_long_form(compute_metrics(logs, METRICS, days))


def get_report_date_and_delay(now: datetime) -> tuple[date, timedelta]:
    """Return the report date for a run at `now`, and the time elapsed since that date ended."""
    today = require_naive_datetime(now, "now").date()
    return today - ONE_DAY, now - start_of_day(today)


def compute_metrics(
    logs: Mapping[Log, DataFrame],
    metrics: Sequence[Metric],
    days: Sequence[date],
    run_delay: timedelta = NO_DELAY,
) -> DataFrame:
    """Compute one column per metric and one row for each of `days`, including dates with no log rows."""
    return derive_metrics(
        compute_measures(logs, get_required_measures(metrics), days, run_delay),
        metrics,
        days,
    )


def compute_measures(
    logs: Mapping[Log, DataFrame],
    measures: Sequence[Measure],
    days: Sequence[date],
    run_delay: timedelta = NO_DELAY,
) -> list[DataFrame]:
    """Return one DataFrame of measures per scan, with a row for each date that `days` depend on and that has data."""
    return [
        measure_df
        for log, log_measures in group_measures_by_log(measures).items()
        for measure_df in _aggregate_log(
            logs[log],
            log,
            log_measures,
            days,
            run_delay if log is WITHDRAWAL_LOG else NO_DELAY,
        )
    ]


def derive_metrics(
    measure_dfs: Sequence[DataFrame], metrics: Sequence[Metric], days: Sequence[date]
) -> DataFrame:
    """Derive `metrics` for each of `days` from DataFrames of measures with one row per date."""
    daily_df = full_outer_join(
        [build_date_spine(measure_dfs[0].sparkSession, days), *measure_dfs], DATE
    )
    return daily_df.select(DATE, *[metric.column() for metric in metrics]).filter(
        is_in_dates(DATE, days)
    )


@dataclass(frozen=True)
class DateRange:
    """An inclusive range from `first_day` to `last_day`. An omitted bound defaults to the start or end of the logs."""

    first_day: date | None = None
    last_day: date | None = None

    def __post_init__(self) -> None:
        require_date_range(self.first_day or date.min, self.last_day or date.max)

    def needed_rows(self, logs: Mapping[Log, DataFrame]) -> dict[Log, DataFrame]:
        """Filter the logs to the rows that the metrics depend on: those in the range, plus all earlier signups."""
        start = self.first_day and start_of_day(self.first_day)
        end = self.last_day and start_of_day(self.last_day) + ONE_DAY
        return {
            log: filter_by_time_range(
                df, log, None if log is SIGNUP_LOG else start, end
            )
            for log, df in logs.items()
        }

    def derive(
        self, measure_dfs: Sequence[DataFrame], metrics: Sequence[Metric]
    ) -> DataFrame:
        """Derive `metrics` for each date in the range from DataFrames of measures with one row per date."""
        boundary_dfs = [
            build_date_spine(measure_dfs[0].sparkSession, [day])
            for day in (self.first_day, self.last_day)
            if day
        ]
        daily_df = fill_missing_dates(
            full_outer_join([*boundary_dfs, *measure_dfs], DATE)
        )
        is_in_range = F.col(DATE).between(
            (self.first_day or date.min).isoformat(),
            (self.last_day or date.max).isoformat(),
        )
        return daily_df.select(DATE, *[metric.column() for metric in metrics]).filter(
            is_in_range
        )


def _aggregate_log(
    df: DataFrame,
    log: Log,
    measures: Sequence[Measure],
    days: Sequence[date],
    run_delay: timedelta,
) -> list[DataFrame]:
    """Aggregate a log's measures by date.

    Cumulative measures use a separate scan, so that only the timestamp column is read from the full history.
    For landed logs, the row counts in the file footers are enough.
    """
    if (archive_info := get_archive_info(df, log)) and min(days) < archive_info.before:
        raise ValueError(
            f"{min(days)} cannot be reported on: {log.name} is archived up to {archive_info.before}"
        )
    start = start_of_day(min(days))
    end = start_of_day(max(days)) + ONE_DAY + run_delay
    filtered_df = filter_by_time_range(df, log, start, end)
    if has_gaps(days) and not run_delay:
        filtered_df = filter_by_dates(filtered_df, log, days)
    measure_dfs = []
    if daily_measures := [measure for measure in measures if not measure.cumulative]:
        measure_dfs.append(
            aggregate_measures_by_date(filtered_df, daily_measures, run_delay)
        )
    if cumulative_measures := [measure for measure in measures if measure.cumulative]:
        measure_dfs.append(
            aggregate_measures_by_date(
                filter_by_time_range(df, log, None, end), cumulative_measures
            )
        )
    return measure_dfs
