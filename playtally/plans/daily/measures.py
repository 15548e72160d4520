"""Measures: the single-log aggregates from which metrics are derived.

They are declared once here and shared by the daily, weekly, monthly and streaming reports.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.dates import previous_day
from playtally.functions.aggregates import distinct_count, latest_peak
from playtally.functions.times import day_start
from playtally.operators.calendar import DATE, build_date_spine
from playtally.operators.combine import union_by_name
from playtally.plans.events import get_timed_events
from playtally.sources.logs import get_archive_info
from playtally.sources.schemas import (
    CANCELLATION,
    CCU_LOG,
    CLOSURE,
    EFFECTIVE_SIGNUP_LOG,
    LOGIN_LOG,
    LOGIN_SNAPSHOT,
    LOGOUT_LOG,
    PURCHASE_LOG,
    SIGNUP_LOG,
    WITHDRAWAL_LOG,
    Log,
)

# The delay of a run that starts at midnight.
NO_DELAY = timedelta(0)


class Aggregation(Enum):
    """The type of aggregation that a measure applies."""

    SUM = auto()
    DISTINCT = auto()
    PEAK = auto()


@dataclass(frozen=True)
class Measure:
    """An aggregation (`fold`) of the SQL expression `value` over the rows of `log` that match `where`.

    A `cumulative` measure must also be computed for all dates before the reporting dates.
    """

    name: str
    log: Log
    fold: Aggregation = Aggregation.SUM
    value: str = "1"
    where: str | None = None
    cumulative: bool = False

    def aggregate(self) -> Column:
        """Build the aggregate expression for rows from `with_date_columns`. It is null or 0 if no row contributes."""
        if self.fold is Aggregation.DISTINCT:
            return distinct_count(
                self.value, F.expr(self.where) if self.where else None
            ).alias(self.name)
        value = F.expr(
            f"CASE WHEN {self.where} THEN {self.value} END"
            if self.where
            else self.value
        )
        return (
            F.sum(value)
            if self.fold is Aggregation.SUM
            else latest_peak(value, self.log.time)
        ).alias(self.name)

    def restricted(self, prefix: str, condition: str) -> Measure:
        """Return a copy of the measure with a prefixed name and the SQL `condition` as an extra filter."""
        return replace(
            self,
            name=f"{prefix}_{self.name}",
            where=f"({self.where or 'true'}) AND {condition}",
        )

    def roll_up(self) -> Column:
        """Build the expression that rolls up partial aggregates of this measure to a coarser grain."""
        if self.fold is Aggregation.DISTINCT:
            raise ValueError(
                f"{self.name} is a distinct count, and must be taken from the rows"
            )
        return (F.sum if self.fold is Aggregation.SUM else F.max)(self.name).alias(
            self.name
        )


SIGNUPS = Measure("signups", SIGNUP_LOG)
SIGNUP_HISTORY = Measure("signup_history", SIGNUP_LOG, cumulative=True)
SIGNUP_DEVICES = Measure(
    "signup_devices", SIGNUP_LOG, Aggregation.DISTINCT, "device_key"
)
EFFECTIVE_SIGNUPS = Measure("effective_signups", EFFECTIVE_SIGNUP_LOG)
ACTIVE_USERS = Measure(
    "active_users",
    LOGIN_SNAPSHOT,
    Aggregation.DISTINCT,
    "account_idx",
    where=f"login_date = CAST({DATE} AS TIMESTAMP_NTZ)",
)
PAYING_USERS = Measure(
    "paying_users", PURCHASE_LOG, Aggregation.DISTINCT, "account_idx"
)
REVENUE = Measure("revenue", PURCHASE_LOG, value="real_price")
CCU_TOTAL = Measure("ccu_total", CCU_LOG, value="ccu_count")
CCU_SAMPLES = Measure("ccu_samples", CCU_LOG, where="ccu_count IS NOT NULL")
CCU_PEAK = Measure("ccu_peak", CCU_LOG, Aggregation.PEAK, "ccu_count")
CLOSURES = Measure("closures", WITHDRAWAL_LOG, where=f"log_type = {CLOSURE}")
EARLY_CLOSURES = Measure(
    "early_closures", WITHDRAWAL_LOG, where=f"log_type = {CLOSURE} AND before_run"
)
CANCELLATIONS = Measure(
    "cancellations", WITHDRAWAL_LOG, where=f"log_type = {CANCELLATION}"
)
EARLY_CANCELLATIONS = Measure(
    "early_cancellations",
    WITHDRAWAL_LOG,
    where=f"log_type = {CANCELLATION} AND before_run",
)
SESSIONS = Measure("sessions", LOGIN_LOG)
PLAY_SECONDS = Measure("play_seconds", LOGOUT_LOG, value="play_time_sec")


def group_measures_by_log(measures: Iterable[Measure]) -> dict[Log, list[Measure]]:
    """Deduplicate the measures and group them by log, so that each log needs only one scan."""
    measures_by_log: dict[Log, list[Measure]] = {}
    for measure in dict.fromkeys(measures):
        measures_by_log.setdefault(measure.log, []).append(measure)
    return measures_by_log


def with_date_columns(
    df: DataFrame, log: Log, run_delay: timedelta = NO_DELAY
) -> DataFrame:
    """Drop rows with a null timestamp and add the `created_date` and `before_run` columns.

    `before_run` flags rows between midnight and a run that starts `run_delay` later.
    """
    event_time = F.col(log.time)
    before_run = (
        event_time - day_start(event_time) < run_delay if run_delay else F.lit(False)
    )
    return get_timed_events(df, log.time).withColumn("before_run", before_run)


def aggregate_measures(
    df: DataFrame, measures: Iterable[Measure], *keys: str
) -> DataFrame:
    """Group a log's rows from `with_date_columns` by `keys`, with one column for each of its `measures`."""
    return df.groupBy(*keys).agg(*[measure.aggregate() for measure in measures])


def add_archived_counts(
    daily_df: DataFrame, log_df: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Add the log's archived row count to the cumulative `measures` in `daily_df`.

    `log_df` is the log as it was read. All archived rows are attributed to the last archived date.
    """
    archive_info = get_archive_info(log_df, measures[0].log)
    count_columns = [measure.name for measure in measures if measure.cumulative]
    if not (archive_info and count_columns):
        return daily_df
    archived_counts = dict.fromkeys(count_columns, F.lit(archive_info.rows))
    archived_df = build_date_spine(
        log_df.sparkSession, [previous_day(archive_info.before)]
    ).withColumns(archived_counts)
    agg_exprs = [
        (F.sum if measure.cumulative else F.max)(measure.name).alias(measure.name)
        for measure in measures
    ]
    return union_by_name([daily_df, archived_df]).groupBy(DATE).agg(*agg_exprs)


def aggregate_measures_by_date(
    df: DataFrame, measures: Sequence[Measure], run_delay: timedelta = NO_DELAY
) -> DataFrame:
    """Aggregate a log to one row per date, with one column for each of its `measures`."""
    return add_archived_counts(
        aggregate_measures(
            with_date_columns(df, measures[0].log, run_delay), measures, DATE
        ),
        df,
        measures,
    )
