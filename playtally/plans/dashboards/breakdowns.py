"""Breakdowns of the main metrics by region and store, by week and month, and by hour of the week."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.aggregates import total
from playtally.functions.columns import or_zero
from playtally.functions.times import day_start, explode_week_and_month
from playtally.operators.calendar import DATE
from playtally.operators.combine import full_outer_join, union_by_name
from playtally.plans.daily import measures as m
from playtally.plans.daily.metrics import METRICS_BY_NAME
from playtally.plans.events import (
    ACCOUNT,
    UNKNOWN,
    get_signup_attributes,
    get_snapshot_rows,
    get_timed_events,
)
from playtally.sources.logs import Source, read_tables
from playtally.sources.schemas import (
    ALL,
    LOGIN_LOG,
    LOGIN_SNAPSHOT,
    LOGOUT_LOG,
    PURCHASE_LOG,
    SIGNUP_LOG,
    Log,
)

# Aggregate function for each metric per account and date. User counts use max so that an account counts only once.
_ACCOUNT_AGGREGATIONS = {
    "signups": F.sum,
    "active_users": F.max,
    "paying_users": F.max,
    "revenue": F.sum,
    "sessions": F.sum,
    "play_seconds": F.sum,
}

_PERIOD_COLUMNS = ("period_kind", "period_start")


def report_by_location_store(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily metrics per location and app store, with subtotal rows in which -1 means all.

    Activity is attributed to the location and store of the account's earliest signup, or to 0 if unknown.
    The logs are pre-aggregated to one row per account and date before the join to those attributes. Each
    account has only one location and store, so even the distinct counts are additive across subtotals.
    """
    logs = read_tables(
        spark, source, [SIGNUP_LOG, LOGIN_SNAPSHOT, PURCHASE_LOG, LOGIN_LOG, LOGOUT_LOG]
    )
    dimensions = ["location", "app_store"]
    detail_df = (
        _aggregate_account_days(logs)
        .join(get_signup_attributes(logs[SIGNUP_LOG]), ACCOUNT, "left")
        .fillna(UNKNOWN, dimensions)
        .groupBy(DATE, *dimensions)
        .agg(*[F.sum(name).alias(name) for name in _ACCOUNT_AGGREGATIONS])
    )
    grouping_sets = [
        [DATE, *dimensions],
        [DATE, "location"],
        [DATE, "app_store"],
        [DATE],
    ]
    grouped = detail_df.groupingSets(grouping_sets, DATE, *dimensions)
    return grouped.agg(
        *[total(name).alias(name) for name in _ACCOUNT_AGGREGATIONS]
    ).fillna(ALL, dimensions)


def _aggregate_account_days(logs: Mapping[Log, DataFrame]) -> DataFrame:
    one = F.lit(1)
    revenue = F.col("real_price").alias("revenue")
    events_df = union_by_name(
        [
            get_timed_events(logs[SIGNUP_LOG]).select(
                ACCOUNT, DATE, one.alias("signups")
            ),
            get_snapshot_rows(logs[LOGIN_SNAPSHOT]).select(
                ACCOUNT, DATE, one.alias("active_users")
            ),
            get_timed_events(logs[PURCHASE_LOG]).select(
                ACCOUNT, DATE, one.alias("paying_users"), revenue
            ),
            get_timed_events(logs[LOGIN_LOG]).select(
                ACCOUNT, DATE, one.alias("sessions")
            ),
            get_timed_events(logs[LOGOUT_LOG]).select(
                ACCOUNT, DATE, F.col("play_time_sec").alias("play_seconds")
            ),
        ]
    )
    return events_df.groupBy(ACCOUNT, DATE).agg(
        *[
            agg_func(name).alias(name)
            for name, agg_func in _ACCOUNT_AGGREGATIONS.items()
        ]
    )


def period_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return the main metrics per week (starting Monday) and per month.

    Users and devices are distinct counts per period, which cannot be obtained by summing daily values.
    """
    scalar_measures = (
        m.SIGNUPS,
        m.SIGNUP_DEVICES,
        m.ACTIVE_USERS,
        m.PAYING_USERS,
        m.REVENUE,
        m.SESSIONS,
        m.PLAY_SECONDS,
    )
    measures_by_log = m.group_measures_by_log([*scalar_measures, m.CCU_PEAK])
    measure_dfs = [
        _aggregate_by_period(
            (
                get_snapshot_rows(df)
                if log is LOGIN_SNAPSHOT
                else get_timed_events(df, log.time)
            ),
            measures_by_log[log],
        )
        for log, df in read_tables(spark, source, measures_by_log).items()
    ]
    return full_outer_join(measure_dfs, *_PERIOD_COLUMNS).select(
        *_PERIOD_COLUMNS,
        *[or_zero(measure.name).alias(measure.name) for measure in scalar_measures],
        METRICS_BY_NAME["peak_ccu"].column(),
        F.coalesce(F.col(m.CCU_PEAK.name)["time"], day_start("period_start")).alias(
            "peak_ccu_time"
        ),
    )


def _aggregate_by_period(
    events_df: DataFrame, measures: Sequence[m.Measure]
) -> DataFrame:
    """Aggregate a log's measures by week and month. Only distinct counts require exploding rows into both periods."""
    if any(measure.fold is m.Aggregation.DISTINCT for measure in measures):
        return m.aggregate_measures(
            events_df.select("*", explode_week_and_month(DATE)),
            measures,
            *_PERIOD_COLUMNS,
        )
    daily_df = m.aggregate_measures(events_df, measures, DATE).select(
        "*", explode_week_and_month(DATE)
    )
    return daily_df.groupBy(*_PERIOD_COLUMNS).agg(
        *[measure.roll_up() for measure in measures]
    )


def hourly_load_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return sessions, revenue and concurrent users for each of the 168 hours of the week, over the full history.

    `day_of_week` runs from 1 (Monday) to 7. Useful for choosing maintenance windows and for capacity planning.
    """
    measures_by_log = m.group_measures_by_log(
        [m.SESSIONS, m.REVENUE, m.CCU_TOTAL, m.CCU_SAMPLES, m.CCU_PEAK]
    )
    hourly_dfs = [
        spark.range(7 * 24, numPartitions=1).select(
            F.col("id").cast("int").alias("hour_of_week")
        )
    ]
    for log, df in read_tables(spark, source, measures_by_log).items():
        events_df = get_timed_events(df, log.time).withColumn(
            "hour_of_week", F.weekday(DATE) * 24 + F.hour(log.time)
        )
        hourly_dfs.append(
            m.aggregate_measures(events_df, measures_by_log[log], "hour_of_week")
        )
    return full_outer_join(hourly_dfs, "hour_of_week").select(
        (F.floor(F.col("hour_of_week") / 24) + 1).cast("int").alias("day_of_week"),
        (F.col("hour_of_week") % 24).alias("hour_of_day"),
        or_zero(m.SESSIONS.name).alias("sessions"),
        or_zero(m.REVENUE.name).alias("revenue"),
        METRICS_BY_NAME["avg_ccu"].column(),
        METRICS_BY_NAME["peak_ccu"].column(),
    )
