"""Session lengths and play time per calendar day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.aggregates import distinct_count
from playtally.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    epoch_seconds,
    seconds_between,
    time_bucket,
)
from playtally.operators.calendar import DATE
from playtally.operators.combine import union_by_name
from playtally.operators.intervals import duration_seconds, split_at_midnight
from playtally.operators.ordered import with_next
from playtally.operators.ranking import percentile, with_ranks
from playtally.operators.skew import (
    ROWS_PER_SALT_BUCKET,
    find_hot_keys,
    when_hot_key,
    with_salt_bucket_count,
)
from playtally.plans.events import (
    ACCOUNT,
    get_account_events,
    is_plausible_session,
    get_valid_sessions,
    get_timed_events,
)
from playtally.sources.logs import Source, read_table, read_tables
from playtally.sources.schemas import LOGIN_LOG, LOGOUT_LOG
from playtally.validation import require_positive

PERCENTILES = (50, 90, 99)


def paired_sessions(
    spark: SparkSession, source: Source, busy_above: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Pair each distinct login with the first logout that follows it before the account's next login.

    The two logs share no session key, so events are matched by order. `measured_seconds` is the time from
    login to logout, and `reported_seconds` is the largest length the client reported for that logout.
    Unmatched logins are kept, with null logout columns.

    Accounts with more than `busy_above` rows are treated as hot keys and split across tasks to mitigate
    skew. This does not affect the result.
    """
    require_positive(busy_above, "busy_above")
    logins, logouts = read_tables(spark, source, [LOGIN_LOG, LOGOUT_LOG]).values()
    events = union_by_name(
        [
            get_account_events(logins).select(
                ACCOUNT, "log_time", F.lit(True).alias("is_login")
            ),
            get_account_events(logouts).select(
                ACCOUNT, "log_time", F.lit(False).alias("is_login"), "play_time_sec"
            ),
        ]
    )
    is_duplicate = F.when(F.col("next.is_login"), F.col("next.log_time")).eqNullSafe(
        F.col("log_time")
    )
    sessions = _with_next_event(events, busy_above).filter(
        F.col("is_login") & ~is_duplicate
    )
    logout = F.when(~F.col("next.is_login"), F.col("next"))
    return sessions.select(
        ACCOUNT,
        F.col("log_time").alias("login_time"),
        logout["log_time"].alias("logout_time"),
        seconds_between("log_time", logout["log_time"]).alias("measured_seconds"),
        logout["play_time_sec"].alias("reported_seconds"),
    )


def _with_next_event(events: DataFrame, busy_above: int) -> DataFrame:
    """Add each account's `next` event. On equal timestamps, logins sort first, then the longest reported session.

    After one pass to find hot keys, the events are read and shuffled once. Only hot keys are bucketed by minute.
    """
    order = ["log_time", F.desc("is_login"), F.desc_nulls_last("play_time_sec")]
    next_cols = ["log_time", "is_login", "play_time_sec"]
    flagged = with_salt_bucket_count(
        events, ACCOUNT, find_hot_keys(events, ACCOUNT, busy_above)
    )
    return with_next(
        flagged,
        [ACCOUNT],
        order,
        when_hot_key(time_bucket("log_time", SECONDS_PER_MINUTE)),
        next_cols,
    )


def play_time_by_calendar_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return play time, sessions and players per date, splitting sessions at midnight.

    The daily report instead attributes a whole session to its logout date. Sessions shorter than a second
    or longer than a week are excluded as implausible.
    """
    logouts = get_timed_events(read_table(spark, source, LOGOUT_LOG)).filter(
        is_plausible_session()
    )
    with_end = logouts.withColumn("end", epoch_seconds("log_time") * MICROS_PER_SECOND)
    sessions = with_end.withColumn(
        "start", F.col("end") - F.col("play_time_sec") * MICROS_PER_SECOND
    )
    return (
        split_at_midnight(sessions)
        .groupBy(DATE)
        .agg(
            F.sum(duration_seconds()).alias("play_seconds"),
            F.count("*").alias("sessions"),
            distinct_count(ACCOUNT).alias("players"),
        )
    )


def session_length_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact p50, p90, p99 and maximum of each date's reported session lengths.

    Percentiles are observed values, never interpolated. Only each date's distinct lengths are ranked.
    """
    histogram = (
        get_valid_sessions(read_table(spark, source, LOGOUT_LOG))
        .groupBy(DATE, "play_time_sec")
        .count()
    )
    return (
        with_ranks(histogram, [DATE], "play_time_sec", "count")
        .groupBy(DATE)
        .agg(
            F.sum("count").alias("sessions"),
            *[
                percentile("play_time_sec", percent).alias(f"p{percent}_seconds")
                for percent in PERCENTILES
            ],
            F.max("play_time_sec").alias("max_seconds"),
        )
    )
