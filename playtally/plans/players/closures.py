"""Account states and closure periods derived from closure and cancellation events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.aggregates import total
from playtally.functions.times import SECONDS_PER_MINUTE, time_bucket
from playtally.operators.calendar import (
    DATE,
    date_window,
    fill_missing_dates,
    cumulative_sum,
)
from playtally.operators.combine import union_by_name
from playtally.operators.ordered import with_next, with_running
from playtally.operators.skew import (
    find_hot_keys,
    when_hot_key,
    salted_join,
    with_salt_bucket_count,
)
from playtally.plans.events import (
    ACCOUNT,
    get_account_events,
    get_closure_events,
    is_latest_event_closure,
)
from playtally.sources.logs import Source, read_tables
from playtally.sources.schemas import (
    CANCELLATION,
    CLOSURE,
    LOGIN_LOG,
    SIGNUP_LOG,
    WITHDRAWAL_LOG,
)


def net_user_base(spark: SparkSession, source: Source) -> DataFrame:
    """Count registered, closed and open accounts at the end of each date.

    Unlike the total users metric, this counts each account once despite repeated signups or closures and
    excludes accounts without a signup. An account contributes a delta only on dates when its state changes.
    """
    signups, withdrawals = read_tables(
        spark, source, [SIGNUP_LOG, WITHDRAWAL_LOG]
    ).values()
    events = union_by_name(
        [
            get_account_events(signups).select(
                ACCOUNT, DATE, F.lit(1).alias("signed_up")
            ),
            get_closure_events(withdrawals).select(
                ACCOUNT, DATE, F.lit(0).alias("signed_up"), "log_time", "log_type"
            ),
        ]
    )
    account_days = events.groupBy(ACCOUNT, DATE).agg(
        F.max("signed_up").alias("signed_up"),
        is_latest_event_closure().cast("int").alias("closed"),
    )
    account_window = date_window(ACCOUNT)
    is_registered = F.max("signed_up").over(account_window)
    is_closed = F.zeroifnull(F.last("closed", ignorenulls=True).over(account_window))
    state_cols = {
        "registered": is_registered,
        "closed_accounts": is_registered * is_closed,
    }
    daily_deltas = (
        account_days.withColumns(state_cols)
        .withColumns(
            {
                name: F.col(name) - F.lag(name, default=0).over(account_window)
                for name in state_cols
            }
        )
        .groupBy(DATE)
        .agg(*[F.sum(name).alias(name) for name in state_cols])
    )
    running_totals = fill_missing_dates(daily_deltas).withColumns(
        {name: cumulative_sum(name) for name in state_cols}
    )
    return running_totals.withColumn(
        "open_accounts", F.col("registered") - F.col("closed_accounts")
    )


def withdrawal_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's closure periods with the number of logins strictly inside each one.

    `reopened_time` is null for an ongoing period. To avoid a range join, logins are unioned into the
    account's timeline and assigned to a period using running counts of closures and reopenings.
    """
    withdrawals, logins = read_tables(
        spark, source, [WITHDRAWAL_LOG, LOGIN_LOG]
    ).values()
    events = get_closure_events(withdrawals)
    logins = get_account_events(logins).select(ACCOUNT, "log_time")
    hot_keys = find_hot_keys(union_by_name([events, logins]), ACCOUNT)
    timeline = union_by_name(
        [
            _get_state_changes(events, hot_keys),
            _logins_after_first_closure(logins, events, hot_keys),
        ]
    ).fillna(0)
    # On equal timestamps, sort reopenings first and closures last to exclude logins on a period boundary.
    sort_order = ["log_time", F.col("closes") - F.col("reopens")]
    running_counts = with_running(
        with_salt_bucket_count(timeline, ACCOUNT, hot_keys),
        [ACCOUNT],
        sort_order,
        _hot_key_minute_chunk(),
        sums=["closes", "reopens"],
    )

    closure_count = F.col("closes_so_far")
    reopen_count = F.col("reopens_so_far")
    is_closure = F.col("closes") == 1
    is_reopen = F.col("reopens") == 1
    period_no = F.when(is_reopen, reopen_count).when(
        is_closure | (closure_count > reopen_count), closure_count
    )
    return (
        running_counts.withColumn("period_no", period_no.cast("int"))
        .filter(F.col("period_no").isNotNull())
        .groupBy(ACCOUNT, "period_no")
        .agg(
            F.max(F.when(is_closure, F.col("log_time"))).alias("closed_time"),
            F.max(F.when(is_reopen, F.col("log_time"))).alias("reopened_time"),
            total("logins").alias("logins_while_closed"),
        )
    )


def _hot_key_minute_chunk() -> Column:
    """Return a chunk key that splits only hot accounts into one-minute buckets."""
    return when_hot_key(time_bucket("log_time", SECONDS_PER_MINUTE))


def _get_state_changes(events: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Return events that change an account's state, flagged as `closes` or `reopens`. The initial state is open."""
    distinct_events = with_salt_bucket_count(
        events.select(ACCOUNT, "log_time", "log_type").distinct(), ACCOUNT, hot_keys
    )
    latest_first = [F.desc("log_time"), F.col("log_type") == CLOSURE]
    events_with_previous = with_next(
        distinct_events,
        [ACCOUNT],
        latest_first,
        _hot_key_minute_chunk(),
        ["log_type"],
        name="previous",
    )
    return events_with_previous.filter(
        F.col("log_type") != F.coalesce("previous.log_type", F.lit(CANCELLATION))
    ).select(
        ACCOUNT,
        "log_time",
        (F.col("log_type") == CLOSURE).cast("int").alias("closes"),
        (F.col("log_type") == CANCELLATION).cast("int").alias("reopens"),
    )


def _logins_after_first_closure(
    logins: DataFrame, events: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Count `logins` per account and timestamp after the first closure. Only this small subset can be in a period."""
    first_closures = (
        events.filter(F.col("log_type") == CLOSURE)
        .groupBy(ACCOUNT)
        .agg(F.min("log_time").alias("first_closure"))
    )
    candidate_logins = salted_join(logins, first_closures, ACCOUNT, busy=hot_keys)
    post_closure_logins = candidate_logins.filter(
        F.col("log_time") > F.col("first_closure")
    )
    return post_closure_logins.groupBy(ACCOUNT, "log_time").agg(
        F.count("*").alias("logins")
    )
