"""Shared event definitions and log filters used by every analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.times import SECONDS_PER_DAY, date_of, is_midnight
from playtally.operators.bitmaps import distinct_key_dates
from playtally.operators.calendar import DATE
from playtally.sources.logs import LANDED_DATE
from playtally.sources.schemas import CANCELLATION, CLOSURE

ACCOUNT = "account_idx"

# Placeholder that clients send when they are not allowed to disclose the device key.
MASKED_DEVICE_KEY = "0" * 32

# Default code for an unknown location or app store.
UNKNOWN = 0

MAX_SESSION_SECONDS = 7 * SECONDS_PER_DAY


def get_timed_events(df: DataFrame, time_col: str = "log_time") -> DataFrame:
    """Return rows with a timestamp and add `created_date`. Landed logs use their partition column for both steps."""
    if LANDED_DATE in df.columns:
        return df.withColumn(DATE, F.col(LANDED_DATE).try_cast("date")).filter(
            F.col(DATE).isNotNull()
        )
    return df.filter(F.col(time_col).isNotNull()).withColumn(DATE, date_of(time_col))


def get_account_events(df: DataFrame, time_col: str = "log_time") -> DataFrame:
    """Return rows with a non-null account and timestamp, and add `created_date`."""
    return get_timed_events(df.filter(F.col(ACCOUNT).isNotNull()), time_col)


def get_snapshot_rows(snapshot: DataFrame) -> DataFrame:
    """Return valid daily login snapshot rows, which are those timestamped exactly at midnight."""
    return get_timed_events(snapshot, "login_date").filter(is_midnight("login_date"))


def get_account_snapshot(snapshot: DataFrame) -> DataFrame:
    """Return valid snapshot rows with a non-null account."""
    return get_snapshot_rows(snapshot).filter(F.col(ACCOUNT).isNotNull())


def active_days(snapshot: DataFrame) -> DataFrame:
    """Return the distinct (account, date) pairs in the snapshot.

    Each account has at most one row per date, so downstream windows and joins
    by account are safe from data skew.
    """
    return distinct_key_dates(get_account_snapshot(snapshot), ACCOUNT)


def get_first_signups(signups: DataFrame) -> DataFrame:
    """Return each account's earliest `signup_time`, with its date as `cohort_date`."""
    first_signups = (
        get_account_events(signups)
        .groupBy(ACCOUNT)
        .agg(F.min("log_time").alias("signup_time"))
    )
    return first_signups.withColumn("cohort_date", date_of("signup_time"))


def get_signup_attributes(signups: DataFrame) -> DataFrame:
    """Return the `cohort_date`, `location` and `app_store` of each account's earliest signup.

    Null and negative codes map to UNKNOWN. Ties are broken by the lowest codes.
    """
    code_cols = [
        F.greatest(name, F.lit(UNKNOWN)).alias(name)
        for name in ("location", "app_store")
    ]
    first_signups = (
        get_account_events(signups)
        .groupBy(ACCOUNT)
        .agg(F.min(F.struct("log_time", *code_cols)).alias("first"))
    )
    return first_signups.select(
        ACCOUNT,
        date_of("first.log_time").alias("cohort_date"),
        "first.location",
        "first.app_store",
    )


def get_closure_events(withdrawals: DataFrame) -> DataFrame:
    """Return closure and cancellation events with an account and timestamp, dropping other log types."""
    return get_account_events(withdrawals).filter(
        F.col("log_type").isin(CLOSURE, CANCELLATION)
    )


def is_latest_event_closure() -> Column:
    """Return an aggregate that is true if the latest event is a closure, or null if there are no closure events.

    If timestamps are equal, the cancellation takes precedence.
    """
    last_closure = F.max(F.when(F.col("log_type") == CLOSURE, F.col("log_time")))
    last_cancellation = F.max(
        F.when(F.col("log_type") == CANCELLATION, F.col("log_time"))
    )
    has_events = last_closure.isNotNull() | last_cancellation.isNotNull()
    return F.when(
        has_events,
        F.coalesce(last_closure > last_cancellation, last_closure.isNotNull()),
    )


def is_known_device() -> Column:
    """Check that `device_key` is not null, empty or masked. Keys are never trimmed or case-normalized."""
    return F.col("device_key").isNotNull() & ~F.col("device_key").isin(
        "", MASKED_DEVICE_KEY
    )


def is_plausible_session() -> Column:
    """Check that a logout's session duration is between one second and one week."""
    return F.col("play_time_sec").between(1, MAX_SESSION_SECONDS)


def get_valid_sessions(logouts: DataFrame) -> DataFrame:
    """Return timestamped logouts with a non-negative session duration. No upper bound is applied."""
    return get_timed_events(logouts).filter(F.col("play_time_sec") >= 0)


def is_successful_probe() -> Column:
    """Check that a concurrent user (CCU) sample has a valid count. Failed probes report null or -1."""
    return F.col("ccu_count") >= 0


def get_valid_ccu_samples(ccu: DataFrame) -> DataFrame:
    """Return timestamped CCU samples, excluding failed probes."""
    return get_timed_events(ccu, "ccu_time").filter(is_successful_probe())
