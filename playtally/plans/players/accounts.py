"""Account-level summary with one row per account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.aggregates import total
from playtally.operators.calendar import DATE
from playtally.operators.combine import union_by_name
from playtally.plans.events import ACCOUNT, get_account_events, is_latest_event_closure
from playtally.sources.logs import Source, read_tables
from playtally.sources.schemas import (
    LOGIN_LOG,
    LOGOUT_LOG,
    PURCHASE_LOG,
    SIGNUP_LOG,
    WITHDRAWAL_LOG,
)


def account_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize signup, sessions, devices, play time, spend and closure status for every account in the logs.

    Login dates and devices are deduplicated first, partitioned by account and value. All inputs are then
    unioned and aggregated once by account, which allows map-side aggregation and avoids joins.
    """
    signups, logins, logouts, purchases, withdrawals = read_tables(
        spark, source, [SIGNUP_LOG, LOGIN_LOG, LOGOUT_LOG, PURCHASE_LOG, WITHDRAWAL_LOG]
    ).values()
    logins = get_account_events(logins)
    login_days = logins.groupBy(ACCOUNT, DATE).agg(
        F.count("*").alias("logins"),
        F.min("log_time").alias("first_login"),
        F.max("log_time").alias("last_login"),
    )
    devices = logins.select(ACCOUNT, "device_key").dropna().distinct()
    facts = union_by_name(
        [
            get_account_events(signups).select(
                ACCOUNT, F.col("log_time").alias("signup_time")
            ),
            login_days.drop(DATE),
            devices.select(ACCOUNT, F.lit(1).alias("device")),
            get_account_events(logouts).select(ACCOUNT, "play_time_sec"),
            get_account_events(purchases).select(
                ACCOUNT, F.lit(1).alias("purchase"), "real_price"
            ),
            get_account_events(withdrawals).select(ACCOUNT, "log_time", "log_type"),
        ]
    )
    return facts.groupBy(ACCOUNT).agg(
        F.min("signup_time").alias("signup_time"),
        F.min("first_login").alias("first_login"),
        F.max("last_login").alias("last_login"),
        total("logins").alias("sessions"),
        F.count("logins").alias("login_days"),
        F.count("device").alias("devices"),
        total("play_time_sec").alias("play_seconds"),
        F.count("purchase").alias("purchases"),
        total("real_price").alias("revenue"),
        F.coalesce(is_latest_event_closure(), F.lit(False)).alias("is_closed"),
    )
