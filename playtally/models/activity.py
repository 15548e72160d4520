"""Daily activity metrics used to build features for the account models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.aggregates import total
from playtally.operators.calendar import DATE
from playtally.operators.combine import union_by_name
from playtally.plans.events import ACCOUNT, get_account_events, is_plausible_session
from playtally.sources.schemas import LOGIN_LOG, LOGOUT_LOG, PURCHASE_LOG, Log

ACTIVITY_LOGS = (LOGIN_LOG, LOGOUT_LOG, PURCHASE_LOG)


def build_activity_events(logs: Mapping[Log, DataFrame]) -> DataFrame:
    """Union logins, logouts and purchases into one event table with account and date columns.

    Logins populate `sessions`, logouts `play_seconds`, and purchases `payments` and `revenue`.
    Implausible session lengths and purchases without a positive price are filtered out.
    """
    one, price = F.lit(1), F.col("real_price")
    logins_df, logouts_df, purchases_df = (
        get_account_events(logs[log]) for log in ACTIVITY_LOGS
    )
    return union_by_name(
        [
            logins_df.select(ACCOUNT, DATE, one.alias("sessions")),
            logouts_df.filter(is_plausible_session()).select(
                ACCOUNT, DATE, F.col("play_time_sec").alias("play_seconds")
            ),
            purchases_df.filter(price > 0).select(
                ACCOUNT, DATE, one.alias("payments"), price.alias("revenue")
            ),
        ]
    )


def aggregate_daily_totals(events_df: DataFrame) -> DataFrame:
    """Sum the four metrics from `build_activity_events` by account and date."""
    metric_cols = ("sessions", "play_seconds", "payments", "revenue")
    return events_df.groupBy(ACCOUNT, DATE).agg(
        *[total(name).alias(name) for name in metric_cols]
    )
