"""Rule-based detection of automated or fraudulent accounts.

The logs have no labels to train on, and excluding an account from the metrics must be explainable. The
score is therefore built from a few simple signals, each reported alongside it. No signal is a lifetime
count, so an account with stable behaviour does not become more suspicious with age.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.aggregates import total
from playtally.functions.ratios import safe_divide
from playtally.functions.times import SECONDS_PER_HOUR, date_of, month_start
from playtally.operators.calendar import DATE
from playtally.operators.combine import full_outer_join, union_by_name
from playtally.operators.ranking import percentile, with_ranks
from playtally.operators.skew import salted_join
from playtally.plans.events import (
    ACCOUNT,
    MAX_SESSION_SECONDS,
    get_account_events,
    is_known_device,
    is_plausible_session,
)
from playtally.session import materialize
from playtally.sources.logs import Source, read_tables
from playtally.sources.schemas import LOGIN_LOG, LOGOUT_LOG, PURCHASE_LOG, SIGNUP_LOG

# (lower, upper) per signal: values up to lower are normal, and values from upper are conclusive on their own.
SIGNAL_LIMITS = {
    "most_logins_in_a_day": (12, 36),
    "most_hours_in_a_day": (10, 18),
    "overfull_day_share": (0.25, 0.75),
    "impossible_length_share": (0.25, 0.75),
    "devices_per_month": (4, 16),
    "most_accounts_on_a_device": (4, 16),
    "borrowed_order_share": (0.25, 0.75),
    "refund_share": (0.25, 0.75),
    "largest_price_in_medians": (100, 1000),
}

# Minimum amount that each active month contributes to the denominator of a share.
LEAST_DAYS = 10
LEAST_SESSIONS = 20
LEAST_ORDERS = 4
LEAST_PURCHASES = 10


def suspicious_accounts(
    spark: SparkSession,
    source: Source,
    limits: Mapping[str, tuple[float, float]] = SIGNAL_LIMITS,
    threshold: float = 0.5,
) -> DataFrame:
    """Return every account with its signals, a `suspicion_score` from 0 to 1, and the `reasons` for it.

    Each signal is scaled linearly from 0 to 1 between its two `limits`. The results are combined with a
    noisy-OR (the probability that at least one holds), so several weak signals add up. Accounts scoring
    at least `threshold` are flagged as `is_suspicious`.
    """
    logs = read_tables(spark, source, [SIGNUP_LOG, LOGIN_LOG, LOGOUT_LOG, PURCHASE_LOG])
    signups, logins, logouts, purchases = logs.values()
    signal_dfs = [
        _login_signals(logins),
        _play_signals(logouts),
        _device_signals(signups, logins),
        _order_signals(purchases),
        _price_signals(purchases),
    ]
    signal_scores = {
        name: F.least(
            F.greatest((F.col(name) - lower) / (upper - lower), F.lit(0.0)), F.lit(1.0)
        )
        for name, (lower, upper) in limits.items()
    }
    score = 1 - math.prod(1 - signal_score for signal_score in signal_scores.values())
    return (
        full_outer_join(signal_dfs, ACCOUNT)
        .fillna(0)
        .select(
            ACCOUNT,
            score.alias("suspicion_score"),
            (score >= threshold).alias("is_suspicious"),
            F.concat_ws(
                ",",
                *[
                    F.when(signal_score > 0, name)
                    for name, signal_score in signal_scores.items()
                ],
            ).alias("reasons"),
            *SIGNAL_LIMITS,
        )
    )


def _login_signals(logins: DataFrame) -> DataFrame:
    """Compute each account's maximum daily logins and distinct login hours.

    Bots log in often, and across more hours of the day than a person is awake.
    """
    distinct_hours = F.bit_count(F.bit_or(F.expr("shiftleft(1, hour(log_time))"))).cast(
        "long"
    )
    by_account_date = get_account_events(logins).groupBy(ACCOUNT, DATE)
    daily_stats = by_account_date.agg(
        F.count("*").alias("logins"), distinct_hours.alias("hours")
    )
    return daily_stats.groupBy(ACCOUNT).agg(
        F.max("logins").alias("most_logins_in_a_day"),
        F.max("hours").alias("most_hours_in_a_day"),
    )


def _smoothed_share(
    numerator_col: str, denominator_col: str, min_per_month: int
) -> Column:
    """Aggregate an account's monthly counts into a ratio.

    Each month's denominator is at least `min_per_month`, so a single anomaly in a low-activity month has little effect.
    """
    return F.sum(numerator_col) / F.sum(
        F.greatest(denominator_col, F.lit(min_per_month))
    )


def _play_signals(logouts: DataFrame) -> DataFrame:
    """Compute each account's share of days with over 24 hours of play, and of sessions with an invalid length.

    Parallel clients report more than 24 hours a day; tampered clients report negative or excessive lengths.
    """
    session_length = F.col("play_time_sec")
    daily_stats = (
        get_account_events(logouts)
        .groupBy(ACCOUNT, DATE)
        .agg(
            F.count("*").alias("sessions"),
            total(F.when(is_plausible_session(), session_length)).alias("played"),
            F.count_if(~session_length.between(0, MAX_SESSION_SECONDS)).alias(
                "impossible"
            ),
        )
    )
    monthly_stats = daily_stats.groupBy(ACCOUNT, month_start(DATE)).agg(
        F.count("*").alias("days"),
        F.count_if(F.col("played") > 24 * SECONDS_PER_HOUR).alias("overfull"),
        *[F.sum(name).alias(name) for name in ("sessions", "impossible")],
    )
    return monthly_stats.groupBy(ACCOUNT).agg(
        _smoothed_share("overfull", "days", LEAST_DAYS).alias("overfull_day_share"),
        _smoothed_share("impossible", "sessions", LEAST_SESSIONS).alias(
            "impossible_length_share"
        ),
    )


def _device_signals(signups: DataFrame, logins: DataFrame) -> DataFrame:
    """Compute each account's average devices per month, and the maximum monthly accounts on any of its devices.

    Shared accounts use many devices, and account farms run many accounts on one device.
    """
    device = F.when(is_known_device(), F.col("device_key"))
    month = month_start(date_of("log_time"))
    device_events = union_by_name(
        df.select(ACCOUNT, device.alias("device"), month.alias("month"))
        for df in (signups, logins)
    )
    device_month = F.when(
        F.col("device").isNotNull(), F.struct("device", "month")
    ).alias("place")
    device_usage = materialize(
        device_events.filter(F.col(ACCOUNT).isNotNull())
        .distinct()
        .select(ACCOUNT, "month", device_month)
    )
    accounts_per_device = (
        device_usage.filter(F.col("place").isNotNull())
        .groupBy("place")
        .agg(F.count("*").alias("accounts"))
    )
    return (
        salted_join(device_usage, accounts_per_device, "place", "left")
        .groupBy(ACCOUNT)
        .agg(
            safe_divide(
                F.count("place.month"), F.size(F.collect_set("place.month"))
            ).alias("devices_per_month"),
            F.max("accounts").alias("most_accounts_on_a_device"),
        )
    )


def _order_signals(purchases: DataFrame) -> DataFrame:
    """Compute each account's share of "borrowed" orders, whose order key was first used by another account."""
    orders = get_account_events(purchases).filter(F.col("order_key") != "")
    account_orders = orders.groupBy("order_key", ACCOUNT).agg(
        F.min("log_time").alias("log_time")
    )
    first_uses = (
        account_orders.groupBy("order_key")
        .agg(F.min(F.struct("log_time", ACCOUNT)).alias("first"))
        .select("first.*")
    )
    # Count every (order key, account) pair as borrowed, then subtract one for each key's first use.
    borrowed_deltas = union_by_name(
        [
            account_orders.withColumn("borrowed", F.lit(1)),
            first_uses.withColumn("borrowed", F.lit(-1)),
        ]
    )
    monthly_stats = borrowed_deltas.groupBy(
        ACCOUNT, month_start(date_of("log_time"))
    ).agg(F.count("order_key").alias("orders"), F.sum("borrowed").alias("borrowed"))
    return monthly_stats.groupBy(ACCOUNT).agg(
        _smoothed_share("borrowed", "orders", LEAST_ORDERS).alias(
            "borrowed_order_share"
        )
    )


def _price_signals(purchases: DataFrame) -> DataFrame:
    """Compute each account's refund share and its highest price relative to the overall median.

    Dividing by the median price makes the outlier signal independent of the currency.
    """
    purchases = get_account_events(purchases)
    price = F.col("real_price")
    price_histogram = with_ranks(
        purchases.filter(price > 0).groupBy("real_price").count(),
        [],
        "real_price",
        "count",
    )
    median_price = price_histogram.agg(percentile("real_price", 50)).scalar()
    monthly_stats = purchases.groupBy(ACCOUNT, month_start(DATE)).agg(
        F.count("*").alias("purchases"),
        F.count_if(price < 0).alias("refunds"),
        F.max(price).alias("largest"),
    )
    account_stats = monthly_stats.groupBy(ACCOUNT).agg(
        _smoothed_share("refunds", "purchases", LEAST_PURCHASES).alias("refund_share"),
        F.max("largest").alias("largest"),
    )
    ratio_to_median = safe_divide(F.greatest("largest", F.lit(0)), median_price)
    return account_stats.select(
        ACCOUNT, "refund_share", ratio_to_median.alias("largest_price_in_medians")
    )
