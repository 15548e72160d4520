"""Activity over time, from the daily login snapshot.

Each query looks only at the distance between an account's consecutive active dates, so no account is
ever expanded to a row per calendar date or per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.aggregates import total
from playtally.functions.columns import or_zero
from playtally.functions.ratios import safe_divide
from playtally.operators.bitmaps import distinct_key_dates
from playtally.operators.calendar import (
    DATE,
    date_window,
    date_bounds_subquery,
    fill_missing_dates,
)
from playtally.plans.events import (
    ACCOUNT,
    get_account_snapshot,
    active_days,
    get_snapshot_rows,
)
from playtally.sources.logs import Source, read_table
from playtally.sources.schemas import LOGIN_SNAPSHOT

WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 30}


def rolling_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Exact distinct accounts in the 1, 7 and 30 dates that end on each date, and `stickiness`, dau/mau.

    An active date vouches for its account until the account's next active date takes over, so each
    account is counted once per window. All null accounts count as one.
    """
    visits = distinct_key_dates(
        get_snapshot_rows(read_table(spark, source, LOGIN_SNAPSHOT)), ACCOUNT
    )
    days_until_next = F.datediff(F.lead(DATE).over(date_window(ACCOUNT)), DATE)
    vouched = (
        visits.withColumn(
            "days", F.least(days_until_next, F.lit(max(WINDOW_DAYS.values())))
        )
        .groupBy(DATE, "days")
        .count()
        .withColumn("days_ago", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
    )
    per_date = vouched.groupBy(F.date_add(DATE, "days_ago").alias(DATE)).agg(
        *[
            total(F.when(F.col("days_ago") < days, F.col("count"))).alias(name)
            for name, days in WINDOW_DAYS.items()
        ]
    )
    activity_follows = F.max("dau").over(date_window(order=F.desc(DATE))) > 0
    in_span = (
        per_date.withColumn("in_span", activity_follows)
        .filter("in_span")
        .drop("in_span")
    )
    return (
        fill_missing_dates(in_span)
        .fillna(0)
        .withColumn("stickiness", safe_divide("dau", "mau"))
    )


def active_user_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Each date's change in active accounts: `first_seen`, `continuing`, `returned` and `lapsed`.

    A date is compared with the nearest earlier date that has a snapshot, so that a lost snapshot does
    not look as if everyone had left.
    """
    visits = active_days(read_table(spark, source, LOGIN_SNAPSHOT))
    arrivals = (
        visits.withColumn("last_seen", F.lag(DATE).over(date_window(ACCOUNT)))
        .groupBy(DATE, "last_seen")
        .count()
    )
    per_date = arrivals.groupBy(DATE).agg(
        F.sum("count").alias("active"),
        total(F.when(F.col("last_seen").isNull(), F.col("count"))).alias("first_seen"),
        F.max("last_seen").alias("latest_origin"),
        F.max_by("count", "last_seen").alias("from_latest_origin"),
    )
    continuing = or_zero(
        F.when(
            F.col("latest_origin") == F.lag(DATE).over(date_window()),
            F.col("from_latest_origin"),
        )
    )
    return per_date.select(
        DATE,
        "first_seen",
        continuing.alias("continuing"),
        (F.col("active") - F.col("first_seen") - continuing).alias("returned"),
        (or_zero(F.lag("active").over(date_window())) - continuing).alias("lapsed"),
    )


def login_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Each account's runs of consecutive active dates: how many, the longest, and the current one.

    Of equally long streaks the latest is reported. A streak is current if it reaches the last snapshot.
    """
    snapshot = read_table(spark, source, LOGIN_SNAPSHOT)
    # The dates of one streak lie equally far ahead of their position among the account's dates.
    streak = F.date_sub(DATE, F.row_number().over(date_window(ACCOUNT)))
    streaks = (
        active_days(snapshot)
        .withColumn("streak", streak)
        .groupBy(ACCOUNT, "streak")
        .agg(
            F.count("*").cast("int").alias("days"),
            F.min(DATE).alias("start"),
            F.max(DATE).alias("end"),
        )
        .withColumn(
            "is_current",
            F.col("end")
            == date_bounds_subquery(get_account_snapshot(snapshot))["last"],
        )
    )
    return streaks.groupBy(ACCOUNT).agg(
        F.sum("days").cast("int").alias("active_days"),
        F.count("*").cast("int").alias("streaks"),
        F.max("days").alias("longest_days"),
        F.max(F.struct("days", "start"))["start"].alias("longest_start"),
        F.max(F.when(F.col("is_current"), F.col("days")).otherwise(0)).alias(
            "current_days"
        ),
    )
