"""Revenue per user, by date and by signup cohort age."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.functions.aggregates import total
from playtally.functions.columns import or_zero
from playtally.functions.ratios import safe_divide
from playtally.functions.times import date_sequence
from playtally.operators.calendar import DATE, date_bounds_subquery, cumulative_sum
from playtally.operators.combine import full_outer_join
from playtally.plans.daily.measures import ACTIVE_USERS, aggregate_measures
from playtally.plans.events import (
    ACCOUNT,
    get_account_events,
    get_first_signups,
    get_snapshot_rows,
    get_timed_events,
)
from playtally.sources.logs import Source, read_tables
from playtally.sources.schemas import LOGIN_SNAPSHOT, PURCHASE_LOG, SIGNUP_LOG


def daily_monetization(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily revenue per active user (ARPDAU) and per payer (ARPPU), paying share and first-time payers.

    Ratios are null when the denominator is 0.
    """
    purchases, snapshot = read_tables(
        spark, source, [PURCHASE_LOG, LOGIN_SNAPSHOT]
    ).values()
    payer_totals = (
        _aggregate_daily_spend(get_timed_events(purchases))
        .withColumn("is_first", F.col(ACCOUNT).isNotNull() & _is_first_day_of_account())
        .groupBy(DATE)
        .agg(
            F.count("*").alias("paying_users"),
            F.count_if("is_first").alias("first_time_payers"),
            total("revenue").alias("revenue"),
        )
    )
    daily_totals = full_outer_join(
        [
            aggregate_measures(get_snapshot_rows(snapshot), [ACTIVE_USERS], DATE),
            payer_totals,
        ],
        DATE,
    ).fillna(0)
    return daily_totals.withColumns(
        {
            "revenue_per_active": safe_divide("revenue", "active_users"),
            "revenue_per_payer": safe_divide("revenue", "paying_users"),
            "paying_share": safe_divide("paying_users", "active_users"),
        }
    )


def cohort_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute lifetime value (LTV) curves: each signup cohort's revenue and payers by age in days.

    Only ages within the date range of the purchase log are reported. Purchases dated before
    an account's signup date are excluded.
    """
    signups, purchases = read_tables(spark, source, [SIGNUP_LOG, PURCHASE_LOG]).values()
    first_signups = get_first_signups(signups)
    purchases = get_account_events(purchases)
    daily_revenue = (
        _aggregate_daily_spend(purchases)
        .join(first_signups, ACCOUNT)
        .filter(F.col(DATE) >= F.col("cohort_date"))
        .withColumn("is_first", _is_first_day_of_account())
        .groupBy("cohort_date", DATE)
        .agg(
            F.sum("revenue").alias("earned"), F.count_if("is_first").alias("new_payers")
        )
    )
    cohort_grid = (
        first_signups.groupBy("cohort_date")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn("span", date_bounds_subquery(purchases))
        .withColumn(
            DATE,
            F.explode(
                date_sequence(F.greatest("cohort_date", "span.first"), "span.last")
            ),
        )
    )
    ltv_curves = cohort_grid.join(daily_revenue, ["cohort_date", DATE], "left").select(
        "cohort_date",
        F.datediff(DATE, "cohort_date").alias("age_days"),
        "cohort_size",
        or_zero("earned").alias("revenue"),
        or_zero(cumulative_sum("earned", "cohort_date")).alias("cumulative_revenue"),
        or_zero(cumulative_sum("new_payers", "cohort_date")).alias("cumulative_payers"),
    )
    return ltv_curves.withColumn(
        "revenue_per_account", safe_divide("cumulative_revenue", "cohort_size")
    )


def _aggregate_daily_spend(purchases: DataFrame) -> DataFrame:
    """Sum revenue per account and date, which limits skew from hot accounts in downstream steps."""
    return purchases.groupBy(ACCOUNT, DATE).agg(F.sum("real_price").alias("revenue"))


def _is_first_day_of_account() -> Column:
    return F.col(DATE) == F.min(DATE).over(Window.partitionBy(ACCOUNT))
