"""Predict a new account's revenue for the rest of its first month from its first-week activity."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally import defaults
from playtally.dates import date_range, start_of_day
from playtally.functions.aggregates import total
from playtally.models.activity import (
    ACTIVITY_LOGS,
    build_activity_events,
    aggregate_daily_totals,
)
from playtally.models.linear import fit_log_linear_regression, fit_logistic_regression
from playtally.operators.calendar import DATE
from playtally.plans.events import ACCOUNT, get_first_signups
from playtally.session import materialize
from playtally.sources.logs import Source, read_tables, filter_by_time_range
from playtally.sources.schemas import SIGNUP_LOG

# Inclusive ranges of account age in days, where day 0 is the first signup date.
FIRST_WEEK = (0, 6)
END_OF_FIRST_WEEK = (4, 6)
REST_OF_MONTH = (7, 29)


def account_value_forecast(
    spark: SparkSession,
    source: Source,
    training_cohorts: tuple[date, date] = defaults.TRAINING_COHORTS,
    scored_cohorts: tuple[date, date] = defaults.SCORED_COHORTS,
) -> DataFrame:
    """Return predicted and actual revenue on days 7 to 29 for accounts that signed up within `scored_cohorts`.

    Training uses only the accounts in `training_cohorts`. Revenue is zero-inflated and heavy-tailed, so this is
    a two-part model: the probability of spending times the expected revenue conditional on spending.
    """
    cohort_dates = date_range(*training_cohorts) + date_range(*scored_cohorts)
    start = start_of_day(min(cohort_dates))
    end = start_of_day(max(cohort_dates)) + timedelta(days=REST_OF_MONTH[1] + 1)
    logs = read_tables(spark, source, [SIGNUP_LOG, *ACTIVITY_LOGS])
    activity_df = aggregate_daily_totals(
        build_activity_events(
            {
                log: filter_by_time_range(logs[log], log, start, end)
                for log in ACTIVITY_LOGS
            }
        )
    )

    is_training, is_scored = (
        F.col("cohort_date").between(*dates)
        for dates in (training_cohorts, scored_cohorts)
    )
    signups_df = get_first_signups(logs[SIGNUP_LOG]).filter(is_training | is_scored)
    features = _first_week_features()
    accounts_df = materialize(
        signups_df.join(activity_df, ACCOUNT, "left")
        .withColumn("age", F.datediff(DATE, "cohort_date"))
        .groupBy(ACCOUNT, "cohort_date")
        .agg(
            *[feature.alias(name) for name, feature in features.items()],
            _sum_in_age_range(REST_OF_MONTH, F.col("revenue")).alias("actual_revenue"),
        )
    )

    train_df = accounts_df.filter(is_training)
    actual_revenue = F.col("actual_revenue")
    spend_probability = fit_logistic_regression(
        train_df, list(features), actual_revenue > 0
    )
    conditional_revenue = fit_log_linear_regression(
        train_df.filter(actual_revenue > 0), list(features), actual_revenue
    )
    return accounts_df.filter(is_scored).select(
        ACCOUNT,
        F.round(spend_probability * conditional_revenue, 3).alias("predicted_revenue"),
        actual_revenue,
    )


def _sum_in_age_range(age_range: tuple[int, int], value: Column) -> Column:
    return total(F.when(F.col("age").between(*age_range), value))


def _first_week_features() -> dict[str, Column]:
    is_active = (F.col("sessions") > 0).cast("int")
    metrics = {
        name: _sum_in_age_range(FIRST_WEEK, F.col(name))
        for name in ("sessions", "play_seconds", "payments", "revenue")
    }
    metrics |= {
        "active_days": _sum_in_age_range(FIRST_WEEK, is_active),
        "late_active_days": _sum_in_age_range(END_OF_FIRST_WEEK, is_active),
        "late_payments": _sum_in_age_range(END_OF_FIRST_WEEK, F.col("payments")),
    }
    has_paid = (metrics["payments"] > 0).cast("int")
    return {name: F.log1p(metric) for name, metric in metrics.items()} | {
        "has_paid": has_paid
    }
