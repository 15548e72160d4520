"""Two-week churn and first-purchase propensity models for recently active accounts.

Both models train on earlier cutoffs whose labels were already known at the scoring cutoff. This prevents
data leakage: rows timestamped at or after the cutoff never affect a probability, and only populate the
observed outcome column.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally import defaults
from playtally.dates import start_of_day
from playtally.functions.aggregates import total
from playtally.models.activity import (
    ACTIVITY_LOGS,
    build_activity_events,
    aggregate_daily_totals,
)
from playtally.models.linear import fit_logistic_regression
from playtally.operators.calendar import DATE
from playtally.plans.events import ACCOUNT, get_first_signups
from playtally.session import materialize
from playtally.sources.logs import Source, read_tables, filter_by_time_range
from playtally.sources.schemas import LOGIN_LOG, LOGOUT_LOG, SIGNUP_LOG
from playtally.validation import require_date

HORIZON_DAYS = 14

# Days from each training cutoff to the scoring cutoff. Each must be at least the horizon to avoid leakage.
TRAINING_LAGS = (HORIZON_DAYS, 2 * HORIZON_DAYS)

# Lookback windows for counting active days before a cutoff.
LOOKBACK_DAYS = (3, 7, 14, 28)

# Further digits would only reflect floating-point noise from Spark's summation order.
_PROBABILITY_DIGITS = 6

_NON_FEATURE_COLUMNS = (ACCOUNT, "lag", "has_paid", "logs_in", "pays")


def churn_scores(
    spark: SparkSession, source: Source, cutoff: date = defaults.SCORING_DAY
) -> DataFrame:
    """Predict the probability of no login in the next 14 days, for accounts with a login in the 14 before `cutoff`.

    The model is a logistic regression on idle time, account age, and recent play and payment activity.
    `churned` is the outcome observed so far, and is final only once the 14 days have elapsed.
    """
    return _score_accounts(
        _build_features_at_cutoffs(spark, source, cutoff),
        ~F.col("logs_in"),
        "churn_probability",
        "churned",
    )


def first_purchase_scores(
    spark: SparkSession, source: Source, cutoff: date = defaults.SCORING_DAY
) -> DataFrame:
    """Predict the probability of paying in the next 14 days, for recently active non-payers as of `cutoff`.

    A payment is a purchase with a positive price. The model and features are the same as in `churn_scores`.
    `converted` is the outcome observed so far, and is final only once the 14 days have elapsed.
    """
    non_payers = _build_features_at_cutoffs(spark, source, cutoff).filter(
        ~F.col("has_paid")
    )
    return _score_accounts(
        non_payers, F.col("pays"), "purchase_probability", "converted"
    )


def _score_accounts(
    features_df: DataFrame, label: Column, probability_col: str, label_col: str
) -> DataFrame:
    features_df = materialize(features_df)
    feature_cols = [
        name for name in features_df.columns if name not in _NON_FEATURE_COLUMNS
    ]
    probability = fit_logistic_regression(
        features_df.filter(F.col("lag") > 0), feature_cols, label
    )
    return features_df.filter(F.col("lag") == 0).select(
        ACCOUNT,
        F.round(probability, _PROBABILITY_DIGITS).alias(probability_col),
        label.alias(label_col),
    )


def _build_history_at_cutoffs(
    spark: SparkSession, source: Source, cutoff: date
) -> DataFrame:
    """Build daily activity relative to the scoring cutoff (`lag` 0) and to each training cutoff.

    Only signups and purchases need to be read from the start of the history.
    """
    cutoff_time = start_of_day(require_date(cutoff, "cutoff"))
    start = cutoff_time - timedelta(days=max(TRAINING_LAGS) + max(LOOKBACK_DAYS))
    end = cutoff_time + timedelta(days=HORIZON_DAYS)
    logs = {
        log: filter_by_time_range(
            df, log, start if log in (LOGIN_LOG, LOGOUT_LOG) else None, end
        )
        for log, df in read_tables(spark, source, [SIGNUP_LOG, *ACTIVITY_LOGS]).items()
    }
    lagged_cutoff = F.date_sub(F.lit(cutoff), "lag")
    return (
        aggregate_daily_totals(build_activity_events(logs))
        .join(get_first_signups(logs[SIGNUP_LOG]), ACCOUNT, "left")
        .withColumn("lag", F.explode(F.lit([0, *TRAINING_LAGS])))
        .withColumns(
            {
                "days_ago": F.datediff(lagged_cutoff, DATE),
                "age": F.datediff(lagged_cutoff, "cohort_date"),
            }
        )
    )


def _build_features_at_cutoffs(
    spark: SparkSession, source: Source, cutoff: date
) -> DataFrame:
    """Build features and labels for the accounts that were recently active at each cutoff."""
    history = _build_history_at_cutoffs(spark, source, cutoff)
    days_ago = F.col("days_ago")
    logged_in = F.col("sessions") > 0
    is_before_cutoff = days_ago > 0
    is_in_horizon = days_ago.between(1 - HORIZON_DAYS, 0)

    def log_lookback_sum(value: Column, days: int) -> Column:
        return F.log1p(total(F.when(days_ago.between(1, days), value)))

    idle_days = F.min(F.when(is_before_cutoff & logged_in, days_ago))
    age = F.max(F.when(F.col("age") > 0, F.col("age")))
    features_df = history.groupBy(ACCOUNT, "lag").agg(
        idle_days.alias("idle_days"),
        F.log(idle_days).alias("log_idle_days"),
        F.log1p(F.zeroifnull(age)).alias("log_age"),
        age.isNull().cast("int").alias("has_no_signup"),
        *[
            log_lookback_sum(logged_in.cast("int"), days).alias(f"active_days_{days}")
            for days in LOOKBACK_DAYS
        ],
        *[
            log_lookback_sum(F.col(name), HORIZON_DAYS).alias(name)
            for name in ("sessions", "play_seconds", "payments")
        ],
        F.bool_or(is_before_cutoff & (F.col("payments") > 0)).alias("has_paid"),
        F.bool_or(is_in_horizon & logged_in).alias("logs_in"),
        F.bool_or(is_in_horizon & (F.col("payments") > 0)).alias("pays"),
    )
    return features_df.filter(F.col("idle_days") <= HORIZON_DAYS)
