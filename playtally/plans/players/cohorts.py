"""Signup cohort analysis: retention, conversion funnel and survival."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.columns import or_zero
from playtally.functions.ratios import safe_divide
from playtally.functions.times import date_of, seconds_between
from playtally.operators.calendar import (
    DATE,
    date_window,
    date_bounds_subquery,
    cumulative_sum,
)
from playtally.operators.combine import union_by_name
from playtally.operators.ranking import percentile, with_ranks
from playtally.operators.skew import salted_join
from playtally.plans.events import (
    ACCOUNT,
    get_account_events,
    get_account_snapshot,
    active_days,
    get_first_signups,
    get_signup_attributes,
)
from playtally.sources.logs import Source, read_tables
from playtally.sources.schemas import (
    ALL,
    EFFECTIVE_SIGNUP_LOG,
    LOGIN_LOG,
    LOGIN_SNAPSHOT,
    PURCHASE_LOG,
    SIGNUP_LOG,
)


def signup_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the retention triangle: the share of each signup cohort that is active after `age_days`.

    Dates with no snapshot are omitted rather than reported as zero retention.
    """
    signups, snapshot = read_tables(
        spark, source, [SIGNUP_LOG, LOGIN_SNAPSHOT]
    ).values()
    retention_counts = _compute_retention(get_first_signups(signups), snapshot)
    return retention_counts.withColumn(
        "retention", safe_divide("retained", "cohort_size")
    )


def retention_by_location_store(
    spark: SparkSession, source: Source, ages: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute retention by signup location and app store to compare markets, by default on days 1, 7 and 30.

    Codes come from each account's earliest signup; 0 means unknown and -1 marks a rollup over all values.
    For each of the `ages`, an account counts toward `accounts` only if that date has a snapshot, so
    immature cohorts and missing snapshots do not lower the rate.
    """
    signups, snapshot = read_tables(
        spark, source, [SIGNUP_LOG, LOGIN_SNAPSHOT]
    ).values()
    dimensions = ["location", "app_store"]
    retention_counts = _compute_retention(
        get_signup_attributes(signups), snapshot, *dimensions, ages=ages
    )
    grouping_sets = [
        [*group_cols, "age_days"]
        for group_cols in (dimensions, ["location"], ["app_store"], [])
    ]
    return (
        retention_counts.groupingSets(grouping_sets, *dimensions, "age_days")
        .agg(
            F.sum("cohort_size").alias("accounts"), F.sum("retained").alias("retained")
        )
        .fillna(ALL, dimensions)
        .withColumn("retention", safe_divide("retained", "accounts"))
    )


def _compute_retention(
    cohort_accounts: DataFrame,
    snapshot: DataFrame,
    *dimensions: str,
    ages: Sequence[int] = (),
) -> DataFrame:
    """Return each cohort's size and `retained` count at the given `ages` (all if empty), on snapshot dates only."""
    cohort_keys = ["cohort_date", *dimensions]
    active_counts = (
        active_days(snapshot)
        .join(cohort_accounts, ACCOUNT)
        .groupBy(*cohort_keys, DATE)
        .count()
    )
    snapshot_dates = get_account_snapshot(snapshot).agg(F.collect_set(DATE)).scalar()
    target_dates = F.array(*[F.date_add("cohort_date", age) for age in ages])
    cohort_grid = (
        cohort_accounts.groupBy(*cohort_keys)
        .agg(F.count("*").alias("cohort_size"))
        .withColumn(
            DATE,
            F.explode(
                F.array_intersect(target_dates, snapshot_dates)
                if ages
                else snapshot_dates
            ),
        )
        .filter(F.col(DATE) >= F.col("cohort_date"))
    )
    return cohort_grid.join(active_counts, [*cohort_keys, DATE], "left").select(
        *cohort_keys,
        F.datediff(DATE, "cohort_date").alias("age_days"),
        "cohort_size",
        or_zero("count").alias("retained"),
    )


def signup_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count the accounts in each signup cohort that converted to an effective signup and then to a purchase.

    Each step must occur at or after the previous one, with no time limit. `median_wait_seconds` is
    the lower median of the time from signup to effective signup.
    """
    logs = read_tables(spark, source, [SIGNUP_LOG, EFFECTIVE_SIGNUP_LOG, PURCHASE_LOG])
    signups, effective_signups, purchases = logs.values()
    first_signups = get_first_signups(signups)
    effective_signups = get_account_events(effective_signups, "create_time").select(
        ACCOUNT, "create_time"
    )
    conversions = salted_join(effective_signups, first_signups, ACCOUNT).filter(
        F.col("create_time") >= F.col("signup_time")
    )
    steps_by_account = union_by_name(
        [
            first_signups,
            conversions,
            get_account_events(purchases).select(ACCOUNT, "log_time"),
        ]
    ).groupBy(ACCOUNT)
    step_times = steps_by_account.agg(
        F.min("signup_time").alias("signup"),
        F.min("create_time").alias("effective"),
        F.max("log_time").alias("last_purchase"),
    )
    wait_histogram = (
        step_times.filter(F.col("signup").isNotNull())
        .groupBy(
            date_of("signup").alias("cohort_date"),
            seconds_between("signup", "effective").alias("wait"),
        )
        .agg(
            F.count("*").alias("signed_up"),
            F.count("effective").alias("became_effective"),
            F.count_if(F.col("last_purchase") >= F.col("effective")).alias("purchased"),
        )
    )
    return (
        with_ranks(wait_histogram, ["cohort_date"], "wait", "became_effective")
        .groupBy("cohort_date")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("signed_up", "became_effective", "purchased")
            ],
            percentile("wait", 50).alias("median_wait_seconds"),
        )
    )


def player_survival(
    spark: SparkSession, source: Source, churn_days: int = 14
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of players still active after `age_days`.

    A lifetime runs from first signup to last login. An account has churned after `churn_days` without
    a login; otherwise it is censored. Accounts that predate the login log are left-truncated: they enter
    the risk set at their age when the log began, because earlier churn cannot be observed.
    """
    signups, logins = read_tables(spark, source, [SIGNUP_LOG, LOGIN_LOG]).values()
    logins = get_account_events(logins)
    players = (
        logins.groupBy(ACCOUNT)
        .agg(F.max(DATE).alias("last_login"))
        .join(get_first_signups(signups), ACCOUNT)
        .filter(F.col("last_login") >= F.col("cohort_date"))
        .withColumn("logged", date_bounds_subquery(logins))
    )
    entry_age = F.greatest(F.datediff("logged.first", "cohort_date"), F.lit(0))
    outcome = F.when(
        F.datediff("logged.last", "last_login") >= churn_days, "churned"
    ).otherwise("censored")
    events = players.select(
        F.stack(
            F.lit(2),
            entry_age,
            F.lit("entered"),
            F.datediff("last_login", "cohort_date"),
            outcome,
        ).alias("age_days", "event")
    )
    counts_by_age = events.groupBy("age_days").agg(
        *[
            F.count_if(F.col("event") == event).alias(event)
            for event in ("entered", "churned", "censored")
        ]
    )
    exit_count = F.col("churned") + F.col("censored")
    at_risk = (
        cumulative_sum(F.col("entered") - exit_count, order="age_days") + exit_count
    )
    return (
        counts_by_age.select(
            "age_days", at_risk.alias("at_risk"), "churned", "censored"
        )
        .filter(exit_count > 0)
        .withColumn(
            "survival",
            F.product(1 - safe_divide("churned", "at_risk")).over(
                date_window(order="age_days")
            ),
        )
    )
