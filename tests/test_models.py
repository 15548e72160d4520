"""Tests for the models: accuracy on held-out data, no data leakage, and valid output on sparse data."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtally import defaults
from playtally.dates import date_range, start_of_day
from playtally.models.account_value import account_value_forecast
from playtally.models.ccu_forecast import ccu_forecast
from playtally.models.projection import active_user_projection
from playtally.models.propensity import churn_scores, first_purchase_scores
from playtally.models.segments import FEATURE_COLUMNS, player_segments
from playtally.models.suspicion import suspicious_accounts
from playtally.plans.events import get_first_signups
from playtally.session import overriding
from playtally.sources.logs import read_logs, read_tables, filter_by_time_range
from playtally.sources.schemas import LOGIN_LOG, LOGOUT_LOG, PURCHASE_LOG, SIGNUP_LOG
from playtally.sql import load_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_time,
    query_duckdb,
    write_tables,
)


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    assert min(positives, negatives) >= 100
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def read_logs_before(spark, source, day):
    logs = read_logs(spark, source)
    return {
        log.name: filter_by_time_range(df, log, None, start_of_day(day))
        for log, df in logs.items()
    }


@pytest.mark.parametrize(
    "source",
    ["small_tables", "awkward_tables", "leap_day_tables", "empty_tables"],
    indirect=True,
)
@pytest.mark.parametrize(
    ("model", "prediction", "highest", "facts"),
    [
        (churn_scores, "churn_probability", 1, "churn_outcomes"),
        (first_purchase_scores, "purchase_probability", 1, "first_purchase_outcomes"),
        (account_value_forecast, "predicted_revenue", 2**63, "first_month_revenue"),
        (player_segments, "segment", 4, "player_traits"),
        (ccu_forecast, "forecast_ccu", 2**63, "hourly_ccu"),
    ],
    ids=["churn", "first_purchase", "account_value", "segments", "ccu"],
)
def test_model_returns_expected_rows_with_predictions_in_range(
    spark, source, model, prediction, highest, facts
):
    result = model(spark, source)
    assert_matches_sql(result.drop(prediction), load_sql(facts), source)
    assert all(0 <= row[prediction] <= highest for row in result.collect())


def test_churn_scores_meet_auc_and_calibration_thresholds(spark, large_tables):
    scored = churn_scores(spark, large_tables).toPandas()
    assert roc_auc(scored.churn_probability, scored.churned) >= 0.85
    assert abs(scored.churn_probability.mean() - scored.churned.mean()) <= 0.07


def test_first_purchase_scores_meet_auc_and_calibration_thresholds(spark, large_tables):
    scored = first_purchase_scores(spark, large_tables).toPandas()
    assert roc_auc(scored.purchase_probability, scored.converted) >= 0.72
    assert 0.67 <= scored.purchase_probability.mean() / scored.converted.mean() <= 1.5


def test_account_value_forecast_outperforms_mean_and_zero_baselines(
    spark, large_tables
):
    scored = account_value_forecast(spark, large_tables).toPandas()
    training = account_value_forecast(
        spark, large_tables, scored_cohorts=defaults.TRAINING_COHORTS
    ).toPandas()

    def mean_absolute_error(prediction):
        return (scored.actual_revenue - prediction).abs().mean()

    assert mean_absolute_error(scored.predicted_revenue) <= 0.85 * min(
        mean_absolute_error(training.actual_revenue.mean()), mean_absolute_error(0)
    )
    assert roc_auc(scored.predicted_revenue, scored.actual_revenue > 0) >= 0.8


def test_ccu_forecast_outperforms_mean_baseline(spark, medium_tables):
    forecast = ccu_forecast(spark, medium_tables).toPandas()
    query = "SELECT avg(ccu_count) FROM ccu_log WHERE ccu_count >= 0 AND ccu_time < '2024-03-25'"
    [(mean_ccu,)] = query_duckdb(medium_tables, query)
    assert (forecast.forecast_ccu - forecast.actual_ccu).abs().mean() <= 0.2 * (
        mean_ccu - forecast.actual_ccu
    ).abs().mean()


@pytest.mark.parametrize(
    ("model", "cutoff"),
    [
        (churn_scores, defaults.SCORING_DAY),
        (first_purchase_scores, defaults.SCORING_DAY),
        (ccu_forecast, defaults.FORECAST_DAY),
    ],
)
def test_predictions_ignore_rows_on_or_after_cutoff(
    spark, medium_tables, model, cutoff
):
    full_df, truncated_df = (
        model(spark, source)
        for source in (medium_tables, read_logs_before(spark, medium_tables, cutoff))
    )
    assert_same_rows(
        full_df.select(full_df.columns[:2]),
        truncated_df.select(truncated_df.columns[:2]),
    )


def test_account_value_forecast_ignores_rows_after_first_week(spark, medium_tables):
    logs = read_tables(
        spark, medium_tables, [SIGNUP_LOG, LOGIN_LOG, LOGOUT_LOG, PURCHASE_LOG]
    )
    scored_accounts = get_first_signups(logs[SIGNUP_LOG]).where(
        F.col("cohort_date").between(*defaults.SCORED_COHORTS)
    )
    is_observable = (
        "cohort_date IS NULL OR CAST(log_time AS DATE) <= date_add(cohort_date, 6)"
    )
    truncated_logs = {
        log.name: df.join(scored_accounts, "account_idx", "left")
        .where(is_observable)
        .select(df.columns)
        for log, df in logs.items()
    }
    full_df, truncated_df = (
        account_value_forecast(spark, source)
        for source in (medium_tables, truncated_logs)
    )
    assert truncated_df.where("actual_revenue > 0").isEmpty()
    assert_same_rows(
        full_df.drop("actual_revenue"), truncated_df.drop("actual_revenue")
    )


def test_segments_are_compact_and_ordered_by_engagement(spark, medium_tables):
    players = player_segments(spark, medium_tables).toPandas()
    features = np.log1p(players[list(FEATURE_COLUMNS)].to_numpy(float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[players.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == players.segment).mean() >= 0.98
    assert (
        squared_distances[players.index, players.segment].sum()
        <= 0.2 * (features**2).sum()
    )
    assert (np.diff(centroids.sum(axis=1)) > 0).all()


def test_segments_are_independent_of_partitioning(spark, medium_tables):
    baseline_df = player_segments(spark, medium_tables, attempts=1)
    with overriding(
        spark,
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"},
    ):
        assert_same_rows(player_segments(spark, medium_tables, attempts=1), baseline_df)


@pytest.mark.parametrize(
    "source",
    ["small_tables", "awkward_tables", "leap_day_tables", "empty_tables"],
    indirect=True,
)
def test_projection_matches_reference_markov_chain(spark, source):
    active_days_by_account = defaultdict(set)
    for account, day in query_duckdb(source, load_sql("active_days")):
        active_days_by_account[account].add(day)
    last_day = max(map(max, active_days_by_account.values()), default=None)
    transition_counts = np.zeros((4, 4))
    state_counts = np.zeros(4)
    for days in active_days_by_account.values():
        idle_days = [
            (day - max(active_day for active_day in days if active_day <= day)).days
            for day in date_range(min(days), last_day)
        ]
        states = np.digitize(idle_days, [1, 7, 30])
        np.add.at(transition_counts, (states[:-1], states[1:]), 1)
        state_counts[states[-1]] += 1
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    state_names = ("active", "recent", "lapsed", "dormant")
    expected = [
        (days_ahead, state, float(count))
        for days_ahead in range(91)
        for state, count in zip(
            state_names,
            state_counts @ np.linalg.matrix_power(transition_matrix, days_ahead),
        )
    ]
    assert_same_rows(active_user_projection(spark, source), expected)


def test_flags_each_abuse_pattern_with_its_reason(spark, tmp_path):
    # Synthetic accounts: IDs 1-20 are normal, and each block of 100 IDs from 100 up shows one abuse pattern.
    noon = parse_time("01-10 12:00")
    hour = timedelta(hours=1)
    normal_accounts = range(1, 21)
    logins = [
        (noon + step * hour, account, f"home-{account // 2}")
        for account in normal_accounts
        for step in range(3)
    ]
    logins += [(noon, account, "0" * 32) for account in normal_accounts]
    logins += [(noon + step * hour, 100, "script") for step in range(-12, 12)] * 2
    logins += [(noon, account, "farm") for account in range(200, 220)]
    logins += [(noon + 24 * step * hour, 300, f"cafe-{step}") for step in range(20)]
    logouts = [(noon, 900, account) for account in normal_accounts]
    logouts += [(noon + 24 * step * hour, 50_000, 400) for step in range(10)] * 2 + [
        (noon, -1, 500)
    ] * 20
    purchases = [
        (noon, account, 100, f"order-{account}") for account in normal_accounts
    ] * 2
    purchases += [
        (noon + hour, 600, 100, f"order-{account}") for account in range(1, 5)
    ]
    purchases += [(noon, 700, -100)] * 15 + [(noon, 800, 2_000_000_000)]
    source = write_tables(
        tmp_path, login_log=logins, logout_log=logouts, purchase_cash_log=purchases
    )

    rows = suspicious_accounts(spark, source).collect()

    assert {
        row.account_idx: row.suspicion_score for row in rows if not row.is_suspicious
    } == dict.fromkeys(normal_accounts, 0)
    assert {row.account_idx: row.reasons for row in rows if row.is_suspicious} == {
        100: "most_logins_in_a_day,most_hours_in_a_day",
        **dict.fromkeys(range(200, 220), "most_accounts_on_a_device"),
        300: "devices_per_month",
        400: "overfull_day_share",
        500: "impossible_length_share",
        600: "borrowed_order_share",
        700: "refund_share",
        800: "largest_price_in_medians",
    }


def test_flag_rate_is_low_and_guest_account_is_flagged(spark, medium_tables):
    accounts = (
        suspicious_accounts(spark, medium_tables).toPandas().set_index("account_idx")
    )
    assert accounts.index.is_unique
    assert accounts.suspicion_score.between(0, 1).all()
    assert accounts.is_suspicious[1001]
    assert accounts.is_suspicious.mean() < 0.05


def test_suspicion_scores_are_unchanged_when_activity_repeats_for_four_quarters(
    spark, medium_tables
):
    def replicate_quarters(df):
        exploded_df = df.withColumn("quarter", F.explode(F.lit([0, 1, 2, 3])))
        shifted_df = exploded_df.withColumn(
            "log_time", F.col("log_time") + F.make_ym_interval(4 * F.col("quarter"))
        )
        suffixed_order_keys = {
            "order_key": F.when(
                F.col("order_key") != "", F.concat("order_key", "quarter")
            )
        }
        return shifted_df.withColumns(
            suffixed_order_keys if "order_key" in df.columns else {}
        ).drop("quarter")

    logs = read_tables(
        spark, medium_tables, [SIGNUP_LOG, LOGIN_LOG, LOGOUT_LOG, PURCHASE_LOG]
    )
    baseline_scores, replicated_scores = (
        suspicious_accounts(spark, source).select("account_idx", "suspicion_score")
        for source in (
            medium_tables,
            {log.name: replicate_quarters(df) for log, df in logs.items()},
        )
    )
    assert_same_rows(replicated_scores, baseline_scores)


def test_frequent_buyer_with_occasional_refunds_is_not_flagged(spark, tmp_path):
    days = [parse_time("01-01 12:00") + timedelta(days=offset) for offset in range(700)]
    purchases = [
        (day, 1, -100 if i % 10 == 0 else 100, f"order-{i}")
        for i, day in enumerate(days)
    ]
    [account] = suspicious_accounts(
        spark, write_tables(tmp_path, purchase_cash_log=purchases)
    ).collect()
    assert (account.refund_share, account.suspicion_score) == (0.1, 0)
