"""Tests that sketch-based estimates stay within their error bounds of the exact values."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from playtally.plans.daily import series
from playtally.plans.estimates.distributions import (
    approx_heavy_devices,
    approx_session_percentiles,
)
from playtally.plans.estimates.uniques import (
    approx_daily_uniques,
    approx_rolling_active_users,
    rolling_users_from_summaries,
    summarise_active_users,
)
from playtally.sources.logs import read_table
from playtally.sources.schemas import LOGIN_SNAPSHOT
from tests.support import assert_same_rows, query_duckdb, create_df, parse_day

ALL_SIZES = pytest.mark.parametrize(
    "source", ["large_tables", "awkward_tables", "empty_tables"], indirect=True
)


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.03 * exact, 1) if exact else estimate == 0


@ALL_SIZES
def test_daily_uniques_are_close_to_exact_counts(spark, source):
    queries = {
        "active_users": series.daily_active_users,
        "paying_users": series.daily_paying_users,
        "signup_devices": series.daily_signup_devices,
    }
    exact = {
        (name, day): count
        for name, query in queries.items()
        for day, count in query(spark, source).collect()
        if count
    }
    rows = approx_daily_uniques(spark, source).collect()
    assert sorted((row.metric, row.created_date) for row in rows) == sorted(exact)
    assert all(
        is_close(row.estimate, exact[row.metric, row.created_date]) for row in rows
    )
    [(purchase_count,)] = query_duckdb(
        source, "SELECT count(log_time) FROM purchase_cash_log"
    )
    assert (
        sum(row.row_count for row in rows if row.metric == "paying_users")
        == purchase_count
    )


@ALL_SIZES
def test_rolling_estimates_are_close_to_exact_distinct_counts(spark, source):
    accounts_by_day = defaultdict(set)
    query = "SELECT login_date::DATE, account_idx FROM daily_unique_login WHERE login_date = login_date::DATE"
    for day, account in query_duckdb(source, query):
        accounts_by_day[day].add(account)
    rows = approx_rolling_active_users(spark, source).collect()
    assert len(rows) == (
        (max(accounts_by_day) - min(accounts_by_day)).days + 1 if accounts_by_day else 0
    )
    for window_end, *estimates in rows:
        for estimate, window_days in zip(estimates, (7, 30, math.inf)):
            exact = set().union(
                *[
                    accounts
                    for day, accounts in accounts_by_day.items()
                    if 0 <= (window_end - day).days < window_days
                ]
            )
            assert is_close(estimate, len(exact))


def test_summaries_ignore_duplicates_and_order_and_can_be_rebuilt_by_date(
    spark, large_tables, tmp_path
):
    snapshot = read_table(spark, large_tables, LOGIN_SNAPSHOT)
    duplicated_source = {
        "daily_unique_login": snapshot.unionByName(snapshot).repartition(5)
    }
    summarise_active_users(spark, duplicated_source, str(tmp_path))
    summarise_active_users(
        spark, large_tables, str(tmp_path), [parse_day("02-29"), parse_day("03-30")]
    )
    estimates = rolling_users_from_summaries(spark, str(tmp_path))
    assert_same_rows(estimates, approx_rolling_active_users(spark, large_tables))


@ALL_SIZES
def test_percentile_rank_error_is_within_half_a_percent(spark, source):
    durations_by_period = defaultdict(list)
    query = "SELECT log_time::DATE, play_time_sec FROM logout_log WHERE log_time IS NOT NULL AND play_time_sec >= 0"
    for day, duration in query_duckdb(source, query):
        durations_by_period["week", day - timedelta(days=day.weekday())].append(
            duration
        )
        durations_by_period["month", day.replace(day=1)].append(duration)
    rows = approx_session_percentiles(spark, source).collect()
    assert len(rows) == len(durations_by_period)
    for period_type, period_start, session_count, *estimates in rows:
        sorted_durations = sorted(durations_by_period[period_type, period_start])
        assert session_count == len(sorted_durations)
        assert estimates == sorted(estimates)
        for estimate, percentile in zip(estimates, (50, 90, 99)):
            min_rank = max(math.floor((percentile - 0.5) * session_count / 100), 1)
            max_rank = min(
                math.ceil((percentile + 0.5) * session_count / 100), session_count
            )
            assert (
                sorted_durations[min_rank - 1]
                <= estimate
                <= sorted_durations[max_rank - 1]
            )


def assert_device_heavy_hitters(rows, keys):
    counts = Counter(key for key in keys if key)
    login_count = counts.total()
    assert {key for key, count in counts.items() if count > login_count / 1000} <= {
        row.device_key for row in rows
    }
    for key, estimate, total_logins in rows:
        assert total_logins == login_count
        assert counts[key] >= login_count / 2000
        assert abs(estimate - counts[key]) <= login_count / 2000


@ALL_SIZES
def test_finds_heavy_hitter_devices(spark, source):
    keys = [key for (key,) in query_duckdb(source, "SELECT device_key FROM login_log")]
    assert_device_heavy_hitters(approx_heavy_devices(spark, source).collect(), keys)


def test_finds_heavy_hitters_near_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    keys = [f"near-{count}" for count in range(90, 260) for _ in range(count)]
    keys += [f"rare-{i}" for i in range(200_000 - len(keys))]
    random.Random(1).shuffle(keys)
    logins = create_df(
        spark, "device_key string, log_time timestamp_ntz", [(key,) for key in keys]
    ).repartition(6)
    assert_device_heavy_hitters(
        approx_heavy_devices(spark, {"login_log": logins}).collect(), keys
    )
