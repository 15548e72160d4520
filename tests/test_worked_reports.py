"""Tests for ties, nulls and boundaries in quality checks, dashboards and cohort reports, with hand-computed results."""

import math
from datetime import timedelta

import pytest

from playtally.models.cleaning import cleaned_report
from playtally.plans.dashboards.anomalies import metric_anomalies
from playtally.plans.dashboards.breakdowns import (
    hourly_load_profile,
    period_report,
    report_by_location_store,
)
from playtally.plans.dashboards.wide import stats_wide
from playtally.plans.players.activity import rolling_active_users
from playtally.plans.players.cohorts import signup_retention
from playtally.plans.players.devices import signup_device_reuse
from playtally.plans.quality.exclusions import exclusion_impact
from playtally.plans.quality.log_health import log_lateness, log_quality_report
from playtally.plans.quality.reconciliation import (
    audit_stored_stats,
    repeated_orders,
    snapshot_reconciliation,
)
from playtally.plans.quality.revisions import report_revisions
from playtally.plans.revenue.monetization import cohort_revenue, daily_monetization
from playtally.plans.sessions.lengths import (
    play_time_by_calendar_day,
    session_length_percentiles,
)
from tests.support import assert_same_rows, parse_time, parse_day, rows_of, write_tables

NOON = parse_time("01-01 12:00")
EARLIER = parse_time("02-01")
LATER = parse_time("02-02")


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: rows_of(
        query(spark, write_tables(tmp_path, **tables))
    )


def make_stat_row(
    code,
    int_value=None,
    bigint_value=None,
    text=None,
    time=None,
    *,
    location=-1,
    refreshed=EARLIER,
    day=parse_day("01-01"),
):
    return (day, code, int_value, bigint_value, text, time, location, -1, refreshed)


def test_quality_report_counts_failures_per_check(run):
    logins = [
        (NOON, 1, "a", NOON),
        (NOON, 1, "a", parse_time("01-01 11:59")),
        (NOON, 1, "A"),
        (NOON, 2, " "),
        (NOON, 2, ""),
    ]
    logins += [(None, None, None)] * 2
    snapshot = [(parse_time("01-01"), 1), (NOON, 1), (None, 1)]
    rows = run(
        log_quality_report,
        login_log=logins,
        signup_log=[(None, "a", 1)],
        daily_unique_login=snapshot,
    )
    assert len(rows) == 44
    assert {
        check: failed
        for log, check, failed, total in rows
        if log == "login_log" and total == 7
    } == {
        "null_time": 2,
        "time_after_load": 1,
        "repeated": 2,
        "null_account": 2,
        "unknown_account": 2,
        "bad_value": 3,
    }
    assert {
        ("daily_unique_login", "bad_value", 1, 3),
        ("ccu_log", "bad_value", 0, 0),
    } <= set(rows)


def test_row_loaded_exactly_at_run_cutoff_counts_as_late(run):
    load_times = [
        "01-01 23:59:59.999999",
        "01-02 00:00",
        "01-02 05:59:59.999999",
        "01-02 06:00",
        "01-02 06:00",
    ]
    samples = [(NOON, 1, parse_time(load_time)) for load_time in load_times] + [
        (NOON, 1, None),
        (None, 1, LATER),
    ]
    assert run(log_lateness, ccu_log=samples) == [
        ("ccu_log", parse_day("01-01"), 5, 4, 2, parse_time("01-02 06:00"))
    ]


def test_snapshot_reconciliation_uses_only_midnight_snapshot_rows(run):
    snapshot = [
        (parse_time("01-01"), 1),
        (parse_time("01-01"), 1),
        (parse_time("01-01"), 2),
        (NOON, 3),
        (parse_time("01-01"), None),
    ]
    logins = [
        (NOON, 1),
        (NOON, 1),
        (NOON, 3),
        (NOON, 4),
        (NOON, None),
        (parse_time("01-02"), 2),
    ]
    assert run(
        snapshot_reconciliation, daily_unique_login=snapshot, login_log=logins
    ) == [
        (parse_day("01-01"), 1, 1, 2),
        (parse_day("01-02"), 0, 0, 1),
    ]


def test_repeated_orders_picks_original_by_earliest_non_null_time_then_highest_price(
    run,
):
    purchases = [
        (None, 1, 1000, "a"),
        (NOON, 1, 1, "a"),
        (NOON, 2, 10, "a"),
        (LATER, None, 100, "a"),
    ]
    purchases += [
        (NOON, 1, 5, "A"),
        (NOON, 1, 5, "a "),
        *[(None, None, None, "b"), (NOON, 1, 5, ""), (NOON, 1, 5)] * 2,
    ]
    assert run(repeated_orders, purchase_cash_log=purchases) == [
        ("a", 4, 2, NOON, LATER, 1101),
        ("b", 2, 0, None, None, 0),
    ]


def test_audit_compares_all_value_columns_and_treats_legacy_revenue_as_overall(run):
    stored_stats = [
        make_stat_row(1, 0),
        make_stat_row(2, 0, 0),
        make_stat_row(3, 0),
        make_stat_row(3, 0),
        make_stat_row(4, 7, location=None),
        make_stat_row(6),
        make_stat_row(16, 3),
    ]
    stored_stats += [
        make_stat_row(5, None, 30, location=None),
        make_stat_row(8, time=parse_time("01-01")),
        make_stat_row(13, text="0.00"),
    ]
    rows = run(
        audit_stored_stats, game_stat=stored_stats, purchase_cash_log=[(NOON, 1, 100)]
    )
    assert len(rows) == 91 * 16
    assert [row[1:] for row in rows if row[2:] != (0, "missing", None)] == [
        (1, 1, "equal", 0),
        (2, 1, "differs", 0),
        (3, 2, "repeated", None),
        (5, 1, "differs", -70),
        (6, 1, "differs", None),
        (8, 1, "equal", None),
        (13, 1, "differs", None),
        (16, 1, "differs", 3),
    ]


def test_stats_wide_keeps_latest_refresh_even_if_value_is_null(run):
    stored_stats = [
        make_stat_row(1, 5),
        make_stat_row(1, None, refreshed=LATER),
        make_stat_row(2, None),
        make_stat_row(2, -1),
        make_stat_row(3, None, 9),
        make_stat_row(17, 1),
    ]
    stored_stats += [
        make_stat_row(5, 1, 70, location=None),
        make_stat_row(4, 8, location=None),
        make_stat_row(4, 8, day=None),
    ]
    stored_stats += [make_stat_row(13, text="10.00"), make_stat_row(13, text="9.00")]
    expected_by_code = {2: -1, 5: 70, 13: "9.00"}
    assert run(stats_wide, game_stat=stored_stats) == [
        (parse_day("01-01"), -1, -1, *map(expected_by_code.get, range(1, 17)))
    ]


def test_account_is_attributed_to_lowest_location_and_store_of_earliest_signup(run):
    signups = [
        (NOON, "a", 1, 2, 1),
        (NOON, "a", 1, 1, 4),
        (NOON, "a", 1, 1, -3),
        (parse_time("01-01 13:00"), "a", 1, 0, 0),
    ]
    rows = run(
        report_by_location_store,
        signup_log=signups,
        daily_unique_login=[
            (parse_time("01-01"), 1),
            (parse_time("01-01"), None),
            (parse_time("01-01"), None),
            (NOON, 9),
        ],
        purchase_cash_log=[(NOON, 1, 10), (NOON, 1, None), (NOON, 9, 5)],
        login_log=[(NOON, 1), (None, 1)],
        logout_log=[(NOON, 60, None)],
    )
    known = (4, 1, 1, 10, 1, 0)
    unknown = (0, 1, 1, 5, 0, 60)
    overall = (4, 2, 2, 15, 1, 60)
    metrics_by_segment = {
        (-1, -1): overall,
        (-1, 0): overall,
        (0, -1): unknown,
        (0, 0): unknown,
        (1, -1): known,
        (1, 0): known,
    }
    assert rows == [
        (parse_day("01-01"), *segment, *metrics)
        for segment, metrics in metrics_by_segment.items()
    ]


def test_weekly_report_starts_on_monday_and_deduplicates_players_across_month_boundary(
    run,
):
    sunday = parse_time("02-04 23:59:59")
    monday = parse_time("02-05")
    rows = run(
        period_report,
        daily_unique_login=[
            (parse_time("01-31"), 1),
            (parse_time("02-01"), 1),
            (parse_time("02-01"), None),
            (parse_time("02-01 12:00"), 2),
        ],
        signup_log=[(sunday, "a"), (sunday, "A"), (monday, "a")],
        ccu_log=[(parse_time("01-31"), 7), (sunday, 7), (monday, None)],
    )
    assert rows == [
        ("month", parse_day("01-01"), 0, 0, 1, 0, 0, 0, 0, 7, parse_time("01-31")),
        ("month", parse_day("02-01"), 3, 2, 2, 0, 0, 0, 0, 7, sunday),
        ("week", parse_day("01-29"), 2, 2, 2, 0, 0, 0, 0, 7, sunday),
        ("week", parse_day("02-05"), 1, 1, 0, 0, 0, 0, 0, 0, monday),
    ]


def test_load_profile_covers_every_hour_of_week_and_truncates_means_toward_zero(run):
    logins = [
        (parse_time("01-01 00:00"),),
        (parse_time("01-08 00:59:59"),),
        (parse_time("03-10 02:30"),),
        (None,),
    ]
    samples = [(parse_time("01-07 23:00"), count) for count in (-4, 1, None)]
    rows = run(
        hourly_load_profile,
        login_log=logins,
        ccu_log=samples,
        purchase_cash_log=[(parse_time("01-01 01:00"), 1, -5)],
    )
    assert len(rows) == 168
    assert [row for row in rows if any(row[2:])] == [
        (1, 0, 2, 0, 0, 0),
        (1, 1, 0, -5, 0, 0),
        (7, 2, 1, 0, 0, 0),
        (7, 23, 0, 0, -1, 1),
    ]


def test_metric_anomalies_use_previous_28_days_as_baseline(run):
    days = [NOON + timedelta(days=offset) for offset in range(29)]
    purchases = [(day, 1, 2) for day in days[:28:2]] + [(days[28], 1, 5)]
    logouts = [(day, 2) for day in days[:28:2]] + [(days[28], 4)]
    rows = run(
        metric_anomalies,
        purchase_cash_log=purchases,
        logout_log=logouts,
        login_log=zip(days + days[28:]),
    )
    assert len(rows) == 3 * 29
    assert [row[3] for row in rows[:8]] == [None] * 7 + [-2]
    stddev = math.sqrt(28 / 27)
    assert_same_rows(
        [row for row in rows if row[4:] != (None, None, False)],
        [
            ("play_seconds", parse_day("01-29"), 4, 4, 1.0, 3 / stddev, False),
            ("revenue", parse_day("01-29"), 5, 5, 1.0, 4 / stddev, True),
            ("sessions", parse_day("01-29"), 2, 1, 1.0, None, False),
        ],
    )


def test_monetization_counts_inactive_payers_and_excludes_null_accounts_from_first_time_payers(
    run,
):
    purchases = [
        (NOON, 1, None),
        (NOON, None, 10),
        (NOON, None, -1),
        (parse_time("01-02"), 1, 5),
    ]
    snapshot = [(parse_time("01-01"), account) for account in (2, 3, 3, None)] + [
        (parse_time("01-02 12:00"), 1),
        (parse_time("01-03"), 1),
    ]
    assert run(
        daily_monetization, purchase_cash_log=purchases, daily_unique_login=snapshot
    ) == [
        (parse_day("01-01"), 3, 2, 1, 9, 3.0, 4.5, 2 / 3),
        (parse_day("01-02"), 0, 1, 0, 5, None, 5.0, None),
        (parse_day("01-03"), 1, 0, 0, 0, 0.0, None, 0.0),
    ]


def test_cohort_revenue_starts_at_signup_date_and_covers_purchase_date_range(run):
    signups = [
        (parse_time("01-03 12:00"), "a", 1),
        (LATER, "a", 1),
        (parse_time("01-03"), "b", 2),
        (NOON, "c", 3),
    ]
    purchases = [
        (parse_time("01-02"), 1, 1000),
        (parse_time("01-03 01:00"), 1, 10),
        (parse_time("01-04"), 2, None),
        (parse_time("01-04"), 1, -4),
    ]
    assert run(
        cohort_revenue,
        signup_log=signups,
        purchase_cash_log=[*purchases, (LATER, None, 1)],
    ) == [
        *[(parse_day("01-01"), age, 1, 0, 0, 0, 0.0) for age in (1, 2, 3)],
        (parse_day("01-03"), 0, 2, 10, 10, 1, 5.0),
        (parse_day("01-03"), 1, 2, -4, 6, 2, 3.0),
    ]


def test_rolling_active_users_expire_after_exactly_7_and_30_days(run):
    snapshot = [(parse_time("01-01"), account) for account in (1, 1, None, None)] + [
        (parse_time("01-02 12:00"), 2),
        (parse_time("02-01"), 1),
    ]
    counts = [row[1:] for row in run(rolling_active_users, daily_unique_login=snapshot)]
    assert counts == [
        (2, 2, 2, 1.0),
        *[(0, 2, 2, 0.0)] * 6,
        *[(0, 0, 2, 0.0)] * 23,
        (0, 0, 0, None),
        (1, 1, 1, 1.0),
    ]


def test_signup_retention_omits_dates_without_snapshot(run):
    signups = [
        (parse_time("01-02 12:00"), "a", 1),
        (parse_time("01-02"), "b", 2),
        (parse_time("01-04"), "b", 2),
        (None, "c", 3),
    ]
    snapshot = [
        (parse_time("01-01"), 1),
        (parse_time("01-02"), 1),
        (parse_time("01-02"), 1),
        (parse_time("01-03"), None),
        (parse_time("01-03 12:00"), 1),
    ]
    assert run(
        signup_retention,
        signup_log=signups,
        daily_unique_login=[*snapshot, (parse_time("01-04"), 3)],
    ) == [
        (parse_day("01-02"), 0, 2, 1, 0.5),
        (parse_day("01-02"), 2, 2, 0, 0.0),
    ]


def test_device_reuse_breaks_signup_time_ties_by_lowest_account_id(run):
    first_day_signups = [
        (NOON, "a", 2),
        (NOON, "a", 1),
        (NOON, "0" * 32, 3),
        (NOON, "", 4),
        (NOON, "b", None),
    ]
    signups = [
        *first_day_signups,
        (LATER, "a", 1),
        (LATER, "A", 5),
        (LATER, "b", 5),
        (LATER, "b", 5),
    ]
    assert run(signup_device_reuse, signup_log=signups) == [
        (parse_day("01-01"), 1, 1, 2, 1),
        (parse_day("02-02"), 3, 2, 2, 0),
    ]


def test_play_time_splits_at_midnight_after_truncating_logout_to_seconds(run):
    logouts = [
        (parse_time("01-02 00:00:00.9"), 10, 1),
        (parse_time("01-03 00:00:05"), 86_410, None),
        (parse_time("01-03 00:00:05"), 1, None),
    ]
    invalid_logouts = [(NOON, 0, 2), (NOON, 604_801, 2), (NOON, None, 2), (None, 5, 2)]
    assert run(play_time_by_calendar_day, logout_log=logouts + invalid_logouts) == [
        (parse_day("01-01"), 15, 2, 2),
        (parse_day("01-02"), 86_400, 1, 1),
        (parse_day("01-03"), 6, 2, 1),
    ]


def test_session_percentiles_use_nearest_rank_without_interpolation(run):
    lengths = [0, 0, 20, 30, 40, 50, 60, 70, 80, 90, 2**40, -1, None]
    logouts = [(NOON, length) for length in lengths] + [
        (LATER, 1),
        (LATER, 9),
        (None, 5),
    ]
    assert run(session_length_percentiles, logout_log=logouts) == [
        (parse_day("01-01"), 11, 50, 90, 2**40, 2**40),
        (parse_day("02-02"), 2, 1, 9, 9, 9),
    ]


def test_exclusion_impact_ignores_duplicate_and_null_exclusion_entries(run):
    excluded_accounts = [
        (1, "staff", LATER),
        (1, "again", LATER),
        (None, "unknown", None),
    ]
    purchases = [(NOON, 1, 100), (NOON, 2, 10), (NOON, None, 1)]
    rows = run(
        exclusion_impact,
        excluded_account=excluded_accounts,
        purchase_cash_log=purchases,
    )
    assert len(rows) == 16
    assert [row[1:] for row in rows if row[2] != row[3]] == [
        (4, "3", "2"),
        (5, "111", "11"),
    ]


def parse_time_2025(text):
    return parse_time(text).replace(year=2025)


def test_report_revisions_derives_date_range_from_logs(run):
    noon = parse_time_2025("07-01 12:00")
    purchases = [
        (noon, 1, 10, "a", parse_time_2025("07-02 05:59:59")),
        (noon, 1, 5, "b", parse_time_2025("07-02 06:00")),
    ]
    assert run(report_revisions, purchase_cash_log=purchases) == [
        (noon.date(), 5, "10", "15")
    ]


def test_cleaned_report_deduplicates_orders_drops_suspicious_accounts_and_covers_every_date(
    run,
):
    first_time = parse_time_2025("07-01 12:00")
    last_time = parse_time_2025("07-03 12:00")
    purchases = [
        (first_time, 1, 100, "a"),
        (last_time, 1, 100, "a"),
        (last_time, 2, 100, "a"),
        (last_time, 3, 7, None),
        (last_time, 3, 8, ""),
    ]
    purchases += [
        (last_time, 3, 7, None, last_time),
        *[(first_time, 4, -100, f"refund-{i}") for i in range(10)],
    ]
    rows = run(
        cleaned_report,
        purchase_cash_log=purchases,
        logout_log=[(first_time, 60, 1), (first_time, -5, 1), (first_time, 9, 4)],
    )
    assert len(rows) == 3 * 16
    payers, revenue, play_seconds = (
        [row[2] or row[3] or 0 for row in rows if row[1] == code] for code in (4, 5, 12)
    )
    assert (payers, revenue, play_seconds) == ([1, 0, 1], [100, 0, 15], [60, 0, 0])
