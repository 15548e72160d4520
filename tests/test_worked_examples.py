"""Edge-case tests for the analytics queries, using small datasets with hand-computed results."""

import pytest

from playtally.models.cleaning import clean_logs
from playtally.plans.players.accounts import account_summary
from playtally.plans.players.activity import active_user_flow, login_streaks
from playtally.plans.players.closures import net_user_base, withdrawal_periods
from playtally.plans.players.cohorts import (
    player_survival,
    retention_by_location_store,
    signup_funnel,
)
from playtally.plans.players.devices import account_device_clusters
from playtally.plans.quality.revisions import report_revisions
from playtally.plans.revenue.bridge import revenue_bridge
from playtally.plans.revenue.payers import revenue_concentration, top_payers
from playtally.plans.sessions.concurrency import (
    ccu_from_sessions,
    ccu_sampling_gaps,
    time_weighted_ccu,
)
from playtally.plans.sessions.lengths import paired_sessions
from playtally.sources.logs import read_tables
from playtally.sources.schemas import LOGOUT_LOG
from tests.support import assert_same_rows, parse_time, parse_day, rows_of, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: rows_of(
        query(spark, write_tables(tmp_path, **tables))
    )


def test_account_summary_includes_accounts_with_only_unknown_withdrawal_codes(run):
    rows = run(
        account_summary,
        withdrawal_log=[
            (parse_time("01-01 10:00"), 2, 1),
            (parse_time("01-01 10:00"), None, 2),
            (None, 1, 3),
        ],
    )
    assert rows == [
        (account, None, None, None, 0, 0, 0, 0, 0, 0, False) for account in (1, 2)
    ]


def test_logout_pairs_with_login_at_same_timestamp(run):
    logins = [
        (parse_time(time), 1)
        for time in ("01-01 10:00", "01-01 11:00", "01-01 11:00", "01-01 12:00:00.5")
    ]
    logouts = [
        (parse_time("01-01 11:00"), 5, 1),
        (parse_time("01-01 11:00"), 9, 1),
        (parse_time("01-01 11:30"), 1, 1),
    ]
    logouts += [(parse_time("01-03 12:00"), None, 1)]
    assert run(paired_sessions, login_log=logins, logout_log=logouts) == [
        (1, parse_time("01-01 10:00"), None, None, None),
        (1, parse_time("01-01 11:00"), parse_time("01-01 11:00"), 0, 9),
        (
            1,
            parse_time("01-01 12:00:00.5"),
            parse_time("01-03 12:00"),
            2 * 86_400 - 1,
            None,
        ),
    ]


def test_withdrawal_periods_can_be_zero_length_or_open_ended_and_exclude_boundary_logins(
    run,
):
    withdrawal_codes = [
        ("01-01", 0),
        ("01-02", 0),
        ("01-02", 1),
        ("01-03", 1),
        ("01-04", 1),
        ("01-05", 0),
        ("01-07", 1),
    ]
    logins = [
        (parse_time(day), 1)
        for day in ("01-02", "01-03", "01-04", "01-04", "01-05", "01-06", "01-08")
    ]
    assert run(
        withdrawal_periods,
        withdrawal_log=[(parse_time(day), code, 1) for day, code in withdrawal_codes],
        login_log=logins,
    ) == [
        (1, 1, parse_time("01-02"), parse_time("01-02"), 0),
        (1, 2, parse_time("01-03"), parse_time("01-05"), 2),
        (1, 3, parse_time("01-07"), None, 1),
    ]


def test_net_user_base_counts_closures_only_from_signup_onward(run):
    withdrawals = [
        (parse_time("01-01"), 1, 1),
        (parse_time("01-01"), 1, 9),
        (parse_time("01-04"), 1, 1),
        (parse_time("01-04"), 0, 1),
    ]
    assert run(
        net_user_base,
        signup_log=[(parse_time("01-02"), "a", 1)] * 2,
        withdrawal_log=withdrawals,
    ) == [
        (parse_day("01-01"), 0, 0, 0),
        (parse_day("01-02"), 1, 1, 0),
        (parse_day("01-03"), 1, 1, 0),
        (parse_day("01-04"), 1, 0, 1),
    ]


def test_missing_snapshot_breaks_streaks_but_does_not_count_as_churn(run):
    snapshot = [
        (parse_time(day), 1) for day in ("01-01", "01-02", "01-04", "01-05")
    ] + [(parse_time("01-01"), 2), (parse_time("01-04"), 2)]
    assert run(login_streaks, daily_unique_login=snapshot) == [
        (1, 4, 2, 2, parse_day("01-04"), 2),
        (2, 2, 2, 1, parse_day("01-04"), 0),
    ]
    assert run(active_user_flow, daily_unique_login=snapshot) == [
        (parse_day("01-01"), 2, 0, 0, 0),
        (parse_day("01-02"), 0, 1, 0, 1),
        (parse_day("01-04"), 0, 1, 1, 0),
        (parse_day("01-05"), 0, 1, 0, 1),
    ]


def test_signup_funnel_ignores_out_of_order_steps(run):
    signups = [(parse_time("01-01 10:00"), "a", account) for account in (1, 2, 3)]
    effective_signups = [
        (parse_time("01-01 10:00"), 1),
        (parse_time("01-01 09:00"), 2),
        (parse_time("01-01 11:00"), 2),
        (parse_time("01-01 09:00"), 3),
    ]
    purchases = [
        (parse_time("01-01 10:00"), 1, None),
        (parse_time("01-01 10:30"), 2, 5),
        (parse_time("01-02 10:00"), 3, 5),
    ]
    rows = run(
        signup_funnel,
        signup_log=signups,
        effective_signup=effective_signups,
        purchase_cash_log=purchases,
    )
    assert rows == [(parse_day("01-01"), 3, 2, 1, 0)]


def test_player_survival_left_truncates_accounts_that_predate_login_log(run):
    signups = [
        (parse_time("01-01"), "a", 1),
        (parse_time("01-11"), "b", 2),
        (parse_time("01-11"), "c", 3),
    ]
    logins = [
        (parse_time("01-11"), 1),
        (parse_time("01-13"), 2),
        (parse_time("01-31"), 3),
    ]
    rows = run(player_survival, signup_log=signups, login_log=logins)
    assert rows == [(2, 2, 1, 0, 0.5), (10, 2, 1, 0, 0.25), (20, 1, 0, 1, 0.25)]


def test_device_clusters_ignore_placeholder_device_ids(run):
    account_devices = [
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, "b"),
        (3, "0" * 32),
        (4, "0" * 32),
        (4, ""),
        (5, ""),
        (5, "A"),
    ]
    rows = run(
        account_device_clusters,
        login_log=[(None, account, device) for account, device in account_devices],
    )
    assert rows == [
        (1, 1, 3, 2),
        (2, 1, 3, 2),
        (3, 1, 3, 2),
        (4, 4, 1, 0),
        (5, 5, 1, 1),
    ]


def test_revenue_concentration_omits_empty_percentile_buckets(run):
    purchases = [
        (parse_time("01-01"), account, price)
        for account, price in enumerate([10, 10, 20, 0, -5])
    ]
    rows = run(revenue_concentration, purchase_cash_log=purchases)
    assert rows == [(34, 1, 20, 20, 0.5), (67, 1, 10, 10, 0.75), (100, 1, 10, 10, 1.0)]


def test_top_payers_monthly_total_includes_payers_outside_top_n(spark, tmp_path):
    source = write_tables(
        tmp_path,
        purchase_cash_log=[
            (parse_time("01-01"), account, 1) for account in range(5000)
        ],
    )
    expected = [
        (parse_day("01-01"), 1, 0, 1, 1, 1 / 5000),
        (parse_day("01-01"), 2, 1, 1, 1, 1 / 5000),
    ]
    assert_same_rows(top_payers(spark, source, top=2), expected)


def test_adjacent_sessions_are_not_concurrent(run):
    logouts = [
        (parse_time("01-01 11:00"), 3600),
        (parse_time("01-01 12:00"), 3600),
        (parse_time("01-04 00:00"), 90_000),
    ]
    assert run(ccu_from_sessions, logout_log=logouts) == [
        (parse_day("01-01"), 1, parse_time("01-01 11:00")),
        (parse_day("01-02"), 1, parse_time("01-02 23:00")),
        (parse_day("01-03"), 1, parse_time("01-03 00:00")),
    ]


def test_ccu_sample_is_forward_filled_for_at_most_30_minutes(run):
    samples = [
        (parse_time("01-01 23:20"), 10),
        (parse_time("01-01 23:50"), 30),
        (parse_time("01-01 23:50"), 40),
        (parse_time("01-02 00:10"), -1),
    ]
    samples += [(parse_time("01-02 00:20:00.5"), 0)]
    assert run(time_weighted_ccu, ccu_log=samples) == [
        (parse_day("01-01"), 2400, 42_000, 17.5),
        (parse_day("01-02"), 3000, 48_000, 16.0),
    ]
    assert run(ccu_sampling_gaps, ccu_log=samples) == [
        (parse_time("01-01 23:50"), parse_time("01-02 00:20:00.5"), 1800, 40, 0)
    ]


def test_late_signup_revises_total_users_for_reports_run_before_its_load(run):
    rows = run(
        report_revisions,
        signup_log=[
            (parse_time("01-01 10:00"), "a", 1, 1, 1, parse_time("01-03 06:00"))
        ],
    )
    revised_stats = [("01-01", 1), ("01-01", 2), ("01-01", 11), ("01-02", 1)]
    assert rows == [(parse_day(day), code, "0", "1") for day, code in revised_stats]


@pytest.mark.parametrize("max_broadcast_accounts", [0, 10])
def test_clean_logs_returns_same_rows_with_and_without_broadcast(
    spark, tmp_path, max_broadcast_accounts
):
    noon = parse_time("01-01 12:00")
    logouts = [
        (noon, 60, 1, noon),
        (noon, 60, 1, parse_time("01-02")),
        (noon, -5, 1),
        (noon, 60, 7),
        (noon, 60, None),
    ]
    logs = read_tables(spark, write_tables(tmp_path, logout_log=logouts), [LOGOUT_LOG])
    cleaned_df = clean_logs(
        logs, spark.range(7, 9).toDF("account_idx"), max_broadcast_accounts
    )[LOGOUT_LOG]
    assert rows_of(cleaned_df.select("account_idx", "play_time_sec")) == [
        (None, 60),
        (1, 60),
    ]


def test_revenue_bridge_reconciles_across_week_without_purchases(run):
    purchases = [
        (parse_time("01-01 00:00"), 1, 100),
        (parse_time("01-03 12:00"), 2, 50),
        (parse_time("01-07 23:59"), 3, 7),
    ]
    purchases += [
        (parse_time("01-08 00:00"), 1, 130),
        (parse_time("01-09 12:00"), 2, 40),
        (parse_time("01-10 12:00"), 2, -20),
    ]
    purchases += [
        (parse_time("01-22 12:00"), 3, 9),
        (parse_time("01-22 12:00"), 4, 1),
        (parse_time("01-22 12:00"), None, 500),
    ]
    assert run(revenue_bridge, purchase_cash_log=purchases) == [
        (parse_day("01-01"), 0, 157, 0, 0, 0, 0, 157),
        (parse_day("01-08"), 157, 0, 0, 30, 30, 7, 150),
        (parse_day("01-15"), 150, 0, 0, 0, 0, 150, 0),
        (parse_day("01-22"), 0, 1, 9, 0, 0, 0, 10),
    ]


def test_retention_excludes_accounts_without_snapshot_on_retention_date(run):
    signups = [
        (parse_time("01-01 10:00"), "a", 1, 5, 1),
        (parse_time("01-01 10:00"), "b", 2, 5, None),
    ]
    signups += [
        (parse_time("01-02 10:00"), "c", 3, 5, 1),
        (parse_time("01-02 10:00"), "a", 1, 9, 2),
    ]
    snapshot = [
        (parse_time("01-02 00:00"), 1),
        (parse_time("01-02 00:00"), 1),
        (parse_time("01-02 12:00"), 2),
    ]
    assert run(
        retention_by_location_store, signup_log=signups, daily_unique_login=snapshot
    ) == [
        (-1, -1, 1, 2, 1, 0.5),
        (-1, 0, 1, 1, 0, 0.0),
        (-1, 1, 1, 1, 1, 1.0),
        (5, -1, 1, 2, 1, 0.5),
        (5, 0, 1, 1, 0, 0.0),
        (5, 1, 1, 1, 1, 1.0),
    ]
