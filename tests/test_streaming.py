"""Tests for streaming tables with out-of-order data, failures and checkpoint restarts."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from playtally.sources.logs import SourceError
from playtally.sources.partitioned import PartitionedTable
from playtally.sources.schemas import LOGIN_LOG, LOGS
from playtally.sql import load_sql
from playtally.streaming import versioned
from playtally.streaming.closures import WithdrawalState
from playtally.streaming.concurrency import CcuWindows
from playtally.streaming.daily_stats import DailyStats
from playtally.streaming.logins import AccountDays, LoginVisits
from playtally.streaming.purchases import EarlyPurchases, HourlyRevenue
from tests.datasets import generate_edge_case_rows
from tests.support import (
    Stopped,
    assert_matches_sql,
    parse_time,
    corrupt_files,
    list_data_files,
    create_df,
    parse_day,
    count_rows_in_files,
    rows_of,
    write_rows,
    write_tables,
)

LIVE_TABLES = {
    "stream_daily_stats": partial(
        DailyStats, first_day=parse_day("01-01"), last_day=parse_day("03-31")
    ),
    "stream_account_days": AccountDays,
    "stream_login_visits": LoginVisits,
    "stream_hourly_revenue": HourlyRevenue,
    "stream_early_purchases": EarlyPurchases,
    "stream_ccu_windows": CcuWindows,
    "stream_withdrawal_state": WithdrawalState,
}


class StreamFeeder:
    """Feed rows to a streaming table, restarting the query from its checkpoint for each delivery."""

    def __init__(self, spark, folder, make_table):
        self.inbox = folder / "inbox"
        self.path = folder / "table"
        self.open = partial(
            make_table, spark, str(self.path), str(folder / "checkpoint")
        )
        self.deliveries = 0

    def deliver(self, stop_before_commit=False, **rows):
        live_table = self.open()
        self.deliveries += 1
        for log in live_table.logs:
            write_rows(
                self.inbox / log.name / f"{self.deliveries}.parquet",
                log,
                rows.get(log.name, ()),
            )
        if stop_before_commit:
            live_table.write_batch = partial(write_then_stop, live_table.write_batch)
        live_table.start(self.inbox).awaitTermination()
        return live_table.read()


def write_then_stop(write_batch, batch, batch_id):
    write_batch(batch, batch_id)
    raise Stopped


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_stream_matches_sql_with_out_of_order_data_and_replayed_batch(
    spark, tmp_path, name
):
    tables = generate_edge_case_rows(seed=2)
    rng = random.Random(name)
    for rows in tables.values():
        rng.shuffle(rows)
    first_batch, second_batch, third_batch = (
        {log: rows[offset::3] for log, rows in tables.items()} for offset in range(3)
    )
    feeder = StreamFeeder(spark, tmp_path, LIVE_TABLES[name])

    feeder.deliver(**first_batch)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        feeder.deliver(stop_before_commit=True, **second_batch)
    result_df = feeder.deliver(**third_batch)

    assert_matches_sql(
        result_df.drop("refresh_time"),
        load_sql(name),
        write_tables(tmp_path / "whole", tables),
    )


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_stream_tolerates_sentinel_timestamps_and_ignores_all_null_rows(
    spark, tmp_path, name
):
    tables = generate_edge_case_rows(seed=3, size=60)
    for log in LOGS:
        tables[log.name] += [
            (time, *row[1:])
            for row in tables[log.name][:5]
            for time in (datetime.min, datetime.max)
        ]
    feeder = StreamFeeder(spark, tmp_path, LIVE_TABLES[name])
    feeder.deliver(**tables)
    files_before = list_data_files(feeder.path)
    feeder.deliver(**dict.fromkeys(tables, [(None,)]))
    assert list_data_files(feeder.path) == files_before != set()


def test_stream_rejects_source_missing_required_column(spark, tmp_path):
    write_rows(
        tmp_path / "purchase_cash_log" / "1.parquet",
        LOGIN_LOG,
        [(parse_time("01-01 10:00"), 1)],
    )
    with pytest.raises(SourceError, match="real_price"):
        HourlyRevenue(spark, f"{tmp_path}/table", f"{tmp_path}/checkpoint").start(
            tmp_path
        )


def test_stream_rejects_checkpoint_from_different_table_or_options(spark, tmp_path):
    withdrawal_batch = {"withdrawal_log": [(parse_time("01-01 10:00"), 1, 7)]}
    feeder = StreamFeeder(spark, tmp_path, partial(WithdrawalState, buckets=4))
    feeder.deliver(**withdrawal_batch)
    (feeder.inbox / LOGIN_LOG.name).mkdir()
    for make_other_table in (partial(WithdrawalState, buckets=5), AccountDays):
        with pytest.raises(ValueError, match="belongs to WithdrawalState,buckets=4"):
            StreamFeeder(spark, tmp_path, make_other_table).open().start(feeder.inbox)
    assert rows_of(feeder.deliver(**withdrawal_batch)) == [
        (7, True, parse_time("01-01 10:00"), 2, 0)
    ]


def test_daily_stats_rejects_reversed_date_range_on_init(spark, tmp_path):
    with pytest.raises(ValueError, match="before first_day"):
        DailyStats(
            spark,
            f"{tmp_path}/table",
            f"{tmp_path}/checkpoint",
            parse_day("01-02"),
            parse_day("01-01"),
        )


def test_daily_stats_truncates_decimal_prices_after_summing(spark, tmp_path):
    for log in LOGS:
        (tmp_path / log.name).mkdir()
    rows = [
        (parse_time(f"01-01 10:0{minute}"), 1, Decimal("0.70")) for minute in range(3)
    ]
    purchases_df = create_df(
        spark,
        "log_time timestamp_ntz, account_idx bigint, real_price decimal(9,2)",
        rows,
    )
    purchases_df.write.mode("append").parquet(f"{tmp_path}/purchase_cash_log")
    live_table = DailyStats(
        spark,
        f"{tmp_path}/table",
        f"{tmp_path}/checkpoint",
        parse_day("01-01"),
        parse_day("01-01"),
    )
    live_table.start(tmp_path).awaitTermination()
    assert rows_of(live_table.read().filter("type = 5").select("value_bigint")) == [
        (2,)
    ]


def test_late_login_merges_two_visits_across_midnight(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, LoginVisits)
    old_visit = (1, parse_time("01-01 12:00"), parse_time("01-01 12:00"), 1)
    initial_df = feeder.deliver(
        login_log=[
            (parse_time("01-01 12:00"), 1),
            (parse_time("01-05 23:40"), 1),
            (parse_time("01-06 00:40"), 1),
        ]
    )
    assert initial_df.count() == 3
    files_before = list_data_files(feeder.path)

    merged_df = feeder.deliver(login_log=[(parse_time("01-06 00:10"), 1)])

    assert rows_of(merged_df) == [
        old_visit,
        (1, parse_time("01-05 23:40"), parse_time("01-06 00:40"), 3),
    ]
    assert files_before < list_data_files(feeder.path)
    assert (
        count_rows_in_files(feeder.path, list_data_files(feeder.path) - files_before)
        == 3
    )
    final_df = feeder.deliver(login_log=[(parse_time("01-05 23:09:59.999999"), 1)])
    assert final_df.count() == 3


def test_early_purchases_match_late_arriving_signup(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, EarlyPurchases)
    times = ["01-01 09:59:59", "01-01 10:00", "01-02 09:59:59.999999", "01-02 10:00"]
    assert feeder.deliver(
        purchase_cash_log=[
            (parse_time(time), 1, 10**power) for power, time in enumerate(times)
        ]
    ).isEmpty()
    matched_df = feeder.deliver(signup_log=[(parse_time("01-01 10:00"), "a", 1)] * 2)
    assert rows_of(matched_df) == [
        (1, parse_time("01-01 10:00"), 2, 110, parse_time("01-01 10:00"))
    ]


def test_refresh_time_updates_only_for_changed_stats(spark, tmp_path):
    feeder = StreamFeeder(
        spark,
        tmp_path,
        partial(DailyStats, first_day=parse_day("01-01"), last_day=parse_day("01-04")),
    )
    snapshot = [(parse_time("01-01 00:00"), 1)]
    before = set(rows_of(feeder.deliver(daily_unique_login=snapshot)))
    after = set(
        rows_of(
            feeder.deliver(
                daily_unique_login=snapshot,
                signup_log=[(parse_time("01-03 10:00"), "a")],
            )
        )
    )
    assert len(before) == len(after) == 64
    assert sorted(row[:3] for row in after - before) == [
        (parse_day("01-03"), 1, 1),
        (parse_day("01-03"), 2, 1),
        (parse_day("01-03"), 11, 1),
        (parse_day("01-04"), 1, 1),
    ]


def generate_single_day_logs(accounts):
    """Return one signup, login, snapshot, purchase and withdrawal row per account, all on the same date."""
    times = {
        account: parse_time("01-10 00:00") + timedelta(seconds=20 * account)
        for account in accounts
    }
    return {
        "signup_log": [
            (time, f"device-{account}", account) for account, time in times.items()
        ],
        "login_log": [(time, account) for account, time in times.items()],
        "daily_unique_login": [
            (parse_time("01-10 00:00"), account) for account in times
        ],
        "purchase_cash_log": [
            (time, account, 100, f"order-{account}") for account, time in times.items()
        ],
        "withdrawal_log": [(time, 1, account) for account, time in times.items()],
    }


@pytest.mark.parametrize(
    "make_table",
    [
        partial(DailyStats, first_day=parse_day("01-10"), last_day=parse_day("01-10")),
        AccountDays,
        LoginVisits,
    ]
    + [HourlyRevenue, EarlyPurchases, WithdrawalState],
    ids=[
        "stats",
        "account_days",
        "visits",
        "hourly_revenue",
        "early_purchases",
        "withdrawals",
    ],
)
def test_small_batch_has_bounded_write_amplification(spark, tmp_path, make_table):
    feeder = StreamFeeder(spark, tmp_path, make_table)
    feeder.deliver(**generate_single_day_logs(range(4000)))
    files_before = list_data_files(tmp_path)
    feeder.deliver(**generate_single_day_logs(range(3995, 4006)))
    assert (
        0
        < count_rows_in_files(tmp_path, list_data_files(tmp_path) - files_before)
        <= 50
    )


def test_late_login_does_not_scan_intermediate_date_partitions(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, LoginVisits)
    feeder.deliver(
        login_log=[(parse_time(f"01-{day:02} 12:00"), 1) for day in range(1, 10)]
    )
    assert (
        corrupt_files(feeder.path.glob("*/created_date=2024-01-0[2-8]/*.parquet")) == 7
    )
    visits_df = feeder.deliver(
        login_log=[(parse_time("01-01 12:10"), 1), (parse_time("01-09 12:10"), 1)]
    )
    assert visits_df.columns == ["account_idx", "first_login", "last_login", "logins"]
    assert rows_of(
        feeder.open().table(spark).read(["2024-01-01", "2024-01-09"]).select("logins")
    ) == [(2,), (2,)]


@pytest.mark.parametrize(
    "stop_at_swap",
    [None, 0, 1],
    ids=["unbroken", "stopped_in_base", "stopped_in_recent"],
)
def test_compaction_limits_file_count_and_recovers_from_failure(
    spark, tmp_path, monkeypatch, stop_at_swap
):
    monkeypatch.setattr(versioned, "MAX_RECENT_FILES", 3)
    original_replace = PartitionedTable.replace
    swap_counter = iter(range(100))

    def replace_or_fail(table, rows, partitions):
        if next(swap_counter) == stop_at_swap:
            original_replace(table, rows.limit(0), partitions)
            raise Stopped
        return original_replace(table, rows, partitions)

    monkeypatch.setattr(PartitionedTable, "replace", replace_or_fail)
    filler_rows = [(1, key, hash(str(key))) for key in range(10, 5000)]
    batches = [
        [(1, 1, 10), (1, 2, 20), *filler_rows],
        [(1, 2, None, True)],
        *[[(1, 1, value)] for value in range(12, 16)],
    ]
    schema = "part int, key int, value bigint"
    table = versioned.VersionedTable(
        spark, str(tmp_path), create_df(spark, schema, []).schema, "part", ["key"]
    )
    for batch_id, rows in enumerate(batches):
        changes_df = create_df(spark, f"{schema}, deleted boolean", rows)
        try:
            table.append(changes_df, batch_id)
        except Stopped:
            table.recover()
            assert rows_of(table.lookup(changes_df, batch_id)) == [(1, 1, 10)]
            table.append(changes_df, batch_id)
        assert len(list_data_files(tmp_path)) <= 3
    assert rows_of(table.read()) == [(1, 1, 15), *filler_rows]
    assert (
        count_rows_in_files(
            tmp_path, [name for name in list_data_files(tmp_path) if "recent" in name]
        )
        <= 4
    )


def test_account_days_deduplicates_logins_and_extends_time_range_for_late_data(
    spark, tmp_path
):
    feeder = StreamFeeder(spark, tmp_path, AccountDays)
    feeder.deliver(
        login_log=[
            (parse_time("01-01 10:00"), 1, "a"),
            (parse_time("01-02 00:00"), 1),
            (parse_time("01-01 09:00"), None),
            (None, 1),
        ]
    )
    account_days_df = feeder.deliver(
        login_log=[
            (parse_time("01-01 10:00"), 1, "b"),
            (parse_time("01-01 08:00"), 1),
            (parse_time("01-01 08:00"), 1),
        ]
    )
    assert rows_of(account_days_df) == [
        (
            parse_day("01-01"),
            1,
            2,
            parse_time("01-01 08:00"),
            parse_time("01-01 10:00"),
        ),
        (
            parse_day("01-02"),
            1,
            1,
            parse_time("01-02 00:00"),
            parse_time("01-02 00:00"),
        ),
    ]


def test_hourly_revenue_deduplicates_purchases_and_counts_null_accounts_as_one_payer(
    spark, tmp_path
):
    feeder = StreamFeeder(spark, tmp_path, HourlyRevenue)
    ten_am = parse_time("01-01 10:00")
    feeder.deliver(
        purchase_cash_log=[
            (ten_am, 1, 100, "a"),
            (ten_am, None, 5, None),
            (parse_time("01-01 11:00"), 1, None, "b"),
        ]
    )
    late_purchases = [
        (ten_am, 1, 100, "a", parse_time("01-02")),
        (ten_am, None, 5, None),
        (ten_am, 1, 100, "A"),
        (ten_am, None, -20, None),
    ]
    hourly_df = feeder.deliver(
        purchase_cash_log=[
            *late_purchases,
            (parse_time("01-01 10:59:59.9"), 2, 1, "c"),
            (None, 3, 999, "d"),
        ]
    )
    assert rows_of(hourly_df) == [
        (ten_am, 5, 3, 186),
        (parse_time("01-01 11:00"), 1, 1, 0),
    ]


def test_ccu_sample_falls_in_four_sliding_windows_and_latest_peak_breaks_ties(
    spark, tmp_path
):
    feeder = StreamFeeder(spark, tmp_path, CcuWindows)
    feeder.deliver(
        ccu_log=[
            (parse_time("01-01 10:15"), 2),
            (parse_time("01-01 10:20"), None),
            (None, 50),
        ]
    )
    windows_df = feeder.deliver(
        ccu_log=[(parse_time("01-01 10:00"), 2), (parse_time("01-01 10:14:59"), -9)]
    )
    assert rows_of(windows_df) == [
        (parse_time("01-01 09:15"), 2, -3, 2, parse_time("01-01 10:00")),
        *[
            (parse_time(f"01-01 {start}"), 3, -1, 2, parse_time("01-01 10:15"))
            for start in ("09:30", "09:45", "10:00")
        ],
        (parse_time("01-01 10:15"), 1, 2, 2, parse_time("01-01 10:15")),
    ]
