"""Tests for log archival and closed-account erasure: cutoff boundaries, idempotency and failure recovery."""

import re
from functools import partial

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from playtally.jobs import archive
from playtally.jobs.archive import archive_old_logs, archive_summary
from playtally.jobs.erasure import erase_closed_accounts
from playtally.jobs.landing import land_logs_by_day
from playtally.operators.skew import KeySet
from playtally.plans.daily.report import daily_report
from playtally.plans.daily.series import total_users
from playtally.session import overriding
from playtally.sources.logs import SourceError, read_table
from playtally.sources.partitioned import PartitionedTable
from playtally.sources.schemas import LOGIN_LOG, PURCHASE_LOG, SIGNUP_LOG
from tests.support import (
    Stopped,
    assert_same_rows,
    parse_time,
    corrupt_files,
    list_data_files,
    parse_day,
    get_physical_plan,
    rows_of,
    write_rows,
    write_tables,
)

NOW = parse_time("04-01 06:00")

SIGNUPS = [
    (parse_time("01-05"), "a"),
    (parse_time("01-05"), "a"),
    (parse_time("03-01 23:59:59.9"), "b"),
    (parse_time("03-02"), "c"),
    (None, "d"),
]

# Only accounts 1 and 5 are due for erasure: 2 is still in its grace period, 3 cancelled its withdrawal
# at the same timestamp, and 4 cancelled later.
WITHDRAWALS = [
    (parse_time("03-02 06:00"), 1, 1),
    (parse_time("03-02 06:00:01"), 1, 2),
    (parse_time("01-01"), 1, 3),
    (parse_time("01-01"), 0, 3),
]
WITHDRAWALS += [
    (parse_time("01-01"), 1, 4),
    (parse_time("03-31"), 0, 4),
    (parse_time("01-01"), 1, 5),
    (parse_time("02-01"), 2, 5),
    (NOW, 0, 5),
]
WITHDRAWALS += [(parse_time("01-01"), 1, None)]
LOGINS = [
    (parse_time("03-20"), 1, "a"),
    (parse_time("03-20"), 1, "a"),
    (parse_time("03-20"), 2, "b"),
    (None, 5, "c"),
    (parse_time("03-21"), None, ""),
]
ERASED_LOGINS = [(parse_time("03-20"), None, None)] * 2 + [
    LOGINS[2],
    (None, None, None),
    LOGINS[4],
]


@pytest.fixture
def landed(spark, tmp_path):
    def land_tables(**tables):
        land_logs_by_day(
            spark, write_tables(tmp_path / "raw", **tables), f"{tmp_path}/live"
        )
        return f"{tmp_path}/live"

    return land_tables


def make_failing_replace(log_name, dropping=1):
    """Return a `PartitionedTable.replace` stub that drops `dropping` partitions of the log, then raises `Stopped`."""
    original_replace = PartitionedTable.replace

    def failing_replace(table, df, partitions):
        if not table.path.endswith(log_name):
            return original_replace(table, df, partitions)
        original_replace(table, df.limit(0), list(partitions)[:dropping])
        raise Stopped

    return failing_replace


def signup_summary(spark, live_path, archive_path):
    [row] = rows_of(
        archive_summary(spark, live_path, archive_path, NOW).filter(
            "log_name = 'signup_log'"
        )
    )
    return row[1:]


def test_reports_for_retained_dates_are_unchanged_and_do_not_read_archive(
    spark, landed, tmp_path
):
    live_path = landed(signup_log=SIGNUPS, login_log=LOGINS)
    archive_path = f"{tmp_path}/archive"
    assert archive_old_logs(spark, live_path, archive_path, NOW) == [
        parse_day("01-05"),
        parse_day("03-01"),
    ]
    files_before = list_data_files(tmp_path)
    assert archive_old_logs(spark, live_path, archive_path, NOW) == []
    assert list_data_files(tmp_path) == files_before

    write_rows(
        tmp_path / "live/signup_log/landed_date=2024-01-05/late.parquet",
        SIGNUP_LOG,
        SIGNUPS[:1],
    )
    archive_old_logs(spark, live_path, archive_path, NOW)
    assert signup_summary(spark, live_path, archive_path) == (
        2,
        4,
        parse_time("03-02"),
        parse_time("03-01 23:59:59.9"),
        5,
    )

    with pytest.raises(SourceError, match="more than landed_date"):
        erase_closed_accounts(spark, archive_path, NOW)

    assert corrupt_files(tmp_path.glob("archive/*/*/*/*.parquet")) == 3
    full_source = write_tables(
        tmp_path / "whole", signup_log=SIGNUPS + SIGNUPS[:1], login_log=LOGINS
    )
    assert_same_rows(
        daily_report(spark, live_path, parse_time("03-03")),
        daily_report(spark, full_source, parse_time("03-03")),
    )
    assert rows_of(total_users(spark, live_path)) == [
        (parse_day("03-01"), 4),
        (parse_day("03-02"), 5),
    ]
    with pytest.raises(ValueError, match="archived up to 2024-03-02"):
        daily_report(spark, live_path, parse_time("03-02"))
    with pytest.raises(ValueError, match="archived up to 2024-03-02"):
        land_logs_by_day(spark, full_source, live_path)


@pytest.mark.parametrize("moment", ["after_copying", "while_vacating"])
def test_interrupted_archival_does_not_lose_or_duplicate_signups(
    spark, landed, tmp_path, monkeypatch, moment
):
    live_path = landed(signup_log=SIGNUPS)
    archive_path = f"{tmp_path}/archive"
    original_write = archive.write_partitions

    def write_then_fail(*args):
        original_write(*args)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        if moment == "after_copying":
            patch.setattr(archive, "write_partitions", write_then_fail)
        patch.setattr(PartitionedTable, "replace", make_failing_replace("signup_log"))
        archive_old_logs(spark, live_path, archive_path, NOW)
    assert rows_of(total_users(spark, live_path, NOW)) == [(parse_day("03-31"), 4)]

    for now in (parse_time("03-01"), NOW):
        archive_old_logs(spark, live_path, archive_path, now)
    assert signup_summary(spark, live_path, archive_path) == (
        2,
        3,
        parse_time("03-02"),
        parse_time("03-01 23:59:59.9"),
        4,
    )


def test_archival_rejects_logs_not_partitioned_by_date(
    spark, leap_day_tables, tmp_path
):
    with pytest.raises(SourceError, match="land it first"):
        archive_old_logs(spark, leap_day_tables, str(tmp_path), NOW)


def test_erasure_preserves_rows_and_is_idempotent(spark, landed):
    purchases = [(parse_time("02-01"), 5, 700, "order")]
    live_path = landed(
        withdrawal_log=WITHDRAWALS, login_log=LOGINS, purchase_cash_log=purchases
    )
    unaffected_files = {
        name for name in list_data_files(live_path) if "2024-03-21" in name
    }

    summary_df = erase_closed_accounts(spark, live_path, NOW)

    assert rows_of(summary_df.filter("log_name = 'login_log'").drop("log_name")) == [
        ("2024-03-20", 3, 2, 1, 1, 1),
        ("2024-03-21", 1, 0, 0, 0, 1),
        ("untimed", 1, 1, 1, 0, 0),
    ]
    assert rows_of(read_table(spark, live_path, PURCHASE_LOG).drop("landed_date")) == [
        (parse_time("02-01"), None, 700, None, None)
    ]
    files_before = list_data_files(live_path)
    assert unaffected_files < files_before
    assert (
        erase_closed_accounts(spark, live_path, NOW).filter("erased_rows > 0").isEmpty()
    )
    assert list_data_files(live_path) == files_before


@pytest.mark.parametrize("log_name", ["login_log", "withdrawal_log"])
def test_interrupted_erasure_completes_on_rerun_and_leaves_no_stale_data(
    spark, landed, monkeypatch, log_name
):
    live_path = landed(withdrawal_log=WITHDRAWALS, login_log=LOGINS)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(PartitionedTable, "replace", make_failing_replace(log_name))
        erase_closed_accounts(spark, live_path, NOW)

    summary_df = erase_closed_accounts(spark, live_path, NOW)

    assert rows_of(summary_df.groupBy("log_name").sum("row_count")) == [
        ("login_log", 5),
        ("withdrawal_log", 10),
    ]
    assert_same_rows(
        read_table(spark, live_path, LOGIN_LOG).select(
            "log_time", "account_idx", "device_key"
        ),
        ERASED_LOGINS,
    )
    rows_on_disk = duckdb.read_parquet(f"{live_path}/**/*.parquet", union_by_name=True)
    assert rows_of(rows_on_disk.select("account_idx").distinct().fetchall()) == [
        (None,),
        (2,),
        (3,),
        (4,),
    ]


def test_erasure_covers_archive_after_failure_between_live_and_archived_withdrawal_logs(
    spark, landed, tmp_path, monkeypatch
):
    # Account 5 has an archived closure and a live row; account 6 has an archived cancellation and a later closure.
    withdrawals = [
        (parse_time("01-01"), 1, 5),
        (NOW, 0, 5),
        (parse_time("01-01"), 0, 6),
        (parse_time("03-02"), 1, 6),
        (parse_time("01-01"), 0, 7),
    ]
    live_path = landed(
        withdrawal_log=withdrawals, login_log=[(parse_time("01-01"), 6, "a")]
    )
    archive_path = f"{tmp_path}/archive"
    archive_old_logs(spark, live_path, archive_path, NOW)
    for invalid_path in (None, f"{tmp_path}/elsewhere"):
        with pytest.raises(SourceError, match="give the archive_path"):
            erase_closed_accounts(spark, live_path, NOW, archive_path=invalid_path)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            PartitionedTable,
            "replace",
            make_failing_replace("archive/withdrawal_log", dropping=0),
        )
        erase_closed_accounts(spark, live_path, NOW, archive_path=archive_path)

    summary_df = erase_closed_accounts(spark, live_path, NOW, archive_path=archive_path)

    assert rows_of(summary_df.groupBy("log_name").sum("row_count")) == [
        ("login_log", 1),
        ("withdrawal_log", 5),
    ]
    patterns = [f"{directory}/**/*.parquet" for directory in (live_path, archive_path)]
    rows_on_disk = duckdb.read_parquet(
        patterns, union_by_name=True, hive_partitioning=False
    )
    assert rows_of(
        rows_on_disk.select("account_idx", "device_key").distinct().fetchall()
    ) == [(None, None), (7, None)]


def test_archival_and_erasure_write_without_shuffle(
    spark, landed, tmp_path, monkeypatch
):
    live_path = landed(withdrawal_log=WITHDRAWALS, login_log=LOGINS)
    archive_path = f"{tmp_path}/archive"
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    archive_old_logs(spark, live_path, archive_path, NOW)
    erase_closed_accounts(spark, live_path, NOW, archive_path=archive_path)

    assert plans and not re.search(r"\bExchange", "".join(plans))
    assert {
        name.split(".")[-2]
        for name in list_data_files(live_path)
        if "2024-03-20" in name
    } == {"zstd"}


def test_erasure_gives_same_result_above_broadcast_limit(spark, landed, monkeypatch):
    logins = [
        *LOGINS,
        *[(parse_time("03-22"), account, "d") for account in range(10, 300)],
    ]
    expected = rows_of(
        erase_closed_accounts(
            spark, landed(withdrawal_log=WITHDRAWALS, login_log=logins), NOW
        )
    )
    live_path = landed(withdrawal_log=WITHDRAWALS, login_log=logins)

    monkeypatch.setattr(KeySet, "of", partial(KeySet.of, max_broadcast_keys=1))
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(erase_closed_accounts(spark, live_path, NOW), expected)

    stored_df = read_table(spark, live_path, LOGIN_LOG).select(
        "log_time", "account_idx", "device_key"
    )
    assert_same_rows(stored_df, ERASED_LOGINS + logins[len(LOGINS) :])
