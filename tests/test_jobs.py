"""Tests for the write jobs: idempotency, failure recovery, late-arriving rows and preservation of unaffected data."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playtally.dates import date_range
from playtally.jobs.landing import land_logs_by_day
from playtally.jobs.late_rows import refresh_late_rows
from playtally.jobs.migration import import_stats, read_stats
from playtally.jobs.refresh import (
    backfill_daily_stats,
    catch_up_missed_days,
    refresh_daily_stats,
    refresh_warehouse_tables,
)
from playtally.jobs.repair import repair_stored_stats
from playtally.jobs.staged import upsert_stats
from playtally.plans.daily.report import (
    backfill_report,
    daily_report,
    build_daily_reports,
)
from playtally.plans.dashboards.breakdowns import report_by_location_store
from playtally.plans.players.accounts import account_summary
from playtally.plans.quality.log_health import log_quality_report
from playtally.sources.logs import Catalog, Files, read_logs, read_table
from playtally.sources.schemas import GAME_STAT, LOGS
from playtally.sources.stats_store import StatsStore
from tests.datasets import LEAP_DAY_LOGS
from tests.support import (
    Stopped,
    assert_same_rows,
    parse_time,
    corrupt_files,
    list_data_files,
    parse_day,
    rows_of,
    write_tables,
)

NOW = parse_time("03-01 06:00")
STAMP = parse_time("04-15 06:00")


@pytest.fixture
def store_path(tmp_path):
    return str(tmp_path / "stats")


def get_rewritten_dates(files_before, store_path):
    return sorted(
        {
            parse_day(name.split("/")[0][-5:])
            for name in files_before ^ list_data_files(store_path)
        }
    )


def test_rerun_includes_late_rows_without_duplicating_stats(
    spark, leap_day_tables, store_path, tmp_path
):
    start_time = datetime.now()
    assert refresh_daily_stats(spark, leap_day_tables, store_path, NOW) == [
        parse_day("02-29")
    ]
    [(refresh_time,)] = rows_of(
        read_stats(spark, store_path).select("refresh_time").distinct()
    )
    assert start_time <= refresh_time <= datetime.now()

    purchases = [
        *LEAP_DAY_LOGS["purchase_cash_log"],
        (parse_time("02-29 20:00"), 4, 100),
    ]
    updated_source = write_tables(
        tmp_path / "later", LEAP_DAY_LOGS, purchase_cash_log=purchases
    )
    refresh_daily_stats(spark, updated_source, store_path, NOW, STAMP)
    numeric_value = F.coalesce("value_int", "value_bigint")
    stored_rows = rows_of(
        read_stats(spark, store_path).select("type", numeric_value, "refresh_time")
    )
    assert len(stored_rows) == 16
    assert stored_rows[3:5] == [(4, 3, STAMP), (5, 4_000_000_100, STAMP)]


def test_failed_computation_writes_nothing(spark, leap_day_tables, store_path):
    logs = {log.name: df for log, df in read_logs(spark, leap_day_tables).items()}
    logs["ccu_log"] = logs["ccu_log"].withColumn(
        "ccu_count", F.raise_error("unreadable sample").cast("int")
    )
    with pytest.raises(PySparkException, match="unreadable sample"):
        refresh_daily_stats(spark, logs, store_path, NOW)
    assert not Path(store_path).exists()


def test_resumed_backfill_matches_uninterrupted_run(
    spark, awkward_tables, store_path, tmp_path, monkeypatch
):
    uninterrupted_path = str(tmp_path / "unbroken")
    backfill_args = (parse_day("02-27"), parse_day("03-01"), STAMP)
    for path in (store_path, uninterrupted_path):
        import_stats(spark, awkward_tables, path)
    backfill_daily_stats(spark, awkward_tables, uninterrupted_path, *backfill_args)
    original_upsert = StatsStore.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise Stopped

    files_before = list_data_files(store_path)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(StatsStore, "upsert", upsert_then_fail)
        backfill_daily_stats(
            spark, awkward_tables, store_path, *backfill_args, days_per_write=2
        )
    resumed_dates = backfill_daily_stats(
        spark, awkward_tables, store_path, *backfill_args, days_per_write=2, resume=True
    )

    assert resumed_dates == [parse_day("02-29"), parse_day("03-01")]
    assert get_rewritten_dates(files_before, store_path) == date_range(
        parse_day("02-27"), parse_day("03-01")
    )
    assert_same_rows(
        read_stats(spark, store_path), read_stats(spark, uninterrupted_path)
    )


def test_catch_up_skips_complete_dates_and_is_idempotent(
    spark, awkward_tables, store_path
):
    import_stats(spark, awkward_tables, store_path)
    files_before = list_data_files(store_path)
    first_run_df = catch_up_missed_days(
        spark, awkward_tables, store_path, parse_day("01-19"), parse_day("01-21")
    )
    assert get_rewritten_dates(files_before, store_path) == [
        parse_day("01-19"),
        parse_day("01-21"),
    ]

    second_run_df = catch_up_missed_days(
        spark, awkward_tables, store_path, parse_day("01-19"), parse_day("01-21")
    )
    assert (first_run_df.count(), second_run_df.count()) == (32, 0)
    assert second_run_df.dtypes == first_run_df.dtypes


def test_late_rows_refresh_recomputes_only_affected_dates(spark, store_path, tmp_path):
    source = write_tables(
        tmp_path / "logs",
        login_log=[
            (parse_time("01-01 10:00"), 1, None, None),
            (parse_time("01-02 10:00"), 1, None, parse_time("01-06 06:00")),
            (None, 1, None, parse_time("01-06 12:00")),
        ],
        signup_log=[
            (parse_time("01-04 10:00"), "a", 1, 1, 1, parse_time("01-07 12:00"))
        ],
    )

    def run_refresh(now):
        files_before = list_data_files(store_path)
        written_dates = refresh_late_rows(
            spark,
            source,
            store_path,
            parse_time(now),
            parse_day("01-01"),
            loaded_before=parse_time(now),
        )
        assert get_rewritten_dates(files_before, store_path) == written_dates
        return written_dates

    assert run_refresh("01-06 06:00") == date_range(
        parse_day("01-01"), parse_day("01-05")
    )
    assert run_refresh("01-07 06:00") == [parse_day("01-02"), parse_day("01-06")]
    assert run_refresh("01-08 06:00") == date_range(
        parse_day("01-04"), parse_day("01-07")
    )
    assert run_refresh("01-08 07:00") == []
    stored_df = read_stats(spark, store_path).drop("refresh_time")
    assert_same_rows(
        stored_df,
        backfill_report(spark, source, parse_day("01-01"), parse_day("01-07")),
    )


def test_failed_late_rows_refresh_is_retried_on_next_run(
    spark, leap_day_tables, store_path, monkeypatch
):
    def fail_upsert(*_):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(StatsStore, "upsert", fail_upsert)
        refresh_late_rows(spark, leap_day_tables, store_path, NOW, parse_day("02-28"))
    assert refresh_late_rows(
        spark, leap_day_tables, store_path, NOW, parse_day("02-28")
    ) == [parse_day("02-28"), parse_day("02-29")]


def test_upsert_rejects_entire_invalid_batches_and_keeps_latest_values(
    spark, store_path, tmp_path
):
    def make_staged_row(batch_id, row_no, code, value, location=-1):
        return (
            batch_id,
            row_no,
            parse_day("02-29"),
            code,
            value,
            None,
            None,
            None,
            location,
            -1,
        )

    staged_rows = [
        make_staged_row(2, 1, 1, 20),
        make_staged_row(1, 1, 1, 10),
        make_staged_row(1, 2, 2, 11),
    ]
    staged_rows += [
        make_staged_row(3, 1, 1, 30),
        make_staged_row(3, 2, 2, 31, location=None),
        make_staged_row(4, 1, 1, 40),
        make_staged_row(4, 2, 1, 41),
    ]
    source = write_tables(tmp_path / "in", staged_stat=staged_rows)
    rejects_path = str(tmp_path / "rejects")
    for refresh_time in (NOW, STAMP):
        rejected_df = upsert_stats(
            spark, source, store_path, rejects_path, refresh_time
        )
        assert rows_of(rejected_df) == [(3, "null_key"), (4, "repeated_key")]
        assert rows_of(read_stats(spark, store_path).select("type", "value_int")) == [
            (1, 20),
            (2, 11),
        ]
    rejects_log_df = spark.read.parquet(rejects_path).filter("batch_id = 3")
    assert rows_of(rejects_log_df) == [(3, "null_key", NOW), (3, "null_key", STAMP)]


def test_repair_accounts_for_every_row(spark, awkward_tables, store_path, tmp_path):
    repaired_path = str(tmp_path / "repaired")
    quarantine_path = str(tmp_path / "quarantine")
    original_df = read_table(spark, awkward_tables, GAME_STAT)
    import_stats(spark, awkward_tables, store_path)
    repaired_df = repair_stored_stats(spark, store_path, repaired_path, quarantine_path)

    quarantined_count = spark.read.parquet(quarantine_path).count()
    assert quarantined_count > 0
    assert (
        repaired_df.agg(F.sum("copies")).first()[0] + quarantined_count
        == original_df.count()
    )
    assert_same_rows(read_stats(spark, repaired_path), repaired_df.drop("copies"))
    assert_same_rows(read_stats(spark, store_path), original_df)

    assert_same_rows(
        repair_stored_stats(spark, store_path, repaired_path, quarantine_path),
        repaired_df,
    )
    assert_same_rows(read_stats(spark, repaired_path), repaired_df.drop("copies"))
    assert spark.read.parquet(quarantine_path).count() == quarantined_count
    refresh_daily_stats(spark, awkward_tables, repaired_path, NOW)
    with pytest.raises(ValueError, match="holds other rows"):
        repair_stored_stats(spark, store_path, repaired_path, quarantine_path)


@pytest.fixture(scope="module")
def landed_twice(spark, awkward_tables, tmp_path_factory):
    target_path = str(tmp_path_factory.mktemp("landed"))
    for _ in range(2):
        land_logs_by_day(spark, awkward_tables, target_path)
    return target_path


def test_landing_is_lossless_and_idempotent(spark, awkward_tables, landed_twice):
    for log in LOGS:
        landed_df = read_table(spark, landed_twice, log).drop("landed_date")
        assert_same_rows(landed_df, read_table(spark, awkward_tables, log))


def test_queries_on_landed_logs_match_original_source(
    spark, awkward_tables, landed_twice
):
    days = [parse_day("01-01"), parse_day("03-10")]
    for query in (
        lambda source: daily_report(spark, source, NOW),
        lambda source: build_daily_reports(read_logs(spark, source), days),
        lambda source: log_quality_report(spark, source),
        lambda source: report_by_location_store(spark, source),
        lambda source: account_summary(spark, source),
    ):
        assert_same_rows(query(landed_twice), query(awkward_tables))


def test_daily_report_prunes_landed_partitions(spark, leap_day_tables, tmp_path):
    land_logs_by_day(spark, leap_day_tables, str(tmp_path))
    report = daily_report(spark, tmp_path, NOW)
    next_day_files = tmp_path.glob("*/landed_date=2024-03-01/*.parquet")
    unneeded_files = [
        path for path in next_day_files if "withdrawal_log" not in path.parts
    ]
    assert len(unneeded_files) == 7
    for path in unneeded_files:
        # Corrupt the file so the query fails if its partition is not pruned.
        path.write_bytes(b"not parquet")
    assert_same_rows(report, daily_report(spark, leap_day_tables, NOW))


def test_incremental_landing_preserves_earlier_partitions(
    spark, leap_day_tables, tmp_path
):
    land_logs_by_day(spark, leap_day_tables, str(tmp_path))
    files_before = list_data_files(tmp_path / "signup_log")
    summary_df = land_logs_by_day(
        spark, leap_day_tables, str(tmp_path), first_day=parse_day("03-01")
    )
    signup_counts_df = summary_df.filter("log_name = 'signup_log'").select(
        "destination", "row_count"
    )
    assert rows_of(signup_counts_df) == [("2024-03-01", 1), ("quarantine", 1)]
    unchanged_files = files_before & list_data_files(tmp_path / "signup_log")
    assert {name.split("/")[0] for name in unchanged_files} == {
        "landed_date=2024-02-28",
        "landed_date=2024-02-29",
    }


def test_landing_rejects_source_path_as_target(spark, leap_day_tables):
    with pytest.raises(ValueError, match="read from"):
        land_logs_by_day(spark, leap_day_tables, f"{leap_day_tables}/")


@pytest.mark.parametrize("first_day", [None, parse_day("01-02")])
def test_landing_corrected_logs_removes_stale_rows(spark, tmp_path, first_day):
    target_path = str(tmp_path / "landed")
    unchanged_row = (parse_time("01-01 10:00"), "a")
    faulty_source = write_tables(
        tmp_path / "faulty",
        signup_log=[unchanged_row, (None, "b"), (parse_time("01-09"), "c")],
    )
    land_logs_by_day(spark, faulty_source, target_path)
    corrected_source = write_tables(
        tmp_path / "corrected",
        signup_log=[
            unchanged_row,
            (parse_time("01-02"), "b"),
            (parse_time("01-03"), "c"),
        ],
    )
    land_logs_by_day(spark, corrected_source, target_path, first_day)
    assert_same_rows(
        read_table(spark, target_path, LOGS[0]).drop("landed_date"),
        read_table(spark, corrected_source, LOGS[0]),
    )


def partition_by_date(spark, source, output_dir, database=None):
    """Write the logs partitioned by a derived `log_date` column to mimic a warehouse layout."""
    for log, df in read_logs(spark, source).items():
        writer = df.withColumn(
            "log_date", F.col(log.time).cast("date")
        ).write.partitionBy("log_date")
        writer = writer.option("path", f"{output_dir}/{log.name}")
        if database:
            writer.saveAsTable(f"{database}.{log.name}")
        else:
            writer.save()


@pytest.mark.parametrize("database", [None, "lake"])
def test_warehouse_refresh_reads_only_required_partitions(
    spark, leap_day_tables, tmp_path, database
):
    spark.sql("CREATE DATABASE IF NOT EXISTS lake")
    partition_by_date(spark, leap_day_tables, tmp_path, database)
    required_globs = [
        "*/log_date=2024-02-29/*",
        "withdrawal_log/log_date=2024-03-01/*",
        "signup_log/log_date=2024-02-28/*",
    ]
    assert (
        corrupt_files(
            path
            for path in tmp_path.glob("*/*/*.parquet")
            if not any(map(path.match, required_globs))
        )
        == 9
    )

    source, table = (
        (Catalog(database), "lake.stats_of_tables")
        if database
        else (tmp_path, "lake.stats_of_files")
    )
    for _ in range(2):
        assert refresh_warehouse_tables(spark, source, "log_date", table, NOW) == [
            parse_day("02-29")
        ]
    expected = daily_report(spark, leap_day_tables, NOW)
    assert_same_rows(spark.table(table).select(*expected.columns), expected)


def test_incremental_landing_prunes_earlier_source_partitions(
    spark, leap_day_tables, tmp_path
):
    partition_by_date(spark, leap_day_tables, tmp_path / "lake")
    assert corrupt_files(tmp_path.glob("lake/*/log_date=2024-02-*/*.parquet")) == 10
    source = Files(f"{tmp_path}/lake", date_column="log_date")
    summary_df = land_logs_by_day(
        spark, source, f"{tmp_path}/landed", first_day=parse_day("03-01")
    )
    assert rows_of(summary_df.groupBy("destination").sum("row_count")) == [
        ("2024-03-01", 9),
        ("quarantine", 1),
    ]


def test_late_signup_refresh_prunes_unaffected_partitions_of_other_logs(
    spark, store_path, tmp_path
):
    days = [parse_time(f"01-0{day} 00:00") for day in range(1, 6)]
    landed_path = tmp_path / "landed"
    other_logs = {
        "login_log": [(day, 1, None, day) for day in days],
        "daily_unique_login": [(day, 1, day) for day in days],
        "purchase_cash_log": [(day, 1, day.day, None, day) for day in days],
        "ccu_log": [(day, day.day, day) for day in days],
    }
    land_logs_by_day(
        spark, write_tables(tmp_path / "before", other_logs), str(landed_path)
    )
    refresh_late_rows(
        spark, landed_path, store_path, parse_time("01-06 06:00"), parse_day("01-01")
    )
    updated_source = write_tables(
        tmp_path / "after",
        other_logs,
        signup_log=[
            (parse_time("01-02 10:00"), "a", 1, 1, 1, parse_time("01-06 07:00"))
        ],
    )
    land_logs_by_day(spark, updated_source, str(landed_path))
    assert (
        corrupt_files(landed_path.glob("*/landed_date=2024-01-0[1345]/*.parquet")) == 16
    )

    written_dates = refresh_late_rows(
        spark, landed_path, store_path, parse_time("01-06 08:00"), parse_day("01-01")
    )

    assert written_dates == date_range(parse_day("01-02"), parse_day("01-05"))
    stored_df = read_stats(spark, store_path)
    assert rows_of(stored_df.groupBy("refresh_time").count()) == [
        (parse_time("01-06 06:00"), 16),
        (parse_time("01-06 08:00"), 64),
    ]
    assert_same_rows(
        stored_df.drop("refresh_time"),
        backfill_report(spark, updated_source, parse_day("01-01"), parse_day("01-05")),
    )
