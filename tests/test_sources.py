"""Tests for resolving and reading source tables."""

import pytest

from playtally.plans.daily.series import daily_revenue
from playtally.plans.quality.log_health import log_inventory
from playtally.sources.logs import Catalog, Files, SourceError, read_table
from playtally.sources.schemas import LOGIN_SNAPSHOT, PURCHASE_LOG
from tests.support import parse_time, create_df, parse_day, rows_of, write_rows

LEAP_DAY_REVENUE = [(parse_day("02-29"), 4_000_000_000), (parse_day("03-01"), 500)]


def test_reads_log_from_directory(spark, tmp_path):
    for part in range(2):
        write_rows(
            tmp_path / "purchase_cash_log" / f"{part}.parquet",
            PURCHASE_LOG,
            [(parse_time("01-01 10:00"), 1, 5)],
        )
    assert rows_of(daily_revenue(spark, tmp_path)) == [(parse_day("01-01"), 10)]


def test_reads_log_from_catalog_table(spark, leap_day_tables):
    spark.sql("CREATE DATABASE IF NOT EXISTS game")
    read_table(spark, leap_day_tables, PURCHASE_LOG).write.saveAsTable(
        "game.purchase_cash_log"
    )
    assert rows_of(daily_revenue(spark, Catalog("game"))) == LEAP_DAY_REVENUE
    assert (
        rows_of(
            daily_revenue(
                spark, {"purchase_cash_log": Catalog("game.purchase_cash_log")}
            )
        )
        == LEAP_DAY_REVENUE
    )


def test_csv_columns_are_cast_to_declared_types(spark, tmp_path):
    path = tmp_path / "purchases.csv"
    path.write_text(
        "real_price,log_time,account_idx\n5,2024-03-10 02:30:00.25,5000000001\n,,\n"
    )
    df = read_table(
        spark,
        {"purchase_cash_log": Files(str(path), "csv", {"header": "true"})},
        PURCHASE_LOG,
    )
    assert rows_of(df) == [
        (None, None, None),
        (5, parse_time("03-10 02:30:00.25"), 5_000_000_001),
    ]


def test_extra_columns_are_preserved_and_narrow_types_are_widened(spark):
    source_df = create_df(
        spark,
        "LOGIN_DATE date, account_idx int, server string",
        [(parse_day("01-01"), 1, "eu")],
    )
    df = read_table(spark, {"daily_unique_login": source_df}, LOGIN_SNAPSHOT)
    assert df.dtypes == [
        ("login_date", "timestamp_ntz"),
        ("account_idx", "bigint"),
        ("server", "string"),
    ]


def test_regular_date_column_is_not_treated_as_partition_column(spark):
    schema = (
        "log_time timestamp_ntz, account_idx bigint, real_price bigint, log_date int"
    )
    source = {
        "purchase_cash_log": create_df(
            spark, schema, [(parse_time("02-29 23:00"), 1, 5, 20240301)]
        )
    }
    assert rows_of(daily_revenue(spark, source, now=parse_time("03-01 06:00"))) == [
        (parse_day("02-29"), 5)
    ]


def test_missing_log_error_includes_log_name(spark, tmp_path):
    sources = [
        tmp_path,
        {},
        {"purchase_cash_log": tmp_path / "nowhere"},
        {"purchase_cash_log": Catalog("nowhere")},
    ]
    for source in sources:
        with pytest.raises(SourceError, match="purchase_cash_log"):
            read_table(spark, source, PURCHASE_LOG)


def test_missing_column_error_includes_column_name(spark, leap_day_tables):
    with pytest.raises(SourceError, match="purchase_cash_log lacks .* real_price"):
        read_table(
            spark,
            {"purchase_cash_log": f"{leap_day_tables}/login_log.parquet"},
            PURCHASE_LOG,
        )


def test_empty_directory_is_read_as_empty_log(spark, tmp_path):
    df = read_table(spark, {"purchase_cash_log": tmp_path}, PURCHASE_LOG)
    assert df.schema == PURCHASE_LOG.schema
    assert df.isEmpty()


def test_timestamps_are_independent_of_session_time_zone(spark, awkward_tables):
    kathmandu_session = spark.newSession()
    kathmandu_session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    assert rows_of(log_inventory(kathmandu_session, awkward_tables)) == rows_of(
        log_inventory(spark, awkward_tables)
    )
