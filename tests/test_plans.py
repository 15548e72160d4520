"""Tests that physical plans scale to large inputs: pushdown, pruning, and scan and shuffle counts."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playtally.jobs.landing import land_logs_by_day
from playtally.operators.ordered import with_running
from playtally.plans.daily.report import daily_report
from playtally.plans.daily.series import daily_sessions
from playtally.plans.players.closures import withdrawal_periods
from playtally.plans.players.cohorts import signup_funnel
from playtally.plans.quality.revisions import report_revisions
from playtally.plans.sessions.lengths import paired_sessions
from playtally.session import overriding
from playtally.sources.logs import Files
from playtally.sources.schemas import LOGS
from tests.queries import READ_ONLY_QUERIES
from tests.support import parse_time, create_df, get_physical_plan


def parse_parquet_scans(plan: str) -> list[tuple[str, str, list[str]]]:
    """Return the table name, pushed filters and columns of each Parquet scan."""
    matches = re.findall(
        r"Location: .*/(\w+)\.parquet\]\nPushedFilters: (.*)\nReadSchema: (.*)", plan
    )
    return [
        (table, filters, re.findall(r"(\w+):", schema))
        for table, filters, schema in matches
    ]


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_queries_avoid_python_udfs_and_cartesian_joins(
    spark, small_tables, name, monkeypatch
):
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    plans.append(get_physical_plan(READ_ONLY_QUERIES[name](spark, small_tables)))
    assert not re.search(
        r"EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", "".join(plans)
    )


def test_daily_report_scans_each_log_once_and_prunes_signup_history_to_log_time(
    spark, small_tables
):
    plan = get_physical_plan(
        daily_report(spark, small_tables, parse_time("03-01 06:00"))
    )
    scans = parse_parquet_scans(plan)
    assert "Join" not in plan
    assert all(
        "LessThan(" in filters and "load_time" not in columns
        for _, filters, columns in scans
    )
    bounded_scan_counts = Counter(
        table for table, filters, _ in scans if "GreaterThanOrEqual(" in filters
    )
    assert bounded_scan_counts == {log.name: 1 for log in LOGS}
    unbounded_scans = [
        (table, columns)
        for table, filters, columns in scans
        if "GreaterThanOrEqual(" not in filters
    ]
    assert unbounded_scans == [("signup_log", ["log_time"])]


def test_landed_logins_and_signup_history_are_counted_without_reading_columns(
    spark, leap_day_tables, tmp_path
):
    land_logs_by_day(spark, leap_day_tables, str(tmp_path))
    plan = get_physical_plan(daily_report(spark, tmp_path, parse_time("03-01 06:00")))
    count_only_tables = re.findall(
        r"Location: .*/(\w+)\]\nPartitionFilters: .*\nReadSchema: struct<>", plan
    )
    assert sorted(count_only_tables) == ["effective_signup", "login_log", "signup_log"]


def test_custom_date_column_enables_partition_pruning(spark, tmp_path):
    logins_df = create_df(
        spark,
        "log_time timestamp_ntz, dt string",
        [(parse_time("02-29 10:00"), "2024-02-29")],
    )
    logins_df.write.partitionBy("dt").parquet(f"{tmp_path}/login_log")
    plan = get_physical_plan(
        daily_sessions(
            spark, Files(str(tmp_path), date_column="dt"), parse_time("03-01 06:00")
        )
    )
    assert re.search(
        r"PartitionFilters: .*dt#\d+ >= 2024-02-29.*dt#\d+ <= 2024-02-29", plan
    )


def count_scans_and_shuffles(df) -> tuple[int, int]:
    """Execute `df` and count the scans and shuffles in its final plan. Reused ones count once."""
    df.collect()
    final_plan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    return final_plan.count("FileScan parquet"), len(
        re.findall(r"- Exchange ", final_plan)
    )


@pytest.mark.parametrize(
    ("query", "most_scans", "most_shuffles"),
    [
        (paired_sessions, 2, 1),
        (lambda spark, source: paired_sessions(spark, source, busy_above=100), 2, 2),
        (withdrawal_periods, 3, 6),
        (signup_funnel, 4, 8),
        (report_revisions, 9, 13),
    ],
    ids=[
        "sessions",
        "sessions_of_busy_accounts",
        "withdrawal_periods",
        "funnel",
        "revisions",
    ],
)
def test_scan_and_shuffle_counts_stay_within_limits(
    spark, small_tables, query, most_scans, most_shuffles
):
    scans, shuffles = count_scans_and_shuffles(query(spark, small_tables))
    assert scans <= most_scans and shuffles <= most_shuffles, (scans, shuffles)


def test_running_sums_shuffle_all_rows_once_then_one_row_per_chunk(spark):
    df = spark.range(10_000).withColumn("key", F.col("id") % 2)
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        running_df = with_running(
            df, ["key"], ["id"], F.floor(F.col("id") / 100), sums=["id"]
        )
        assert count_scans_and_shuffles(running_df) == (0, 3)
    assert Counter(
        re.findall(
            r"ShuffleQueryStage .*rowCount=([^)]+)", get_physical_plan(running_df)
        )
    ) == {"1.00E+4": 2, "200": 2}
