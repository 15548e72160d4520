"""Tests for the daily report: hand-computed values, metric invariants and consistency across entry points."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from playtally.dates import ONE_DAY, start_of_day
from playtally.plans.daily import series
from playtally.plans.daily.metrics import METRICS
from playtally.plans.daily.report import (
    backfill_report,
    daily_report,
    build_daily_reports,
)
from playtally.sources.logs import read_logs
from playtally.sources.schemas import STAT_VALUE_COLUMNS
from tests.support import (
    assert_same_rows,
    parse_time,
    create_df,
    parse_day,
    rows_of,
    write_tables,
)

EXPECTED_LEAP_DAY_AT_SIX = [
    6,
    5,
    3,
    2,
    4_000_000_000,
    6,
    9,
    parse_time("02-29 03:00"),
    2,
    1,
    3,
    1020,
    "2.67",
    "2.13",
    2,
    8,
]
EXPECTED_LEAP_DAY_AT_MIDNIGHT = [
    6,
    5,
    3,
    2,
    4_000_000_000,
    6,
    9,
    parse_time("02-29 03:00"),
    1,
    1,
    3,
    1020,
    "2.67",
    "2.13",
    2,
    8,
]
EXPECTED_EMPTY_DAY = [
    7,
    0,
    0,
    0,
    0,
    0,
    0,
    parse_time("03-09 00:00"),
    0,
    0,
    0,
    0,
    "0",
    "0",
    0,
    0,
]
VALUE_COLUMN_BY_TYPE = {
    5: "value_bigint",
    12: "value_bigint",
    8: "value_date",
    13: "value_nvarchar",
    14: "value_nvarchar",
}


@pytest.mark.parametrize(
    ("now", "values"),
    [
        (parse_time("03-01 06:00"), EXPECTED_LEAP_DAY_AT_SIX),
        (parse_time("03-01 00:00"), EXPECTED_LEAP_DAY_AT_MIDNIGHT),
        (parse_time("03-10 00:00"), EXPECTED_EMPTY_DAY),
    ],
)
def test_report_has_expected_values_in_typed_columns(
    spark, leap_day_tables, now, values
):
    def to_value_columns(code, value):
        return [
            value if column == VALUE_COLUMN_BY_TYPE.get(code, "value_int") else None
            for column in STAT_VALUE_COLUMNS
        ]

    expected = [
        (now.date() - ONE_DAY, code, *to_value_columns(code, value), -1, -1)
        for code, value in enumerate(values, 1)
    ]
    assert_same_rows(daily_report(spark, leap_day_tables, now), expected)


@pytest.mark.parametrize("metric", METRICS, ids=lambda metric: metric.name)
def test_single_metric_matches_report(spark, leap_day_tables, metric):
    log_paths = {
        measure.log.name: f"{leap_day_tables}/{measure.log.name}.parquet"
        for measure in metric.measures
    }
    result = getattr(series, metric.name)(spark, log_paths, parse_time("03-01 06:00"))
    assert result.columns == ["created_date", metric.name]
    assert rows_of(result) == [
        (parse_day("02-29"), EXPECTED_LEAP_DAY_AT_SIX[metric.code - 1])
    ]


def test_zero_denominator_nulls_only_affected_ratio(spark, tmp_path):
    source = write_tables(
        tmp_path,
        login_log=[(parse_time("01-01 10:00"),)],
        logout_log=[(parse_time("01-02 10:00"), 60)],
    )
    report = backfill_report(spark, source, parse_day("01-01"), parse_day("01-02"))
    assert report.count() == 32
    assert rows_of(
        report.where("type IN (13, 14)").select(
            "created_date", "type", "value_nvarchar"
        )
    ) == [
        (parse_day("01-01"), 13, None),
        (parse_day("01-01"), 14, "0"),
        (parse_day("01-02"), 13, "0"),
        (parse_day("01-02"), 14, None),
    ]


def test_withdrawals_use_calendar_days_for_midnight_runs(spark, leap_day_tables):
    midnight_df = series.metric_series(
        spark, leap_day_tables, "daily_withdrawals", timedelta(0)
    )
    assert rows_of(midnight_df) == [(parse_day("02-29"), 1), (parse_day("03-01"), 2)]
    assert rows_of(series.daily_withdrawals(spark, leap_day_tables)) == [
        (parse_day("02-29"), 2),
        (parse_day("03-01"), 2),
    ]


def test_decimal_prices_are_truncated_after_summing(spark):
    rows = [(parse_time("01-01 10:00"), 1, Decimal("0.99"))] * 3
    purchases = create_df(
        spark,
        "log_time timestamp_ntz, account_idx bigint, real_price decimal(9,2)",
        rows,
    )
    assert rows_of(series.daily_revenue(spark, {"purchase_cash_log": purchases})) == [
        (parse_day("01-01"), 2)
    ]


def test_backfill_matches_midnight_run_and_date_subset(spark, awkward_tables):
    backfill_rows = rows_of(
        backfill_report(spark, awkward_tables, date(2023, 12, 29), parse_day("04-02"))
    )
    days = [
        parse_day("01-01"),
        parse_day("02-29"),
        parse_day("03-10"),
        parse_day("03-20"),
    ]
    subset_df = build_daily_reports(read_logs(spark, awkward_tables), days)
    assert_same_rows(subset_df, [row for row in backfill_rows if row[0] in days])
    single_day_df = daily_report(
        spark, awkward_tables, start_of_day(parse_day("03-11"))
    )
    assert_same_rows(
        single_day_df, [row for row in backfill_rows if row[0] == parse_day("03-10")]
    )


def test_metrics_satisfy_invariants(spark, medium_tables):
    report = backfill_report(
        spark, medium_tables, parse_day("01-01"), parse_day("03-31")
    ).toPandas()
    values = report.pivot(
        index="created_date", columns="type", values="value_int"
    ).sort_index()
    assert values.shape == (91, 16)
    assert (values[1].diff().iloc[1:] == values[2].iloc[1:]).all()
    assert (values[11] <= values[2]).all()
    assert (values[6] <= values[7]).all()


def test_report_is_independent_of_partitioning_and_optional_columns(
    spark, awkward_tables
):
    logs = read_logs(spark, awkward_tables)
    repartitioned_logs = {
        log.name: df.select(*log.required).repartition(7) for log, df in logs.items()
    }
    now = parse_time("03-01 06:00")
    assert_same_rows(
        daily_report(spark, repartitioned_logs, now),
        daily_report(spark, awkward_tables, now),
    )


@pytest.mark.parametrize(
    "now", [None, "2024-03-01", date(2024, 3, 1), datetime(2024, 3, 1, tzinfo=UTC)]
)
def test_rejects_invalid_run_time(spark, now):
    with pytest.raises(ValueError, match="now"):
        daily_report(spark, {}, now)


@pytest.mark.parametrize(
    ("first_day", "last_day"),
    [
        (None, parse_day("01-01")),
        (parse_day("01-01"), None),
        (parse_day("01-02"), parse_day("01-01")),
        (parse_time("01-01 10:00"), parse_day("01-02")),
    ],
)
def test_rejects_invalid_date_range(spark, first_day, last_day):
    with pytest.raises(ValueError, match="_day"):
        backfill_report(spark, {}, first_day, last_day)
