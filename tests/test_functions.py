"""Tests for the column helpers, checked against plain Python results."""

from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playtally.functions import times
from playtally.functions.aggregates import (
    distinct_count,
    latest_peak,
    total,
    truncated_mean,
)
from playtally.functions.ratios import ratio_text
from tests.support import parse_time, create_df


def test_ratio_text_rounds_once_and_handles_invalid_operands(spark):
    cases = [
        (2, 1, "2.00"),
        (201, 200, "1.01"),
        (29, 200, "0.15"),
        (1, 300, "0.00"),
        (100_000, 1, "100000.00"),
        (2**63 - 1, 1, "9223372036854775807.00"),
        (0, 0, "0"),
        (None, 3, "0"),
        (-5, 3, "0"),
        (5, 0, None),
        (5, None, None),
    ]
    df = create_df(spark, "n bigint, d bigint, expected string", cases).select(
        "n", "d", ratio_text("n", "d")
    )
    assert [tuple(row) for row in df.collect()] == cases


@settings(max_examples=5, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 2**63 - 1), st.integers(1, 10**15)), min_size=50)
)
def test_ratio_text_matches_integer_arithmetic(spark, pairs):
    hundredths = [(200 * n + d) // (2 * d) for n, d in pairs]
    rows = (
        create_df(spark, "n bigint, d bigint", pairs)
        .select(ratio_text("n", "d"))
        .collect()
    )
    assert [row[0] for row in rows] == [
        f"{value // 100}.{value % 100:02}" for value in hundredths
    ]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([9, 2, 9, None], (20, 3, 6, (9, 2))),
        ([-7, -2], (-9, 2, -4, (-2, 1))),
        ([0, 0, None], (0, 2, 0, (0, 1))),
        ([None, None], (0, 1, 0, None)),
        ([], (0, 0, 0, None)),
    ],
)
def test_aggregates_follow_null_semantics(spark, values, expected):
    df = create_df(spark, "time int, value int", enumerate(values))
    result = df.agg(
        total("value"),
        distinct_count("value"),
        truncated_mean("value"),
        latest_peak("value", "time"),
    )
    assert tuple(result.first()) == expected


def test_distinct_count_ignores_nulls_excluded_by_condition(spark):
    df = create_df(
        spark,
        "key int, wanted boolean",
        [(1, True), (1, True), (None, False), (2, False), (None, None)],
    )
    assert df.agg(distinct_count("key", F.col("wanted"))).first()[0] == 1


@pytest.mark.parametrize(
    "moment",
    [
        parse_time("03-10 02:30:00.999999"),
        parse_time("11-03 01:30:00.5"),
        parse_time("02-29 23:59:59.999999"),
        parse_time("01-01 00:00"),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime.max,
    ],
)
def test_time_helpers_ignore_session_time_zone(spark, moment):
    timestamp_col = times.timestamp_ntz_literal(moment)
    date_col = times.date_of(timestamp_col)
    columns = [
        times.from_epoch_micros(times.epoch_micros(timestamp_col)),
        date_col,
        times.epoch_seconds(timestamp_col),
    ]
    columns += [times.hour_start(timestamp_col), times.is_midnight(timestamp_col)]
    columns += [
        times.week_start(date_col),
        times.month_start(date_col),
        times.time_bucket(timestamp_col, times.SECONDS_PER_HOUR),
    ]
    assert tuple(spark.range(1).select(*columns).first()) == (
        moment,
        moment.date(),
        (moment - datetime(1970, 1, 1)) // timedelta(seconds=1),
        moment.replace(minute=0, second=0, microsecond=0),
        moment == parse_time("01-01 00:00"),
        moment.date() - timedelta(days=moment.weekday()),
        date(moment.year, moment.month, 1),
        (moment - datetime.min) // timedelta(hours=1),
    )
