"""Approximate distinct counts of users and devices, computed from HyperLogLog sketches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, StructType

from playtally.functions.columns import or_zero
from playtally.operators.calendar import DATE, date_window, fill_missing_dates
from playtally.operators.combine import union_by_name
from playtally.plans.daily import measures as m
from playtally.plans.events import ACCOUNT, get_snapshot_rows, get_timed_events
from playtally.session import scratch_path
from playtally.sources.logs import Source, read_table, read_tables, filter_by_dates
from playtally.sources.partitioned import PartitionedTable
from playtally.sources.schemas import LOGIN_SNAPSHOT

# 2**14 registers: a sketch of 16 KB at most, with a standard error of about 0.8%.
REGISTER_BITS = 14

_SUMMARY_SCHEMA = StructType().add(DATE, DateType()).add("sketch", BinaryType())
_WINDOW_STARTS = {
    "wau_estimate": -6,
    "mau_estimate": -29,
    "ever_estimate": Window.unboundedPreceding,
}


def approx_daily_uniques(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each date's distinct active users, paying users and signup devices, with their input row counts."""
    measures = (m.ACTIVE_USERS, m.PAYING_USERS, m.SIGNUP_DEVICES)
    logs = read_tables(spark, source, [measure.log for measure in measures])
    return union_by_name(
        get_timed_events(logs[measure.log], measure.log.time)
        .filter(measure.where or "true")
        .groupBy(F.lit(measure.name).alias("metric"), DATE)
        .agg(
            F.count("*").alias("row_count"),
            _estimate_cardinality(_build_sketch(measure.value)).alias("estimate"),
        )
        for measure in measures
    )


def approx_rolling_active_users(
    spark: SparkSession, source: Source, summaries_path: str | None = None
) -> DataFrame:
    """Write a sketch for every date of the login snapshot, then estimate rolling active users from the sketches.

    `summaries_path` defaults to a path in the cluster's shared scratch directory.
    """
    summaries_path = summaries_path or scratch_path(spark, "active-users")
    summarise_active_users(spark, source, summaries_path)
    return rolling_users_from_summaries(spark, summaries_path)


def summarise_active_users(
    spark: SparkSession,
    source: Source,
    summaries_path: str,
    days: Sequence[date] | None = None,
) -> None:
    """Write one sketch of active accounts per date, or only for `days`, overwriting those dates' partitions."""
    snapshot_df = read_table(spark, source, LOGIN_SNAPSHOT)
    if days is not None:
        snapshot_df = filter_by_dates(snapshot_df, LOGIN_SNAPSHOT, days)
    sketches_df = (
        get_snapshot_rows(snapshot_df)
        .groupBy(DATE)
        .agg(_build_sketch(ACCOUNT).alias("sketch"))
    )
    _get_summary_table(spark, summaries_path).replace(sketches_df)


def rolling_users_from_summaries(spark: SparkSession, summaries_path: str) -> DataFrame:
    """Estimate distinct accounts over the 7-day, 30-day and all-time windows ending on each date."""
    sketches_df = fill_missing_dates(_get_summary_table(spark, summaries_path).read())
    windows = {
        name: date_window().rowsBetween(start, 0)
        for name, start in _WINDOW_STARTS.items()
    }
    merged_df = sketches_df.withColumns(
        {
            name: F.hll_union_agg("sketch").over(window)
            for name, window in windows.items()
        }
    )
    return merged_df.select(
        DATE, *[_estimate_cardinality(F.col(name)).alias(name) for name in windows]
    )


def _get_summary_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, _SUMMARY_SCHEMA, DATE, small_partitions=True)


def _build_sketch(key: str) -> Column:
    """Build an HLL sketch of `key`, hashed first because sketches skip nulls and empty strings, which must count."""
    return F.hll_sketch_agg(F.xxhash64(key), REGISTER_BITS)


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count. Merging the sketch with itself makes the estimate independent of row order."""
    return or_zero(F.hll_sketch_estimate(F.hll_union(sketch, sketch)))
