"""Operators for DataFrames already aggregated to a few rows per date.

The size of such a DataFrame depends on the length of the history, not on log volume.
The windows in this module rely on that bound and should not be used on other data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from playtally.dates import has_gaps
from playtally.functions.columns import ColumnOrName, to_column

DATE = "created_date"


def date_window(*partition_cols: str, order: ColumnOrName = DATE) -> WindowSpec:
    """Return a window partitioned by `partition_cols` and ordered by `order`, oldest date first by default."""
    return Window.partitionBy(*partition_cols).orderBy(order)


def cumulative_sum(
    value: ColumnOrName, *partition_cols: str, order: ColumnOrName = DATE
) -> Column:
    """Return the running sum of `value` within each partition, including the current row."""
    return F.sum(value).over(
        date_window(*partition_cols, order=order).rowsBetween(
            Window.unboundedPreceding, 0
        )
    )


def is_in_dates(date_col: ColumnOrName, dates: Sequence[date]) -> Column:
    """Check whether `date_col` is in `dates`, using a range predicate if they are contiguous."""
    # Use ISO strings because PySpark cannot create a literal from a date before the year 1000.
    iso_dates = sorted(day.isoformat() for day in dates)
    if dates and not has_gaps(dates):
        return to_column(date_col).between(iso_dates[0], iso_dates[-1])
    return to_column(date_col).isin(iso_dates)


def build_date_spine(spark: SparkSession, dates: Sequence[date]) -> DataFrame:
    """Build a DataFrame with one `created_date` row for each of `dates`."""
    min_date, max_date = min(dates), max(dates)
    offsets = spark.range(0, (max_date - min_date).days + 1, numPartitions=1)
    spine = offsets.select(
        F.date_add(F.lit(min_date), F.col("id").cast("int")).alias(DATE)
    )
    return spine.filter(is_in_dates(DATE, dates))


def fill_missing_dates(daily_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Add a row of nulls for every missing date between the first and last date of each partition.

    Each row is exploded to fill the gap after it, so the input is read once and no join is needed.
    """
    value_cols = [
        name for name in daily_df.columns if name != DATE and name not in partition_cols
    ]
    gap_days = F.coalesce(
        F.datediff(F.lead(DATE).over(date_window(*partition_cols)), DATE) - 1, F.lit(0)
    )
    exploded_df = daily_df.withColumn("_missing", gap_days).withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), "_missing"))
    )
    is_original = F.col("_offset") == 0
    return exploded_df.select(
        *partition_cols,
        F.date_add(DATE, "_offset").alias(DATE),
        *[F.when(is_original, F.col(name)).alias(name) for name in value_cols],
    )


def date_bounds_subquery(df: DataFrame) -> Column:
    """Return a scalar subquery for the `first` and `last` date of `df`, which may be of any size."""
    return df.agg(
        F.struct(F.min(DATE).alias("first"), F.max(DATE).alias("last"))
    ).scalar()


def collect_distinct_dates(df: DataFrame, column: str = DATE) -> list[date]:
    """Collect a column's distinct non-null dates, sorted. The result size is bounded by the length of the history."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())
