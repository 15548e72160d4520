"""Aggregate functions with the null handling used by the statistics. All support map-side aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.functions.columns import ColumnOrName, to_column, or_zero
from playtally.functions.ratios import truncated_divide


def total(value: ColumnOrName) -> Column:
    """Return the sum as a long, or 0 if there are no non-null values. Decimals are truncated after summing."""
    return or_zero(F.sum(value))


def distinct_count(key: ColumnOrName, where: Column | None = None) -> Column:
    """Return the exact distinct count of `key` over rows matching `where`, counting null as one value."""
    key = to_column(key)
    is_null = key.isNull()
    if where is not None:
        key, is_null = F.when(where, key), where & is_null
    return F.count_distinct(key) + F.least(F.count_if(is_null), F.lit(1))


def truncated_mean(value: ColumnOrName) -> Column:
    """Return the mean of the non-null values truncated toward zero, or 0 if there are none."""
    return or_zero(truncated_divide(F.sum(value), F.count(value)))


def latest_peak(value: ColumnOrName, time: ColumnOrName) -> Column:
    """Return a struct of the maximum `value` and the latest `time` it occurred, or null if all values are null."""
    value = to_column(value)
    return F.max(
        F.when(
            value.isNotNull(),
            F.struct(value.alias("value"), to_column(time).alias("time")),
        )
    )
