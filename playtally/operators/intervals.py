"""Operators for time intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.ratios import floor_divide
from playtally.functions.times import SECONDS_PER_DAY, MICROS_PER_SECOND
from playtally.operators.calendar import DATE


def split_at_midnight(intervals: DataFrame) -> DataFrame:
    """Split each interval into one row per `created_date` that it overlaps.

    `start` and `end` are in `epoch_micros`. `end` is exclusive and must be after `start`.
    """
    micros_per_day = SECONDS_PER_DAY * MICROS_PER_SECOND
    epoch_day = F.col("_day")
    epoch_days = F.sequence(
        floor_divide("start", micros_per_day),
        floor_divide(F.col("end") - 1, micros_per_day),
    )
    clipped_columns = {
        DATE: F.date_from_unix_date(epoch_day.cast("int")),
        "start": F.greatest("start", epoch_day * micros_per_day),
        "end": F.least("end", (epoch_day + 1) * micros_per_day),
    }
    return (
        intervals.withColumn("_day", F.explode(epoch_days))
        .withColumns(clipped_columns)
        .drop("_day")
    )


def duration_seconds() -> Column:
    """Return the duration from `start` to `end`, rounded down to whole seconds."""
    return floor_divide(F.col("end") - F.col("start"), MICROS_PER_SECOND)
