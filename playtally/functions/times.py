"""Date and timestamp arithmetic that is independent of the session time zone.

Log timestamps are `timestamp_ntz`. Spark's `date_trunc`, `timestamp_diff` and `unix_timestamp` convert
these values through the session time zone, which shifts them around daylight saving transitions. The
functions in this module avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.functions.columns import ColumnOrName, to_column

# Time unit conversion factors.
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a `timestamp_ntz` literal. `F.lit(timestamp)` would depend on the time zone."""
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def seconds_interval(seconds: ColumnOrName | int) -> Column:
    """Convert a whole number of seconds to an interval."""
    seconds = F.lit(seconds) if isinstance(seconds, int) else to_column(seconds)
    return seconds.cast("interval second")


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp. Midnight belongs to the day it starts."""
    return to_column(timestamp).cast("date")


def day_start(timestamp: ColumnOrName) -> Column:
    """Return 00:00 on the day of a date or timestamp."""
    return date_of(timestamp).cast("timestamp_ntz")


def is_midnight(timestamp: ColumnOrName) -> Column:
    """Return whether a timestamp is exactly 00:00."""
    return to_column(timestamp) == day_start(timestamp)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, truncating fractional seconds."""
    return (to_column(end) - to_column(start)).cast("long")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return microseconds since the Unix epoch. Arithmetic on these is several times faster than on timestamps."""
    return (
        (to_column(timestamp) - timestamp_ntz_literal(_EPOCH)).cast("decimal(18,6)")
        * MICROS_PER_SECOND
    ).cast("long")


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to `timestamp_ntz`. This is the inverse of `epoch_micros`."""
    return timestamp_ntz_literal(_EPOCH) + F.lit(timedelta(microseconds=1)) * to_column(
        micros
    )


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return whole seconds since the Unix epoch. Measures from year 1 first so pre-epoch values also round down."""
    return seconds_between(timestamp_ntz_literal(datetime.min), timestamp) - (
        _EPOCH - datetime.min
    ) // timedelta(seconds=1)


def time_bucket(timestamp: ColumnOrName, width: int) -> Column:
    """Return the index of the `width`-second bucket containing a timestamp. Indexes increase with time."""
    return F.call_function(
        "div",
        seconds_between(timestamp_ntz_literal(datetime.min), timestamp),
        F.lit(width),
    )


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return day_start(timestamp) + seconds_interval(F.hour(timestamp) * SECONDS_PER_HOUR)


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def explode_week_and_month(day: ColumnOrName) -> Column:
    """Explode a date into two (`period_kind`, `period_start`) rows, one for its week and one for its month."""
    period_starts = {"week": week_start(day), "month": month_start(day)}
    periods = [
        F.struct(F.lit(kind).alias("period_kind"), start.alias("period_start"))
        for kind, start in period_starts.items()
    ]
    return F.inline(F.array(*periods))


def date_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of dates from `start` to `end` inclusive, or null if `end` is before `start`."""
    return F.when(to_column(start) <= to_column(end), F.sequence(start, end))
