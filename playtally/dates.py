"""Date and time helpers for job parameters."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, time, timedelta

from playtally.validation import require_date_range, require_naive_datetime

ONE_DAY = timedelta(days=1)


def resolve_refresh_time(refresh_time: datetime | None) -> datetime:
    """Return the timestamp to record on a run's rows: `refresh_time` if given, otherwise the current time."""
    return (
        datetime.now()
        if refresh_time is None
        else require_naive_datetime(refresh_time, "refresh_time")
    )


def date_range(first_day: date | None, last_day: date | None) -> list[date]:
    """Return all dates from `first_day` to `last_day`, inclusive."""
    first_day, last_day = require_date_range(first_day, last_day)
    return [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]


def previous_day(day: date) -> date:
    """Return the previous date, clamped to `date.min`. Logs may use the min and max dates as sentinel values."""
    return day - ONE_DAY if day > date.min else day


def start_of_day(day: date) -> datetime:
    """Return 00:00 on `day`."""
    return datetime.combine(day, time.min)


def has_gaps(days: Collection[date]) -> bool:
    """Return whether any date is missing between the earliest and latest of `days`."""
    return (max(days) - min(days)).days + 1 > len(set(days))
