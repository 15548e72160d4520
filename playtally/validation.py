"""Argument validators for jobs and queries. Each returns its input or raises a ValueError naming the argument."""

from __future__ import annotations

from datetime import date, datetime


def require_naive_datetime(value: datetime | None, name: str) -> datetime:
    """A time without a zone, like the times in the logs."""
    if not isinstance(value, datetime):
        raise ValueError(f"{name} must be a datetime, got {value!r}")
    if value.tzinfo is not None:
        raise ValueError(
            f"{name} must be a wall-clock time without a zone, got {value.isoformat()}"
        )
    return value


def require_date(value: date | None, name: str) -> date:
    """Require a date with no time component."""
    if not isinstance(value, date) or isinstance(value, datetime):
        raise ValueError(f"{name} must be a date, got {value!r}")
    return value


def require_date_range(
    first_day: date | None, last_day: date | None
) -> tuple[date, date]:
    """Require two dates with `last_day` on or after `first_day`."""
    first_day = require_date(first_day, "first_day")
    last_day = require_date(last_day, "last_day")
    if last_day < first_day:
        raise ValueError(f"last_day {last_day} is before first_day {first_day}")
    return first_day, last_day


def require_positive(value: int, name: str) -> int:
    """Require a count or length of at least 1."""
    if value < 1:
        raise ValueError(f"{name} must be at least 1, got {value}")
    return value
