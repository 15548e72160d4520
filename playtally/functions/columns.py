"""Helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0 and cast to long."""
    return F.coalesce(value, F.lit(0)).cast("long")
