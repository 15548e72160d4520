"""Division helpers that behave the same with ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.functions.columns import ColumnOrName, to_column


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.try_divide(numerator, denominator)


def truncated_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the exact quotient truncated toward zero, or null if the denominator is 0."""
    return F.call_function("div", to_column(numerator), F.nullifzero(denominator))


def floor_divide(numerator: ColumnOrName, denominator: int) -> Column:
    """Return the floor of the exact quotient. The denominator must be positive."""
    return F.call_function(
        "div", to_column(numerator) - F.pmod(numerator, denominator), F.lit(denominator)
    )


def ratio_text(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Format a ratio as a string for the statistics table.

    Returns "0" if the numerator is null or not positive, and null if the numerator is positive but the
    denominator is null or 0. Otherwise the ratio is rounded half up to two decimal places. Uses decimal
    division because a double would represent 201/200 as just under 1.005 and round it down.
    """
    numerator = to_column(numerator)
    quotient = F.try_divide(
        numerator.cast("decimal(19,0)"), to_column(denominator).cast("decimal(19,0)")
    )
    return F.when(
        numerator > 0, quotient.cast("decimal(21,2)").cast("string")
    ).otherwise("0")
