"""Exact ranks and percentiles without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.operators.ordered import with_running


def with_ranks(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    descending: bool = False,
) -> DataFrame:
    """Add `last_rank` and `group_size` to a histogram with one row per key and integer value.

    Each row covers `count_col` consecutive 1-based ranks ending at `last_rank`. Values are chunked
    by their square root, so with values up to v no task processes more than about
    2 * sqrt(v) rows of a group.
    """
    order = F.desc(value_col) if descending else F.asc(value_col)
    chunk = F.floor(
        F.signum(value_col) * F.sqrt(F.abs(F.col(value_col).cast("double")))
    )
    ranked_df = with_running(histogram, keys, [order], chunk, sums=[count_col])
    return ranked_df.withColumnsRenamed(
        {f"{count_col}_so_far": "last_rank", f"{count_col}_overall": "group_size"}
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a ranked histogram to its nearest-rank percentile: the value at ascending rank ceil(percent * n / 100)."""
    return F.min(
        F.when(
            F.col("last_rank") * 100 >= F.col("group_size") * percent, F.col(value_col)
        )
    )
