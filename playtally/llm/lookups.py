"""Skew-aware joins to per-group lookup tables, where one group may hold a third of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playtally.operators.skew import ROWS_PER_SALT_BUCKET, find_hot_keys, salted_join


def join_groups(
    df: DataFrame,
    groups: DataFrame,
    on: str,
    salt: str,
    how: str = "inner",
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
    strategy: str | None = None,
) -> DataFrame:
    """Join `df` to a table with one row per group, salting hot keys by the `salt` column to spread them over tasks.

    `groups` provides each group's row count in `members`, so `df` need not be counted. `groups` is read twice.
    """
    hot_keys = find_hot_keys(
        groups.filter(groups["members"] > rows_per_lane),
        on,
        rows_per_lane,
        weight="members",
    )
    return salted_join(
        df,
        groups.drop("members"),
        on,
        how,
        busy=hot_keys,
        salt=[salt],
        strategy=strategy,
    )
