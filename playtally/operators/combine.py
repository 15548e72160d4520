"""Union and join helpers for combining aggregates from several tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join(dfs: Sequence[DataFrame], *keys: str) -> DataFrame:
    """Full outer join DataFrames that have one row per join key and disjoint non-key columns.

    This takes a single shuffle regardless of the number of inputs, and null keys match each other.
    """
    if len(dfs) == 1:
        return dfs[0]
    unioned_df = union_by_name(dfs)
    return unioned_df.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in unioned_df.columns if name not in keys]
    )
