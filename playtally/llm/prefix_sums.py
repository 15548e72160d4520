"""Distributed prefix sums for ordered data that is too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.session import materialize


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum column for each entry in `sums`, computed per `within` group.

    Rows are range-partitioned into roughly equal partitions, regardless of skew in the groups or sort keys. Each
    partition is summed independently, and only the partition totals are combined. Ties are broken by input order.
    """
    order_by = [*order_by, "_arrival"]
    group_key = F.struct(F.lit(0).alias("_all"), *within)
    # Materialize so that a retried task sends each tied row to the same range partition.
    indexed_df = materialize(
        df.withColumns(
            {"_group": group_key, "_arrival": F.monotonically_increasing_id()}
        )
    )
    partitioned_df = materialize(
        indexed_df.repartitionByRange(*within, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    preceding_ranges = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = partitioned_df.groupBy("_group", "_range").agg(
        *[F.sum(expr).alias(name) for name, expr in sums.items()]
    )
    offsets_df = totals_df.select(
        "_group",
        "_range",
        *[F.sum(name).over(preceding_ranges).alias(f"_{name}") for name in sums],
    )

    preceding_rows = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum_cols = [
        (
            F.zeroifnull(f"_{name}") + F.zeroifnull(F.sum(expr).over(preceding_rows))
        ).alias(name)
        for name, expr in sums.items()
    ]
    return partitioned_df.join(offsets_df, ["_group", "_range"]).select(
        *df.columns, *prefix_sum_cols
    )
