"""Skew-resistant window functions for keys too large for one task.

A window partitioned by key sends all rows of a hot key to one task. These operators split each key's
ordered rows into chunks, such as minutes, and process the chunks in parallel. Only one or two boundary
rows per chunk are then shuffled by key, to propagate values across chunks. All other rows are
shuffled once. The results are identical to those of a plain window.

`chunk` must be consistent with `order`: the rows of a chunk must be contiguous. It may be null on all
rows of a key that fits in one task, which then skips the cross-chunk step. `order` should be unique
within a key, so aggregate duplicates first; that also keeps large numbers of identical rows out of the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playtally.functions.columns import ColumnOrName


def _running_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _row_number_in_chunk(
    df: DataFrame, chunk_col: str, chunk_window: WindowSpec
) -> Column:
    """Return the 1-based row number within the chunk, or 0 if the key is not chunked.

    This expression blocks both predicate pushdown and column pruning below the window. All DataFrames
    derived from it therefore start with the same plan and reuse one shuffle.
    """
    return F.count(F.when(F.col(chunk_col).isNotNull(), F.struct(*df.columns))).over(
        _running_window(chunk_window)
    )


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    chunk: Column,
    columns: Sequence[str],
    name: str = "next",
) -> DataFrame:
    """Add a struct column `name` with `columns` from the key's next row, or null on its last row.

    To get the previous row, reverse the order.
    """
    values = F.struct(*columns)
    chunk_window = Window.partitionBy(*keys, "_stretch").orderBy(*order)
    chunked_df = df.withColumn("_stretch", chunk).withColumns(
        {
            name: F.lead(values).over(chunk_window),
            "_position": _row_number_in_chunk(df, "_stretch", chunk_window),
        }
    )
    is_chunk_end = (F.col("_position") > 0) & F.col(name).isNull()
    boundary_df = chunked_df.filter(is_chunk_end | (F.col("_position") == 1))
    cross_chunk_df = boundary_df.withColumn(
        "_far",
        F.lead(values).over(Window.partitionBy(*keys).orderBy(*order, "_position")),
    )
    chunk_ends_df = cross_chunk_df.filter(is_chunk_end).select(*df.columns, "_far")
    return (
        chunked_df.filter(~is_chunk_end).select(*df.columns, name).union(chunk_ends_df)
    )


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    chunk: Column,
    sums: Sequence[str] = (),
    minima: Sequence[str] = (),
) -> DataFrame:
    """Add running sums and minima per key, including the current row.

    For each column `x` in `sums` or `minima`, add the running value `x_so_far` and the per-key aggregate `x_overall`.
    Columns in `sums` must not be null.
    """
    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(minima, F.min)}
    chunk_window = Window.partitionBy("_part").orderBy(*order)
    key_window = Window.partitionBy(*keys).orderBy(*order)
    chunked_df = df.withColumn(
        "_part", F.struct(*keys, chunk.alias("_stretch"))
    ).withColumns(
        {"_position": _row_number_in_chunk(df, "_part._stretch", chunk_window)}
        | {
            f"_{name}_near": agg_func(name).over(_running_window(chunk_window))
            for name, agg_func in agg_funcs.items()
        }
        | {
            f"_{name}_stretch": agg_func(name).over(_whole(chunk_window))
            for name, agg_func in agg_funcs.items()
        }
    )
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    cross_chunk_df = chunked_df.filter(F.col("_position") == 1).select(
        "_part",
        *[
            agg_func(f"_{name}_stretch").over(preceding_window).alias(f"_{name}_far")
            for name, agg_func in agg_funcs.items()
        ],
        *[
            agg_func(f"_{name}_stretch").over(_whole(key_window)).alias(f"_{name}_all")
            for name, agg_func in agg_funcs.items()
        ],
    )
    is_chunked = F.col("_position") > 0
    return chunked_df.join(cross_chunk_df, "_part", "left").select(
        *df.columns,
        *[
            (F.col(f"_{name}_near") + F.zeroifnull(f"_{name}_far")).alias(
                f"{name}_so_far"
            )
            for name in sums
        ],
        *[
            F.least(f"_{name}_near", f"_{name}_far").alias(f"{name}_so_far")
            for name in minima
        ],
        *[
            F.when(is_chunked, F.col(f"_{name}_all"))
            .otherwise(F.col(f"_{name}_stretch"))
            .alias(f"{name}_overall")
            for name in agg_funcs
        ],
    )
