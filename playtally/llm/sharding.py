"""Shard a corpus along a Hilbert curve to enable data skipping for filters on multiple columns.

Each dimension is quantised into cells with roughly equal row counts. The curve preserves locality: cells
that are adjacent on it are close in every dimension, so a contiguous segment covers a narrow range of each.
The curve is split into segments of equal byte size. Implemented entirely with Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.corpus import doc_id, text_or_empty
from playtally.llm.prefix_sums import with_prefix_sums
from playtally.llm.staging import save, stage
from playtally.session import run_concurrently, materialize
from playtally.validation import require_positive

DIMENSIONS = ("source", "lang", "n_chars")
CELL_BITS = 8
MAX_CELL_BITS = 16


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of the point with coordinates `cells`, each `bits` bits wide.

    From the most to the least significant bit, each axis inverts or swaps the lower bits (Skilling, "Programming
    the Hilbert curve", 2004). The interleaved bits then form the Gray code of the index.
    """
    bit_masks = F.lit([1 << level for level in reversed(range(bits)) for _ in cells])
    steps = F.arrays_zip(
        bit_masks.alias("bit"), F.lit(bits * list(range(len(cells)))).alias("axis")
    )

    def is_bit_set(point: Column, step: Column) -> Column:
        return point[step["axis"]].bitwiseAND(step["bit"]) != 0

    def transform_point(point: Column, step: Column) -> Column:
        low_bits_mask = step["bit"] - 1
        differing_bits = (
            point[0].bitwiseXOR(point[step["axis"]]).bitwiseAND(low_bits_mask)
        )

        def get_xor_mask(axis: Column) -> Column:
            invert_mask = F.when(axis == 0, low_bits_mask).otherwise(0)
            swap_mask = F.when(
                (axis == 0) | (axis == step["axis"]), differing_bits
            ).otherwise(0)
            return F.when(is_bit_set(point, step), invert_mask).otherwise(swap_mask)

        return F.transform(
            point, lambda value, axis: value.bitwiseXOR(get_xor_mask(axis))
        )

    def decode_gray_code(point: Column) -> Column:
        return F.aggregate(
            steps,
            F.lit(0).cast("long"),
            lambda acc, step: 2 * acc + (acc + is_bit_set(point, step).cast("int")) % 2,
        )

    return F.aggregate(
        steps, F.array(*cells).cast("array<int>"), transform_point, decode_gray_code
    )


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    dimensions: Sequence[str] = DIMENSIONS,
    bits: int = CELL_BITS,
) -> DataFrame:
    """Return each row's `doc_id`, `size`, `text_crc32`, `curve_index`, `shard` and 0-based `slot` within the shard.

    `size` is the text's byte length plus one, so null and empty texts have size 1. A shard's total size differs
    from the mean by at most the largest row size. Null dimension values sort first. Rows within a cell are
    ordered by checksum, which keeps identical texts adjacent, and then by id; duplicate rows each get their own
    slot. Some shards may be empty for small inputs.
    """
    metadata = _stage_metadata(docs, dimensions)
    return _split_into_shards(
        metadata.transform(_fit_hilbert_curve(metadata, len(dimensions), bits)),
        num_shards,
    )


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    dimensions: Sequence[str] = DIMENSIONS,
    bits: int = CELL_BITS,
) -> DataFrame:
    """Write `docs` to the new directory `path` in Hilbert order, partitioned by shard, and return the manifest.

    The manifest lists each `file` with its `shard`, its row count (`rows`), and the `min_` and `max_` of every
    dimension. Assignments match `assign_shards`, except that exact duplicate rows stay in the same shard. An
    existing `shard` column is replaced. The texts are shuffled once, and multiple tasks may write to one shard.
    """
    metadata = _stage_metadata(docs, dimensions)
    with_curve_index = _fit_hilbert_curve(metadata, len(dimensions), bits)
    sort_key = F.struct("curve_index", "text_crc32", "doc_id")
    assignments_df = _split_into_shards(with_curve_index(metadata), num_shards)
    boundaries_df = _aggregate_boundaries(
        assignments_df.select(F.col("shard").alias("step"), sort_key.alias("value"))
    )

    sharded_df = (
        docs.drop("shard")
        .select(*_metadata_columns(dimensions), F.struct("*").alias("row"))
        .transform(with_curve_index)
        .select(
            sort_key.alias("position"), "row", boundaries_df.scalar().alias("starts")
        )
        .select(
            "position",
            "row",
            _search_boundaries("position", "starts", num_shards.bit_length()).alias(
                "shard"
            ),
        )
    )
    sorted_df = sharded_df.repartitionByRange("position").sortWithinPartitions(
        "shard", "position"
    )
    written_df = save(sorted_df.select("row.*", "shard"), path, ["shard"])
    min_max_aggs = [
        agg(name).alias(f"{agg.__name__}_{name}")
        for name in dimensions
        for agg in (F.min, F.max)
    ]
    files_df = written_df.select(
        F.input_file_name().alias("_file"), "shard", *dimensions
    )
    return files_df.groupBy(F.col("_file").alias("file"), "shard").agg(
        F.count("*").alias("rows"), *min_max_aggs
    )


def _metadata_columns(dimensions: Sequence[str]) -> list[Column]:
    """Return the sharding metadata columns. Dimensions are wrapped in structs to make comparisons null-safe."""
    return [
        doc_id(),
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        *[
            F.struct(F.col(name).alias("value")).alias(f"axis_{axis}")
            for axis, name in enumerate(dimensions)
        ],
    ]


def _stage_metadata(docs: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    return stage(docs.select(*_metadata_columns(dimensions)), "shard-metadata")


def _fit_hilbert_curve(
    metadata: DataFrame, num_axes: int, bits: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds `curve_index` to a DataFrame with columns `axis_0`, `axis_1`, etc."""
    if not (1 <= bits <= MAX_CELL_BITS and 1 <= num_axes * bits <= 62):
        raise ValueError(
            f"need a dimension, 1 to {MAX_CELL_BITS} bits for each, and at most 62 bits in all"
        )
    axis_cols = [f"axis_{axis}" for axis in range(num_axes)]
    boundary_dfs = run_concurrently(
        metadata.sparkSession, partial(_quantiles, metadata, bits), axis_cols
    )
    boundary_cols = {
        f"{name}_starts": boundary_df.scalar()
        for name, boundary_df in zip(axis_cols, boundary_dfs)
    }
    curve_index = hilbert_index(
        [_search_boundaries(name, f"{name}_starts", bits) for name in axis_cols], bits
    )
    return lambda df: df.withColumns(boundary_cols).select(
        *df.columns, curve_index.alias("curve_index")
    )


def _quantiles(metadata: DataFrame, bits: int, axis: str) -> DataFrame:
    """Return the lower bound of each cell. Values are bucketed by their exact mid-rank quantile."""
    counts_df = metadata.groupBy(F.col(axis).alias("value")).agg(
        F.count("*").alias("rows")
    )
    ranked_df = with_prefix_sums(counts_df, ["value"], {"below": F.col("rows")})
    quantile = (F.col("below") + F.col("rows") / 2) / metadata.agg(
        F.count("*")
    ).scalar()
    return _aggregate_boundaries(
        ranked_df.select(F.floor(quantile * 2**bits).cast("int").alias("step"), "value")
    )


def _aggregate_boundaries(df: DataFrame) -> DataFrame:
    """Return a single row holding a sorted array of each `step` (cell or shard id) and its minimum `value`."""
    lower_bounds_df = df.groupBy("step").agg(F.min("value").alias("value"))
    return materialize(
        lower_bounds_df.agg(F.sort_array(F.collect_list(F.struct("step", "value"))))
    )


def _search_boundaries(value_col: str, boundaries_col: str, bits: int) -> Column:
    """Binary search up to 2^bits boundaries for the last `step` whose lower bound is at most `value_col`."""

    def advance(idx: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundaries_col, idx + stride)["value"] <= F.col(value_col),
            idx + stride,
        ).otherwise(idx)

    strides = F.lit([1 << level for level in reversed(range(bits))])
    return F.col(boundaries_col)[F.aggregate(strides, F.lit(0), advance)]["step"]


def _split_into_shards(df: DataFrame, num_shards: int) -> DataFrame:
    """Assign each row to the shard that contains the midpoint of its byte range."""
    require_positive(num_shards, "shards")
    columns = ["doc_id", "size", "text_crc32", "curve_index"]
    sort_cols = ["curve_index", "text_crc32", "doc_id"]
    cumulative_df = with_prefix_sums(
        df.select(*columns),
        sort_cols,
        {"bytes_before": F.col("size"), "rank": F.lit(1)},
    )
    byte_fraction = (F.col("bytes_before") + F.col("size") / 2) / df.agg(
        F.sum("size")
    ).scalar()
    sharded_df = materialize(
        cumulative_df.withColumn(
            "shard", F.floor(byte_fraction * num_shards).cast("int")
        )
    )
    min_ranks_df = sharded_df.groupBy("shard").agg(F.min("rank").alias("first"))
    slot = (F.col("rank") - F.col("first")).alias("slot")
    return sharded_df.join(F.broadcast(min_ranks_df), "shard").select(
        *columns, "shard", slot
    )
