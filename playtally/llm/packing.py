"""Pack document pieces into as few training sequences as possible, without splitting them further.

Pieces are hash-partitioned into partitions of bounded size, and each is packed with best-fit decreasing.
A partition that meets its lower bound is certified as optimal. The rest are paired, and each pair pools
the pieces of its partially filled sequences, repacks them and splits the new sequences between the two
partitions. A repacking is accepted only if it saves a sequence. Lower bounds are then recomputed, and the
next round forms new pairs. Packing uses only lengths; the tokens are joined back once placements are final.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm.bins import best_fit_decreasing, bin_count_lower_bound
from playtally.llm.staging import stage
from playtally.llm.workers import ship_library
from playtally.validation import require_positive

PIECES_PER_PARTITION = 100_000
EXCHANGE_ROUNDS = 2

_PLACEMENT_SCHEMA = (
    "item long, length long, partition long, bin long, offset long, lower_bound long"
)


@dataclass(frozen=True)
class PackingResult:
    """The `pieces` with their `sequence_id` and `offset`, and per-partition optimality `certificates`.

    Each certificate holds the `partition`, its number of `sequences` and its `lower_bound`.
    """

    pieces: DataFrame
    certificates: DataFrame

    def sequences(self) -> DataFrame:
        """Return one row per `sequence_id` with its pieces' concatenated binary `ids`, `doc_ids` and `offsets`."""
        sorted_pieces = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "ids"))
        ).alias("parts")
        return (
            self.pieces.groupBy("sequence_id")
            .agg(sorted_pieces)
            .select(
                "sequence_id",
                F.aggregate(
                    "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
                ).alias("ids"),
                F.col("parts.doc_id").alias("doc_ids"),
                F.col("parts.offset").alias("offsets"),
            )
        )


def pack_sequences(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = PIECES_PER_PARTITION,
    exchange_rounds: int = EXCHANGE_ROUNDS,
) -> PackingResult:
    """Assign each row of `pieces` to a sequence of length at most `capacity`, at contiguous offsets.

    Every `length` must be between 1 and `capacity`. Other columns are passed through, except that `sequence_id`
    and `offset` are overwritten. Duplicate rows are packed separately, and empty input yields no sequences.
    """
    require_positive(capacity, "capacity")
    ship_library(pieces.sparkSession)
    row = F.struct("*").alias("row")
    with_ids = pieces.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("item"), row
    )
    items = stage(with_ids, "pieces")
    num_partitions = max(
        1,
        math.ceil(
            items.count() / require_positive(partition_pieces, "partition_pieces")
        ),
    )

    def pack_partition(rows: pa.Table) -> pa.Table:
        return _pack_partition(rows, capacity)

    def repack_pair(rows: pa.Table) -> pa.Table:
        return _repack_partition_pair(rows, capacity)

    partition = F.pmod(F.xxhash64("item"), num_partitions).alias("partition")
    partitioned = items.select(
        "item", F.col("row.length").cast("long").alias("length"), partition
    )
    placements = stage(
        partitioned.groupBy("partition").applyInArrow(
            pack_partition, _PLACEMENT_SCHEMA
        ),
        "places",
    )
    for seed in range(min(exchange_rounds, num_partitions - 1)):
        pairs = stage(
            _pair_suboptimal_partitions(_build_certificates(placements), seed),
            "packing-pairs",
        )
        if pairs.count() < 2:
            break
        repacked = (
            placements.join(pairs, "partition")
            .groupBy("pair")
            .applyInArrow(repack_pair, _PLACEMENT_SCHEMA)
        )
        placements = stage(
            repacked.unionByName(placements.join(pairs, "partition", "left_anti")),
            "places",
        )

    sequence_id = (F.col("bin") * num_partitions + F.col("partition")).alias(
        "sequence_id"
    )
    return PackingResult(
        items.join(placements, "item").select("row.*", sequence_id, "offset"),
        _build_certificates(placements),
    )


def _build_certificates(placements: DataFrame) -> DataFrame:
    num_sequences = (F.max("bin") + 1).alias("sequences")
    return placements.groupBy("partition").agg(
        num_sequences, F.max("lower_bound").alias("lower_bound")
    )


def _pair_suboptimal_partitions(certificates: DataFrame, seed: int) -> DataFrame:
    """Pair the partitions that exceed their lower bounds. The global window holds only one row per partition."""
    row_number = F.row_number().over(
        Window.orderBy(F.xxhash64("partition", F.lit(seed)))
    )
    suboptimal = certificates.filter(F.col("sequences") > F.col("lower_bound"))
    return suboptimal.select("partition", F.ceil(row_number / 2).alias("pair"))


def _shuffle_deterministically(rows: pa.Table) -> pa.Table:
    """Permute the rows reproducibly to spread out copies of a document, which have equal lengths."""
    return rows.sort_by("item").take(np.random.default_rng(0).permutation(len(rows)))


def _pack_partition(rows: pa.Table, capacity: int) -> pa.Table:
    rows = _shuffle_deterministically(rows)
    lengths = rows["length"].fill_null(0).to_numpy()
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    return _build_placements(
        rows,
        rows["partition"].to_numpy(),
        *best_fit_decreasing(lengths, capacity),
        capacity,
    )


def _repack_partition_pair(rows: pa.Table, capacity: int) -> pa.Table:
    rows = _shuffle_deterministically(rows)
    lengths, partition_ids, bins, offsets = (
        rows[name].to_numpy().copy()
        for name in ("length", "partition", "bin", "offset")
    )
    pair_partitions, index_in_pair = np.unique(partition_ids, return_inverse=True)
    bins = 2 * bins + index_in_pair
    in_partial_bin = np.bincount(bins, lengths)[bins] < capacity
    new_bins, new_offsets = best_fit_decreasing(lengths[in_partial_bin], capacity)
    if len(np.unique(new_bins)) < len(np.unique(bins[in_partial_bin])):
        partition_ids[in_partial_bin] = pair_partitions[new_bins % len(pair_partitions)]
        bins[in_partial_bin], offsets[in_partial_bin] = (
            new_bins + bins.max() + 1,
            new_offsets,
        )
    return _build_placements(rows, partition_ids, bins, offsets, capacity)


def _build_placements(
    rows: pa.Table,
    partition_ids: np.ndarray,
    bins: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
) -> pa.Table:
    """Renumber each partition's bins from 0 and add its lower bound."""
    lengths = rows["length"].to_numpy()
    bin_ids = np.zeros_like(bins)
    lower_bounds = np.zeros_like(bins)
    for partition in np.unique(partition_ids):
        mask = partition_ids == partition
        bin_ids[mask], lower_bounds[mask] = np.unique(bins[mask], return_inverse=True)[
            1
        ], bin_count_lower_bound(lengths[mask], capacity)
    columns = {
        "partition": partition_ids,
        "bin": bin_ids,
        "offset": offsets,
        "lower_bound": lower_bounds,
    }
    return pa.table({"item": rows["item"], "length": lengths, **columns})
