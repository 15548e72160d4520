"""A keyed, merge-on-read Parquet table to which each micro-batch appends only its changed rows."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally.operators.skew import MAX_BROADCAST_KEYS, KeySet
from playtally.sources import files
from playtally.sources.partitioned import (
    PartitionedTable,
    partition_label,
    create_empty_df,
)

# A partition is compacted once it has this many files in the recent tier.
MAX_RECENT_FILES = 16

# Recent files are merged into the base tier once they reach this fraction of its size, and only with each
# other until then. A partition therefore grows by a fixed factor between rewrites of its base tier.
_COMPACTION_RATIO = 0.25

_NUM_BUCKETS = 1024


class VersionedTable:
    """A table that resolves each `key` to the version with the highest `batch_id`, unless that is marked `deleted`.

    Batches append under `tier=recent`, and compaction moves rows to `tier=base`. Both are partitioned by
    `partition_column`, which is part of the key. Files are sorted by a hash bucket of the lookup columns in
    `found_by`, so a lookup of a few keys skips most of a large file's pages.

    Each batch reads a snapshot of the table from before that batch. Retries are therefore idempotent: a
    rerun appends the same versions again, and duplicate versions are deduplicated on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_column: str,
        key: Sequence[str],
        found_by: Sequence[str] | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.partition_column = partition_column
        self._key = [partition_column, *key]
        self._found_by = [partition_column, *(key if found_by is None else found_by)]
        storage_schema = (
            StructType(list(schema))
            .add("batch_id", "long")
            .add("deleted", "boolean")
            .add("key_bucket", "integer")
        )
        self._base, self._recent = (
            PartitionedTable(
                spark,
                f"{path}/tier={tier}",
                storage_schema,
                partition_column,
                sort_by=["key_bucket"],
            )
            for tier in ("base", "recent")
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the current rows of the given partitions, or of all partitions by default."""
        return self._current(self._versions(partitions))

    def lookup(self, keys_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows that match `keys_df` on the partition and `found_by` columns, as of before `batch_id`.

        Only the partitions in `keys_df` are scanned. Stored rows are shuffled only if they match or there are
        too many keys to broadcast. Matching is by hash, so collisions may produce false positives.
        """
        stored_partitions = {*self._base.labels(), *self._recent.labels()}
        if not stored_partitions:
            return create_empty_df(self.spark, self.schema)
        agg_exprs = [
            F.collect_set(partition_label(self.partition_column)),
            F.collect_set(self._bucket()),
            F.count("*"),
        ]
        partitions, buckets, key_count = keys_df.agg(*agg_exprs).first()
        if stored_partitions.isdisjoint(partitions):
            return create_empty_df(self.spark, self.schema)
        bucket_filter = F.expr(f"key_bucket IN ({', '.join(map(str, buckets))})")
        versions_df = self._versions(partitions).filter(
            bucket_filter & (F.col("batch_id") < batch_id)
        )
        key_hashes = KeySet(
            keys_df.select(self._hash().alias("_hash")).distinct(),
            "_hash",
            few=key_count <= MAX_BROADCAST_KEYS,
        )
        return self._current(
            key_hashes.join(versions_df.withColumn("_hash", self._hash()), "left_semi")
        )

    def append(self, changes_df: DataFrame, batch_id: int) -> list[str]:
        """Append a batch's new row versions, one per key, and return the affected partitions.

        Rows with the optional `deleted` column set to true are tombstones. Invalidates DataFrames read earlier.
        """
        deleted = (
            F.coalesce("deleted", F.lit(False))
            if "deleted" in changes_df.columns
            else F.lit(False)
        )
        metadata_columns = {
            "batch_id": F.lit(batch_id).cast("long"),
            "deleted": deleted,
            "key_bucket": self._bucket(),
        }
        partitions = self._recent.append(changes_df.withColumns(metadata_columns))
        self._compact(partitions, batch_id)
        return partitions

    def _compact(self, partitions: Sequence[str], batch_id: int) -> None:
        def merge_versions(versions_df: DataFrame, keep_tombstones: bool) -> DataFrame:
            is_committed = F.col("batch_id") < batch_id
            committed_df = self._latest(versions_df.filter(is_committed)).filter(
                ~F.col("deleted") | F.lit(keep_tombstones)
            )
            return committed_df.unionByName(versions_df.filter(~is_committed))

        def get_file_sizes(tier: PartitionedTable, label: str) -> list[int]:
            return files.list_file_sizes(self.spark, tier.folder_of(label))

        recent_sizes = {
            label: get_file_sizes(self._recent, label) for label in partitions
        }
        to_compact = {
            label
            for label in partitions
            if len(recent_sizes[label]) >= MAX_RECENT_FILES
        }
        to_promote = {
            label
            for label in to_compact
            if sum(recent_sizes[label])
            >= _COMPACTION_RATIO * sum(get_file_sizes(self._base, label))
        }
        self._base.update(
            to_promote,
            lambda base_df: merge_versions(
                base_df.unionByName(self._recent.read(to_promote)),
                keep_tombstones=False,
            ),
        )
        self._recent.update(
            to_compact,
            lambda _: merge_versions(
                self._recent.read(to_compact - to_promote), keep_tombstones=True
            ),
        )

    def recover(self) -> None:
        """Complete an interrupted compaction. Call this at the start of each batch."""
        self._base.recover()
        self._recent.recover()

    def _versions(self, partitions: Collection[str] | None) -> DataFrame:
        return self._base.read(partitions).unionByName(self._recent.read(partitions))

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        values = F.struct(
            *[name for name in versions_df.columns if name not in self._key]
        )
        latest_df = versions_df.groupBy(*self._key).agg(
            F.max_by(values, "batch_id").alias("_latest")
        )
        return latest_df.select(*self._key, "_latest.*")

    def _current(self, versions_df: DataFrame) -> DataFrame:
        return (
            self._latest(versions_df)
            .filter(~F.col("deleted"))
            .select(*self.schema.names)
        )

    def _hash(self) -> Column:
        return F.xxhash64(*self._found_by)

    def _bucket(self) -> Column:
        return F.pmod(self._hash(), _NUM_BUCKETS).cast("int")
