"""A plain partitioned Parquet table that is updated by overwriting whole partitions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally.session import run_concurrently, materialize
from playtally.sources import files

PartitionValues = Collection[date | int | str]

# The directory label Spark uses for a null partition value.
NULL_PARTITION_LABEL = "__HIVE_DEFAULT_PARTITION__"

# Each task sorts its rows before a partitioned write. Compressed input splits of this size sort without spilling.
SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}

_EMPTY_MARKER = "_empty"


def partition_label(column: str) -> Column:
    """Return the partition value as it appears in the partition's directory name."""
    return F.coalesce(F.col(column).cast("string"), F.lit(NULL_PARTITION_LABEL))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with `schema` that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def repartition_for_write(
    rows: DataFrame, partition_by: Sequence[str], small_partitions: bool = False
) -> DataFrame:
    """Shuffle `rows` to colocate the rows of each output partition.

    By default, rebalancing splits a large partition across several tasks and files. With `small_partitions`,
    each partition gets a single file, and the partitions are written in parallel on all cores.
    """
    if small_partitions:
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *partition_by
        )
    return rows.hint("rebalance", *partition_by)


def write_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> list[str]:
    """Overwrite or append to the partitions present in `rows`, and return the top-level partition labels.

    Each task writes one file per partition it has rows for, so call `repartition_for_write` first
    unless the rows are already colocated.
    """
    observation = Observation()
    # Observe after any shuffle: Spark prunes everything upstream of an empty shuffle, including observations.
    observed_df = rows.observe(
        observation, F.collect_set(partition_label(partition_by[0])).alias("labels")
    )
    writer = observed_df.sortWithinPartitions(
        *partition_by, *sort_by
    ).write.partitionBy(*partition_by)
    writer.mode(mode).option("partitionOverwriteMode", "dynamic").parquet(
        path, compression=files.COMPRESSION
    )
    return sorted(observation.get["labels"])


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table partitioned by a date, an integer or a simple string.

    Any Parquet reader can read it, but a read during a write may miss a partition, and a DataFrame
    created before a write must be reloaded afterwards. `nested_by` adds subpartition columns; a write
    then overwrites only the subpartitions it has rows for.

    Set `keeps_layout` to write without a shuffle. This is meant for rows read from the table's own
    partitions, which are already colocated.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_column: str
    small_partitions: bool = False
    sort_by: Sequence[str] = ()
    nested_by: Sequence[str] = ()
    keeps_layout: bool = False

    @property
    def folder_columns(self) -> list[str]:
        """All partition columns, in directory nesting order."""
        return [self.partition_column, *self.nested_by]

    def read(self, partitions: PartitionValues | None = None) -> DataFrame:
        """Read the whole table, or only `partitions`. A table that has not been written yet reads as empty.

        If an update was interrupted after staging, the staged rows are read instead of the affected partitions.
        """
        requested_labels = None if partitions is None else set(map(str, partitions))
        pending_labels = self._swapping()
        if not pending_labels:
            return self._stored(requested_labels)
        requested_labels = (
            {*self.labels(), *pending_labels}
            if requested_labels is None
            else requested_labels
        )
        staged_df = self._saved().filter(
            partition_label(self.partition_column).isin(requested_labels)
        )
        return self._stored(requested_labels.difference(pending_labels)).unionByName(
            staged_df
        )

    def labels(self) -> list[str]:
        """List the partition labels, excluding partitions that were truncated and have received no files since."""
        prefix = f"{self.partition_column}="
        marked_dirs = files.list_subfolders_containing(
            self.spark, self.path, _EMPTY_MARKER
        )
        empty_dirs = {
            name
            for name in marked_dirs
            if len(files.list_file_sizes(self.spark, f"{self.path}/{name}")) == 1
        }
        names = files.children(self.spark, self.path)
        return [
            name.removeprefix(prefix)
            for name in names
            if name.startswith(prefix) and name not in empty_dirs
        ]

    def append(self, rows: DataFrame) -> list[str]:
        """Append `rows` as new files, and return the labels of the partitions written."""
        return self._write(rows, "append")

    def replace(self, rows: DataFrame, partitions: PartitionValues = ()) -> list[str]:
        """Overwrite the partitions present in `rows`, and return their labels.

        Any other partitions listed in `partitions` are truncated. The write is not atomic, so use it only
        for rows that can be recomputed after an interruption.
        """
        written_labels = self._write(rows, "overwrite")
        if unwritten_labels := set(map(str, partitions)).difference(written_labels):
            empty_df = create_empty_df(self.spark, self.schema).drop(
                self.partition_column
            )
            run_concurrently(
                self.spark,
                partial(self._write_empty, empty_df),
                unwritten_labels.intersection(self.labels()),
            )
        return written_labels

    def update(
        self, partitions: PartitionValues, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `transform` to the rows of `partitions`, and overwrite those partitions with the result.

        Spark swaps a partition by deleting the old directory and moving the new one into place. A crash
        between the two steps would lose the only copy of the data, so the new rows are first staged under
        `_pending`, and `recover` completes the swap from there.
        """
        self.recover()
        if not partitions:
            return
        with files.staged(
            transform(self.read(partitions)).select(*self.schema.names),
            f"{self._pending}/rows",
        ):
            self._note_swap(partitions)
            self.recover()

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Upsert `rows` on `key`, which must be non-null and must determine the partition."""
        rows = materialize(rows.select(*self.schema.names))
        partitions = [
            row[0]
            for row in rows.select(partition_label(self.partition_column))
            .distinct()
            .collect()
        ]
        self.update(
            partitions,
            lambda existing_df: existing_df.join(
                rows, list(key), "left_anti"
            ).unionByName(rows),
        )

    def recover(self) -> None:
        """Complete a pending update from its staged rows."""
        if pending_labels := self._swapping():
            self.replace(self._saved(), pending_labels)
            self._note_swap([])

    def folder_of(self, label: str) -> str:
        """Return the directory path of a partition."""
        return f"{self.path}/{self.partition_column}={label}"

    @property
    def _pending(self) -> str:
        return f"{self.path}/_pending"

    def _note_swap(self, partitions: PartitionValues) -> None:
        files.write_json(
            self.spark,
            f"{self._pending}/swap.json",
            {"partitions": sorted(map(str, partitions))},
        )

    def _swapping(self) -> list[str]:
        """Return the labels of the partitions with a pending swap.

        The manifest is only written before or after a swap, so a partially written one means none is in progress.
        """
        return (files.read_json(self.spark, f"{self._pending}/swap.json") or {}).get(
            "partitions", []
        )

    def _saved(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self._pending}/rows")

    def _stored(self, labels: Collection[str] | None) -> DataFrame:
        """Read the requested partitions by path, so that Spark does not list the files of all the others."""
        candidate_paths = (
            [self.path] if labels is None else map(self.folder_of, sorted(labels))
        )
        existing_paths = [
            path for path in candidate_paths if files.exists(self.spark, path)
        ]
        if not existing_paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*existing_paths).select(*self.schema.names)

    def _write(self, rows: DataFrame, mode: str) -> list[str]:
        rows = rows.select(*self.schema.names)
        if not self.keeps_layout:
            rows = repartition_for_write(
                rows, self.folder_columns, self.small_partitions
            )
        return write_partitions(
            rows, self.path, self.folder_columns, self.sort_by, mode
        )

    def _write_empty(self, empty_df: DataFrame, label: str) -> None:
        """Truncate a partition by path, because dynamic partition overwrite skips partitions that get no rows."""
        writer = empty_df.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.parquet(self.folder_of(label))
        files.touch(self.spark, f"{self.folder_of(label)}/{_EMPTY_MARKER}")
