"""Base classes for live tables, including the two common write strategies: partition overwrite and versioned append."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playtally.operators.calendar import DATE
from playtally.session import run_concurrently, overriding
from playtally.sources import files
from playtally.sources.logs import Source, stream_log
from playtally.sources.partitioned import PartitionedTable
from playtally.sources.schemas import Log
from playtally.streaming.versioned import VersionedTable

FILES_PER_BATCH = 1000

# Increment whenever the storage layout of output or state tables changes, so that older checkpoints are rejected.
_LAYOUT_VERSION = 2

# Even a small batch creates files for many dates, so its writes should not be coalesced into one task.
_STREAM_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


class LiveTable(ABC):
    """A Parquet table at `path` that is maintained by a streaming query.

    `checkpoint_path` stores the source offsets and any other stream state. It belongs to this table
    alone: to start over, use new values for both paths. After an interruption Spark replays the
    unfinished batch, so `write_batch` must be idempotent.

    The attributes listed in `fixed_options` affect the stored data, so the stream fails to resume if they change.
    """

    logs: ClassVar[tuple[Log, ...]]
    schema: ClassVar[str]
    partition_column: ClassVar[str] = DATE
    internal_columns: ClassVar[tuple[str, ...]] = ()
    output_mode: ClassVar[str] = "append"
    fixed_options: ClassVar[tuple[str, ...]] = ()

    def __init__(self, spark: SparkSession, path: str, checkpoint_path: str):
        self.spark = spark
        self.path = path
        self.checkpoint_path = checkpoint_path

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the output stream from the input streams, one per entry in `logs`."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the transformed stream to the table."""

    def start(
        self,
        source: Source,
        trigger_interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query.

        A batch runs every `trigger_interval`, such as "5 minutes". Without one, the query processes all available
        data and stops. `settings` apply only to this query, which clones the session when it starts.
        """
        streams = run_concurrently(
            self.spark,
            lambda log: stream_log(self.spark, source, log, files_per_batch),
            self.logs,
        )
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        self._claim_checkpoint()
        with overriding(self.spark, {**_STREAM_SETTINGS, **(settings or {})}):
            return writer.option(
                "checkpointLocation", f"{self.checkpoint_path}/stream"
            ).start()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the table."""

    def ledger(
        self,
        name: str,
        template_df: DataFrame,
        key: Sequence[str],
        found_by: Sequence[str] | None = None,
        by: str = DATE,
    ) -> VersionedTable:
        """Open a state table in the checkpoint directory, with the schema of `template_df`.

        Without a watermark, Spark's state store would retain every event indefinitely. In a state table,
        dates that a batch does not touch add no processing cost.
        """
        state_table = VersionedTable(
            template_df.sparkSession,
            f"{self.checkpoint_path}/{name}",
            template_df.schema,
            by,
            key,
            found_by,
        )
        state_table.recover()
        return state_table

    def _claim_checkpoint(self) -> None:
        """Record the table class and fixed options in a new checkpoint, or validate them against an existing one."""
        owner_dir = f"{self.checkpoint_path}/owner"
        owner = ",".join(
            [
                type(self).__name__,
                *[f"{name}={getattr(self, name)}" for name in self.fixed_options],
            ]
        )
        owner += f",layout={_LAYOUT_VERSION}"
        for existing_owner in files.children(self.spark, owner_dir):
            if existing_owner != owner:
                raise ValueError(
                    f"the checkpoint at {self.checkpoint_path} belongs to {existing_owner}, not to {owner}"
                )
        files.touch(self.spark, f"{owner_dir}/{owner}")


class OverwriteLiveTable(LiveTable):
    """A live table with small partitions that each batch overwrites as needed. Any Parquet reader can read it."""

    @cached_property
    def table(self) -> PartitionedTable:
        schema = StructType.fromDDL(self.schema)
        return PartitionedTable(
            self.spark, self.path, schema, self.partition_column, small_partitions=True
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(*self.internal_columns)


class KeyedLiveTable(LiveTable):
    """A live table that grows with the number of accounts, so each batch appends only the changed rows.

    It is stored as a `VersionedTable`, so a plain Parquet reader also sees earlier versions of each row.
    """

    key: ClassVar[tuple[str, ...]]
    found_by: ClassVar[tuple[str, ...] | None] = None

    def table(self, spark: SparkSession) -> VersionedTable:
        schema = StructType.fromDDL(self.schema)
        return VersionedTable(
            spark, self.path, schema, self.partition_column, self.key, self.found_by
        )

    @abstractmethod
    def changes(
        self, batch_df: DataFrame, batch_id: int, table: VersionedTable
    ) -> DataFrame:
        """Return the new versions of the rows changed by a batch."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.table(batch_df.sparkSession)
        table.recover()
        table.append(self.changes(batch_df, batch_id, table), batch_id)

    def read(self) -> DataFrame:
        return self.table(self.spark).read().drop(*self.internal_columns)
