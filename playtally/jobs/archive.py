"""Archive log rows that are past their retention period."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally.dates import ONE_DAY
from playtally.operators.combine import full_outer_join, union_by_name
from playtally.plans.daily.series import total_users
from playtally.session import run_concurrently, overriding
from playtally.sources.logs import (
    LANDED_DATE,
    with_default_date_column,
    get_partitioned_log,
)
from playtally.sources.manifest import Manifest
from playtally.sources.partitioned import (
    SMALL_SPLIT_SETTINGS,
    PartitionedTable,
    create_empty_df,
    write_partitions,
)
from playtally.sources.schemas import LOGS, SIGNUP_LOG, Log
from playtally.validation import require_positive, require_naive_datetime

RETENTION_DAYS = 30

_MOVE_COLUMN = "move"


def archive_old_logs(
    spark: SparkSession,
    logs_path: str,
    archive_path: str,
    now: datetime,
    retention_days: int = RETENTION_DAYS,
    date_column: str = LANDED_DATE,
) -> list[date]:
    """Archive rows dated more than `retention_days` before the date of `now`, and return the archived dates.

    `logs_path` holds the logs as Parquet partitioned by `date_column`, as written by the landing job. Only
    expired partitions are read. All columns and duplicate rows are preserved, and rows with a null timestamp
    are not archived. Each log's manifest tracks the archived row count, so total users stays correct for all
    retained dates without reading the archive.

    Each move copies rows to `<archive_path>/<log>/<date partition>/move=<number>`, commits the move to the
    manifest, and then deletes the rows from the live partitions. If the job is interrupted at any point,
    readers still see each row exactly once and the next run completes the move. No other job may write to
    the expired partitions until then.
    """
    if logs_path.rstrip("/") == archive_path.rstrip("/"):
        raise ValueError("the archive cannot be the folder of the live logs")
    cutoff = require_naive_datetime(now, "now").date() - timedelta(
        days=require_positive(retention_days, "retention_days")
    )
    live_tables = {
        log.name: get_partitioned_log(spark, logs_path, log, date_column)
        for log in LOGS
    }
    with overriding(spark, SMALL_SPLIT_SETTINGS):
        archived_partitions = run_concurrently(
            spark,
            lambda name: _move_to_archive(
                live_tables[name], f"{archive_path}/{name}", cutoff.isoformat()
            ),
            live_tables,
        )
    return sorted(
        {
            date.fromisoformat(partition)
            for partitions in archived_partitions
            for partition in partitions
        }
    )


def archive_summary(
    spark: SparkSession,
    logs_path: str,
    archive_path: str,
    now: datetime,
    date_column: str = LANDED_DATE,
) -> DataFrame:
    """Return each log's live and archived row counts, earliest live timestamp and latest archived timestamp.

    Values are read from the live and archive tables. The signup log's row also includes the `total_users`
    that a run at `now` would report from the live logs alone.
    """

    def summarise_log(log: Log) -> DataFrame:
        live_table = get_partitioned_log(spark, logs_path, log, date_column)
        log_name = F.lit(log.name).alias("log_name")
        archived_df = get_archive_table(live_table, f"{archive_path}/{log.name}").read()
        return union_by_name(
            [
                live_table.read().agg(
                    log_name,
                    F.count("*").alias("live_rows"),
                    F.min(log.time).alias("first_live_time"),
                ),
                archived_df.agg(
                    log_name,
                    F.count("*").alias("archived_rows"),
                    F.max(log.time).alias("last_archived_time"),
                ),
            ]
        )

    total_users_df = total_users(
        spark, with_default_date_column(logs_path, date_column), now
    )
    summary_dfs = [
        *run_concurrently(spark, summarise_log, LOGS),
        total_users_df.withColumn("log_name", F.lit(SIGNUP_LOG.name)),
    ]
    return full_outer_join(summary_dfs, "log_name").select(
        "log_name",
        "live_rows",
        "archived_rows",
        "first_live_time",
        "last_archived_time",
        "total_users",
    )


def get_archive_table(live_table: PartitionedTable, path: str) -> PartitionedTable:
    """Return the archive table at `path` for `live_table`, subpartitioned by `move` number."""
    return replace(
        live_table,
        path=path,
        schema=StructType([*live_table.schema]).add(_MOVE_COLUMN, "integer"),
        nested_by=[_MOVE_COLUMN],
    )


def _move_to_archive(
    live_table: PartitionedTable, archive_path: str, cutoff: str
) -> list[str]:
    """Archive the partitions before `cutoff` and return their partition values.

    Partitions for null timestamps sort lexicographically after every date, so they never expire.
    """
    live_table.recover()
    get_archive_table(live_table, archive_path).recover()
    manifest = _drop_archived_partitions(
        live_table, Manifest.read(live_table.spark, live_table.path)
    )
    expired_partitions = [
        partition
        for partition in live_table.labels()
        if partition < cutoff or partition in manifest.copying
    ]
    if expired_partitions:
        manifest = manifest.amend(
            live_table.spark, live_table.path, copying=expired_partitions
        )
        expired_df = live_table.read(expired_partitions)
        move_id = manifest.moves + 1
        write_partitions(
            expired_df.withColumn(_MOVE_COLUMN, F.lit(move_id)),
            archive_path,
            [live_table.partition_column, _MOVE_COLUMN],
        )
        exclusive_end = (
            date.fromisoformat(max(expired_partitions)) + ONE_DAY
        ).isoformat()
        manifest_updates = {
            "archived_rows": manifest.archived_rows + expired_df.count(),
            "archived_before": max(
                cutoff, exclusive_end, manifest.archived_before or cutoff
            ),
        }
        _drop_archived_partitions(
            live_table,
            manifest.amend(
                live_table.spark,
                live_table.path,
                moves=move_id,
                copying=(),
                moving=expired_partitions,
                **manifest_updates,
            ),
        )
    return expired_partitions


def _drop_archived_partitions(
    live_table: PartitionedTable, manifest: Manifest
) -> Manifest:
    if not manifest.moving:
        return manifest
    live_table.replace(
        create_empty_df(live_table.spark, live_table.schema), manifest.moving
    )
    return manifest.amend(live_table.spark, live_table.path, moving=())
