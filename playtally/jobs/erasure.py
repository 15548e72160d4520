"""Erase the identifiers of closed accounts from the stored logs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.times import date_of, timestamp_ntz_literal
from playtally.jobs.archive import get_archive_table
from playtally.operators.combine import full_outer_join, union_by_name
from playtally.operators.sieve import split_by_bloom_filter
from playtally.operators.skew import KeySet
from playtally.plans.events import ACCOUNT, get_closure_events, is_latest_event_closure
from playtally.session import run_concurrently, materialize, overriding
from playtally.sources.files import exists
from playtally.sources.logs import (
    LANDED_DATE,
    SourceError,
    conform_to_schema,
    get_partitioned_log,
    filter_by_time_range,
)
from playtally.sources.manifest import Manifest
from playtally.sources.partitioned import (
    SMALL_SPLIT_SETTINGS,
    PartitionedTable,
    repartition_for_write,
    partition_label,
)
from playtally.sources.schemas import LOGS, WITHDRAWAL_LOG, Log
from playtally.validation import require_naive_datetime

GRACE_PERIOD_DAYS = 30

_IDENTIFIER_COLUMNS = ("device_key", "order_key")
_COUNT_COLUMNS = (
    "row_count",
    "erased_rows",
    "erased_accounts",
    "remaining_accounts",
    "remaining_keys",
)


def erase_closed_accounts(
    spark: SparkSession,
    logs_path: str,
    now: datetime,
    waiting_days: int = GRACE_PERIOD_DAYS,
    date_column: str = LANDED_DATE,
    archive_path: str | None = None,
) -> DataFrame:
    """Set the account, device and order keys to null for accounts closed for at least `waiting_days`.

    No rows are deleted, so signup, session and revenue totals are unchanged. `logs_path` holds the logs as
    Parquet partitioned by `date_column`, as written by the landing job. Only affected partitions are rewritten,
    and their previous versions are not retained. Erase the accounts upstream too, or the landing job will
    restore them. `archive_path` is required once any rows have been archived: archived closures count toward
    eligibility, and archived rows are erased as well.

    The withdrawal log determines which accounts are due for erasure, so it is updated last. A rerun after an
    interruption then finds the same accounts and completes, without storing an account list with the logs.

    Returns erased and remaining counts per `log_name` and `log_day`, read back from the files.
    """
    live_tables = {
        log: get_partitioned_log(spark, logs_path, log, date_column)
        for log in LOGS
        if ACCOUNT in log.types
    }
    tables_by_log = {
        log: [*_find_archive_tables(table, log, archive_path), table]
        for log, table in live_tables.items()
    }

    def find_due_accounts(tables: Sequence[PartitionedTable]) -> DataFrame:
        return get_accounts_due_for_erasure(
            conform_to_schema(_union_tables(tables), WITHDRAWAL_LOG), now, waiting_days
        )

    with overriding(spark, SMALL_SPLIT_SETTINGS):
        run_concurrently(
            spark, PartitionedTable.recover, chain(*tables_by_log.values())
        )
        withdrawal_tables = tables_by_log.pop(WITHDRAWAL_LOG)
        due_accounts = KeySet.of(find_due_accounts(withdrawal_tables), ACCOUNT)
        summary_dfs = run_concurrently(
            spark,
            lambda log: _erase_accounts(tables_by_log[log], log, due_accounts),
            tables_by_log,
        )

        # An account must remain due until its last row is erased, so that a rerun can find it.
        # If it is due only because of archived events, erase its live rows first.
        priority_accounts = (
            KeySet.of(
                find_due_accounts(withdrawal_tables).subtract(
                    find_due_accounts(withdrawal_tables[-1:])
                ),
                ACCOUNT,
            )
            if archive_path
            else None
        )
        return union_by_name(
            [
                *summary_dfs,
                _erase_accounts(
                    withdrawal_tables, WITHDRAWAL_LOG, due_accounts, priority_accounts
                ),
            ]
        )


def get_accounts_due_for_erasure(
    withdrawals_df: DataFrame, now: datetime, waiting_days: int = GRACE_PERIOD_DAYS
) -> DataFrame:
    """Return accounts whose latest event before `now` is a closure at least `waiting_days` * 24 hours old.

    A cancellation with the same timestamp overrides the closure. Later gameplay activity does not.
    """
    if waiting_days < 0:
        raise ValueError(f"waiting_days must not be negative, got {waiting_days}")
    events_df = get_closure_events(
        filter_by_time_range(
            withdrawals_df, WITHDRAWAL_LOG, None, require_naive_datetime(now, "now")
        )
    )
    is_past_grace_period = F.max("log_time") <= timestamp_ntz_literal(
        now - timedelta(days=waiting_days)
    )
    return (
        events_df.groupBy(ACCOUNT)
        .agg((is_latest_event_closure() & is_past_grace_period).alias("is_due"))
        .filter("is_due")
        .select(ACCOUNT)
    )


def _find_archive_tables(
    live_table: PartitionedTable, log: Log, archive_path: str | None
) -> list[PartitionedTable]:
    """Return a list containing the log's archive table, or an empty list if it has none.

    Raises SourceError if rows were archived but the archive is not found, because skipping it would silently
    leave identifiers behind.
    """
    if archive_path and exists(live_table.spark, f"{archive_path}/{log.name}"):
        return [get_archive_table(live_table, f"{archive_path}/{log.name}")]
    if Manifest.read(live_table.spark, live_table.path).archived_rows:
        raise SourceError(
            f"rows of {log.name} were archived; give the archive_path that holds them"
        )
    return []


def _union_tables(tables: Sequence[PartitionedTable]) -> DataFrame:
    return union_by_name(table.read() for table in tables)


def _get_identifier_columns(table: PartitionedTable) -> list[str]:
    return [name for name in table.schema.names if name.lower() in _IDENTIFIER_COLUMNS]


def _erase_accounts(
    tables: Sequence[PartitionedTable],
    log: Log,
    due_accounts: KeySet,
    priority_accounts: KeySet | None = None,
) -> DataFrame:
    """Erase `due_accounts` from each of a log's `tables` in order, and return daily counts.

    The live table must be last. Any `priority_accounts` are erased from it before the other tables are updated.
    """
    live_table = tables[-1]
    log_day = F.coalesce(date_of(log.time).cast("string"), F.lit("untimed")).alias(
        "log_day"
    )
    candidates_df = (
        _union_tables(tables)
        if due_accounts.few
        else split_by_bloom_filter(_union_tables(tables), due_accounts.keys, ACCOUNT)[0]
    )
    erased_counts_df = materialize(
        due_accounts.join(candidates_df, "left_semi")
        .groupBy(log_day)
        .agg(
            F.count("*").alias("erased_rows"),
            F.count_distinct(ACCOUNT).alias("erased_accounts"),
            F.collect_set(partition_label(live_table.partition_column)).alias(
                "partitions"
            ),
        )
    )

    affected_partitions = {
        partition for row in erased_counts_df.collect() for partition in row.partitions
    }
    if priority_accounts:
        _anonymise_partitions(live_table, affected_partitions, priority_accounts)
    for table in tables:
        _anonymise_partitions(table, affected_partitions, due_accounts)

    grouped_by_day = _union_tables(tables).groupBy(log_day)
    remaining_counts_df = grouped_by_day.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(ACCOUNT).alias("remaining_accounts"),
        F.count(F.coalesce(*_get_identifier_columns(live_table), F.lit(None))).alias(
            "remaining_keys"
        ),
    )
    counts_df = full_outer_join(
        [erased_counts_df, remaining_counts_df], "log_day"
    ).fillna(0)
    return counts_df.select(
        F.lit(log.name).alias("log_name"), "log_day", *_COUNT_COLUMNS
    )


def _anonymise_partitions(
    table: PartitionedTable, partitions: set[str], accounts: KeySet
) -> None:
    """Set the identifiers of `accounts` to null in the given partitions.

    Avoids a shuffle if `accounts` is small enough to broadcast. Otherwise only rows that pass a Bloom filter
    are shuffled.
    """
    nullified_columns = {
        name: _nullify_if_member(name)
        for name in (ACCOUNT, *_get_identifier_columns(table))
    }

    def anonymise(df: DataFrame) -> DataFrame:
        return (
            accounts.join(df, "left").withColumns(nullified_columns).drop(KeySet.MEMBER)
        )

    def anonymise_with_bloom_filter(df: DataFrame) -> DataFrame:
        candidates_df, unmatched_df = split_by_bloom_filter(df, accounts.keys, ACCOUNT)
        return unmatched_df.unionByName(
            repartition_for_write(anonymise(candidates_df), table.folder_columns)
        )

    table.update(
        partitions.intersection(table.labels()),
        anonymise if accounts.few else anonymise_with_bloom_filter,
    )


def _nullify_if_member(column_name: str) -> Column:
    return F.when(F.col(KeySet.MEMBER).isNull(), F.col(column_name))
