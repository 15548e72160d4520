"""Replay stored logs through a live table, to test a stream or validate it against historical data.

Rows are replayed unchanged, in load order. The stream stops after each input batch and resumes from
its checkpoint for the next. All output goes to new directories under the cluster's shared directory,
and only the final table is retained.

A replay copies the logs. To build a table from existing log directories, start the live table
directly on those directories instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally import defaults
from playtally.functions.times import timestamp_ntz_literal
from playtally.operators.combine import union_by_name
from playtally.session import run_concurrently, scratch_path, get_checkpoint_dir
from playtally.sources.files import working_folder
from playtally.sources.logs import Source, read_tables
from playtally.sources.schemas import Log
from playtally.streaming.closures import WithdrawalState
from playtally.streaming.concurrency import CcuWindows
from playtally.streaming.daily_stats import DailyStats
from playtally.streaming.live import LiveTable
from playtally.streaming.logins import AccountDays, LoginVisits
from playtally.streaming.purchases import EarlyPurchases, HourlyRevenue
from playtally.validation import require_positive

DEFAULT_BATCH_COUNT = 3


def replay(
    spark: SparkSession,
    source: Source,
    table_factory: Callable[[SparkSession, str, str], LiveTable],
    deliveries: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Stream the `source` logs into a new live table in `deliveries` roughly equal batches and return its rows."""
    require_positive(deliveries, "deliveries")
    with working_folder(spark, get_checkpoint_dir(spark)) as work_dir:
        live_table = table_factory(
            spark, scratch_path(spark, "replayed"), f"{work_dir}/checkpoint"
        )
        logs = read_tables(spark, source, live_table.logs)
        input_dirs = {log.name: f"{work_dir}/inbox/{log.name}" for log in logs}
        for batch_filter in _build_batch_filters(logs.values(), deliveries):
            run_concurrently(
                spark, partial(_write_input_batch, logs, batch_filter, input_dirs), logs
            )
            live_table.start(
                input_dirs, settings=_state_settings(live_table)
            ).awaitTermination()
    return live_table.read()


def _state_settings(live_table: LiveTable) -> dict[str, str]:
    """Use one state partition per core, since each is committed in every batch and Spark cannot coalesce them."""
    if live_table.output_mode == "append":
        return {}
    return {
        "spark.sql.shuffle.partitions": str(
            live_table.spark.sparkContext.defaultParallelism
        )
    }


def _build_batch_filters(logs: Iterable[DataFrame], num_batches: int) -> list[Column]:
    """Build `load_time` filters that assign each row to exactly one batch. Nulls go in the first batch."""
    load_time = F.col("load_time")
    quantiles = [i / num_batches for i in range(num_batches)]
    boundaries = (
        union_by_name(df.select(load_time) for df in logs)
        .agg(F.percentile_approx(load_time, quantiles, 100))
        .first()[0]
        or []
    )
    start_filters = [
        load_time.isNotNull() & (load_time >= timestamp_ntz_literal(start))
        for start in boundaries[1:]
    ]
    return [
        lower & ~upper
        for lower, upper in zip(
            [F.lit(True), *start_filters], [*start_filters, F.lit(False)]
        )
    ]


def _write_input_batch(
    logs: Mapping[Log, DataFrame], is_due: Column, inbox: Mapping[str, str], log: Log
) -> None:
    logs[log].filter(is_due).write.mode("append").parquet(inbox[log.name])


def stream_daily_stats(
    spark: SparkSession,
    source: Source,
    first_day: date = defaults.FIRST_DAY,
    last_day: date = defaults.LAST_DAY,
) -> DataFrame:
    """Replay all eight logs and return the daily statistics for the date range, without `refresh_time`."""
    return replay(
        spark, source, partial(DailyStats, first_day=first_day, last_day=last_day)
    ).drop("refresh_time")


def stream_account_days(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the login log and return distinct logins per account and date."""
    return replay(spark, source, AccountDays)


def stream_login_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the login log and return each account's visits."""
    return replay(spark, source, LoginVisits)


def stream_hourly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the purchase log and return distinct purchases, payers and revenue per hour."""
    return replay(spark, source, HourlyRevenue)


def stream_early_purchases(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the signup and purchase logs and return the signups with a purchase within 24 hours."""
    return replay(spark, source, EarlyPurchases)


def stream_ccu_windows(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the concurrency log and return concurrent users per one-hour sliding window."""
    return replay(spark, source, CcuWindows)


def stream_withdrawal_state(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the withdrawal log and return whether each account is closed or open."""
    return replay(spark, source, WithdrawalState)
