"""Reconciliation checks for login sources, purchase orders and stored statistics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally import defaults
from playtally.functions.columns import or_zero
from playtally.operators.calendar import DATE
from playtally.plans.daily.metrics import METRICS
from playtally.plans.daily.report import backfill_report
from playtally.plans.events import ACCOUNT, get_account_events, get_account_snapshot
from playtally.plans.stored import filter_overall_stats, load_stored_stats
from playtally.sources.logs import Source, read_table, read_tables
from playtally.sources.schemas import (
    LOGIN_LOG,
    LOGIN_SNAPSHOT,
    PURCHASE_LOG,
    STAT_VALUE_COLUMNS,
)


def snapshot_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per date, the accounts found only in the login snapshot, only in the login log, or in both.

    Sessions per user is a ratio of these two sources, so it drifts when they disagree.
    """
    snapshot, logins = read_tables(spark, source, [LOGIN_SNAPSHOT, LOGIN_LOG]).values()
    snapshot_accounts = get_account_snapshot(snapshot).select(
        DATE, ACCOUNT, F.lit(True).alias("listed")
    )
    login_accounts = get_account_events(logins).select(
        DATE, ACCOUNT, F.lit(False).alias("listed")
    )
    source_flags = (
        snapshot_accounts.unionByName(login_accounts)
        .groupBy(DATE, ACCOUNT)
        .agg(
            F.bool_or("listed").alias("in_snapshot"),
            F.bool_or(~F.col("listed")).alias("in_log"),
        )
    )
    return source_flags.groupBy(DATE).agg(
        F.count_if(F.col("in_snapshot") & F.col("in_log")).alias("in_both"),
        F.count_if(~F.col("in_log")).alias("snapshot_only"),
        F.count_if(~F.col("in_snapshot")).alias("login_only"),
    )


def repeated_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Find app store orders logged more than once, with the `excess_revenue` from their duplicate rows.

    The earliest row (null timestamps last) is treated as the original, with ties broken by highest price.
    """
    purchases = read_table(spark, source, PURCHASE_LOG).filter(F.col("order_key") != "")
    price = F.zeroifnull("real_price")
    sort_key = F.struct(F.col("log_time").isNull(), "log_time", -price)
    orders = purchases.groupBy("order_key").agg(
        F.count("*").alias("row_count"),
        F.count_distinct(ACCOUNT).alias("accounts"),
        F.min("log_time").alias("first_time"),
        F.max("log_time").alias("last_time"),
        (F.sum(price) - F.min_by(price, sort_key)).cast("long").alias("excess_revenue"),
    )
    return orders.filter(F.col("row_count") > 1)


def audit_stored_stats(
    spark: SparkSession,
    source: Source,
    first_day: date = defaults.FIRST_DAY,
    last_day: date = defaults.LAST_DAY,
    store_path: str | None = None,
) -> DataFrame:
    """Compare the overall stats in `store_path` or the source's `game_stat` with values recomputed from the logs.

    Each date and type gets a status of 'missing', 'repeated', 'equal' or 'differs'. When exactly one
    numeric value is stored, `difference` is the stored value minus the recomputed value.
    """
    value_struct = F.struct(*STAT_VALUE_COLUMNS)
    expected_stats = backfill_report(spark, source, first_day, last_day).select(
        DATE, "type", value_struct.alias("expected")
    )
    stored_stats = (
        filter_overall_stats(load_stored_stats(spark, source, store_path))
        .filter(F.col(DATE).between(first_day, last_day))
        .groupBy(DATE, "type")
        .agg(F.count("*").alias("stored_rows"), F.max(value_struct).alias("stored"))
    )
    stored_row_count = or_zero("stored_rows")
    status = (
        F.when(stored_row_count == 0, "missing")
        .when(stored_row_count > 1, "repeated")
        .when(F.col("stored") == F.col("expected"), "equal")
        .otherwise("differs")
    )
    differences = [
        F.when(
            (stored_row_count == 1)
            & F.col("type").isin(
                [metric.code for metric in METRICS if metric.slot == value_col]
            ),
            F.col("stored")[value_col] - F.col("expected")[value_col],
        )
        for value_col in ("value_int", "value_bigint")
    ]
    return expected_stats.join(stored_stats, [DATE, "type"], "left").select(
        DATE,
        "type",
        stored_row_count.alias("stored_rows"),
        status.alias("status"),
        F.coalesce(*differences).alias("difference"),
    )
