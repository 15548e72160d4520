"""Log cleaning, and the daily metrics report computed from the cleaned logs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.models.suspicion import suspicious_accounts
from playtally.operators.skew import MAX_BROADCAST_KEYS, KeySet
from playtally.plans.daily.measures import (
    group_measures_by_log,
    aggregate_measures_by_date,
)
from playtally.plans.daily.metrics import METRICS, get_required_measures, to_long_form
from playtally.plans.daily.report import DateRange
from playtally.plans.events import ACCOUNT, is_plausible_session, is_successful_probe
from playtally.sources.logs import Source, read_logs
from playtally.sources.schemas import CCU_LOG, LOGOUT_LOG, PURCHASE_LOG, Log

_VALID_ROW_FILTERS = {LOGOUT_LOG: is_plausible_session, CCU_LOG: is_successful_probe}


def cleaned_report(
    spark: SparkSession,
    source: Source,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Compute the sixteen daily metrics, excluding suspicious accounts and invalid rows.

    The official report uses the raw logs. This one filters out suspicious accounts, redelivered rows,
    duplicate orders, implausible session lengths and failed concurrency probes. Concurrency samples have
    no account column, so they still include all accounts. The date range spans the remaining rows,
    unless `first_day` or `last_day` is given.
    """
    date_range = DateRange(first_day, last_day)
    logs = read_logs(spark, source)
    logs[PURCHASE_LOG] = deduplicate_orders(logs[PURCHASE_LOG])
    cleaned_logs = clean_logs(
        date_range.needed_rows(logs),
        suspicious_accounts(spark, source).filter("is_suspicious"),
    )
    daily_measures = [
        aggregate_measures_by_date(cleaned_logs[log], measures)
        for log, measures in group_measures_by_log(
            get_required_measures(METRICS)
        ).items()
    ]
    return to_long_form(date_range.derive(daily_measures, METRICS))


def deduplicate_orders(purchases: DataFrame) -> DataFrame:
    """Deduplicate purchases by order key, keeping all rows with a null or empty key.

    The earliest row is kept (null times last). Ties are broken by highest price, then lowest account ID.
    """
    has_key = F.coalesce(F.col("order_key") != "", F.lit(False))
    sort_key = F.struct(
        F.col("log_time").isNull(), "log_time", -F.zeroifnull("real_price"), ACCOUNT
    )
    deduplicated = (
        purchases.filter(has_key)
        .groupBy("order_key")
        .agg(F.min_by(F.struct("*"), sort_key).alias("row"))
    )
    return purchases.filter(~has_key).unionByName(deduplicated.select("row.*"))


def clean_logs(
    logs: Mapping[Log, DataFrame],
    excluded_accounts: DataFrame,
    max_broadcast_accounts: int = MAX_BROADCAST_KEYS,
) -> dict[Log, DataFrame]:
    """Drop `load_time` from each log, filter out invalid rows and `excluded_accounts`, and deduplicate."""
    excluded_keys = KeySet.of(excluded_accounts, ACCOUNT, max_broadcast_accounts)

    def clean_log(df: DataFrame, log: Log) -> DataFrame:
        df = df.drop("load_time")
        if log in _VALID_ROW_FILTERS:
            df = df.filter(_VALID_ROW_FILTERS[log]())
        return (
            excluded_keys.join(df, "left_anti") if ACCOUNT in log.types else df
        ).distinct()

    return {log: clean_log(df, log) for log, df in logs.items()}
