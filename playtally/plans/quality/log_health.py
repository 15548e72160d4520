"""Volume, data quality and late-arrival reports for the eight logs. Each report reads every log once."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.functions.aggregates import total
from playtally.functions.times import date_of, is_midnight
from playtally.operators.calendar import DATE
from playtally.operators.combine import union_by_name
from playtally.plans.events import ACCOUNT, get_timed_events
from playtally.sources.logs import Source, read_logs
from playtally.sources.schemas import CANCELLATION, CLOSURE, LOGS, SIGNUP_LOG, Log

# Predicates that flag invalid values, keyed by column name.
_INVALID_VALUE_RULES = {
    "device_key": lambda key: key.isNull() | (key == ""),
    "login_date": lambda timestamp: ~is_midnight(timestamp),
    "real_price": lambda price: price.isNull() | (price < 0),
    "play_time_sec": lambda duration: duration.isNull() | (duration < 0),
    "ccu_count": lambda user_count: user_count.isNull() | (user_count < 0),
    "log_type": lambda code: code.isNull() | ~code.isin(CLOSURE, CANCELLATION),
}

# The logs to which each check applies.
_LOGS_BY_CHECK = {
    "null_time": LOGS,
    "time_after_load": LOGS,
    "repeated": LOGS,
    "null_account": [log for log in LOGS if ACCOUNT in log.types],
    "unknown_account": [
        log for log in LOGS if ACCOUNT in log.types and log is not SIGNUP_LOG
    ],
    "bad_value": [
        log for log in LOGS if _INVALID_VALUE_RULES.keys() & log.types.keys()
    ],
}


def log_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count, null timestamp count and time range of each log, including empty logs."""
    return union_by_name(
        df.agg(
            F.lit(log.name).alias("log_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(log.time).isNull()).alias("untimed_rows"),
            F.min(log.time).alias("first_time"),
            F.max(log.time).alias("last_time"),
        )
        for log, df in read_logs(spark, source).items()
    )


def log_lateness(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per log and date, the late-arriving rows that a run at 00:00 or 06:00 the next day would miss.

    `settled_time` is the date's latest load time. Use it to choose the run hour and the lookback
    window for reprocessing.
    """
    load_times = union_by_name(
        get_timed_events(df, log.time).select(
            F.lit(log.name).alias("log_name"), DATE, "load_time"
        )
        for log, df in read_logs(spark, source).items()
    )
    hours_past_day_end = (F.datediff(date_of("load_time"), DATE) - 1) * 24 + F.hour(
        "load_time"
    )
    return (
        load_times.filter(F.col("load_time").isNotNull())
        .withColumn("hours_late", hours_past_day_end)
        .groupBy("log_name", DATE)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("hours_late") >= 0).alias("missed_at_midnight"),
            F.count_if(F.col("hours_late") >= 6).alias("missed_at_six"),
            F.max("load_time").alias("settled_time"),
        )
    )


def log_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count failed rows per log and data quality check. A row may fail several checks.

    The checks are `null_time`, `time_after_load`, `repeated` (duplicate rows, ignoring load
    time), `null_account`, `unknown_account` (no matching signup row) and `bad_value`.
    """
    logs = read_logs(spark, source)
    account_defects = union_by_name(
        _count_defects_per_account(df, log) for log, df in logs.items()
    )
    has_signup = F.bool_or(F.col("log_name") == SIGNUP_LOG.name).over(
        Window.partitionBy(ACCOUNT)
    )
    check_counts = account_defects.withColumns(
        {
            "null_account": F.when(F.col(ACCOUNT).isNull(), F.col("total_rows")),
            "unknown_account": F.when(
                F.col(ACCOUNT).isNotNull() & ~has_signup, F.col("total_rows")
            ),
        }
    )
    log_names = spark.range(1, numPartitions=1).select(
        F.explode(F.lit([log.name for log in LOGS])).alias("log_name")
    )
    counts_by_log = (
        union_by_name([check_counts, log_names])
        .groupBy("log_name")
        .agg(*[total(name).alias(name) for name in (*_LOGS_BY_CHECK, "total_rows")])
    )
    results = counts_by_log.unpivot(
        ["log_name", "total_rows"], list(_LOGS_BY_CHECK), "check_name", "failed_rows"
    )
    applicable_checks = [
        f"{log.name}.{check}"
        for check, target_logs in _LOGS_BY_CHECK.items()
        for log in target_logs
    ]
    return results.filter(
        F.concat_ws(".", "log_name", "check_name").isin(applicable_checks)
    ).select("log_name", "check_name", "failed_rows", "total_rows")


def _count_defects_per_account(df: DataFrame, log: Log) -> DataFrame:
    """Aggregate a log's defect counts to one row per account, so hot accounts do not skew the signup lookup."""
    distinct_rows = df.groupBy(
        *[name for name in df.columns if name != "load_time"]
    ).agg(
        F.count("*").alias("copies"),
        F.count_if(F.col(log.time) > F.col("load_time")).alias("early_copies"),
    )
    has_invalid_value = reduce(
        or_,
        [
            rule(F.col(name))
            for name, rule in _INVALID_VALUE_RULES.items()
            if name in log.types
        ],
        F.lit(False),
    )
    account_col = F.col(ACCOUNT) if ACCOUNT in log.types else F.lit(None).cast("long")
    return distinct_rows.groupBy(account_col.alias(ACCOUNT)).agg(
        F.lit(log.name).alias("log_name"),
        F.sum("copies").alias("total_rows"),
        F.sum(F.when(F.col(log.time).isNull(), F.col("copies"))).alias("null_time"),
        F.sum("early_copies").alias("time_after_load"),
        F.sum(F.col("copies") - 1).alias("repeated"),
        F.sum(F.when(has_invalid_value, F.col("copies"))).alias("bad_value"),
    )
