"""Forecast hourly concurrent users (CCU) for the next week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally import defaults
from playtally.dates import start_of_day
from playtally.functions.ratios import safe_divide
from playtally.functions.times import (
    SECONDS_PER_HOUR,
    date_of,
    hour_start,
    seconds_interval,
    timestamp_ntz_literal,
)
from playtally.operators.calendar import date_window
from playtally.operators.combine import full_outer_join
from playtally.plans.events import get_valid_ccu_samples
from playtally.sources.logs import Source, read_table, filter_by_time_range
from playtally.sources.schemas import CCU_LOG
from playtally.validation import require_date, require_positive

LEVEL_DAYS = 14


def ccu_forecast(
    spark: SparkSession,
    source: Source,
    cutoff: date = defaults.FORECAST_DAY,
    hours: int = 7 * 24,
) -> DataFrame:
    """Return an hourly forecast for `hours` hours from `cutoff`, with the actual mean CCU where available.

    The model is multiplicative, with three factors: hour-of-day seasonality, day-of-week seasonality and the
    level of the last two weeks. Each is the median residual ratio after applying the previous factors, which
    makes it robust to outages and launch days. It is fitted only on samples before `cutoff`, aggregated by hour.
    """
    require_positive(hours, "hours")
    start = start_of_day(require_date(cutoff, "cutoff"))
    samples_df = filter_by_time_range(
        read_table(spark, source, CCU_LOG),
        CCU_LOG,
        None,
        start + timedelta(hours=hours),
    )
    actuals_df = (
        get_valid_ccu_samples(samples_df)
        .groupBy(hour_start("ccu_time").alias("hour_start"))
        .agg(F.avg("ccu_count").alias("actual_ccu"))
    )
    offsets_df = spark.range(
        0, hours * SECONDS_PER_HOUR, SECONDS_PER_HOUR, numPartitions=1
    )
    horizon_df = offsets_df.select(
        (timestamp_ntz_literal(start) + seconds_interval("id")).alias("hour_start")
    )

    hour = F.col("hour_start")
    is_in_horizon = hour >= timestamp_ntz_literal(start)
    is_recent = hour >= timestamp_ntz_literal(start - timedelta(days=LEVEL_DAYS))
    unbounded_window = date_window(order=hour).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fitted_df = (
        full_outer_join([actuals_df, horizon_df], "hour_start")
        .withColumn("known", F.when(~is_in_horizon, F.col("actual_ccu")))
        .withColumn("forecast_ccu", F.zeroifnull(F.avg("known").over(unbounded_window)))
    )
    for group_key in (F.hour(hour), F.weekday(date_of(hour)), is_recent):
        fitted_df = fitted_df.withColumn(
            "forecast_ccu", F.col("forecast_ccu") * _correction_factor(group_key)
        )
    return fitted_df.filter(is_in_horizon).select(
        "hour_start", "forecast_ccu", "actual_ccu"
    )


def _correction_factor(group_key: Column) -> Column:
    """Return the median ratio of observed to fitted CCU per `group_key`, or 1 if the group has no observations."""
    return F.coalesce(
        F.median(safe_divide("known", "forecast_ccu")).over(
            Window.partitionBy(group_key)
        ),
        F.lit(1.0),
    )
