"""Helpers for reading stored statistics, including rows from legacy writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.plans.daily.metrics import METRIC_CODES, METRICS_BY_NAME
from playtally.sources.logs import Source, read_table
from playtally.sources.schemas import ALL, GAME_STAT
from playtally.sources.stats_store import StatsStore


def load_stored_stats(
    spark: SparkSession, source: Source, store_path: str | None
) -> DataFrame:
    """Read the stats store at `store_path`, or the source's `game_stat` table if no path is given."""
    return (
        StatsStore(spark, store_path).read()
        if store_path
        else read_table(spark, source, GAME_STAT)
    )


def fill_null_revenue_location(stats: DataFrame) -> DataFrame:
    """Fill null locations on revenue rows with `ALL`, since legacy writers used null for overall revenue."""
    is_revenue = F.col("type") == METRICS_BY_NAME["daily_revenue"].code
    return stats.withColumn("location", F.coalesce("location", F.when(is_revenue, ALL)))


def filter_overall_stats(stats: DataFrame) -> DataFrame:
    """Keep the rows for the sixteen known metrics, aggregated across all locations and app stores."""
    is_overall = (F.col("location") == ALL) & (F.col("app_store") == ALL)
    return fill_null_revenue_location(stats).filter(
        is_overall & F.col("type").isin(METRIC_CODES)
    )
