"""The statistics table pivoted to wide format, with one column per metric."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.operators.calendar import DATE
from playtally.plans.daily.metrics import METRIC_CODES, METRICS, Metric
from playtally.plans.stored import load_stored_stats, fill_null_revenue_location
from playtally.sources.logs import Source
from playtally.sources.stats_store import has_null_key


def stats_wide(
    spark: SparkSession, source: Source, store_path: str | None = None
) -> DataFrame:
    """Pivot a statistics store, or the source's `game_stat` table, to one row per date, location and app store.

    Duplicates are resolved by the latest refresh time, with ties broken by the greatest value. A
    metric that was never stored is null, not 0.
    """
    stats_df = fill_null_revenue_location(load_stored_stats(spark, source, store_path))
    valid_df = stats_df.filter(~has_null_key() & F.col("type").isin(METRIC_CODES))
    return valid_df.groupBy(DATE, "location", "app_store").agg(
        *map(_latest_value, METRICS)
    )


def _latest_value(metric: Metric) -> Column:
    candidate = F.when(
        F.col("type") == metric.code, F.struct("refresh_time", metric.slot)
    )
    return F.max(candidate)[metric.slot].alias(metric.name)
