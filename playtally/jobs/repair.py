"""Remove duplicate rows left in a statistics table by past reruns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.plans.stored import fill_null_revenue_location
from playtally.session import materialize
from playtally.sources.partitioned import repartition_for_write, write_partitions
from playtally.sources.schemas import GAME_STAT, STAT_KEY, STAT_VALUE_COLUMNS
from playtally.sources.stats_store import StatsStore, has_null_key


def repair_stored_stats(
    spark: SparkSession, store_path: str, repaired_path: str, quarantine_path: str
) -> DataFrame:
    """Write a new store deduplicated by key, and quarantine rows with null keys.

    Null locations in legacy revenue rows are filled first. For each key, the row with the latest refresh
    is kept, with ties broken by the greatest values. The original store is unchanged, so readers can use it
    until they switch over. An interrupted or completed repair can be rerun as long as nothing else has written
    to the new store. Returns the deduplicated rows, with each key's original row count in `copies`.
    """
    source_store = StatsStore(spark, store_path)
    repaired_store = StatsStore(spark, repaired_path)
    source_store.recover()
    stats = materialize(fill_null_revenue_location(source_store.read()))

    grouped = stats.filter(~has_null_key()).groupBy(*STAT_KEY)
    latest_df = grouped.agg(
        F.max(F.struct("refresh_time", *STAT_VALUE_COLUMNS)).alias("winner"),
        F.count("*").alias("copies"),
    )
    deduplicated_df = latest_df.select(*STAT_KEY, "winner.*", "copies").select(
        *GAME_STAT.types, "copies"
    )
    repaired_store.complete(deduplicated_df)

    reason = F.when(F.col("created_date").isNull(), "no_date").otherwise(
        "incomplete_key"
    )
    quarantined_df = stats.filter(has_null_key()).withColumn("reason", reason)
    write_partitions(
        repartition_for_write(quarantined_df, ["reason"]), quarantine_path, ["reason"]
    )
    return deduplicated_df
