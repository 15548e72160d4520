"""Validate and upsert batches of statistics rows staged by other writers."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.dates import resolve_refresh_time
from playtally.functions.times import timestamp_ntz_literal
from playtally.session import materialize
from playtally.sources.logs import Source, read_table
from playtally.sources.schemas import STAGED_STAT, STAT_KEY, STAT_VALUE_COLUMNS
from playtally.sources.stats_store import StatsStore, has_null_key

logger = logging.getLogger(__name__)


def upsert_stats(
    spark: SparkSession,
    source: Source,
    store_path: str,
    rejects_path: str,
    refresh_time: datetime | None = None,
) -> DataFrame:
    """Upsert the valid batches of `staged_stat` into the store, keeping the highest `batch_id` per key.

    Returns the `batch_id` and `reason` of each rejected batch. These are also appended to the log at
    `rejects_path`, along with `refresh_time`, before the store is modified.
    """
    refresh_time = resolve_refresh_time(refresh_time)
    staged_df = read_table(spark, source, STAGED_STAT)
    rejected_df = materialize(rejected_batches(staged_df))
    rejected_df.withColumn(
        "refresh_time", timestamp_ntz_literal(refresh_time)
    ).write.mode("append").parquet(rejects_path)
    logger.info("rejected batches are listed in %s", rejects_path)

    valid_df = staged_df.join(rejected_df, "batch_id", "left_anti")
    latest_df = valid_df.groupBy(*STAT_KEY).agg(
        F.max_by(F.struct(*STAT_VALUE_COLUMNS), "batch_id").alias("slots")
    )
    StatsStore(spark, store_path).upsert(
        latest_df.select(*STAT_KEY, "slots.*"), refresh_time
    )
    return rejected_df


def rejected_batches(staged_df: DataFrame) -> DataFrame:
    """Return the batches that fail validation. `reason` is 'null_key', 'repeated_key' or both, comma-separated."""
    key_counts = staged_df.groupBy("batch_id", *STAT_KEY).count()
    reasons = (
        F.when(F.bool_or(has_null_key()), "null_key"),
        F.when(F.max("count") > 1, "repeated_key"),
    )
    return (
        key_counts.groupBy("batch_id")
        .agg(F.concat_ws(",", *reasons).alias("reason"))
        .filter(F.col("reason") != "")
    )
