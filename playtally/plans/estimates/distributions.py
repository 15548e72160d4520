"""Approximate percentiles and frequent items, computed from sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.times import explode_week_and_month
from playtally.operators.calendar import DATE
from playtally.plans.events import get_valid_sessions
from playtally.plans.sessions.lengths import PERCENTILES
from playtally.sources.logs import Source, read_table
from playtally.sources.schemas import LOGIN_LOG, LOGOUT_LOG
from playtally.validation import require_positive

# The relative rank error of an estimated percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

# Per-partition sketches are first merged into this many groups, before the final merge in a single task.
_MERGE_GROUPS = 512


def approx_session_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of session length per week (starting Monday) and per month.

    Each estimate is an observed session length within 0.1% of the true rank. The bound is guaranteed
    because the sketch is not randomised.
    """
    sessions_df = get_valid_sessions(read_table(spark, source, LOGOUT_LOG)).select(
        "play_time_sec", explode_week_and_month(DATE)
    )
    estimates = F.percentile_approx(
        "play_time_sec", [percent / 100 for percent in PERCENTILES], PERCENTILE_ACCURACY
    )
    return sessions_df.groupBy("period_kind", "period_start").agg(
        F.count("*").alias("sessions"),
        *[
            estimates[index].alias(f"p{percent}_seconds")
            for index, percent in enumerate(PERCENTILES)
        ],
    )


def approx_heavy_devices(
    spark: SparkSession, source: Source, one_in: int = 1000
) -> DataFrame:
    """Find heavy hitters: device keys with more than 1/`one_in` of all logins, such as those of account farms.

    A frequent-items sketch with 10 * `one_in` counters never underestimates, and overestimates by at most
    0.35 times the threshold. The result includes every key above the threshold, and none below 0.65 times it.
    """
    require_positive(one_in, "one_in")
    logins_df = read_table(spark, source, LOGIN_LOG).filter(F.col("device_key") != "")
    max_items_tracked = F.lit(10 * one_in)
    partial_sketches_df = logins_df.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.count("*").alias("logins"),
        F.call_function(
            "approx_top_k_accumulate", F.col("device_key"), max_items_tracked
        ).alias("sketch"),
    )
    # Group by a constant so that an empty log yields no rows; a global aggregation would return one.
    merged_df = partial_sketches_df.groupBy(F.lit("all")).agg(
        F.sum("logins").alias("total_logins"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
    )
    frequent_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * one_in)
    )
    candidates_df = merged_df.select(
        F.inline(frequent_items).alias("device_key", "logins_estimate"), "total_logins"
    )
    return candidates_df.filter(
        F.col("logins_estimate") * one_in > F.col("total_logins")
    )
