"""Concurrent user (CCU) metrics: session-based peaks, time-weighted averages and sampling gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.functions.aggregates import latest_peak
from playtally.functions.ratios import floor_divide, safe_divide
from playtally.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    epoch_micros,
    epoch_seconds,
    from_epoch_micros,
    seconds_interval,
    seconds_between,
    time_bucket,
)
from playtally.operators.calendar import DATE, date_window, cumulative_sum
from playtally.operators.intervals import duration_seconds, split_at_midnight
from playtally.operators.ordered import with_next
from playtally.plans.events import (
    is_plausible_session,
    get_timed_events,
    get_valid_ccu_samples,
)
from playtally.sources.logs import Source, read_table
from playtally.sources.schemas import CCU_LOG, LOGOUT_LOG
from playtally.validation import require_positive

# How long a sample stays valid if no newer sample arrives.
SAMPLE_TTL_SECONDS = 30 * SECONDS_PER_MINUTE

# Shorter slots prune more of the search for a date's peak, but produce more groups to aggregate.
_SLOT_SECONDS = 20


def ccu_from_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each date's exact peak of concurrent sessions and the last time it was reached.

    A session covers the half-open interval [logout - reported length, logout). Sessions are split at midnight
    and converted to +1/-1 deltas for a sweep line. Pre-aggregating the deltas into short time slots bounds
    the range that can contain the peak. Only deltas in that range are shuffled and sorted within each slot.
    """
    logouts = get_timed_events(read_table(spark, source, LOGOUT_LOG)).filter(
        is_plausible_session()
    )
    with_end = logouts.withColumn("end", epoch_micros("log_time"))
    sessions = with_end.withColumn(
        "start", F.col("end") - F.col("play_time_sec") * MICROS_PER_SECOND
    )
    deltas = (
        split_at_midnight(sessions)
        .select(
            DATE,
            F.stack(F.lit(2), "start", F.lit(1), "end", F.lit(-1)).alias(
                "time", "step"
            ),
        )
        .withColumn("slot", floor_divide("time", _SLOT_SECONDS * MICROS_PER_SECOND))
    )
    candidate_ranges = F.broadcast(_find_peak_candidate_slots(deltas))
    net_deltas = (
        deltas.join(candidate_ranges, DATE)
        .filter(F.col("slot").between(F.col("first_slot"), F.col("last_slot")))
        .groupBy(DATE, "opening_level", "slot", "time")
        .agg(
            F.sum("step").alias("change"),
            F.bool_or(F.col("step") > 0).alias("has_start"),
        )
    )
    running_change = F.sum("change").over(
        Window.partitionBy(DATE, "slot").orderBy("time")
    )
    slots = (
        net_deltas.withColumn("rise", F.when(F.col("has_start"), running_change))
        .groupBy(DATE, "opening_level", "slot")
        .agg(F.sum("change").alias("change"), latest_peak("rise", "time").alias("top"))
    )
    peak = latest_peak("level", "top.time")
    return (
        slots.withColumn(
            "level", F.col("opening_level") + _change_before_slot() + F.col("top.value")
        )
        .groupBy(DATE)
        .agg(
            peak["value"].alias("peak_sessions"),
            from_epoch_micros(peak["time"]).alias("peak_time"),
        )
    )


def _find_peak_candidate_slots(deltas: DataFrame) -> DataFrame:
    """Return the range of slots (`first_slot` to `last_slot`) that could contain each date's peak.

    `opening_level` is the concurrency at the start of `first_slot`. A slot is pruned if its upper bound
    (opening concurrency plus all of its session starts) is below another slot's closing concurrency.
    """
    slots = (
        deltas.groupBy(DATE, "slot")
        .agg(
            F.sum("step").alias("change"), F.count_if(F.col("step") > 0).alias("starts")
        )
        .withColumn("opening_level", _change_before_slot())
        .withColumn(
            "level_to_match",
            F.max(F.col("opening_level") + F.col("change")).over(
                Window.partitionBy(DATE)
            ),
        )
    )
    candidates = slots.filter(
        F.col("opening_level") + F.col("starts") >= F.col("level_to_match")
    )
    return candidates.groupBy(DATE).agg(
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
        F.min_by("opening_level", "slot").alias("opening_level"),
    )


def _change_before_slot() -> Column:
    return cumulative_sum("change", DATE, order="slot") - F.col("change")


def time_weighted_ccu(
    spark: SparkSession, source: Source, sample_life: int = SAMPLE_TTL_SECONDS
) -> DataFrame:
    """Return each date's mean concurrent users, weighting each sample by how long it was valid.

    A sample is valid until the next one, for at most `sample_life` seconds. Samples within the same second
    are reduced to their maximum. `covered_seconds` is how much of the date has a valid sample.
    """
    require_positive(sample_life, "sample_life")
    samples = (
        get_valid_ccu_samples(read_table(spark, source, CCU_LOG))
        .groupBy((epoch_seconds("ccu_time") * MICROS_PER_SECOND).alias("start"))
        .agg(F.max("ccu_count").alias("users"))
    )
    pairs = with_next(
        samples,
        [],
        ["start"],
        floor_divide("start", SECONDS_PER_HOUR * MICROS_PER_SECOND),
        ["start"],
    )
    intervals = pairs.withColumn(
        "end", F.least("next.start", F.col("start") + sample_life * MICROS_PER_SECOND)
    )
    duration = duration_seconds()
    daily_totals = (
        split_at_midnight(intervals)
        .groupBy(DATE)
        .agg(
            F.sum(duration).alias("covered_seconds"),
            F.sum(duration * F.col("users")).alias("user_seconds"),
        )
    )
    return daily_totals.withColumn(
        "weighted_ccu", safe_divide("user_seconds", "covered_seconds")
    )


def ccu_sampling_gaps(
    spark: SparkSession, source: Source, longer_than: int = SAMPLE_TTL_SECONDS
) -> DataFrame:
    """Return gaps of more than `longer_than` seconds between valid samples, with the CCU before and after.

    Such a gap cannot fit inside a slot of that length, so only the first and last sample of each slot
    are compared. The number of rows compared scales with the time range, not with the sampling rate.
    """
    require_positive(longer_than, "longer_than")
    slots = (
        get_valid_ccu_samples(read_table(spark, source, CCU_LOG))
        .groupBy(time_bucket("ccu_time", longer_than).alias("slot"))
        .agg(
            F.min("ccu_time").alias("gap_end"),
            F.min_by("ccu_count", F.struct("ccu_time", -F.col("ccu_count"))).alias(
                "count_after"
            ),
            F.max(F.struct("ccu_time", "ccu_count")).alias("last"),
        )
    )
    pairs = slots.withColumn("before", F.lag("last").over(date_window(order="slot")))
    return pairs.filter(
        F.col("gap_end") > F.col("before.ccu_time") + seconds_interval(longer_than)
    ).select(
        F.col("before.ccu_time").alias("gap_start"),
        "gap_end",
        seconds_between("before.ccu_time", "gap_end").alias("gap_seconds"),
        F.col("before.ccu_count").alias("count_before"),
        "count_after",
    )
