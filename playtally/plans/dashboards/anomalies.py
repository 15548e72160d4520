"""Anomaly detection for daily metrics, using z-scores against a rolling baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.columns import or_zero
from playtally.functions.ratios import safe_divide
from playtally.operators.calendar import DATE, date_window, fill_missing_dates
from playtally.operators.combine import union_by_name
from playtally.plans.daily import measures as m
from playtally.plans.events import get_timed_events
from playtally.sources.logs import Source, read_tables
from playtally.validation import require_positive

_MONITORED_MEASURES = (m.SIGNUPS, m.SESSIONS, m.REVENUE, m.PLAY_SECONDS)


def metric_anomalies(
    spark: SparkSession, source: Source, baseline_days: int = 28, threshold: float = 3.0
) -> DataFrame:
    """Score daily signups, sessions, revenue and play time against their rolling baselines.

    `week_change` is the difference from seven days earlier. `baseline` is the mean of the preceding
    `baseline_days` dates, and `z_score` is the deviation from it in standard deviations of that window.
    A date is an anomaly if its absolute z-score exceeds `threshold`. Dates with no rows are filled
    with 0, so that missing log data is detected.
    """
    require_positive(baseline_days, "baseline_days")
    logs = read_tables(spark, source, [measure.log for measure in _MONITORED_MEASURES])
    series_df = union_by_name(
        m.aggregate_measures(
            get_timed_events(logs[measure.log]), [measure], DATE
        ).select(
            F.lit(measure.name).alias("metric"),
            DATE,
            or_zero(measure.name).alias("metric_value"),
        )
        for measure in _MONITORED_MEASURES
    )
    value = F.col("metric_value")
    baseline_window = date_window("metric").rowsBetween(-baseline_days, -1)
    baseline = F.when(
        F.count("*").over(baseline_window) == baseline_days,
        F.sum(value).over(baseline_window) / baseline_days,
    )
    has_variance = F.min(value).over(baseline_window) < F.max(value).over(
        baseline_window
    )
    scored_df = (
        fill_missing_dates(series_df, "metric")
        .fillna({"metric_value": 0})
        .withColumns(
            {
                "week_change": value - F.lag(value, 7).over(date_window("metric")),
                "baseline": baseline,
                "z_score": F.when(
                    has_variance,
                    safe_divide(
                        value - baseline, F.stddev_samp(value).over(baseline_window)
                    ),
                ),
            }
        )
    )
    return scored_df.withColumn(
        "is_anomaly", F.coalesce(F.abs("z_score") > threshold, F.lit(False))
    )
