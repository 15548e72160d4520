"""Impact of late-arriving data on previously reported metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.times import SECONDS_PER_HOUR, date_of, seconds_interval
from playtally.operators.calendar import DATE
from playtally.plans.daily.measures import (
    SIGNUP_HISTORY,
    group_measures_by_log,
    with_date_columns,
    aggregate_measures,
    add_archived_counts,
)
from playtally.plans.daily.metrics import (
    METRICS,
    get_required_measures,
    unpivot_metric_versions,
)
from playtally.plans.daily.report import DateRange
from playtally.sources.logs import Source, read_logs
from playtally.sources.schemas import SIGNUP_LOG


def report_revisions(
    spark: SparkSession,
    source: Source,
    first_day: date | None = None,
    last_day: date | None = None,
    run_hour: int = 6,
) -> DataFrame:
    """Return the metrics that a rerun would change, with `first_value` and `settled_value` as strings.

    The first value includes only rows loaded before `run_hour` on the next day or with a null load
    time. The settled value includes all rows. Both cover calendar days and share a single scan of
    each log. All dates are compared unless `first_day` or `last_day` is given.
    """
    date_range = DateRange(first_day, last_day)
    logs = date_range.needed_rows(read_logs(spark, source))
    # The earliest report date whose run includes the row.
    first_report_date = F.greatest(
        DATE,
        date_of(F.col("load_time") - seconds_interval(run_hour * SECONDS_PER_HOUR)),
    )
    events = {
        log: with_date_columns(df, log).withColumn("counted_from", first_report_date)
        for log, df in logs.items()
    }

    on_time_filter = ("first", f"counted_from = {DATE}")
    initial_metrics = [metric.restricted(*on_time_filter) for metric in METRICS]
    initial_signup_history = SIGNUP_HISTORY.restricted(*on_time_filter)
    measures_by_log = group_measures_by_log(
        measure
        for measure in get_required_measures([*initial_metrics, *METRICS])
        if measure != initial_signup_history
    )
    daily_aggregates = [
        add_archived_counts(
            aggregate_measures(events[log], measures, DATE), logs[log], measures
        )
        for log, measures in measures_by_log.items()
    ]

    # A late signup is missing from its own date's report, but counts toward total users in every run after it loads.
    signups = events[SIGNUP_LOG].withColumn(DATE, F.col("counted_from"))
    daily_aggregates.append(
        add_archived_counts(
            aggregate_measures(signups, [initial_signup_history], DATE),
            logs[SIGNUP_LOG],
            [initial_signup_history],
        )
    )

    comparison = unpivot_metric_versions(
        date_range.derive(daily_aggregates, [*initial_metrics, *METRICS]),
        first_value=initial_metrics,
        settled_value=METRICS,
    )
    return comparison.filter(~F.col("first_value").eqNullSafe(F.col("settled_value")))
