"""Metric impact of accounts on the game operators' exclusion list, such as staff and guests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.operators.skew import KeySet
from playtally.plans.daily.measures import (
    group_measures_by_log,
    aggregate_measures_by_date,
)
from playtally.plans.daily.metrics import (
    METRICS,
    get_required_measures,
    unpivot_metric_versions,
)
from playtally.plans.daily.report import DateRange
from playtally.plans.events import ACCOUNT
from playtally.sources.logs import Source, read_logs, read_table
from playtally.sources.schemas import EXCLUDED_ACCOUNT


def exclusion_impact(
    spark: SparkSession,
    source: Source,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return each daily metric as a string for `all_accounts` and `without_excluded`, scanning each log once.

    Accounts in `excluded_account` are excluded from all dates, regardless of when they were listed. Rows with
    a null account, CCU samples and archived signups are always included.
    """
    date_range = DateRange(first_day, last_day)
    excluded_accounts = KeySet.of(read_table(spark, source, EXCLUDED_ACCOUNT), ACCOUNT)
    logs = {
        log: (
            excluded_accounts.join(df, "left")
            if ACCOUNT in log.types
            else df.withColumn(KeySet.MEMBER, F.lit(None))
        )
        for log, df in date_range.needed_rows(read_logs(spark, source)).items()
    }
    filtered_metrics = [
        metric.restricted("remaining", f"{KeySet.MEMBER} IS NULL") for metric in METRICS
    ]
    all_metrics = [*METRICS, *filtered_metrics]
    daily_aggregates = [
        aggregate_measures_by_date(logs[log], measures)
        for log, measures in group_measures_by_log(
            get_required_measures(all_metrics)
        ).items()
    ]
    return unpivot_metric_versions(
        date_range.derive(daily_aggregates, all_metrics),
        all_accounts=METRICS,
        without_excluded=filtered_metrics,
    )
