"""Definitions of the sixteen daily metrics."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.columns import or_zero
from playtally.functions.ratios import ratio_text, truncated_divide
from playtally.functions.times import day_start
from playtally.operators.calendar import DATE, date_window, cumulative_sum
from playtally.plans.daily import measures as m
from playtally.plans.daily.measures import Measure
from playtally.sources.schemas import ALL, STAT_VALUE_COLUMNS


@dataclass(frozen=True)
class Metric:
    """A metric's `type` code, the value column that stores it (`slot`), and its formula over `measures`."""

    code: int
    name: str
    slot: str
    measures: tuple[Measure, ...]
    formula: Callable[..., Column] = or_zero

    def column(self) -> Column:
        """Build the metric expression for a DataFrame of measures with one row per date."""
        return self.formula(*[F.col(measure.name) for measure in self.measures]).alias(
            self.name
        )

    def restricted(self, prefix: str, condition: str) -> Metric:
        """Return a copy of the metric with a prefixed name and its measures filtered by the SQL `condition`."""
        measures = tuple(
            measure.restricted(prefix, condition) for measure in self.measures
        )
        return replace(self, name=f"{prefix}_{self.name}", measures=measures)


def _cumulative_count(count: Column) -> Column:
    return or_zero(cumulative_sum(count))


def _mean(total: Column, samples: Column) -> Column:
    return or_zero(truncated_divide(total, samples))


def _peak_value(peak: Column) -> Column:
    return or_zero(peak["value"])


def _peak_time(peak: Column) -> Column:
    return F.coalesce(peak["time"], day_start(DATE))


def _count_until_run(whole_day: Column, before_run: Column) -> Column:
    """Return the date's full count plus the next date's count up to the start of the run."""
    next_day_window = date_window(order=F.unix_date(DATE)).rangeBetween(1, 1)
    return or_zero(whole_day) + or_zero(F.sum(before_run).over(next_day_window))


def _minutes_per_session(play_seconds: Column, sessions: Column) -> Column:
    return ratio_text(play_seconds, sessions * 60)


# Type codes and value columns are part of the statistics table's storage format.
METRICS = (
    Metric(1, "total_users", "value_int", (m.SIGNUP_HISTORY,), _cumulative_count),
    Metric(2, "daily_signups", "value_int", (m.SIGNUPS,)),
    Metric(3, "daily_active_users", "value_int", (m.ACTIVE_USERS,)),
    Metric(4, "daily_paying_users", "value_int", (m.PAYING_USERS,)),
    Metric(5, "daily_revenue", "value_bigint", (m.REVENUE,)),
    Metric(6, "avg_ccu", "value_int", (m.CCU_TOTAL, m.CCU_SAMPLES), _mean),
    Metric(7, "peak_ccu", "value_int", (m.CCU_PEAK,), _peak_value),
    Metric(8, "peak_ccu_time", "value_date", (m.CCU_PEAK,), _peak_time),
    Metric(
        9,
        "daily_withdrawals",
        "value_int",
        (m.CLOSURES, m.EARLY_CLOSURES),
        _count_until_run,
    ),
    Metric(
        10,
        "daily_withdrawal_cancellations",
        "value_int",
        (m.CANCELLATIONS, m.EARLY_CANCELLATIONS),
        _count_until_run,
    ),
    Metric(11, "daily_signup_devices", "value_int", (m.SIGNUP_DEVICES,)),
    Metric(12, "daily_play_seconds", "value_bigint", (m.PLAY_SECONDS,)),
    Metric(
        13,
        "sessions_per_user",
        "value_nvarchar",
        (m.SESSIONS, m.ACTIVE_USERS),
        ratio_text,
    ),
    Metric(
        14,
        "avg_session_minutes",
        "value_nvarchar",
        (m.PLAY_SECONDS, m.SESSIONS),
        _minutes_per_session,
    ),
    Metric(15, "daily_effective_signups", "value_int", (m.EFFECTIVE_SIGNUPS,)),
    Metric(16, "daily_sessions", "value_int", (m.SESSIONS,)),
)
METRICS_BY_NAME = {metric.name: metric for metric in METRICS}
METRIC_CODES = [metric.code for metric in METRICS]


def get_required_measures(metrics: Iterable[Metric]) -> list[Measure]:
    """Return the distinct measures that `metrics` are derived from."""
    return list(
        dict.fromkeys(measure for metric in metrics for measure in metric.measures)
    )


def to_long_form(wide_df: DataFrame) -> DataFrame:
    """Unpivot each date's sixteen metric columns into statistics rows for all locations and app stores combined."""

    def build_value_expr(value_column: str) -> str:
        cases = " ".join(
            f"WHEN {metric.code} THEN {metric.name}"
            for metric in METRICS
            if metric.slot == value_column
        )
        return f"CASE type {cases} END AS {value_column}"

    exploded_df = wide_df.withColumn("type", F.explode(F.lit(METRIC_CODES)))
    return exploded_df.selectExpr(
        DATE,
        "type",
        *map(build_value_expr, STAT_VALUE_COLUMNS),
        f"{ALL} AS location",
        f"{ALL} AS app_store",
    )


def unpivot_metric_versions(
    wide_df: DataFrame, **versions: Sequence[Metric]
) -> DataFrame:
    """Unpivot to one row per date and `type`, with a string column for each version of the sixteen metrics."""

    def build_metric_struct(index: int) -> Column:
        version_columns = [
            F.col(metrics[index].name).cast("string").alias(name)
            for name, metrics in versions.items()
        ]
        return F.struct(F.lit(METRIC_CODES[index]).alias("type"), *version_columns)

    return wide_df.select(
        DATE, F.inline(F.array(*map(build_metric_struct, range(len(METRICS)))))
    )
