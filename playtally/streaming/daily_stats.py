"""The statistics table, updated incrementally from all eight log streams."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.dates import ONE_DAY, date_range
from playtally.functions.aggregates import latest_peak
from playtally.operators.calendar import DATE
from playtally.operators.combine import union_by_name
from playtally.plans.daily.measures import (
    Aggregation,
    Measure,
    group_measures_by_log,
    with_date_columns,
)
from playtally.plans.daily.metrics import METRICS, get_required_measures, to_long_form
from playtally.plans.daily.report import derive_metrics
from playtally.session import materialize
from playtally.sources.schemas import LOGS, Log
from playtally.sources.stats_store import StatsStore
from playtally.streaming.live import LiveTable
from playtally.validation import require_date, require_date_range

_MEASURES = get_required_measures(METRICS)


class DailyStats(LiveTable):
    """The sixteen metrics for every date from `first_day` to `last_day` (by default, the date each batch runs).

    Each batch merges one partial aggregate per date and measure into running totals. For exact distinct counts,
    a state table stores each date's keys and only new keys are counted. The metrics are then derived from the
    totals of all dates (a few rows each), so a late signup also increases total users on every later date.
    Only changed rows are upserted. The date range is recorded in the checkpoint and must not change when the
    stream is resumed.
    """

    logs = LOGS
    fixed_options = ("first_day", "last_day")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        checkpoint_path: str,
        first_day: date,
        last_day: date | None = None,
    ):
        super().__init__(spark, path, checkpoint_path)
        self.store = StatsStore(spark, path)
        self.first_day = require_date(first_day, "first_day")
        self.last_day = last_day
        if last_day is not None:
            require_date_range(first_day, last_day)

    def transform(self, *streams: DataFrame) -> DataFrame:
        return union_by_name(
            self._contributions(log_df, log) for log, log_df in zip(self.logs, streams)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        grouped_by_key = batch_df.groupBy(DATE, "measure", "key")
        entries_df = materialize(
            grouped_by_key.agg(
                F.sum("amount").alias("amount"), F.max("time").alias("time")
            )
        )
        deltas_df = materialize(
            _compute_partial_aggregates(self._without_seen_keys(entries_df, batch_id))
        )
        totals_state = self.ledger("totals", deltas_df, [DATE, "measure"], by="year")
        grouped_totals = union_by_name(
            [totals_state.lookup(deltas_df, batch_id), deltas_df]
        ).groupBy("year", DATE, "measure")
        total_amount = (
            F.sum("amount").cast(deltas_df.schema["amount"].dataType).alias("amount")
        )
        totals_state.append(
            grouped_totals.agg(total_amount, F.max("peak").alias("peak")), batch_id
        )

        report_dates = date_range(self.first_day, self.last_day or date.today())
        measures_df = (
            totals_state.read().groupBy(DATE).agg(*map(_measure_from_totals, _MEASURES))
        )
        report_df = to_long_form(derive_metrics([measures_df], METRICS, report_dates))
        self.store.upsert(
            report_df.subtract(
                self.store.read(report_dates).select(*report_df.columns)
            ),
            datetime.now(),
        )

    def read(self) -> DataFrame:
        return self.store.read()

    def _without_seen_keys(self, entries_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate distinct-count keys per date against state, then store each new key and emit an amount of 1."""
        is_distinct_count = F.col("measure").isin(
            [
                measure.name
                for measure in _MEASURES
                if measure.fold is Aggregation.DISTINCT
            ]
        )
        keys_df = entries_df.filter(is_distinct_count).select(DATE, "measure", "key")
        keys_state = self.ledger("keys", keys_df, ["measure", "key"])
        new_keys_df = materialize(
            keys_df.subtract(keys_state.lookup(keys_df, batch_id))
        )
        keys_state.append(new_keys_df, batch_id)
        return union_by_name(
            [
                entries_df.filter(~is_distinct_count),
                new_keys_df.select(DATE, "measure", F.lit(1).alias("amount")),
            ]
        )

    def _contributions(self, log_df: DataFrame, log: Log) -> DataFrame:
        """Explode each log row into one row per measure it contributes to.

        Rows before `first_day` only affect cumulative measures, and are all assigned to the day before `first_day`.
        """
        event_date = F.col(DATE)
        events_df = with_date_columns(log_df, log).filter(
            event_date <= (self.last_day or date.max)
        )
        entries = [
            (
                _measure_entry(measure)
                if measure.cumulative
                else F.when(event_date >= self.first_day, _measure_entry(measure))
            )
            for measure in group_measures_by_log(_MEASURES)[log]
        ]
        return events_df.select(
            F.greatest(event_date, F.lit(self.first_day - ONE_DAY)).alias(DATE),
            F.inline(F.array(*entries)),
            F.col(log.time).alias("time"),
        ).filter(F.col("measure").isNotNull())


def _measure_entry(measure: Measure) -> Column:
    """Build the struct for `measure`, with its value in `amount` for sums and in `key` for distinct counts and peaks."""
    value = F.expr(measure.value)
    null_value = F.lit(None).cast("long")
    key, amount = (
        (null_value, value) if measure.fold is Aggregation.SUM else (value, null_value)
    )
    entry = F.struct(
        F.lit(measure.name).alias("measure"),
        key.cast("string").alias("key"),
        amount.alias("amount"),
    )
    return F.when(F.expr(measure.where or "true"), entry)


def _compute_partial_aggregates(entries_df: DataFrame) -> DataFrame:
    """Aggregate to one `amount` or `peak` per date and measure. At this point `key` only holds peak values."""
    peak = latest_peak(F.col("key").cast("long"), "time").alias("peak")
    return entries_df.groupBy(F.year(DATE).alias("year"), DATE, "measure").agg(
        F.sum("amount").alias("amount"), peak
    )


def _measure_from_totals(measure: Measure) -> Column:
    """Return an aggregate expression that extracts the value of `measure` from a date's totals."""
    value = F.col("peak" if measure.fold is Aggregation.PEAK else "amount")
    return F.max(F.when(F.col("measure") == measure.name, value)).alias(measure.name)
