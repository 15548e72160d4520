"""Live tables built from the login stream. Rows with a null account or timestamp are dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.times import (
    SECONDS_PER_MINUTE,
    date_of,
    seconds_interval,
    time_bucket,
)
from playtally.operators.calendar import DATE
from playtally.operators.combine import union_by_name
from playtally.plans.events import ACCOUNT, get_account_events
from playtally.session import materialize
from playtally.sources.schemas import LOGIN_LOG
from playtally.streaming.live import KeyedLiveTable
from playtally.streaming.versioned import VersionedTable

VISIT_GAP_SECONDS = 30 * SECONDS_PER_MINUTE


class AccountDays(KeyedLiveTable):
    """Logins aggregated per account and date, as a live source of active users.

    Logins are deduplicated on account and timestamp, however late a duplicate arrives. A state table tracks
    the logins already seen, and only new ones are added to the aggregates.
    """

    logs = (LOGIN_LOG,)
    schema = "created_date date, account_idx bigint, logins bigint, first_login timestamp_ntz, last_login timestamp_ntz"
    key = (ACCOUNT,)

    def transform(self, logins_df: DataFrame) -> DataFrame:
        return get_account_events(logins_df).select(DATE, ACCOUNT, "log_time")

    def changes(
        self, batch_df: DataFrame, batch_id: int, table: VersionedTable
    ) -> DataFrame:
        logins_state = self.ledger("logins", batch_df, [ACCOUNT, "log_time"])
        new_logins_df = materialize(
            batch_df.distinct().join(
                logins_state.lookup(batch_df, batch_id), batch_df.columns, "left_anti"
            )
        )
        logins_state.append(new_logins_df, batch_id)
        deltas_df = new_logins_df.groupBy(DATE, ACCOUNT).agg(*_login_span_aggregates())
        return (
            union_by_name([table.lookup(new_logins_df, batch_id), deltas_df])
            .groupBy(DATE, ACCOUNT)
            .agg(*_merged_span_aggregates())
        )


class LoginVisits(KeyedLiveTable):
    """Each account's logins sessionized into visits, so that quick reconnects do not count as new sessions.

    A login more than 30 minutes after the previous one starts a new visit. A late-arriving login may merge
    two stored visits, in which case the later one is deleted.

    A visit is stored in every date partition it overlaps. A batch therefore only looks up its own accounts,
    on the dates within 30 minutes of its logins, however old those logins are.
    """

    logs = (LOGIN_LOG,)
    schema = "account_idx bigint, first_login timestamp_ntz, last_login timestamp_ntz, logins bigint, created_date date"
    key = (ACCOUNT, "first_login")
    found_by = (ACCOUNT,)

    def transform(self, logins_df: DataFrame) -> DataFrame:
        return get_account_events(logins_df).select(ACCOUNT, "log_time")

    def changes(
        self, batch_df: DataFrame, batch_id: int, table: VersionedTable
    ) -> DataFrame:
        new_spans_df = materialize(_preaggregate_logins(batch_df))
        stored_visits_df = (
            table.lookup(
                _explode_visit_dates(new_spans_df, margin=_visit_gap_interval()),
                batch_id,
            )
            .drop(DATE)
            .distinct()
        )
        visits_df = _merge_visits(
            union_by_name(
                [stored_visits_df.withColumn("is_stored", F.lit(True)), new_spans_df]
            )
        )
        merged_visit = F.struct(
            "first_login", "last_login", "logins", F.lit(False).alias("deleted")
        )
        tombstones = F.filter(
            "stored", lambda visit: visit["first_login"] != F.col("first_login")
        )
        return _explode_visit_dates(
            visits_df.filter("has_grown").select(
                ACCOUNT, F.inline(F.array_append(tombstones, merged_visit))
            )
        )

    def read(self) -> DataFrame:
        return super().read().filter(F.col(DATE) == date_of("first_login")).drop(DATE)


def _visit_gap_interval() -> Column:
    return seconds_interval(VISIT_GAP_SECONDS)


def _login_span_aggregates() -> list[Column]:
    return [
        F.min("log_time").alias("first_login"),
        F.max("log_time").alias("last_login"),
        F.count("*").alias("logins"),
    ]


def _preaggregate_logins(logins_df: DataFrame) -> DataFrame:
    """Aggregate logins into time buckets as long as the visit gap, leaving at most 48 rows per account and day.

    This is safe because an account's logins in the same bucket always belong to the same visit.
    """
    bucket = time_bucket("log_time", VISIT_GAP_SECONDS).alias("slot")
    return (
        logins_df.groupBy(ACCOUNT, bucket).agg(*_login_span_aggregates()).drop("slot")
    )


def _merged_span_aggregates() -> list[Column]:
    agg_funcs = {"first_login": F.min, "last_login": F.max, "logins": F.sum}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def _explode_visit_dates(
    visits_df: DataFrame, margin: Column | None = None
) -> DataFrame:
    start_time = F.col("first_login")
    end_time = F.col("last_login")
    if margin is not None:
        start_time = start_time - margin
        end_time = end_time + margin
    return visits_df.withColumn(
        DATE, F.explode(F.sequence(date_of(start_time), date_of(end_time)))
    )


def _merge_visits(spans_df: DataFrame) -> DataFrame:
    """Merge each account's login spans into visits where they overlap or are within the visit gap of each other.

    `stored` lists a visit's previously stored spans as tombstones, and `has_grown` is true if it includes a new span.
    """
    account_window = Window.partitionBy(ACCOUNT).orderBy("first_login")
    previous_end = F.max("last_login").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn(
        "starts_visit", F.col("first_login") > previous_end + _visit_gap_interval()
    )
    grouped_by_visit = flagged_df.withColumn(
        "visit", F.count_if("starts_visit").over(account_window)
    ).groupBy(ACCOUNT, "visit")
    tombstone = F.struct(
        "first_login", "last_login", "logins", F.lit(True).alias("deleted")
    )
    return grouped_by_visit.agg(
        *_merged_span_aggregates(),
        F.collect_list(F.when(F.col("is_stored"), tombstone)).alias("stored"),
        F.bool_or(F.col("is_stored").isNull()).alias("has_grown"),
    )
