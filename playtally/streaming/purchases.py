"""Live tables built from the purchase stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.aggregates import total
from playtally.functions.columns import or_zero
from playtally.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    date_of,
    hour_start,
    seconds_interval,
    time_bucket,
)
from playtally.operators.calendar import DATE
from playtally.operators.combine import union_by_name
from playtally.operators.ordered import with_running
from playtally.plans.events import ACCOUNT, get_account_events, get_timed_events
from playtally.session import materialize
from playtally.sources.schemas import PURCHASE_LOG, SIGNUP_LOG
from playtally.streaming.live import KeyedLiveTable, OverwriteLiveTable
from playtally.streaming.versioned import VersionedTable


class HourlyRevenue(OverwriteLiveTable):
    """Purchases, paying users and revenue per clock hour.

    Rows that differ only in load time are duplicate deliveries and count as one purchase. A state table of
    purchases already seen identifies each hour's new purchases and payers, which are added to the hourly totals.
    """

    logs = (PURCHASE_LOG,)
    schema = "hour_start timestamp_ntz, purchases bigint, paying_users bigint, revenue bigint, created_date date"
    internal_columns = (DATE,)

    def transform(self, purchases_df: DataFrame) -> DataFrame:
        hour = hour_start("log_time").alias("hour_start")
        return get_timed_events(purchases_df).select(
            DATE, hour, ACCOUNT, "log_time", "real_price", "order_key"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        purchases_state = self.ledger(
            "purchases",
            batch_df,
            batch_df.columns[1:],
            found_by=["hour_start", ACCOUNT],
        )
        combined_df = union_by_name(
            [
                purchases_state.lookup(batch_df, batch_id).withColumn(
                    "is_known", F.lit(True)
                ),
                batch_df,
            ]
        )
        purchases_df = materialize(
            combined_df.groupBy(*batch_df.columns).agg(
                (F.count("is_known") == 0).alias("is_new")
            )
        )
        purchases_state.append(purchases_df.filter("is_new"), batch_id)

        deltas_df = _compute_hourly_deltas(purchases_df)
        totals_state = self.ledger("hours", deltas_df, ["hour_start"])
        sum_exprs = [
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in deltas_df.schema[2:]
        ]
        previous_totals_df = totals_state.lookup(
            purchases_df.filter("is_new"), batch_id
        )
        if updated_dates := totals_state.append(
            union_by_name([previous_totals_df, deltas_df])
            .groupBy(DATE, "hour_start")
            .agg(*sum_exprs),
            batch_id,
        ):
            self.table.replace(
                totals_state.read(updated_dates).withColumn(
                    "revenue", or_zero("revenue")
                )
            )


class EarlyPurchases(KeyedLiveTable):
    """Signups whose account made a purchase within 24 hours, with the totals of those purchases.

    Signups are deduplicated on account and timestamp; purchases are not deduplicated. Either may arrive first.
    A state table stores both, and each batch looks up only its own accounts, within one day of their new rows.
    """

    logs = (SIGNUP_LOG, PURCHASE_LOG)
    schema = (
        "account_idx bigint, signup_time timestamp_ntz, purchases bigint, revenue bigint, "
        "first_purchase_time timestamp_ntz, created_date date"
    )
    key = (ACCOUNT, "signup_time")
    internal_columns = (DATE,)

    def transform(self, signups_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
        signups_df = signups_df.select(
            ACCOUNT, "log_time", F.lit(True).alias("is_signup")
        )
        purchases_df = purchases_df.select(
            ACCOUNT, "log_time", F.lit(False).alias("is_signup"), "real_price"
        )
        return get_account_events(union_by_name([signups_df, purchases_df]))

    def changes(
        self, batch_df: DataFrame, batch_id: int, table: VersionedTable
    ) -> DataFrame:
        key_columns = [ACCOUNT, "log_time", "is_signup", "arrival"]
        grouped_by_key = batch_df.withColumn(
            "arrival", F.lit(batch_id).cast("long")
        ).groupBy(DATE, *key_columns)
        new_events_df = materialize(
            grouped_by_key.agg(
                F.count("*").alias("purchases"), F.sum("real_price").alias("revenue")
            )
        )
        events_state = self.ledger(
            "events", new_events_df, key_columns, found_by=[ACCOUNT]
        )
        events_df = materialize(
            union_by_name(
                [
                    events_state.lookup(
                        _explode_date_offsets(new_events_df, -1, 0, 1), batch_id
                    ),
                    new_events_df,
                ]
            )
        )
        events_state.append(new_events_df, batch_id)

        signups_df = events_df.filter("is_signup").join(
            _explode_date_offsets(new_events_df, -1, 0).distinct(),
            [DATE, ACCOUNT],
            "left_semi",
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("purchases", "revenue")]
        purchases_df = (
            events_df.filter(~F.col("is_signup"))
            .groupBy(ACCOUNT, "log_time")
            .agg(*sum_exprs)
        )
        totals_df = _compute_first_day_totals(
            signups_df.select(ACCOUNT, "log_time").distinct(), purchases_df
        )
        return totals_df.withColumn(DATE, date_of("signup_time"))


def _compute_hourly_deltas(purchases_df: DataFrame) -> DataFrame:
    """Compute hourly increments from the new purchases. A payer is new if all their purchases in that hour are new."""
    is_new = F.col("is_new")
    per_payer_df = purchases_df.groupBy(DATE, "hour_start", ACCOUNT).agg(
        F.count_if(is_new).alias("purchases"),
        F.bool_and(is_new).cast("long").alias("paying_users"),
        F.sum(F.when(is_new, F.col("real_price"))).alias("revenue"),
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("purchases", "paying_users", "revenue")
    ]
    return (
        per_payer_df.filter(F.col("purchases") > 0)
        .groupBy(DATE, "hour_start")
        .agg(*sum_exprs)
    )


def _explode_date_offsets(events_df: DataFrame, *offsets: int) -> DataFrame:
    return events_df.select(
        ACCOUNT,
        F.explode(F.array(*[F.date_add(DATE, offset) for offset in offsets])).alias(
            DATE
        ),
    )


def _compute_first_day_totals(
    signups_df: DataFrame, purchases_df: DataFrame
) -> DataFrame:
    """Aggregate the purchases made within 24 hours of each signup.

    An account may have many signups and many purchases, so this avoids a many-to-many range join. A running sum
    in descending time order gives the account's total purchases at or after any timestamp. The first-day total is
    the running sum at signup time minus the running sum 24 hours later.
    """
    bounds = F.stack(
        F.lit(2),
        "log_time",
        F.lit(1),
        F.col("log_time") + seconds_interval(SECONDS_PER_DAY),
        F.lit(-1),
    ).alias("time", "sign")
    signup_bounds_df = signups_df.select(
        ACCOUNT, F.col("log_time").alias("signup_time"), bounds
    )
    purchase_events_df = purchases_df.withColumnRenamed(
        "log_time", "purchase_time"
    ).withColumn("time", F.col("purchase_time"))
    reverse_time_order = [F.desc("time"), F.asc_nulls_first("sign")]
    running_totals_df = with_running(
        union_by_name([signup_bounds_df, purchase_events_df]).fillna(
            0, ["purchases", "revenue"]
        ),
        [ACCOUNT],
        reverse_time_order,
        time_bucket("time", SECONDS_PER_MINUTE),
        sums=["purchases", "revenue"],
        minima=["purchase_time"],
    )
    totals_df = (
        running_totals_df.filter(F.col("sign").isNotNull())
        .groupBy(ACCOUNT, "signup_time")
        .agg(
            F.sum(F.col("sign") * F.col("purchases_so_far")).alias("purchases"),
            total(F.col("sign") * F.col("revenue_so_far")).alias("revenue"),
            F.min("purchase_time_so_far").alias("first_purchase_time"),
        )
    )
    return totals_df.filter(F.col("purchases") > 0)
