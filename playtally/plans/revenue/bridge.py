"""Week-over-week revenue bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.aggregates import total
from playtally.functions.columns import or_zero
from playtally.functions.times import week_start
from playtally.operators.calendar import DATE, date_window, fill_missing_dates
from playtally.plans.events import ACCOUNT, get_account_events
from playtally.sources.logs import Source, read_table
from playtally.sources.schemas import PURCHASE_LOG


def revenue_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Break down the weekly change in revenue into new, returned, expansion, contraction and lapsed revenue.

    revenue = previous_revenue + new_revenue + returned_revenue + expansion - contraction - lapsed_revenue

    `expansion` and `contraction` come from accounts that purchased in both weeks. `lapsed_revenue` is the
    previous week's spend by accounts with no purchase this week. Weeks start on Monday, and weeks without
    purchases still get a row. Purchases need an account and a timestamp; duplicates and refunds are included.
    """
    purchases = get_account_events(read_table(spark, source, PURCHASE_LOG))
    weekly_spend = purchases.groupBy(ACCOUNT, week_start(DATE).alias(DATE)).agg(
        total("real_price").alias("spend")
    )
    account_window = date_window(ACCOUNT)
    days_since_previous = F.datediff(DATE, F.lag(DATE).over(account_window))
    spend_with_previous = weekly_spend.withColumns(
        {
            "days_since": days_since_previous,
            "earlier": F.when(
                days_since_previous == 7, F.lag("spend").over(account_window)
            ),
        }
    )

    spend = F.col("spend")
    spend_delta = F.col("spend") - F.col("earlier")
    bridge_cols = {
        "new_revenue": F.when(F.col("days_since").isNull(), spend),
        "returned_revenue": F.when(F.col("days_since") > 7, spend),
        "expansion": F.when(spend_delta > 0, spend_delta),
        "contraction": F.when(spend_delta < 0, -spend_delta),
    }
    weekly_totals = spend_with_previous.groupBy(DATE).agg(
        *[total(amount).alias(name) for name, amount in bridge_cols.items()],
        total("earlier").alias("carried_over"),
        total(spend).alias("revenue"),
    )
    all_weeks = (
        fill_missing_dates(weekly_totals)
        .filter(F.col(DATE) == week_start(DATE))
        .fillna(0)
    )
    previous_revenue = or_zero(F.lag("revenue").over(date_window()))
    return all_weeks.select(
        F.col(DATE).alias("week_start"),
        previous_revenue.alias("previous_revenue"),
        *bridge_cols,
        (previous_revenue - F.col("carried_over")).alias("lapsed_revenue"),
        "revenue",
    )
