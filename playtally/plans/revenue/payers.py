"""Payers ranked by net revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.functions.aggregates import total
from playtally.functions.ratios import safe_divide, truncated_divide
from playtally.functions.times import month_start
from playtally.operators.calendar import DATE
from playtally.operators.ranking import with_ranks
from playtally.plans.events import ACCOUNT, get_account_events
from playtally.sources.logs import Source, read_table
from playtally.sources.schemas import PURCHASE_LOG
from playtally.validation import require_positive

# Number of hash buckets per month in the first stage of the top-N ranking.
_TOP_N_BUCKETS = 1024


def top_payers(spark: SparkSession, source: Source, top: int = 100) -> DataFrame:
    """Return each month's `top` accounts by net revenue, with their share of that month's revenue.

    Only accounts with positive net revenue are included, and ties go to the lower account number.
    Ranking runs in two stages: top N per hash bucket, then top N per month. The monthly total is the
    sum of the bucket totals, each taken from the bucket's first-ranked row.
    """
    require_positive(top, "top")
    purchases = get_account_events(read_table(spark, source, PURCHASE_LOG))
    payers = (
        purchases.groupBy(month_start(DATE).alias("month_start"), ACCOUNT)
        .agg(total("real_price").alias("revenue"), F.count("*").alias("purchases"))
        .filter(F.col("revenue") > 0)
    )
    order = (F.desc("revenue"), F.asc(ACCOUNT))
    bucket_window = Window.partitionBy("month_start", "heat")
    month_window = Window.partitionBy("month_start")
    candidates = (
        payers.withColumn("heat", F.pmod(F.xxhash64(ACCOUNT), F.lit(_TOP_N_BUCKETS)))
        .withColumn("heat_rank", F.row_number().over(bucket_window.orderBy(*order)))
        .withColumn("heat_revenue", F.sum("revenue").over(bucket_window))
        .filter(F.col("heat_rank") <= top)
    )
    month_revenue = F.sum(F.when(F.col("heat_rank") == 1, F.col("heat_revenue"))).over(
        month_window
    )
    return candidates.select(
        "month_start",
        F.row_number().over(month_window.orderBy(*order)).alias("payer_rank"),
        ACCOUNT,
        "revenue",
        "purchases",
        safe_divide("revenue", month_revenue).alias("revenue_share"),
    ).filter(F.col("payer_rank") <= top)


def revenue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per payer percentile band, from the highest spenders (1) to the lowest (100).

    Only accounts with a positive net total are included. Distinct totals are ranked instead of individual
    accounts; tied accounts are then allocated to the bands that their rank range overlaps.
    """
    purchases = get_account_events(read_table(spark, source, PURCHASE_LOG))
    totals = (
        purchases.groupBy(ACCOUNT)
        .agg(total("real_price").alias("spend"))
        .filter(F.col("spend") > 0)
    )
    ranked = with_ranks(
        totals.groupBy("spend").count(), [], "spend", "count", descending=True
    )

    def rank_to_band(rank: Column) -> Column:
        return (truncated_divide(rank * 100 - 1, "group_size") + 1).cast("int")

    def get_max_rank(band: Column) -> Column:
        return truncated_divide(band * F.col("group_size"), F.lit(100))

    band = F.col("percent_band")
    last_rank = F.col("last_rank")
    rank_offset = last_rank - F.col("count")
    allocations = (
        ranked.withColumn(
            "percent_band",
            F.explode(
                F.sequence(rank_to_band(rank_offset + 1), rank_to_band(last_rank))
            ),
        )
        .withColumn(
            "payers",
            F.least(last_rank, get_max_rank(band))
            - F.greatest(rank_offset, get_max_rank(band - 1)),
        )
        .filter(F.col("payers") > 0)
    )
    bands = allocations.groupBy("percent_band").agg(
        F.sum("payers").alias("payers"),
        F.sum(F.col("payers") * F.col("spend")).alias("revenue"),
        F.min("spend").alias("min_revenue"),
    )
    band_window = Window.orderBy("percent_band")
    total_revenue = F.sum("revenue").over(
        band_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return bands.withColumn(
        "cumulative_share",
        safe_divide(F.sum("revenue").over(band_window), total_revenue),
    )
