"""K-means segmentation of players by activity and spend."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.models.activity import (
    ACTIVITY_LOGS,
    build_activity_events,
    aggregate_daily_totals,
)
from playtally.operators.calendar import DATE
from playtally.plans.events import ACCOUNT
from playtally.session import run_concurrently, materialize
from playtally.sources.logs import Source, read_tables
from playtally.validation import require_positive

FEATURE_COLUMNS = ("sessions", "login_days", "play_seconds", "revenue")

# The number of training tasks depends only on the player count, not on the Spark cluster size.
_PLAYERS_PER_TASK = 200_000
_MIN_TASKS = 8


def player_segments(
    spark: SparkSession, source: Source, segments: int = 5, attempts: int = 4
) -> DataFrame:
    """Return the four features and k-means `segment` of every account with a login.

    Features are log1p-transformed and standardised so that none dominates. K-means can converge to a poor
    local optimum, so it is run `attempts` times and the lowest-cost model is kept. Segments are numbered
    from 0 in ascending order of engagement.
    """
    require_positive(attempts, "attempts")
    players = materialize(
        _build_player_features(
            build_activity_events(read_tables(spark, source, ACTIVITY_LOGS))
        )
    )
    scaled_df = _standardise_features(players)
    if scaled_df is None:
        return players.withColumn("segment", F.lit(0))
    train_df = _order_deterministically(scaled_df)

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            featuresCol="point",
            predictionCol="cluster",
            k=segments,
            seed=seed,
            maxIter=50,
            tol=1e-2,
        )
        return kmeans.fit(train_df)

    model = min(
        run_concurrently(spark, fit_kmeans, range(attempts)),
        key=lambda candidate: candidate.summary.trainingCost,
    )
    engagement = [centroid.sum() for centroid in model.clusterCenters()]
    sorted_clusters = sorted(range(len(engagement)), key=engagement.__getitem__)
    segment = F.array_position(F.lit(sorted_clusters), F.col("cluster")) - 1
    return model.transform(scaled_df).select(
        *players.columns, segment.cast("int").alias("segment")
    )


def _order_deterministically(df: DataFrame) -> DataFrame:
    """Repartition and sort by account for reproducibility, since k-means samples initial centroids by row position."""
    num_partitions = max(math.ceil(df.count() / _PLAYERS_PER_TASK), _MIN_TASKS)
    return materialize(
        df.repartition(num_partitions, ACCOUNT)
        .sortWithinPartitions(ACCOUNT)
        .select("point")
    )


def _build_player_features(events: DataFrame) -> DataFrame:
    # Only logins keep their date, so an account's other rows are combined into one before the shuffle.
    daily_totals = aggregate_daily_totals(
        events.withColumn(DATE, F.when(F.col("sessions") > 0, F.col(DATE)))
    )
    account_totals = daily_totals.groupBy(ACCOUNT).agg(
        F.sum("sessions").alias("sessions"),
        F.count(DATE).alias("login_days"),
        F.sum("play_seconds").alias("play_seconds"),
        F.sum("revenue").alias("revenue"),
    )
    return account_totals.filter(F.col("sessions") > 0)


def _standardise_features(players: DataFrame) -> DataFrame | None:
    """Add the standardised feature vector `point`, or return None if all features are constant."""
    log_features = {name: F.log1p(name) for name in FEATURE_COLUMNS}
    feature_stats = players.agg(
        *[
            F.struct(
                F.avg(value), F.stddev_pop(value), F.min(name) < F.max(name)
            ).alias(name)
            for name, value in log_features.items()
        ]
    ).first()
    scaled_features = {
        f"scaled_{name}": (log_features[name] - mean) / stddev
        for name, (mean, stddev, has_variance) in feature_stats.asDict().items()
        if has_variance and stddev
    }
    if not scaled_features:
        return None
    return VectorAssembler(
        inputCols=list(scaled_features), outputCol="point"
    ).transform(players.withColumns(scaled_features))
