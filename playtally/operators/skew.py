"""Hot key detection and salting helpers that spread skewed joins and sorts across tasks."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.session import materialize

logger = logging.getLogger(__name__)

ROWS_PER_SALT_BUCKET = 100_000

# Caps the broadcast size, at 12 bytes per key. Any key outside the top 100,000 holds less than
# 1/100,000 of the rows and gets a single salt bucket, like a non-skewed key.
MAX_HOT_KEYS = 100_000

# One million integer keys take 8 MB.
MAX_BROADCAST_KEYS = 1_000_000


def find_hot_keys(
    df: DataFrame,
    key: str,
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
    limit: int = MAX_HOT_KEYS,
    weight: str | None = None,
) -> DataFrame:
    """Return the `_key_hash` and salt bucket count (`_lanes`) of each key that needs multiple buckets.

    This triggers a Spark job. Hashing keeps the row size fixed regardless of key length; colliding keys just
    share a bucket count. If there are more than `limit` hot keys, the most frequent are returned and a warning
    is logged. If `weight` is given, that column is summed instead of counting rows.
    """
    key_counts_df = df.groupBy(F.xxhash64(key).alias("_key_hash")).agg(
        F.sum(weight or F.lit(1)).alias("count")
    )
    hot_counts_df = key_counts_df.filter(F.col("count") > rows_per_lane)
    hot_keys_df = materialize(
        hot_counts_df.select(
            "_key_hash",
            F.ceil(F.col("count") / rows_per_lane).cast("int").alias("_lanes"),
        )
    )
    hot_key_count = hot_keys_df.count()
    if hot_key_count > limit:
        logger.warning(
            "%d values of %s are busy, and only %d of them are spread over tasks",
            hot_key_count,
            key,
            limit,
        )
    # With no hot keys the limit is 0, which lets Spark prune the hot key handling from the plan.
    return hot_keys_df.orderBy(F.desc("_lanes"), "_key_hash").limit(
        min(hot_key_count, limit)
    )


def with_salt_bucket_count(df: DataFrame, key: str, busy: DataFrame) -> DataFrame:
    """Add the salt bucket count (`_lanes`) from `busy`, the output of `find_hot_keys`. Other keys get null."""
    return df.join(
        F.broadcast(busy), F.xxhash64(key) == F.col("_key_hash"), "left"
    ).drop("_key_hash")


def when_hot_key(value: Column) -> Column:
    """Return `value` for rows with a hot key, otherwise null. Apply `with_salt_bucket_count` first."""
    return F.when(F.col("_lanes").isNotNull(), value)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
    busy: DataFrame | None = None,
    salt: Sequence[str] | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df`, which must be unique on `key`, splitting each hot key into salt buckets.

    Only lookup rows with a hot key are replicated, once per bucket. A row's bucket is a hash of its `salt`
    columns (all columns by default) and its input partition ID. This spreads even duplicate rows, and is
    deterministic across task retries. `how` can be any join type that drops unmatched lookup rows.
    Unless the hot keys are passed as `busy`, finding them takes an extra scan of `df`.
    `strategy` is a join hint for the lookup side.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the lookup's unmatched rows")
    busy = find_hot_keys(df, key, rows_per_lane) if busy is None else busy
    bucket_count = F.coalesce("_lanes", F.lit(1))
    salt_bucket = F.pmod(
        F.xxhash64(F.spark_partition_id(), *(salt or df.columns)), bucket_count
    ).cast("int")
    all_buckets = F.explode(F.sequence(F.lit(0), bucket_count - 1))
    left_df = with_salt_bucket_count(df, key, busy).select(
        *df.columns, salt_bucket.alias("_lane")
    )
    right_df = with_salt_bucket_count(lookup_df, key, busy).select(
        *lookup_df.columns, all_buckets.alias("_lane")
    )
    return left_df.join(
        right_df.hint(strategy) if strategy else right_df, [key, "_lane"], how
    ).drop("_lane")


@dataclass(frozen=True)
class KeySet:
    """Distinct integer join keys, counted once up front to choose between a broadcast and a salted join."""

    MEMBER: ClassVar[str] = "_is_member"

    keys: DataFrame
    key: str
    few: bool

    @classmethod
    def of(
        cls, df: DataFrame, key: str, max_broadcast_keys: int = MAX_BROADCAST_KEYS
    ) -> KeySet:
        keys_df = materialize(df.select(key, F.lit(True).alias(cls.MEMBER)).distinct())
        return cls(keys_df, key, keys_df.count() <= max_broadcast_keys)

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Join `df` to the keys. A left join adds the `MEMBER` column, which is true on a match and otherwise null."""
        if self.few:
            return df.join(F.broadcast(self.keys), self.key, how)
        return salted_join(df, self.keys, self.key, how)
