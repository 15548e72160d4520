"""A live table built from the stream of account closures and cancellations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.plans.events import ACCOUNT, get_closure_events, is_latest_event_closure
from playtally.sources.schemas import CANCELLATION, CLOSURE, WITHDRAWAL_LOG
from playtally.streaming.live import KeyedLiveTable
from playtally.streaming.versioned import VersionedTable
from playtally.validation import require_positive


class WithdrawalState(KeyedLiveTable):
    """The closure status of each account, determined by event time rather than arrival order.

    Spark's state store holds one row per account, and each batch appends the rows it changed. Accounts are
    hash-partitioned into `buckets`, which are compacted one at a time. The bucket count must not change when
    the stream is resumed.
    """

    logs = (WITHDRAWAL_LOG,)
    schema = (
        "account_idx bigint, is_closed boolean, last_event_time timestamp_ntz, "
        "closures bigint, cancellations bigint, bucket int"
    )
    key = (ACCOUNT,)
    partition_column = "bucket"
    internal_columns = ("bucket",)
    output_mode = "update"
    fixed_options = ("buckets",)

    def __init__(
        self, spark: SparkSession, path: str, checkpoint_path: str, buckets: int = 32
    ):
        super().__init__(spark, path, checkpoint_path)
        self.buckets = require_positive(buckets, "buckets")

    def transform(self, withdrawals_df: DataFrame) -> DataFrame:
        account_states_df = (
            get_closure_events(withdrawals_df)
            .groupBy(ACCOUNT)
            .agg(
                is_latest_event_closure().alias("is_closed"),
                F.max("log_time").alias("last_event_time"),
                F.count_if(F.col("log_type") == CLOSURE).alias("closures"),
                F.count_if(F.col("log_type") == CANCELLATION).alias("cancellations"),
            )
        )
        return account_states_df.withColumn(
            "bucket", F.pmod(F.xxhash64(ACCOUNT), F.lit(self.buckets)).cast("int")
        )

    def changes(
        self, batch_df: DataFrame, batch_id: int, table: VersionedTable
    ) -> DataFrame:
        return batch_df
