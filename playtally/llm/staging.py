"""Stage an operator's intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from playtally.session import overriding, scratch_path
from playtally.sources.files import exists

# Shuffle files are no longer needed once the result has been written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def save(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` as Parquet to a new directory and return a DataFrame that reads them back."""
    spark = rows.sparkSession
    with overriding(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def load_or_compute(
    spark: SparkSession, compute: Callable[[], DataFrame], path: str
) -> DataFrame:
    """Load the table at `path` if a previous run completed it; otherwise call `compute` and save the result.

    Partial output from an interrupted run is left in place. Retries write to `path`-2, `path`-3, etc.
    """
    attempt_path, attempt = path, 1
    while exists(spark, attempt_path):
        if exists(spark, f"{attempt_path}/_SUCCESS"):
            return spark.read.parquet(attempt_path)
        attempt += 1
        attempt_path = f"{path}-{attempt}"
    return save(compute(), attempt_path)


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Save `rows` to the shared scratch directory. Unlike a checkpoint, the result supports column pruning."""
    return save(rows, scratch_path(rows.sparkSession, label))
