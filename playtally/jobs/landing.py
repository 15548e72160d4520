"""Partition the raw logs by date so that daily runs read only the partitions they need."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.times import date_of
from playtally.operators.combine import union_by_name
from playtally.session import run_concurrently, materialize
from playtally.sources.logs import (
    LANDED_DATE,
    QUARANTINE,
    Files,
    Source,
    resolve_location,
    read_logs,
)
from playtally.sources.manifest import Manifest
from playtally.sources.partitioned import PartitionedTable
from playtally.sources.schemas import LOGS, Log
from playtally.validation import require_date


def land_logs_by_day(
    spark: SparkSession, source: Source, target: str, first_day: date | None = None
) -> DataFrame:
    """Write every log row, unchanged, to `<target>/<log>/landed_date=<date>`.

    Rows with a null timestamp go to `landed_date=quarantine`. A rerun overwrites all previously landed data,
    so a partition whose rows are no longer in the source is emptied. With `first_day`, only the quarantine
    and partitions from that date onward are overwritten. Earlier partitions are left unchanged, and earlier
    dates are not read if the source specifies a date column. `target` can then be used as the source for any
    other job.

    Returns `row_count`, `first_time` and `last_time` for each `log_name` and `destination` written by
    this run, read back from the output files.
    """
    paths = {log: f"{target.rstrip('/')}/{log.name}" for log in LOGS}
    start_partition = (
        "" if first_day is None else require_date(first_day, "first_day").isoformat()
    )
    for log, path in paths.items():
        source_location = resolve_location(spark, source, log)
        if (
            isinstance(source_location, Files)
            and source_location.path.rstrip("/").removesuffix(".parquet") == path
        ):
            raise ValueError(
                "logs cannot be landed into the folder that they are read from"
            )
        if start_partition < (
            archived_before := Manifest.read(spark, path).archived_before or ""
        ):
            raise ValueError(
                f"{log.name} is archived up to {archived_before}, so first_day must not be earlier"
            )

    logs = read_logs(spark, source, first_day)
    return union_by_name(
        run_concurrently(
            spark,
            lambda log: _overwrite_partitions(
                logs[log], log, paths[log], start_partition
            ),
            LOGS,
        )
    )


def _overwrite_partitions(
    df: DataFrame, log: Log, path: str, start_partition: str
) -> DataFrame:
    """Overwrite the partitions from `start_partition` onward and return a summary of them.

    The quarantine partition sorts lexicographically after every date, so it is always overwritten.
    """
    spark = df.sparkSession
    partition_date = (
        F.col(LANDED_DATE) if LANDED_DATE in df.columns else date_of(log.time)
    )
    landing_df = df.withColumn(
        LANDED_DATE, F.coalesce(partition_date.cast("string"), F.lit(QUARANTINE))
    )
    table = PartitionedTable(spark, path, landing_df.schema, LANDED_DATE)
    table.recover()

    previous_manifest = Manifest.read(spark, path)
    pending_manifest = previous_manifest.amend(
        spark, path, schema=landing_df.schema.jsonValue(), latest_loads=None
    )
    stale_partitions = [
        partition for partition in table.labels() if partition >= start_partition
    ]
    written_partitions = table.replace(
        (
            landing_df.filter(F.col(LANDED_DATE) >= start_partition)
            if start_partition
            else landing_df
        ),
        stale_partitions,
    )

    # An interrupted run leaves no load times in the manifest, so all partitions must be rescanned.
    summary_df = materialize(
        _summarise_landed_rows(
            table.read(
                None if previous_manifest.latest_loads is None else written_partitions
            ),
            log,
        )
    )
    latest_loads = {
        partition: load_time
        for partition, load_time in (previous_manifest.latest_loads or {}).items()
        if partition < start_partition
    }
    latest_loads |= {
        row.destination: row.latest_load
        for row in summary_df.collect()
        if row.latest_load and row.first_time
    }
    pending_manifest.amend(spark, path, latest_loads=latest_loads)
    return summary_df.filter(F.col("destination") >= start_partition).drop(
        "latest_load"
    )


def _summarise_landed_rows(landed_df: DataFrame, log: Log) -> DataFrame:
    load_time = (
        F.col("load_time")
        if "load_time" in map(str.lower, landed_df.columns)
        else F.lit(None)
    )
    return landed_df.groupBy(
        F.lit(log.name).alias("log_name"), F.col(LANDED_DATE).alias("destination")
    ).agg(
        F.count("*").alias("row_count"),
        F.min(log.time).alias("first_time"),
        F.max(log.time).alias("last_time"),
        F.max(load_time).cast("string").alias("latest_load"),
    )
