"""A live table built from the stream of concurrent user (CCU) samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.aggregates import latest_peak, truncated_mean
from playtally.sources.schemas import CCU_LOG
from playtally.streaming.live import OverwriteLiveTable


class CcuWindows(OverwriteLiveTable):
    """Mean and peak concurrent users over a one-hour window sliding every 15 minutes. State grows by 96 rows a day."""

    logs = (CCU_LOG,)
    schema = (
        "window_start timestamp_ntz, samples bigint, avg_ccu bigint, peak_ccu bigint, "
        "peak_ccu_time timestamp_ntz, month int"
    )
    partition_column = "month"
    internal_columns = ("month",)
    output_mode = "update"

    def transform(self, samples_df: DataFrame) -> DataFrame:
        peak = latest_peak("ccu_count", "ccu_time")
        windowed_df = (
            samples_df.dropna(subset=["ccu_time", "ccu_count"])
            .groupBy(F.window("ccu_time", "60 minutes", "15 minutes"))
            .agg(
                F.count("*").alias("samples"),
                truncated_mean("ccu_count").alias("avg_ccu"),
                peak["value"].cast("long").alias("peak_ccu"),
                peak["time"].alias("peak_ccu_time"),
            )
        )
        window_start = F.col("window.start")
        month = F.year(window_start) * 100 + F.month(window_start)
        return windowed_df.withColumns(
            {"window_start": window_start, "month": month}
        ).drop("window")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, ["window_start"])
