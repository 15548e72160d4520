"""Bitmap encoding of date sets to reduce shuffle size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.calendar import DATE

_BITS_PER_WORD = 64


def distinct_key_dates(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct (`key`, `created_date`) pairs, partitioned by `key`.

    A later window or join on `key` needs no shuffle. Packing dates into bitmaps deduplicates them on the
    map side, and each key is shuffled as one row per 64 dates rather than one per date. The bitmaps are
    unpacked after the shuffle.
    """
    bit_index = F.pmod(F.unix_date(DATE), F.lit(_BITS_PER_WORD))
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmaps = df.groupBy(key, F.date_sub(DATE, bit_index).alias("_first_date")).agg(
        F.bit_or(bit_mask).alias("_flags")
    )
    return (
        bitmaps.repartition(key)
        .withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(_BITS_PER_WORD - 1))))
        .filter(F.getbit("_flags", "_bit") == 1)
        .select(key, F.date_add("_first_date", "_bit").alias(DATE))
    )
