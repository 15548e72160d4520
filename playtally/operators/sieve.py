"""Bloom filter pre-filtering, to avoid shuffling rows that cannot match in a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the bitmap at 8 MB. Beyond four million keys it saturates, which only raises the false positive rate.
MAX_BITMAP_WORDS = 1 << 20

_BITS_PER_WORD = 64

# Sixteen bits per key gives a false positive rate of about 6%.
_KEYS_PER_WORD = 4


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, max_words: int = MAX_BITMAP_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in `keys_df` and rows whose key is definitely not.

    Rows are probed against a broadcast bitmap of key hashes, so `df` is not shuffled. The candidates include
    every match plus some false positives, and still need an exact join. `keys_df` is counted eagerly, and
    each output scans `df` separately.
    """
    num_words = min(keys_df.count() // _KEYS_PER_WORD + 1, max_words)
    # Cast first, because equal numbers of different types hash differently.
    bit_position = F.pmod(
        F.xxhash64(F.col(key).cast(keys_df.schema[key].dataType)),
        F.lit(num_words * _BITS_PER_WORD),
    )
    word_index = F.floor(bit_position / _BITS_PER_WORD)
    bit_index = (bit_position % _BITS_PER_WORD).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_flags")
    )

    probed_df = df.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    is_candidate = F.getbit("_flags", bit_index).eqNullSafe(1)
    return probed_df.filter(is_candidate).drop(*bitmap.columns), probed_df.filter(
        ~is_candidate
    ).drop(*bitmap.columns)
