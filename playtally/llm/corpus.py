"""Corpus readers, shared column expressions, and sampling helpers."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm.lookups import join_groups
from playtally.llm.staging import stage
from playtally.sources.files import total_bytes

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# A word is a run of any characters other than the six ASCII whitespace characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Spark's minimum file split size. With less input than this per core, some cores would be idle.
_MIN_SPLIT_BYTES = 4 << 20

_COPIES_PER_BLOCK = 10_000


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `documents` table, repartitioning it if it is too small to be split across all cores."""
    path = f"{folder}/documents.parquet"
    num_cores = spark.sparkContext.defaultParallelism
    docs = spark.read.parquet(path)
    return (
        docs.repartition(num_cores)
        if total_bytes(spark, path) < num_cores * _MIN_SPLIT_BYTES
        else docs
    )


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `labels` table: `quality` and `toxic`, each 0 or 1, for a subset of `doc_id` values."""
    return spark.read.parquet(f"{folder}/labels.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder` (default: TOKENIZER_DIR). It must exist on every executor."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def doc_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def row_key(*extra_columns: str) -> Column:
    """Build a key from the id and a hash of the text and `extra_columns`, since ids may be null or duplicated."""
    return F.struct(doc_id(), F.xxhash64("text", *extra_columns).alias("content"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it in a higher-order array function."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def sample_by_id(
    df: DataFrame, sample_size: int, id_column: str = "doc_id"
) -> DataFrame:
    """Return the `sample_size` rows with the lowest id hashes, as a training sample.

    Prefilters to about twice the sample size. Otherwise every task would return `sample_size` rows.
    """
    hash_fraction = F.pmod(F.xxhash64(id_column), 2**53) / 2**53
    candidates = df.filter(hash_fraction * df.count() < 2 * sample_size + 100)
    return candidates.orderBy(hash_fraction, *df.columns).limit(sample_size)


def resample_rows(docs: DataFrame, key: Column, quotas: DataFrame) -> DataFrame:
    """Downsample or upsample the rows of `docs`, passing their columns through unchanged.

    `quotas` has one row per `key`, with its input row count in `rows` and its target row count in `copies`.
    Rows without a quota are kept once.
    """
    keyed_docs = docs.select(key.alias("key"), F.struct("*").alias("row"))
    changed_quotas = stage(quotas.filter(F.col("copies") != F.col("rows")), "quotas")
    joined_df = join_groups(
        keyed_docs,
        changed_quotas.withColumn("members", F.col("rows")),
        "key",
        salt="key",
        how="left",
    )
    copy_counts = joined_df.select(
        "row", F.expr("coalesce(copies div rows, 1)").alias("copies")
    )

    # If the target count does not divide evenly among a key's rows, one row is replicated for the remainder.
    remainder = F.col("copies") % F.col("rows")
    if not changed_quotas.filter(remainder > 0).isEmpty():
        remaining_copies = F.explode(
            F.sequence(remainder, F.lit(1), F.lit(-_COPIES_PER_BLOCK))
        )
        blocks = (
            joined_df.filter(remainder > 0)
            .dropDuplicates(["key"])
            .select("row", remaining_copies.alias("left"))
        )
        copy_counts = copy_counts.union(
            blocks.hint("rebalance").select(
                "row", F.least("left", F.lit(_COPIES_PER_BLOCK))
            )
        )
    return copy_counts.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")
