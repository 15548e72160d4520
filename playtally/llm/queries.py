"""Queries that run each corpus operator with production settings on the full `documents` table in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm.corpus import read_documents, read_labels, tokenizer_path
from playtally.llm.encoding import tokenize_and_chunk
from playtally.llm.exact_dedup import find_exact_duplicates
from playtally.llm.line_dedup import remove_boilerplate
from playtally.llm.mixing import MixConfig, plan_mix
from playtally.llm.near_duplicates.join import find_near_duplicates
from playtally.llm.packing import pack_sequences
from playtally.llm.pii.detection import find_pii, train_span_model
from playtally.llm.pii.patterns import PII_KINDS
from playtally.llm.quality import evaluate_quality
from playtally.llm.sharding import assign_shards
from playtally.llm.token_counts import count_tokens
from playtally.llm.toxicity.classifier import (
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0

MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)
NUM_SHARDS = 8
NUM_FOLDS = 5


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII per document, returning counts and a digest of the pattern matches, and all spans as a string."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    docs_df = read_documents(spark, folder)
    return find_pii(docs_df, train_span_model(docs_df)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_KINDS
        ],
        F.sha2(format_spans(filter_spans(*PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, at Jaccard threshold 0.8 on five-word shingles."""
    return find_near_duplicates(read_documents(spark, folder))


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text after removing lines that appear in ten or more sources."""
    return remove_boilerplate(read_documents(spark, folder))


def token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 1024 tokens."""
    counts_df = count_tokens(
        read_documents(spark, folder),
        tokenizer_path(COUNTING_TOKENIZER, tokenizer_folder),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and filter result, with cutoffs certified per language on `labels`."""
    verdicts_df = evaluate_quality(
        read_documents(spark, folder), read_labels(spark, folder)
    ).verdicts
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return verdicts_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "score", "worst_rule", "cutoff"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count sampled per document, with source weights cycling 5, 2, 1 and a 150% word budget."""
    plan_df = plan_mix(read_documents(spark, folder), MIX_CONFIG)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the position of each document chunk after packing into 2048-token sequences."""
    return build_packing_plan(read_documents(spark, folder), tokenizer_folder)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scores_df = score_toxicity(
        read_documents(spark, folder), build_toxicity_model(spark, folder)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication on whitespace-normalised text."""
    verdicts_df = find_exact_duplicates(read_documents(spark, folder))
    return verdicts_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of eight byte-balanced shards, clustered by source, language and length."""
    layout_df = assign_shards(read_documents(spark, folder), NUM_SHARDS)
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return layout_df.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_metric,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def build_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity model on the folder's labelled documents, excluding the 20% holdout."""
    return train_toxicity_model(
        read_documents(spark, folder),
        read_labels(spark, folder).filter(~_is_held_out()),
    )


def build_packing_plan(
    docs_df: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the chunks of `docs_df` with their packed positions. Each chunk's token ids are replaced by a checksum."""
    chunks_df = tokenize_and_chunk(
        docs_df,
        tokenizer_path(PACKING_TOKENIZER, tokenizer_folder),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pack_sequences(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    ).pieces


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


QUERIES = (
    personal_data,
    near_duplicate_groups,
    texts_without_boilerplate,
    token_counts,
    quality_verdicts,
    source_mix,
    packed_pieces,
    toxicity_scores,
    exact_duplicates,
    shard_layout,
)
