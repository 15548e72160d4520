"""Turn raw documents into packed training sequences: filter, deduplicate (exact and near), mix and pack.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last return only the `documents` columns. Null text is treated as empty, other
nulls are preserved, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playtally.llm.corpus import DOCUMENT_COLUMNS, read_documents
from playtally.llm.exact_dedup import drop_exact_duplicates
from playtally.llm.mixing import mix_sources
from playtally.llm.near_duplicates.join import drop_near_duplicates
from playtally.llm.queries import MIX_CONFIG, build_packing_plan, build_toxicity_model
from playtally.llm.staging import load_or_compute
from playtally.llm.toxicity.classifier import drop_toxic
from playtally.session import scratch_path
from playtally.sources.files import read_json, total_bytes, write_json


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`.

    Empty texts and non-toxic duplicates are kept.
    """
    return drop_toxic(
        docs.select(*DOCUMENT_COLUMNS), build_toxicity_model(spark, sf_dir)
    )


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs.select(*DOCUMENT_COLUMNS))


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Blank texts are never clustered."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, using each row at most twice. Copies keep their original id."""
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, including those of upsampled copies, a position in a training sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("exact_dedup", deduplicate_exactly),
    ("jaccard_join", deduplicate_nearly),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, work_folder: str | None = None
) -> DataFrame:
    """Run all stages on `documents`, checkpointing each stage's output to `work_folder`.

    `work_folder` defaults to a new folder in the shared scratch directory. Pass the folder of an interrupted
    run to resume after its last completed stage. Raises ValueError if the input path or size has changed.
    """
    folder = work_folder or scratch_path(spark, "pipeline")
    docs = read_documents(spark, sf_dir)
    _validate_work_folder(spark, folder, sf_dir)
    for name, stage_fn in STAGES:
        docs = load_or_compute(
            spark, partial(stage_fn, spark, docs, sf_dir), f"{folder}/{name}"
        )
    return docs


def _validate_work_folder(spark: SparkSession, folder: str, sf_dir: str) -> None:
    paths = [f"{sf_dir.rstrip('/')}/{name}.parquet" for name in ("documents", "labels")]
    sizes = {path: total_bytes(spark, path) for path in paths}
    saved_sizes = read_json(spark, f"{folder}/_input.json")
    if saved_sizes is None:
        write_json(spark, f"{folder}/_input.json", sizes)
    elif saved_sizes != sizes:
        raise ValueError(
            f"{folder} holds the stages of another input, {saved_sizes}; take a new folder"
        )
