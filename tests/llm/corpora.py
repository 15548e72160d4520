"""Small test corpora. All texts, including any personal data or toxic language, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.sql import load_sql
from tests.support import assert_same_rows, connect_duckdb, create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "É é İ ß ǅ",
    "no break space\x85and\x1cseparator​",
    "null\x00byte and \U0001f3ae emoji, é and J̌",
    "日本語のテキスト、句読点。한국어 текст نص",
    "it's  we'll\n\n they've \n'd x.\nY, z..., <|endoftext|> <|ENDOFTEXT|>a<|startoftext|>b  ",
    "line\r\nline\r\nline\n\n\nline",
    "x" * 50_000,
    "again and " * 20_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    key row rows copies size length score kept spans shard slot line site position item entry head target weight
    stratum content slab twin ids piece offset sequence_id n_tokens col count _group _range _arrival
""".split()


def generate_random_text(rng: random.Random, num_words: int) -> str:
    """Generate random words from a vocabulary large enough that two texts share no 5-gram."""
    return " ".join(
        "".join(rng.choices("aeiklmnorst", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows in schema order. Omitted trailing columns are null."""
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create documents with sequential IDs from 0 and extra columns that conflict with internal column names."""
    return with_conflicting_columns(documents(spark, enumerate(texts)))


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def write_corpus(
    spark: SparkSession,
    corpus_dir: Path,
    docs: Iterable[Sequence],
    labels: Iterable[Sequence] = (),
) -> str:
    documents(spark, docs).write.parquet(f"{corpus_dir}/documents.parquet")
    create_df(spark, LABELS_SCHEMA, labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def assert_matches_corpus_sql(
    result_df: DataFrame, query_name: str, corpus_dir: str
) -> None:
    """Assert that the leading columns of `result_df` match the named DuckDB query run on the corpus."""
    with connect_duckdb(corpus_dir) as connection:
        expected = connection.sql(load_sql(query_name))
        assert result_df.columns[: len(expected.columns)] == expected.columns
        assert_same_rows(result_df.select(*expected.columns), expected.fetchall())
