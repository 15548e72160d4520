"""Tests that run the corpus queries on full tables with production settings."""

import hashlib
import random
import zlib

import pytest

from playtally.cli import main
from playtally.llm import queries
from playtally.llm.corpus import read_labels
from playtally.session import run_concurrently
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    generate_random_text,
    write_corpus,
)
from tests.support import rows_of

SQL_NAME_BY_QUERY = {
    queries.near_duplicate_groups: "near_duplicate_groups",
    queries.texts_without_boilerplate: "texts_without_boilerplate",
    queries.quality_verdicts: "quality_measures",
    queries.exact_duplicates: "exact_duplicates",
}


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    labels = [(i, i % 2, i % 3 or None) for i in range(len(EDGE_CASE_TEXTS))]
    return write_corpus(
        spark, tmp_path_factory.mktemp("odd"), enumerate(EDGE_CASE_TEXTS * 2), labels
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty"), [])


@pytest.mark.parametrize("query", queries.QUERIES)
def test_query_handles_edge_case_documents_and_empty_input(
    spark, odd_corpus, empty_corpus, query
):
    result_df = query(spark, odd_corpus)
    empty_df = query(spark, empty_corpus)
    assert {row.doc_id for row in result_df.collect()} == set(
        range(2 * len(EDGE_CASE_TEXTS))
    )
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes
    if query in SQL_NAME_BY_QUERY:
        assert_matches_corpus_sql(result_df, SQL_NAME_BY_QUERY[query], odd_corpus)


@pytest.mark.parametrize("query", SQL_NAME_BY_QUERY)
def test_query_matches_reference_sql(spark, medium_tables, query):
    assert_matches_corpus_sql(
        query(spark, medium_tables), SQL_NAME_BY_QUERY[query], medium_tables
    )


def test_pii_is_listed_by_kind_and_only_pattern_spans_are_hashed(spark, tmp_path):
    # The personal data is synthetic.
    corpus_dir = write_corpus(
        spark, tmp_path, [(1, "10.0.0.1 é b@example.com, Dr. Okafor and a@example.com")]
    )
    pattern_spans = "email:11:24,email:41:54,ip:0:8"
    digest = hashlib.sha256(pattern_spans.encode()).hexdigest()
    assert rows_of(queries.personal_data(spark, corpus_dir)) == [
        (1, 2, 1, 0, 0, digest, f"{pattern_spans},name:30:36")
    ]


def test_toxicity_model_has_high_recall_and_few_false_positives_on_holdout(
    spark, large_tables
):
    scores_pdf = (
        queries.toxicity_scores(spark, large_tables)
        .join(read_labels(spark, large_tables), "doc_id")
        .toPandas()
    )
    assert all(
        scores_pdf.held_out
        == [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores_pdf.doc_id]
    )
    holdout_pdf = scores_pdf[scores_pdf.held_out]
    assert holdout_pdf.predicted[holdout_pdf.toxic == 1].mean() > 0.9
    assert holdout_pdf.predicted[holdout_pdf.toxic == 0].mean() < 0.01


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    rng = random.Random(1)
    docs = [
        (i, generate_random_text(rng, 30) + " zorp zorp" * (i % 4 == 0))
        for i in range(300)
    ]

    def train_model(flip_holdout):
        is_flipped = [
            flip_holdout and zlib.crc32(str(i).encode()) % 5 == 0 for i in range(300)
        ]
        labels = [(i, 1, int((i % 4 == 0) != is_flipped[i])) for i in range(300)]
        return queries.build_toxicity_model(
            spark, write_corpus(spark, tmp_path / str(flip_holdout), docs, labels)
        )

    baseline_model, flipped_model = run_concurrently(spark, train_model, [False, True])
    assert baseline_model == flipped_model and baseline_model.lexicon.insults


def test_quality_rules_reject_bad_documents_and_keep_good_ones(spark, large_tables):
    verdicts_pdf = (
        queries.quality_verdicts(spark, large_tables)
        .join(read_labels(spark, large_tables), "doc_id")
        .toPandas()
    )
    assert not verdicts_pdf.kept[verdicts_pdf.base_failed].any()
    assert (
        verdicts_pdf.kept[
            (verdicts_pdf.quality == 1) & ~verdicts_pdf.base_failed
        ].mean()
        > 0.98
    )
    assert verdicts_pdf.kept[verdicts_pdf.quality == 0].mean() < 0.05


def test_query_runs_from_cli(spark, odd_corpus, tmp_path):
    assert (
        main(
            ["token-counts", "--folder", odd_corpus, "--output", f"{tmp_path}/counts"],
            queries.QUERIES,
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/counts").where("over_limit").count() == 4
