"""End-to-end tests for the pipeline from documents to packed sequences. The insult "zorp" is made up."""

import random

import pytest

import corpus_pipeline
from playtally.llm.corpus import DOCUMENT_COLUMNS
from playtally.session import overriding
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import Stopped, rows_of


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a corpus where IDs 0-199 are clean and distinct, and each later block of 100 IDs should be dropped by one stage."""
    rng = random.Random(1)
    clean = [(i, generate_random_text(rng, 100), "en", "ab"[i % 2]) for i in range(200)]
    toxic = [
        (
            200 + i,
            f"{generate_random_text(rng, 50)} zorp {generate_random_text(rng, 50)} zorp",
            "en",
            "a",
        )
        for i in range(40)
    ]
    whitespace_variants = [
        (300 + doc_id, text.replace(" ", "", 30), "en", "a")
        for doc_id, text, *_ in clean[:20]
    ]
    near_duplicates = [
        (400 + doc_id, f"{text} and more", "en", "b")
        for doc_id, text, *_ in clean[10:30]
    ]
    labels = [(row[0], 1, int(row in toxic)) for row in clean + toxic]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("planted"),
        clean + toxic + whitespace_variants + near_duplicates,
        labels,
    )


def test_each_stage_processes_previous_stage_output(
    spark, planted, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "scratch_path", lambda *_: str(tmp_path))
    packed_df = corpus_pipeline.run_pipeline(spark, planted)

    def read_stage_ids(stage):
        return sorted(
            row.doc_id for row in spark.read.parquet(f"{tmp_path}/{stage}").collect()
        )

    assert read_stage_ids("toxicity") == [
        *range(200),
        *range(300, 320),
        *range(410, 430),
    ]
    assert read_stage_ids("exact_dedup") == [*range(200), *range(410, 430)]
    assert read_stage_ids("jaccard_join") == list(range(200))
    assert read_stage_ids("mixing") == sorted([*range(200), *range(0, 200, 2)])
    assert [
        doc_id for (doc_id,) in rows_of(packed_df.select("doc_id"))
    ] == read_stage_ids("mixing")


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, planted, tmp_path, monkeypatch
):
    work_dir, calls = f"{tmp_path}/work", []

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.filter("doc_id < 10")

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        if calls.count("second") == 1:
            docs.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
            ).parquet(f"{work_dir}/second")
            raise Stopped
        return docs.filter("doc_id > 7")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Stopped):
        corpus_pipeline.run_pipeline(spark, planted, work_dir)
    for _ in range(2):
        assert rows_of(
            corpus_pipeline.run_pipeline(spark, planted, work_dir).select("doc_id")
        ) == [(8,), (9,)]
    assert calls == ["first", "second", "second"]
    with pytest.raises(ValueError, match="another input"):
        corpus_pipeline.run_pipeline(
            spark, write_corpus(spark, tmp_path / "other", [(1, "text")]), work_dir
        )


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, planted, name, apply):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, None),
    ]
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = apply(
            spark, with_conflicting_columns(documents(spark, rows)), planted
        )
        output_rows = rows_of(result_df)
    empty_df = apply(spark, documents(spark, []), planted)
    assert empty_df.collect() == [] and empty_df.columns == result_df.columns
    if name == "packing":
        assert sum(row[1] == 0 for row in output_rows) == len(rows)
    else:
        assert result_df.columns == list(DOCUMENT_COLUMNS)
        assert {row[:2] for row in output_rows} <= set(rows)
        assert (
            len(output_rows)
            == {"toxicity": 28, "exact_dedup": 12, "jaccard_join": 14, "mixing": 42}[
                name
            ]
        )
