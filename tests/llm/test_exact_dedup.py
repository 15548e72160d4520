"""Tests for exact deduplication against an in-memory reference implementation."""

import hashlib
import random
import re
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from playtally.llm import exact_dedup
from playtally.llm.exact_dedup import (
    FIRST_DEPTH,
    DedupIndex,
    BucketDirectory,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from playtally.session import overriding
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import Stopped, assert_same_rows, rows_of


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((-len(text or ""), doc_id))
    return [
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(normalized_text.encode()).digest(),
        )
        for normalized_text, group in groups.items()
        for _, doc_id in group
    ]


def generate_whitespace_duplicates(seed):
    rng = random.Random(seed)
    originals = [generate_random_text(rng, 8) for _ in range(150)]
    samples = rng.choices(originals, k=400) + originals[:1] * 200
    return [
        text.replace(" ", rng.choice(["", " ", " ", "\n", " \t"]))
        for text in rng.sample(samples, len(samples))
    ]


@pytest.mark.parametrize("key_bits", [63, 4], ids=["full_hash", "colliding_hash"])
def test_matches_brute_force_across_batches_bucket_splits_and_hash_collisions(
    spark, tmp_path, key_bits
):
    texts = generate_whitespace_duplicates(key_bits) + EDGE_CASE_TEXTS
    index = DedupIndex(spark, str(tmp_path), bucket_bytes=20_000, key_bits=key_bits)
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result_df = index.add(create_documents_df(spark, texts).repartition(3))
    expected = brute_force_dedup(enumerate(texts))
    assert_same_rows(result_df, expected)
    assert index.directory().depth > FIRST_DEPTH
    expected_docs = [
        (doc_id, texts[doc_id], "extra")
        for doc_id, _, _, is_kept, _ in expected
        if is_kept
    ]
    assert_same_rows(index.documents().select("doc_id", "text", "row"), expected_docs)


def test_splits_only_overflowing_buckets_and_doubles_directory():
    loads = np.ones(32)
    loads[:2] = 10
    directory = BucketDirectory.empty().grown(
        np.ones(8, bool), loads, capacity=10, generation=0
    )
    assert directory.local_depths.tolist() == [5, 5, 4, 4] + [3] * 28
    assert len(set(directory.buckets)) == 10
    assert directory.per_bucket(loads).max() == 10


def test_incremental_batch_deduplicates_against_index_and_rewrites_only_affected_buckets(
    spark, tmp_path, monkeypatch
):
    first_batch = list(enumerate(generate_whitespace_duplicates(1)))
    second_batch = [
        (1000, first_batch[0][1]),
        (1001, first_batch[1][1] + " " * 50),
        (1002, "something new"),
    ]
    index = DedupIndex(spark, str(tmp_path))
    index.add(documents(spark, first_batch))
    pages_before = set(index.directory().pages())
    original_save = exact_dedup.save

    def fail_on_directory_write(df, path, *args):
        if Path(path).name == "directory":
            raise Stopped
        return original_save(df, path, *args)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(exact_dedup, "save", fail_on_directory_write)
        index.add(documents(spark, second_batch))
    result_df = index.add(documents(spark, second_batch))

    expected = brute_force_dedup(first_batch + second_batch)
    assert_same_rows(result_df, [row for row in expected if row[0] >= 1000])
    assert_same_rows(
        index.documents().select("doc_id"), [row[:1] for row in expected if row[3]]
    )
    assert 1 <= len(set(index.directory().pages()) - pages_before) <= 3


def test_keeps_one_row_per_text_and_prefers_non_null_ids(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, "a"), (5, "a"), (5, "a"), (5, "b"), (None, "c")])
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows_of(deduped_df.select("doc_id", "text")) == [
        (None, "c"),
        (5, "a"),
        (5, "b"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
