"""Tests for best-fit sequence packing, bin count lower bounds and cross-partition exchange rounds."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from playtally.llm.bins import best_fit_decreasing, bin_count_lower_bound
from playtally.llm.corpus import tokenizer_path
from playtally.llm.encoding import tokenize_and_chunk
from playtally.llm.packing import pack_sequences
from playtally.llm.queries import PACKING_TOKENIZER
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_random_text
from tests.support import create_df, rows_of


def brute_force_min_bins(lengths, capacity, free_space=()):
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    placements = {
        (*free_space[:i], space - first, *free_space[i + 1 :])
        for i, space in enumerate((*free_space, capacity))
    }
    return min(
        brute_force_min_bins(rest, capacity, placement)
        for placement in placements
        if min(placement) >= 0
    )


def assert_no_gaps(chunks_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows_of(
        chunks_df.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_best_fit_decreasing_matches_naive_implementation(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= 30), default=None
        )
        if best_fit_load is None:
            loads.append(length)
        else:
            loads[loads.index(best_fit_load)] += length
    bins, _ = best_fit_decreasing(np.array(lengths, int), 30)
    assert sorted(np.bincount(bins, lengths)) == sorted(loads)


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 24), st.data())
def test_lower_bound_is_between_volume_bound_and_optimum(capacity, data):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=8))
    bound = bin_count_lower_bound(np.array(lengths, int), capacity)
    assert sum(lengths) / capacity <= bound <= brute_force_min_bins(lengths, capacity)


@pytest.mark.parametrize(
    ("lengths", "bound"), [([51] * 10, 10), ([34] * 10, 5), ([70] * 4 + [35] * 4, 6)]
)
def test_lower_bound_is_tighter_than_volume_bound(lengths, bound):
    assert bin_count_lower_bound(np.array(lengths), 100) == bound


def test_exchange_rounds_reduce_sequence_count_and_place_each_chunk_once(spark):
    rng = random.Random(2)
    rows = [(i % 100 or None, rng.randint(20, 80), "extra", -1) for i in range(600)]
    chunks_df = create_df(
        spark, "doc_id int, length int, item string, offset int", rows
    )
    baseline, optimized = (
        pack_sequences(chunks_df, 100, partition_pieces=40, exchange_rounds=rounds)
        for rounds in (0, 3)
    )

    num_sequences = assert_no_gaps(optimized.pieces, 100)
    assert num_sequences < assert_no_gaps(baseline.pieces, 100)
    assert rows_of(optimized.pieces.select("doc_id", "length", "item")) == rows_of(
        row[:3] for row in rows
    )
    certificates_before, certificates_after = (
        rows_of(packing.certificates) for packing in (baseline, optimized)
    )
    assert sum(num_bins for _, num_bins, _ in certificates_after) == num_sequences
    assert all(num_bins >= bound for _, num_bins, bound in certificates_after)
    assert {row for row in certificates_before if row[1] == row[2]} <= set(
        certificates_after
    )


def test_packed_sequences_round_trip_document_token_ids(spark):
    rng = random.Random(3)
    path = tokenizer_path(PACKING_TOKENIZER)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *[generate_random_text(rng, rng.randrange(60)) for _ in range(40)],
    ]
    packing = pack_sequences(
        tokenize_and_chunk(create_documents_df(spark, texts), path, 64, end_id=0), 64
    )
    assert_no_gaps(packing.pieces, 64)

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in packing.sequences().collect()
    }
    restored_ids = defaultdict(list)
    for doc_id, chunk_index, start, length, sequence_id, offset in rows_of(
        packing.pieces.drop("ids")
    ):
        assert start == 64 * chunk_index == len(restored_ids[doc_id])
        restored_ids[doc_id] += sequences[sequence_id][offset : offset + length]
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert restored_ids == {
        doc_id: [*encoding.ids, 0] for doc_id, encoding in enumerate(encodings)
    }


@pytest.mark.parametrize("length", [None, 11])
def test_rejects_null_or_oversized_chunk_length(spark, length):
    with pytest.raises(PySparkException, match="length from 1 to 10"):
        pack_sequences(create_df(spark, "length int", [(length,)]), 10)
