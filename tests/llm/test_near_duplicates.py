"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm.near_duplicates import join
from playtally.llm.near_duplicates.join import (
    drop_near_duplicates,
    find_near_duplicates,
)
from playtally.llm.near_duplicates.matching import Tile, candidates, intersection_sizes
from playtally.llm.near_duplicates.prefixes import (
    SimilarityConfig,
    choose_required_matches,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of


def brute_force_near_duplicates(texts, width=5, percent=80):
    def get_shingles(text):
        words = re.findall(
            "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }

    shingle_sets = list(map(get_shingles, texts))
    labels, link_counts = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= percent * len(left | right):
            link_counts[left_id] += 1
            link_counts[right_id] += 1
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = (
                [low if label == high else label for label in labels]
                if low < high
                else labels
            )
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), labels, link_counts)
    )


def apply_random_edits(rng, text, num_edits, replacements=None):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = (
            rng.choice(replacements)
            if replacements
            else generate_random_text(rng, 1) + "x"
        )
    return " ".join(words)


def generate_near_duplicate_texts(seed):
    """Generate a dense cluster, a transitive chain, templated texts, truncated and exact copies, and a shared passage."""
    rng = random.Random(seed)
    base_text = generate_random_text(rng, 120)
    template = generate_random_text(rng, 45)
    passage = generate_random_text(rng, 50)
    texts = [
        apply_random_edits(
            rng, base_text, rng.randrange(6), rng.choice([None, ["a", "b"]])
        )
        for _ in range(150)
    ]
    chain_words = generate_random_text(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        f"{template} {generate_random_text(rng, suffix_length)}"
        for suffix_length in (0, 5, 5, 8, 8, 8, 10, 10, 11, 11)
    ]
    texts += [
        f"{generate_random_text(rng, rng.choice([7, 7, 12, 80]))} {passage}"
        for _ in range(40)
    ]
    texts += [
        " ".join(base_text.split()[:length]).upper() for length in range(80, 120, 3)
    ] + [base_text] * 30
    texts += [" ".join(rng.choices("ab", k=rng.randrange(12))) for _ in range(80)]
    return rng.sample(texts, len(texts)) + EDGE_CASE_TEXTS


@pytest.mark.parametrize(
    ("width", "percent", "tile_nodes"), [(5, 80, 512), (5, 80, 7), (2, 55, 20)]
)
def test_components_and_link_counts_match_brute_force(
    spark, width, percent, tile_nodes
):
    texts = generate_near_duplicate_texts(tile_nodes)
    similarity = SimilarityConfig(width, percent)
    result_df = find_near_duplicates(
        create_documents_df(spark, texts),
        similarity,
        tile_nodes=tile_nodes,
        slab_bytes=20_000,
    )
    assert_same_rows(result_df, brute_force_near_duplicates(texts, width, percent))


def test_pivot_pruning_preserves_components(spark):
    texts = generate_near_duplicate_texts(2)
    result_df = find_near_duplicates(
        create_documents_df(spark, texts), count_links=False, tile_nodes=7
    )
    assert_same_rows(result_df, [row[:3] for row in brute_force_near_duplicates(texts)])


@pytest.mark.parametrize("count_links", [False, True])
def test_dense_cluster_is_grouped_without_comparing_all_tile_pairs(
    spark, monkeypatch, count_links
):
    rng = random.Random(3)
    recorded_counts = []
    find_tile_pairs = join._meetings
    base_text = generate_random_text(rng, 300)
    texts = [apply_random_edits(rng, base_text, 2) for _ in range(1500)]

    def spy_on_tile_pairs(tiled_df):
        recorded_counts.append(
            (
                find_tile_pairs(tiled_df).count(),
                tiled_df.select("tile").distinct().count(),
            )
        )
        return find_tile_pairs(tiled_df)

    monkeypatch.setattr(join, "_meetings", spy_on_tile_pairs)
    result_df = find_near_duplicates(
        create_documents_df(spark, texts), count_links=count_links, tile_nodes=10
    )
    assert rows_of(result_df.groupBy("component_id").count()) == [(0, 1500)]
    if count_links:
        assert rows_of(result_df.select("n_links").distinct()) == [(1499,)]
    num_tile_pairs, num_tiles = recorded_counts[-1]
    assert num_tiles > 100 and num_tile_pairs < 5 * num_tiles


def test_similarity_threshold_is_inclusive(spark):
    words = generate_random_text(random.Random(4), 104).split()
    texts = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    assert rows_of(find_near_duplicates(create_documents_df(spark, texts))) == [
        (0, 100, 0, 1),
        (1, 80, 0, 1),
        (2, 79, 2, 0),
    ]


def test_keeps_one_row_per_component_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (7, "A b"),
        (7, "A b"),
        (9, "a  b"),
        (7, "other"),
        (None, "alone"),
        (1, None),
        (2, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows_of(deduped_df.select("doc_id", "text")) == [
        (None, "alone"),
        (1, None),
        (2, ""),
        (7, "A b"),
        (7, "other"),
    ]


def make_tile(node_id, tokens, required_matches, similarity):
    prefix_length = min(
        len(tokens),
        len(tokens) - similarity.least_overlap(len(tokens)) + required_matches,
    )
    return Tile(
        np.array([node_id]),
        np.ones(1),
        np.array([len(tokens)]),
        np.array([prefix_length]),
        [np.array(sorted(tokens))],
    )


@settings(deadline=None, max_examples=300)
@given(
    *[st.sets(st.integers(0, 14), min_size=1)] * 2,
    st.integers(1, 9),
    st.integers(1, 9),
    st.integers(30, 100),
)
def test_prefix_filter_has_no_false_negatives(
    left, right, left_matches, right_matches, percent
):
    similarity = SimilarityConfig(percent=percent)
    candidate_mask = candidates(
        make_tile(0, left, left_matches, similarity),
        make_tile(1, right, right_matches, similarity),
        similarity,
    )
    assert candidate_mask[0, 0] or not similarity.links(
        len(left & right), len(left), len(right)
    )


@settings(deadline=None, max_examples=500)
@given(*[st.sets(st.integers(0, 24), max_size=5)] * 2, st.integers(30, 100))
def test_sets_close_to_same_pivot_meet_similarity_threshold(
    left_changes, right_changes, percent
):
    similarity = SimilarityConfig(percent=percent)
    pivot = set(range(20))
    left = pivot ^ left_changes
    right = pivot ^ right_changes
    close_to_pivot = [
        similarity.links_all_as_close(len(tokens & pivot), len(tokens), len(pivot))
        for tokens in (left, right)
    ]
    assert similarity.links(len(left & right), len(left), len(right)) or not all(
        close_to_pivot
    )


def test_longer_prefixes_prune_single_match_false_positive():
    left = set(range(100))
    right = {0, *range(1000, 1079)}
    similarity = SimilarityConfig()
    pairs = [
        (
            make_tile(0, left, matches, similarity),
            make_tile(1, right, matches, similarity),
        )
        for matches in (1, 2)
    ]
    assert [candidates(*pair, similarity)[0, 0] for pair in pairs] == [True, False]


def test_prefix_extends_over_rare_tokens_and_stops_before_frequent_tokens():
    assert (
        choose_required_matches(np.array([2] * 20 + [10**6] * 80), probe=20, most=32)
        == 1
    )
    assert (
        choose_required_matches(np.array([2] * 25 + [10**6] * 75), probe=20, most=32)
        == 6
    )


def test_intersection_sizes_accumulate_across_vocabulary_blocks():
    left = [np.arange(0, 30_000, 2), np.arange(5)]
    right = [np.arange(0, 30_000, 3)]
    assert intersection_sizes(left, right).tolist() == [[5000], [2]]
