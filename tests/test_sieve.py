"""Tests for the Bloom filter that splits off rows that cannot match in a join."""

import pytest

from playtally.operators.sieve import MAX_BITMAP_WORDS, split_by_bloom_filter
from tests.support import assert_same_rows, create_df, rows_of


@pytest.mark.parametrize(
    ("matches", "max_words", "most"),
    [(0, MAX_BITMAP_WORDS, 0), (200, MAX_BITMAP_WORDS, 400), (200, 1, 2002)],
)
def test_bloom_filter_split_has_no_false_negatives_and_preserves_all_rows(
    spark, matches, max_words, most
):
    rows = [(key,) for key in [None, 1999, *range(2000)]]
    keys = [(key,) for key in range(matches)]
    split_dfs = split_by_bloom_filter(
        create_df(spark, "key int", rows),
        create_df(spark, "key bigint", keys),
        "key",
        max_words,
    )
    candidates, non_candidates = map(rows_of, split_dfs)
    assert set(keys) <= set(candidates) and len(candidates) <= most
    assert_same_rows(candidates + non_candidates, rows)
