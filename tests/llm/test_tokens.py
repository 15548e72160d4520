"""Tests for token counting and encoding, using the `tokenizers` library as the reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playtally.llm.corpus import tokenizer_path
from playtally.llm.encoding import Encoder
from playtally.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from playtally.llm.token_counts import (
    TokenCounter,
    count_merges,
    count_tokens,
    build_merge_table,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    generate_random_text,
)
from tests.support import assert_same_rows

FRAGMENTS = [
    *"  \n\n\t\r.,!'sStd1é²Üß×_\x85\x1c ́᠎語",
    "the",
    "'ll",
    "Word",
    "<|endoftext|>",
    "#$",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def counting():
    path = tokenizer_path(COUNTING_TOKENIZER)
    return TokenCounter(path), Tokenizer.from_file(path)


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, COUNTING_TOKENIZER])
def encoding(request):
    path = tokenizer_path(request.param)
    encoder = Encoder(path)
    assert encoder.wordwise == (request.param == PACKING_TOKENIZER)
    return encoder, Tokenizer.from_file(path)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_bpe_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert (
        count_merges(b"abc", build_merge_table([("b", "c"), ("a", "b"), ("ab", "c")]))
        == 1
    )
    assert count_merges(b"aaa", build_merge_table([("a", "a"), ("aa", "a")])) == 2
    assert count_merges(b"aaa", build_merge_table([("a", "a"), ("a", "aa")])) == 1
    assert count_merges(b"", build_merge_table([])) == 0


@settings(deadline=None, max_examples=500)
@given(TEXTS)
def test_token_counts_match_reference_tokenizer(counting, text):
    counter, tokenizer = counting
    assert counter.count(text) == len(encode_token_ids(tokenizer, text))


def test_low_code_points_are_split_like_reference_tokenizer(counting):
    counter, tokenizer = counting
    for character in map(chr, range(0x600)):
        text = f"the{character}s a{character}. 1{character}, {character} {character}{character}\n"
        assert counter.count(text) == len(encode_token_ids(tokenizer, text)), ascii(
            character
        )


@settings(deadline=None, max_examples=500)
@given(st.lists(TEXTS, max_size=3))
def test_token_ids_match_reference_tokenizer(encoding, texts):
    encoder, tokenizer = encoding
    encoded = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
        encode_token_ids(tokenizer, text) for text in texts
    ]


def test_counts_every_row_without_truncation(spark, counting):
    texts = [*EDGE_CASE_TEXTS, generate_random_text(random.Random(1), 30_000)]
    docs_df = create_documents_df(spark, texts).unionByName(
        documents(spark, [(None, "a b")] * 2), allowMissingColumns=True
    )
    expected = [
        (i, len((text or "").encode()), len(encode_token_ids(counting[1], text)))
        for i, text in enumerate(texts)
    ]
    assert_same_rows(
        count_tokens(docs_df, tokenizer_path(COUNTING_TOKENIZER)),
        expected + [(None, 3, 2)] * 2,
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        TokenCounter(tokenizer_path(PACKING_TOKENIZER))
