"""Tests for PII regex patterns and the span model. All personal data and credentials here are synthetic."""

import random
import re
import time
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm.pii.detection import find_pii, find_spans, fit_span_model, mask_pii
from playtally.llm.pii.patterns import PII_KINDS, Span, find_pattern_spans
from playtally.llm.pii.semi_crf import Candidate, Lattice, SemiCrf
from playtally.llm.pii.surrogates import generate_surrogate_examples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import rows_of


def is_luhn_valid(digits):
    return (
        sum(
            int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d))))
            for i, d in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 13 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 9 <= len(digits) <= 15),
}
FRAGMENTS = [
    *"a@@..-+ (_é\n\U0001f3ae٣",
    "0",
    "1.2",
    "255.",
    "256",
    "0000",
    "4111 1111 1111 1111",
    "+1 555",
    "a@b.c",
]


@pytest.fixture(scope="module")
def lines():
    rng = random.Random(1)
    return [
        f"{generate_random_text(rng, 6).capitalize()}. {generate_random_text(rng, 5).capitalize()}, {generate_random_text(rng, 4)}."
        for _ in range(300)
    ]


@pytest.fixture(scope="module")
def model(lines):
    return fit_span_model(generate_surrogate_examples(lines, 2000))


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_linear_time_search_matches_reference_regexes(text):
    assert find_pattern_spans(text) == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.mark.parametrize("unit", ["a", "7", "a@", "1.", "@a.b", "+1"])
def test_pattern_search_runs_in_linear_time_on_repetitive_input(unit):
    start_time = time.process_time()
    find_pattern_spans(unit * 200_000 + " @ 1")
    assert time.process_time() - start_time < 5


def enumerate_segmentations(model, lattice, position=0):
    """Return all segmentations of the tokens from `position` onward, as lists of (label, candidate index, start, end)."""
    if position == lattice.length:
        return [[]]
    segments = [(0, None, position, position + 1)] + [
        (label, candidate_idx, start, end)
        for candidate_idx, (start, end, _) in enumerate(lattice.candidates)
        for label, max_length in enumerate(model.longest.values(), 1)
        if start == position and end - start <= max_length
    ]
    return [
        [segment, *rest]
        for segment in segments
        for rest in enumerate_segmentations(model, lattice, segment[3])
    ]


@pytest.mark.parametrize("seed", range(5))
def test_decoding_and_expectations_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    spans = [
        (start, end)
        for start in range(5)
        for end in range(start + 1, 6)
        if rng.random() < 0.7
    ]
    lattice = Lattice(
        5, [Candidate(start, end, [str(i)]) for i, (start, end) in enumerate(spans)]
    )
    features = {str(i): i for i in range(len(spans))}
    crf = SemiCrf(
        {"short": 1, "long": 3},
        features,
        rng.normal(size=(len(spans), 2)),
        rng.normal(size=(3, 3)),
    )

    paths = enumerate_segmentations(crf, lattice)
    transitions_by_path = [
        list(pairwise([0, *[segment[0] for segment in path], 0])) for path in paths
    ]
    scores = [
        sum(crf.transitions[pair] for pair in label_pairs)
        + sum(crf.weights[i, label - 1] for label, i, *_ in path if label)
        for path, label_pairs in zip(paths, transitions_by_path)
    ]
    best_path = paths[np.argmax(scores)]
    assert crf.decode(lattice) == [
        (["short", "long"][label - 1], start, end)
        for label, _, start, end in best_path
        if label
    ]

    marginals = np.zeros((len(spans), 3))
    transition_counts = np.zeros((3, 3))
    for path, label_pairs, probability in zip(
        paths, transitions_by_path, np.exp(scores) / np.exp(scores).sum()
    ):
        for label, candidate_idx, *_ in filter(lambda segment: segment[0], path):
            marginals[candidate_idx, label] += probability
        np.add.at(transition_counts, tuple(zip(*label_pairs)), probability)
    for actual, expected in zip(
        crf.expectations(lattice), (marginals, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_exact_match_precision_and_recall_on_held_out_surrogates(model, lines):
    n_correct = n_predicted = n_expected = 0
    for text, spans in generate_surrogate_examples(lines, 1000, seed=99):
        predicted, expected = (
            {span for span in span_list if span.kind not in PII_KINDS}
            for span_list in (find_spans(model, text), spans)
        )
        n_correct = n_correct + len(predicted & expected)
        n_predicted = n_predicted + len(predicted)
        n_expected = n_expected + len(expected)
    assert n_correct / n_predicted > 0.93 and n_correct / n_expected > 0.93


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Please ask Maria Lindqvist about it.", [("name", "Maria Lindqvist")]),
        (
            "Dr. Okafor lives at 42 Old Mill Road.",
            [("name", "Okafor"), ("address", "42 Old Mill Road")],
        ),
        (
            "Born 14 March 1987, call 020-555-0187.",
            [("birthdate", "14 March 1987"), ("telephone", "020-555-0187")],
        ),
        (
            "write to pat [at] example [dot] org today",
            [("mailbox", "pat [at] example [dot] org")],
        ),
        (
            "pay into DE89 3704 0044 0532 0130 00 now",
            [("iban", "DE89 3704 0044 0532 0130 00")],
        ),
        (
            'set token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" first',
            [("secret", "9f8e7d6c5b4a39281706f5e4d3c2b1a0")],
        ),
        (
            "\U0001f3ae +1 (555) 010-0199 or a@example.com",
            [("email", "a@example.com"), ("phone", "+1 (555) 010-0199")],
        ),
        (
            "Fixed in commit 9f8e7d6c5b4a39281706f5e4d3c2b1a0, released 14 March 1987.",
            [],
        ),
        (
            "Licensed under the Example Public License, Version 2.0. We sold 1200 items.",
            [],
        ),
    ],
)
def test_detection_uses_full_span_and_context(model, text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in find_spans(model, text)
    ] == expected


def test_chunked_decoding_of_long_numeric_line_preserves_all_spans(model):
    spans = find_spans(model, ", ".join(["078-05-1120"] * 1500))
    assert spans == [("ssn", 13 * i, 13 * i + 11) for i in range(1500)]


def test_finds_span_at_end_of_long_text_and_none_in_edge_cases(spark, model):
    long_text = "word " * 200_000 + "10.0.0.1"
    pii_df = find_pii(create_documents_df(spark, [*EDGE_CASE_TEXTS, long_text]), model)
    assert [spans for _, spans in rows_of(pii_df)] == [[]] * len(EDGE_CASE_TEXTS) + [
        [Span("ip", 1_000_000, 1_000_008)]
    ]


def test_masking_preserves_rows_and_masks_overlapping_spans_once(spark, model):
    rows = [(None, "Ask John Doe: 1.2.3.4@example.com!")] * 2 + [(1, None)]
    masked_df = mask_pii(with_conflicting_columns(documents(spark, rows)), model)
    assert rows_of(masked_df.select("text", "spans")) == [
        ("", "extra"),
        *[("Ask [NAME]: [EMAIL]!", "extra")] * 2,
    ]
