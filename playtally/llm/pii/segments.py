"""Candidate span generation and span-level feature extraction for PII detection.

A candidate lies within one line and contains an anchor: a digit, a literal or obfuscated at sign, a given name,
or a capitalised word after a title or greeting. Lines without anchors cannot contain an entity, so a single
Aho-Corasick scan filters them out before tokenisation.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, lru_cache
from itertools import accumulate, starmap
from typing import NamedTuple

import ahocorasick

from playtally.llm.pii.patterns import extract_digits, find_pattern_spans
from playtally.llm.pii.semi_crf import Candidate, Lattice

# Maximum span length in tokens for each entity kind the model predicts. The four kinds from `patterns` are
# included so that the model does not misclassify them as other kinds.
MAX_SPAN_TOKENS = {
    "email": 1,
    "ip": 1,
    "card": 4,
    "phone": 5,
    "name": 3,
    "address": 4,
    "birthdate": 4,
    "telephone": 5,  # without a country code
    "mailbox": 7,  # an e-mail address obfuscated with [at] and [dot]
    "host": 1,  # an IPv6 address
    "ssn": 1,
    "iban": 7,
    "secret": 1,
}

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
    Alejandro Alice Amanda Andrea Andrew Anna Antoine Antonio Barbara Brian Camille Carlos Carmen Charles Claire
    Daniel David Elena Elizabeth Emily Emma Hannah Hans Isabel Jacques James Jane Javier Jennifer Jessica John José
    Joseph Juan Julia Jürgen Karen Kevin Klaus Laura Linda Lisa Lucía Lukas Maria Marie Mary Matthew Michael Miguel
    Nicolas Olivia Patricia Paul Peter Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William
""".split()

MONTHS = "January February March April May June July August September October November December".split()
STREET_TYPES = "Street Avenue Road Lane Drive Boulevard Court Place Square Terrace Ave Rd Blvd".split()

# Context words that indicate the type of the following value, keyed by cue category.
CONTEXT_CUES = {
    "title": "mr mrs ms miss dr prof herr frau madame monsieur señor señora dear name regards sincerely signed",
    "birth": "born birth birthday birthdate dob",
    "call": "phone tel telephone call mobile cell fax",
    "secret": "token key secret password passwd pwd bearer apikey api_key access_token secret_key",
    "ssn": "ssn security",
    "bank": "iban account",
    "harmless": "version commit checksum sha order invoice isbn page chapter released build score",
}

_WORD_TO_CUE = {
    word: cue for cue, words in CONTEXT_CUES.items() for word in words.split()
}
_WORD_TO_CLASS = (
    dict.fromkeys(GIVEN_NAMES, "Given")
    | dict.fromkeys(MONTHS, "Month")
    | dict.fromkeys(STREET_TYPES, "Street")
)
_OBFUSCATED_AT = ("[at]", "(at)")
_OBFUSCATED_TOKENS = {*_OBFUSCATED_AT, "[dot]", "(dot)"}
_CUE_REACH, _TITLE_REACH = 4, 2
_LONGEST_SPAN = max(MAX_SPAN_TOKENS.values())
_LONGEST_RUN = 1000

_TOKEN_PATTERN = re.compile(
    r"""[\[(](?:at|dot)[\])] | \([0-9]{1,5}\) | [0-9a-fA-F]{1,4}(?:::?[0-9a-fA-F]{1,4}){2,7}(?!\w)
        | \+?\w++(?:[./@%+'-]\w+)*+ | \S""",
    re.VERBOSE,
)
_CHAR_RUN_PATTERN = re.compile(r"[0-9]+|[^\W0-9_]+")
_DIGIT_OR_AT_PATTERN = re.compile(r"[0-9@]")
_IBAN_PATTERN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")


class Token(NamedTuple):
    text: str
    start: int
    end: int


def build_lattices(text: str) -> Iterator[tuple[Sequence[Token], Lattice]]:
    """Yield the tokens and lattice for each group of overlapping or adjacent candidates in `text`.

    Very long groups, such as a table of numbers, are split to bound memory. No candidate is dropped by a split.
    """
    for start, end in _find_anchored_lines(text):
        tokens = [
            Token(match[0], *match.span())
            for match in _TOKEN_PATTERN.finditer(text, start, end)
        ]
        words = [token.text for token in tokens]
        for group in _group_overlapping_spans(_find_candidate_spans(words)):
            first, last = group[0][0], max(end for _, end in group)
            candidates = [
                Candidate(
                    start - first, end - first, _extract_features(words, start, end)
                )
                for start, end in group
            ]
            yield tokens[first:last], Lattice(last - first, candidates)


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


@cache
def _get_anchor_automaton() -> ahocorasick.Automaton:
    titles = [
        variant
        for word in CONTEXT_CUES["title"].split()
        for variant in (word, word.title(), word.upper())
    ]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for word in (*string.digits, "@", *_OBFUSCATED_AT, *GIVEN_NAMES, *titles):
        automaton.add_word(word)
    automaton.make_automaton()
    return automaton


def _find_anchored_lines(text: str) -> Iterator[tuple[int, int]]:
    line_end = -1
    for last_idx, length in _get_anchor_automaton().iter(text):
        if last_idx < line_end:
            continue
        adjacent_chars = (
            text[max(0, last_idx - length) : last_idx - length + 1]
            + text[last_idx + 1 : last_idx + 2]
        )
        if text[last_idx].isalpha() and any(map(str.isalpha, adjacent_chars)):
            continue
        line_end = text.find("\n", last_idx) % (len(text) + 1)
        yield text.rfind("\n", 0, last_idx) + 1, line_end


def _find_candidate_spans(words: Sequence[str]) -> Iterator[tuple[int, int]]:
    """Yield, in order, the spans that contain an anchor and start and end with a valid boundary token.

    A boundary token is capitalised or contains a digit or at sign. If the span contains an obfuscated at sign,
    any token that starts with a letter or digit also qualifies.
    """
    is_boundary = [
        word[0].isupper() or _DIGIT_OR_AT_PATTERN.search(word) is not None
        for word in words
    ]

    def is_anchor(idx: int, word: str) -> bool:
        if not is_boundary[idx]:
            return word in _OBFUSCATED_AT
        is_name = _WORD_TO_CLASS.get(word) == "Given" or "title" in _get_preceding_cues(
            words, idx, _TITLE_REACH
        )
        return is_name or _DIGIT_OR_AT_PATTERN.search(word) is not None

    cum_anchors = [0, *accumulate(starmap(is_anchor, enumerate(words)))]
    cum_obfuscated = [0, *accumulate(word in _OBFUSCATED_AT for word in words)]
    for start in range(len(words)):
        max_end = min(start + _LONGEST_SPAN, len(words))
        if cum_anchors[max_end] == cum_anchors[start]:
            continue
        for end in range(start + 1, max_end + 1):
            is_obfuscated = (
                cum_obfuscated[end] > cum_obfuscated[start]
                and words[start][0].isalnum()
                and words[end - 1][0].isalnum()
            )
            if is_obfuscated or (
                cum_anchors[end] > cum_anchors[start]
                and is_boundary[start]
                and is_boundary[end - 1]
            ):
                yield start, end


def _group_overlapping_spans(
    spans: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    group, max_end = [], 0
    for start, end in spans:
        if group and (start > max_end or start >= group[0][0] + _LONGEST_RUN):
            yield group
            group = []
        group.append((start, end))
        max_end = max(max_end, end)
    if group:
        yield group


def _get_preceding_cues(words: Sequence[str], idx: int, lookback: int) -> list[str]:
    """Return the cue categories found in the `lookback` words before `idx`, nearest first."""
    return [
        _WORD_TO_CUE[word]
        for word in map(str.lower, reversed(words[max(0, idx - lookback) : idx]))
        if word in _WORD_TO_CUE
    ]


def _extract_features(words: Sequence[str], start: int, end: int) -> list[str]:
    span_words = words[start:end]
    text = " ".join(span_words)
    shapes = [_word_shape(word) for word in span_words]
    coarse_shape = " ".join(coarse for _, coarse in shapes)
    cue = [*_get_preceding_cues(words, start, _CUE_REACH), "none"][0]
    prev_shape = _word_shape(words[start - 1])[1] if start else "^"
    next_shape = _word_shape(words[end])[1] if end < len(words) else "$"
    return [
        "bias",
        f"shape={' '.join(fine for fine, _ in shapes)}",
        f"outline={coarse_shape}",
        f"first={shapes[0][1]}",
        f"last={shapes[-1][1]}",
        f"tokens={len(span_words)}",
        f"prose={min(2, sum(coarse in ('x', '.', '|') for _, coarse in shapes))}",
        f"digits={min(20, len(extract_digits(text)))}",
        f"length={min(8, len(text) // 5)}",
        f"valid={_classify_validity(text)}",
        f"cue={cue}",
        f"cue, outline={cue}, {coarse_shape}",
        f"entering={prev_shape}, {shapes[0][1]}",
        f"leaving={shapes[-1][1]}, {next_shape}",
    ]


def _word_shape(word: str) -> tuple[str, str]:
    """Return the fine and coarse word shapes. Only the fine shape includes the lengths of digit runs."""
    return _short_word_shape(word) if len(word) <= 100 else ("long", "long")


@lru_cache(maxsize=50_000)
def _short_word_shape(word: str) -> tuple[str, str]:
    if (
        word_class := _WORD_TO_CLASS.get(word)
        or _WORD_TO_CUE.get(word.lower())
        or (word in _OBFUSCATED_TOKENS and word[1:-1])
    ):
        return word_class, word_class

    def encode_char_run(match: re.Match) -> str:
        text = match[0]
        return (
            f"d{len(text)}"
            if text.isdigit()
            else "X" if text.isupper() else "Xx" if text[0].isupper() else "x"
        )

    fine = _CHAR_RUN_PATTERN.sub(encode_char_run, word)
    if "d" in fine and "x" in fine.lower():
        fine = "mixed" + "".join(sorted(set(word) & set("@:")))
    return fine, fine.translate(dict.fromkeys(map(ord, string.digits)))


def _classify_validity(text: str) -> str:
    """Return the entity kind whose format validation the entire span passes, or "none"."""
    for span in (
        find_pattern_spans(text)
        if " " not in text or len(extract_digits(text)) >= 9
        else ()
    ):
        if (span.start, span.end) == (0, len(text)):
            return span.kind
    if (
        _IBAN_PATTERN.fullmatch(compact := text.replace(" ", ""))
        and iban_remainder(compact) == 1
    ):
        return "iban"
    try:
        return "host" if ":" in text and ipaddress.IPv6Address(text) else "none"
    except ValueError:
        return "none"
