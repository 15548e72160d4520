"""Regex detection of fixed-format PII: email addresses, IPv4 addresses, card numbers and international phone numbers.

Each kind is matched independently, left to right and without overlap. A match that fails validation is discarded
without retrying a shorter one. Every search runs in linear time, even on megabytes of digits or letters.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A labelled range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return all valid matches, ordered by kind as in `PII_KINDS`, then by start."""
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def extract_digits(text: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Return whether `digits` passes the Luhn checksum used by card numbers."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain first, then scan backwards for the local part, no further than the previous match or @."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start() + 1
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = extract_digits(match)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 9 <= len(extract_digits(match)) <= 15
