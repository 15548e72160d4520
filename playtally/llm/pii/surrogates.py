"""Generate labelled training examples for the span model by inserting synthetic PII into plain text.

Real PII cannot be retained for training, so every value is randomly generated. Hard negatives, such as
version numbers and checksums, teach the model to ignore values that only resemble PII.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence
from random import Random

from playtally.llm.pii.patterns import Span, passes_luhn
from playtally.llm.pii.segments import GIVEN_NAMES, MONTHS, STREET_TYPES, iban_remainder

Example = tuple[str, Sequence[Span]]

_DEFAULT_LINE = (
    "The guild met after the update. Everyone was there, and nothing more was said"
)


def _random_word(random: Random) -> str:
    return "".join(
        random.choice("bcdfghklmnprstvz") + random.choice("aeiou")
        for _ in range(random.randint(2, 4))
    )


def _random_string(random: Random, alphabet: str, length: int) -> str:
    return "".join(random.choices(alphabet, k=length))


def _format_in_groups_of_four(
    random: Random, text: str, separators: Sequence[str]
) -> str:
    return random.choice(separators).join(
        text[start : start + 4] for start in range(0, len(text), 4)
    )


def _random_card_number(random: Random, valid: bool) -> str:
    payload = _random_string(random, string.digits, 15)
    number = random.choice(
        [
            payload + digit
            for digit in string.digits
            if passes_luhn(payload + digit) == valid
        ]
    )
    return _format_in_groups_of_four(random, number, ["", "", " ", "-"])


def _random_iban(random: Random) -> str:
    country = random.choice(["DE", "ES", "FR", "NL"])
    bban = _random_string(random, string.digits, random.choice([14, 18, 20, 23]))
    return _format_in_groups_of_four(
        random,
        f"{country}{98 - iban_remainder(f'{country}00{bban}'):02}{bban}",
        ["", " "],
    )


_FIELD_GENERATORS: dict[str, Callable[[Random], str]] = {
    "word": _random_word,
    "Word": lambda random: _random_word(random).title(),
    "WORD": lambda random: _random_word(random).upper(),
    "given": lambda random: random.choice(GIVEN_NAMES),
    "month": lambda random: random.choice(MONTHS),
    "street": lambda random: random.choice(STREET_TYPES),
    "day": lambda random: str(random.randint(1, 28)),
    "number": lambda random: str(random.randint(1, 10 ** random.randint(1, 4))),
    "hex": lambda random: _random_string(random, "0123456789abcdef", 4),
    "digest": lambda random: _random_string(
        random, "0123456789abcdef", random.choice([32, 40, 64])
    ),
    "code": lambda random: _random_string(
        random, string.ascii_letters + string.digits, random.randint(8, 40)
    )
    + "#",
    "card": lambda random: _random_card_number(random, valid=True),
    "serial": lambda random: _random_card_number(random, valid=False),
    "iban": _random_iban,
}

# (entity kind or None for hard negatives, value templates, context templates). # is a digit; ~ marks the value.
_TEMPLATES: list[tuple[str | None, str, str]] = [
    (
        "email",
        "{word}.##@{word}#.example.com|{word}@{word}.org|{word}.{word}@{word}.net",
        "~|mail ~|<~>|call ~",
    ),
    ("ip", "1##.##.1##.##|10.#.#.1##|##.1##.##.#", "~|from ~|~,|version ~"),
    ("card", "{card}", "~|card ~|~.|account ~"),
    ("phone", "+1 (###) ###-####|+4# ## #### ####|+3##########", "~|call ~|phone: ~"),
    (
        "name",
        "{given} {Word}|{given} {given} {Word}",
        "~|by ~,|~ wrote|Dear ~,|Dr. ~|{Word}. ~. {Word}|{Word} ~",
    ),
    (
        "name",
        "{Word} {Word}|{Word}|{given}",
        "Mr. ~|Mrs ~|Dr. ~|Dear ~,|my name is ~.|Name: ~|Regards, ~|Frau ~",
    ),
    (
        "address",
        "{number} {Word} {street}|{number} {Word} {Word} {street}",
        "~|at ~,|lives at ~. {Word}|~, {Word}",
    ),
    (
        "birthdate",
        "19##-0#-1#|0#/1#/19##|{day} {month} 19##|{month} {day}, 19##",
        "born ~|born on ~.|DOB: ~|birth: ~",
    ),
    (
        "telephone",
        "(###) ###-####|###-###-####|###.###.####|0## #### ####|0# ## ## ## ##",
        "~|call ~|Tel: ~|at ~.",
    ),
    (
        "telephone",
        "###-####|0#########|#### ######|### ### ####",
        "phone ~|call me at ~|Fax: ~|mobile is ~",
    ),
    (
        "mailbox",
        "{word} [at] {word} [dot] com|{word}.{word} (at) {word}.org|{word}[at]{word}[dot]net",
        "~|to ~.",
    ),
    (
        "mailbox",
        "{word} (at) {word} (dot) co (dot) uk|{word} [dot] {word} [at] {word} [dot] de",
        "~|write ~,",
    ),
    (
        "host",
        "2001:db8:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}|2001:db8::{hex}|fe80::{hex}:{hex}",
        "~|from ~|[~]",
    ),
    ("ssn", "###-##-####", "~|SSN ~|social security number is ~."),
    ("iban", "{iban}", "~|IBAN: ~|account ~.|to ~"),
    (
        "secret",
        "{digest}|{code}|sk_{code}|{word}##",
        "token = \"~\"|api_key=~|password: ~|Bearer ~|secret is '~'",
    ),
    (None, "{digest}|{code}|{word}#|{WORD}-##", '~|commit ~|checksum = "~"|build ~'),
    (
        None,
        "{serial}|##########|#######|####-####|978-#-###-#####-#",
        "~|order ~|invoice ~|~.",
    ),
    (
        None,
        "#.#|#.##.#|#|3##.###.###.###",
        "Version ~.|{Word} {Word}, version ~.|{WORD} {WORD}-{WORD} ~.|~",
    ),
    (
        None,
        "20##-0#-1#|0#/1#/20##|{day} {month} 19##|{month} {day}, 20##|##:##:##",
        "~|released ~|on ~.",
    ),
    (
        None,
        "{number}|{number} {number} {number}|{number} {Word}|{number}.##|{number} {word}",
        "~|page ~|score ~|key ~",
    ),
    (None, "{Word} {Word}|{Word} {street}|{given}", "~ {number}|#. ~|the ~ is #"),
    (None, "{word}", "name of ~. {Word}|dear ~, {Word}|miss ~ #"),
]


def generate_surrogate_examples(
    lines: Sequence[str], count: int, seed: int = 0
) -> Iterator[Example]:
    """Yield `count` (text, spans) pairs, each mixing excerpts of one of `lines` with one or two synthetic values."""
    random = Random(seed)
    for _ in range(count):
        words = random.choice(lines or [_DEFAULT_LINE]).split()
        text, spans = "", []
        for _ in range(random.choice([1, 1, 2])):
            kind, value_templates, context_templates = random.choice(_TEMPLATES)
            prefix, suffix = _fill_template(random, context_templates).split("~")
            value = _fill_template(random, value_templates)
            start = random.randrange(len(words))
            text += " ".join([*words[start : start + random.randint(0, 6)], prefix])
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += f"{value}{suffix} "
        yield text + " ".join(words[: random.randint(0, 6)]), spans


def _fill_template(random: Random, alternatives: str) -> str:
    parts = string.Formatter().parse(random.choice(alternatives.split("|")))
    text = "".join(
        literal + (_FIELD_GENERATORS[field](random) if field else "")
        for literal, field, _, _ in parts
    )
    return "".join(
        random.choice(string.digits) if character == "#" else character
        for character in text
    )
