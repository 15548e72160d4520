"""Grammar for toxic clauses, composed from five small transducers over word classes.

The insult and threat transducers mark one token in a clause. The target, negation and reported-speech
transducers then weight that mark based on its context. Each possible mark has exactly one path, so a clause's
weight is the sum over its matches. "You are an idiot" has weight 1, "idiot" alone 0.2,
"she called you an idiot" 0.1, and "you are not an idiot" 0.05.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import ahocorasick

from playtally.llm.toxicity.transducers import Arc, Transducer

INSULT = "insult"
HARM = "harm"
INTENT = "intent"
TARGET = "target"
SPEAKER = "speaker"
NEGATION = "negation"
REPORT = "report"
QUOTE = "quote"
PAUSE = "pause"
OTHER = "other"
ABUSE, MENACE = MARKS = ("marked insult", "marked threat")
ALPHABET = (
    INSULT,
    HARM,
    INTENT,
    TARGET,
    SPEAKER,
    NEGATION,
    REPORT,
    QUOTE,
    PAUSE,
    OTHER,
    *MARKS,
)

# English word lists for each class except insults, which are learned from labelled data.
ENGLISH_WORD_CLASSES = (
    (
        HARM,
        "kill murder stab shoot strangle choke drown torture hurt punch slap rape lynch behead",
    ),
    (INTENT, "will shall gonna going wanna want should i'll we'll go"),
    (
        TARGET,
        "you your you're yourself yourselves u ur y'all him her them he's she's they're",
    ),
    (SPEAKER, "i we i'm i've"),
    (
        NEGATION,
        "not never no nobody isn't aren't ain't wasn't weren't don't doesn't won't wouldn't cannot can't",
    ),
    (
        REPORT,
        "said says wrote writes called calls told claimed claims shouted yelled posted threatened",
    ),
    (QUOTE, '" “ ” « »'),
    (PAUSE, ", : but"),
)

UNTARGETED_WEIGHTS = {ABUSE: 0.2, MENACE: 0.02}
NEGATED_WEIGHT = 0.05
REPORTED_SPEECH_WEIGHT = 0.1

# Context window sizes: the maximum distance, in tokens, at which a word affects a mark.
INTENT_REACH = 3
TARGET_BEFORE = 5
TARGET_AFTER = 2
NEGATION_REACH = 3

_CLAUSE_PATTERN = re.compile(r"[^.!?;\n]+")
_TOKEN_PATTERN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[\"“”«»,:]")


def insults() -> Transducer:
    """Build a transducer that optionally marks one insult."""

    def transitions(marked: bool, symbol: str) -> Iterator[Arc]:
        yield Arc(symbol, 1.0, marked)
        if symbol == INSULT and not marked:
            yield Arc(ABUSE, 1.0, True)

    return Transducer.from_rule(ALPHABET, False, transitions)


def build_threat_transducer() -> Transducer:
    """Build a transducer that marks a harm verb at the start of a clause or shortly after an intent word.

    Only paths with exactly one mark are accepted, whether it was added here or already present in the input.
    """

    def transitions(state: tuple[bool, int], symbol: str) -> Iterator[Arc]:
        marked, countdown = state
        if not (marked and symbol in MARKS):
            yield Arc(
                symbol,
                1.0,
                (
                    marked or symbol in MARKS,
                    _update_countdown(countdown, symbol == INTENT, INTENT_REACH),
                ),
            )
        if symbol == HARM and countdown and not marked:
            yield Arc(MENACE, 1.0, (True, 0))

    return Transducer.from_rule(
        ALPHABET, (False, 1), transitions, lambda state: state[0]
    )


def build_target_transducer() -> Transducer:
    """Build a transducer that down-weights a mark with no target word nearby.

    It branches nondeterministically on whether a target will follow, and the incorrect branch is rejected.
    """

    def transitions(state: tuple[str, int], symbol: str) -> Iterator[Arc]:
        phase, countdown = state
        if phase == "before" and symbol not in MARKS:
            yield Arc(
                symbol,
                1.0,
                (phase, _update_countdown(countdown, symbol == TARGET, TARGET_BEFORE)),
            )
        elif phase == "before" and not countdown:
            yield Arc(symbol, 1.0, ("expected", TARGET_AFTER))
            yield Arc(symbol, UNTARGETED_WEIGHTS[symbol], ("ruled out", TARGET_AFTER))
        elif phase in ("before", "done") or (phase, symbol) == ("expected", TARGET):
            yield Arc(symbol, 1.0, ("done", 0))
        elif symbol != TARGET and (countdown > 1 or phase == "ruled out"):
            yield Arc(
                symbol, 1.0, (phase, countdown - 1) if countdown > 1 else ("done", 0)
            )

    return Transducer.from_rule(
        ALPHABET, ("before", 0), transitions, lambda state: state[0] != "expected"
    )


def build_negation_transducer() -> Transducer:
    """Build a transducer that down-weights a mark shortly after a negation, unless a `PAUSE` separates them."""

    def transitions(countdown: int, symbol: str) -> Iterator[Arc]:
        next_countdown = (
            0
            if symbol == PAUSE
            else _update_countdown(countdown, symbol == NEGATION, NEGATION_REACH)
        )
        yield Arc(
            symbol,
            NEGATED_WEIGHT if countdown and symbol in MARKS else 1.0,
            next_countdown,
        )

    return Transducer.from_rule(ALPHABET, 0, transitions)


def build_reported_speech_transducer() -> Transducer:
    """Build a transducer that down-weights a mark in quotes or after a reporting verb not in the first person."""

    def transitions(state: str, symbol: str) -> Iterator[Arc]:
        if state == "quoted":
            next_state = "own" if symbol == QUOTE else state
        elif state == "reported" or (state, symbol) == ("own", REPORT):
            next_state = "reported"
        else:
            next_state = {QUOTE: "quoted", SPEAKER: "after speaker"}.get(symbol, "own")
        yield Arc(
            symbol,
            (
                REPORTED_SPEECH_WEIGHT
                if state in ("quoted", "reported") and symbol in MARKS
                else 1.0
            ),
            next_state,
        )

    return Transducer.from_rule(ALPHABET, "own", transitions)


@cache
def clause_grammar() -> Transducer:
    """Return the composition of all five transducers."""
    return (
        insults()
        .then(build_threat_transducer())
        .then(build_target_transducer())
        .then(build_negation_transducer())
        .then(build_reported_speech_transducer())
    )


@dataclass(frozen=True)
class Lexicon:
    """The grammar's vocabulary: lowercase `insults`, insult prefixes (`stems`) and the other word `classes`."""

    insults: frozenset[str] = frozenset()
    stems: frozenset[str] = frozenset()
    classes: tuple[tuple[str, str], ...] = ENGLISH_WORD_CLASSES

    def matches(self, text: str) -> list[tuple[str, float]]:
        """Return a (lowercased clause, weight) pair for each clause that the grammar accepts."""
        text = text.lower().replace("’", "'")
        clauses = (
            filter(self._may_match, _CLAUSE_PATTERN.findall(text))
            if self._may_match(text)
            else ()
        )
        weighted_clauses = (
            (
                clause,
                clause_grammar().weigh(
                    map(self._symbol, _TOKEN_PATTERN.findall(clause))
                ),
            )
            for clause in clauses
        )
        return [
            (clause.strip(), weight) for clause, weight in weighted_clauses if weight
        ]

    def _symbol(self, word: str) -> str:
        if word in self.insults or any(
            word[:length] in self.stems for length in self._stem_lengths
        ):
            return INSULT
        return self._class_of.get(word, OTHER)

    def _may_match(self, text: str) -> bool:
        """Prefilter with one Aho-Corasick scan for insults and harm verbs, the only words that can be marked."""
        return (
            len(self._triggers) > 0
            and next(self._triggers.iter(text), None) is not None
        )

    @cached_property
    def _class_of(self) -> dict[str, str]:
        return {
            word: symbol for symbol, words in self.classes for word in words.split()
        }

    @cached_property
    def _stem_lengths(self) -> set[int]:
        return set(map(len, self.stems))

    @cached_property
    def _triggers(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in (
            *self.insults,
            *self.stems,
            *(word for word, symbol in self._class_of.items() if symbol == HARM),
        ):
            automaton.add_word(word)
        automaton.make_automaton()
        return automaton


def _update_countdown(countdown: int, reset: bool, window_size: int) -> int:
    return window_size if reset else max(0, countdown - 1)
