"""Weighted finite-state transducers that emit exactly one output symbol per input symbol.

Weights are multiplied along a path and summed across paths.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    output: str
    weight: float
    target: Hashable


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer in which `arcs` maps each (state, input symbol) pair to its outgoing transitions."""

    alphabet: tuple[str, ...]
    start: Hashable
    arcs: Mapping[tuple[Hashable, str], tuple[Arc, ...]]
    finals: frozenset[Hashable]

    @classmethod
    def from_rule(
        cls,
        alphabet: Iterable[str],
        start: Hashable,
        transitions: Callable[[Hashable, str], Iterable[Arc]],
        is_final: Callable[[Hashable], bool] = lambda state: True,
    ) -> Transducer:
        """Build a transducer from the states reachable from `start` via `transitions`, numbering them from 0."""
        alphabet = tuple(alphabet)
        state_ids = {start: 0}
        stack = [start]
        arcs = {}
        while stack:
            state = stack.pop()
            for symbol in alphabet:
                outgoing = list(transitions(state, symbol))
                for arc in outgoing:
                    if arc.target not in state_ids:
                        state_ids[arc.target] = len(state_ids)
                        stack.append(arc.target)
                arcs[state_ids[state], symbol] = tuple(
                    Arc(arc.output, arc.weight, state_ids[arc.target])
                    for arc in outgoing
                )
        return cls(
            alphabet,
            0,
            arcs,
            frozenset(
                state_id for state, state_id in state_ids.items() if is_final(state)
            ),
        )

    def then(self, other: Transducer) -> Transducer:
        """Compose this transducer with `other`, which takes this one's output as its input."""

        def transitions(states: tuple, symbol: str) -> Iterator[Arc]:
            for first in self.arcs[states[0], symbol]:
                for second in other.arcs[states[1], first.output]:
                    yield Arc(
                        second.output,
                        first.weight * second.weight,
                        (first.target, second.target),
                    )

        def is_final(states: tuple) -> bool:
            return states[0] in self.finals and states[1] in other.finals

        return Transducer.from_rule(
            self.alphabet, (self.start, other.start), transitions, is_final
        )

    def weigh(self, symbols: Iterable[str]) -> float:
        """Return the total weight of all paths that accept `symbols`, using the linear-time forward algorithm."""
        state_weights = {self.start: 1.0}
        for symbol in symbols:
            next_weights: dict[Hashable, float] = defaultdict(float)
            for state, weight in state_weights.items():
                for arc in self.arcs[state, symbol]:
                    next_weights[arc.target] += weight * arc.weight
            state_weights = next_weights
        return sum(
            weight for state, weight in state_weights.items() if state in self.finals
        )
