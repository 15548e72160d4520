"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

The model labels whole segments rather than single tokens, so it can use span-level features such as checksum
validity. A segmentation's score is the sum of its entity feature weights and label transition weights.
Each non-entity token is its own segment, with label 0 and no features. Each entity kind has a maximum
length, which keeps the dynamic programs linear in the number of tokens.
"""

from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from playtally.llm.pii.patterns import Span

_LEARNING_RATE = 0.5


class Candidate(NamedTuple):
    """A candidate span over the token range [`start`, `end`), with its span-level features."""

    start: int
    end: int
    features: Sequence[str]


@dataclass(frozen=True)
class Lattice:
    """A sequence of `length` tokens and its `candidates`. Surrounding tokens are treated as non-entity tokens."""

    length: int
    candidates: Sequence[Candidate]

    def ending_at(self) -> Mapping[int, list[tuple[int, int]]]:
        """Map each end position to the (index, start) pairs of the candidates that end there."""
        by_end = defaultdict(list)
        for idx, candidate in enumerate(self.candidates):
            by_end[candidate.end].append((idx, candidate.start))
        return by_end


@dataclass(frozen=True)
class SemiCrf:
    """A semi-Markov CRF over candidate spans.

    `longest` maps each entity kind to its maximum length in tokens. `weights` has one row per entry in
    `features` and one column per kind. `transitions` is indexed by the previous and the next label, where
    label k + 1 is kind k.
    """

    longest: Mapping[str, int]
    features: Mapping[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, lattice: Lattice) -> np.ndarray:
        """Return the candidate-by-label score matrix, with -inf for disallowed labels."""
        scores = np.full((len(lattice.candidates), len(self.transitions)), -np.inf)
        for row, candidate in zip(scores, lattice.candidates):
            row[1:] = self.weights.take(self._rows(candidate), axis=0).sum(axis=0)
        lengths = [candidate.end - candidate.start for candidate in lattice.candidates]
        return np.where(
            np.less_equal.outer(lengths, [0, *self.longest.values()]), scores, -np.inf
        )

    def decode(self, lattice: Lattice) -> list[Span]:
        """Return the entities on the Viterbi path, in token offsets. Boundaries and kinds are decoded jointly."""
        scores = self.scores(lattice)
        ending_at = lattice.ending_at()
        alpha_end, alpha_start = self._forward(lattice, scores, np.maximum)
        entities, end, next_label = [], lattice.length, 0
        while end:
            label = int(np.argmax(alpha_end[end] + self.transitions[:, next_label]))
            start = end - 1
            if label:
                _, start = max(
                    (alpha_start[pos, label] + scores[idx, label], pos)
                    for idx, pos in ending_at[end]
                )
                entities.append(Span(list(self.longest)[label - 1], start, end))
            end, next_label = start, label
        return entities[::-1]

    def expectations(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        """Compute candidate-label marginals and expected transition counts with the forward-backward algorithm."""
        scores = self.scores(lattice)
        ending_at = lattice.ending_at()
        alpha_end, alpha_start = self._forward(lattice, scores, np.logaddexp)
        log_z = alpha_start[-1, 0]

        # Backward scores: the log weight of the suffix from each position, given the label that starts there.
        beta_start = np.full_like(alpha_end, -np.inf)
        beta_start[-1, 0] = 0
        marginals = np.zeros_like(scores)
        for end in range(lattice.length, 0, -1):
            beta_end = np.logaddexp.reduce(self.transitions + beta_start[end], axis=1)
            beta_start[end - 1, 0] = beta_end[0]
            for idx, start in ending_at[end]:
                beta_start[start] = np.logaddexp(
                    beta_start[start], scores[idx] + beta_end
                )
                marginals[idx] = np.exp(
                    alpha_start[start] + scores[idx] + beta_end - log_z
                )
        return marginals, np.exp(
            alpha_end[:, :, None] + self.transitions + beta_start[:, None, :] - log_z
        ).sum(axis=0)

    def _forward(
        self, lattice: Lattice, scores: np.ndarray, combine: np.ufunc
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return forward scores by position and label, for segments ending and for segments starting there."""
        alpha_end = np.full((lattice.length + 1, len(self.transitions)), -np.inf)
        alpha_start = alpha_end.copy()
        ending_at = lattice.ending_at()
        for end in range(lattice.length + 1):
            alpha_end[end, 0] = alpha_start[end - 1, 0] if end else 0
            for idx, start in ending_at[end]:
                alpha_end[end] = combine(
                    alpha_end[end], alpha_start[start] + scores[idx]
                )
            alpha_start[end] = combine.reduce(
                alpha_end[end][:, None] + self.transitions, axis=0
            )
        return alpha_end, alpha_start

    def _rows(self, candidate: Candidate) -> list[int]:
        return [
            self.features[name] for name in candidate.features if name in self.features
        ]

    def _observed(
        self, lattice: Lattice, entities: Sequence[Span]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gold segmentation's label indicators and transition counts, shaped as in `expectations`."""
        labels = {
            (entity.start, entity.end): list(self.longest).index(entity.kind) + 1
            for entity in entities
        }
        gold_labels = np.zeros((len(lattice.candidates), len(self.transitions)))
        gold_transitions = np.zeros_like(self.transitions)
        segments = {}
        for idx, (start, end, _) in enumerate(lattice.candidates):
            if label := labels.get((start, end)):
                gold_labels[idx, label], segments[start] = 1, (end, label)
        pos, prev_label = 0, 0
        while pos <= lattice.length:
            pos, label = segments.get(pos, (pos + 1, 0))
            gold_transitions[prev_label, label] += 1
            prev_label = label
        return gold_labels, gold_transitions

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[Lattice, Sequence[Span]]],
        max_lengths: Mapping[str, int],
        epochs: int = 3,
    ) -> SemiCrf:
        """Maximise the conditional likelihood of each lattice's entities with AdaGrad, using a seeded shuffle."""
        names = sorted(
            {
                name
                for lattice, _ in examples
                for candidate in lattice.candidates
                for name in candidate.features
            }
        )
        weights = np.zeros((len(names), len(max_lengths)))
        transitions = np.zeros((len(max_lengths) + 1, len(max_lengths) + 1))
        model = cls(
            dict(max_lengths),
            {name: row for row, name in enumerate(names)},
            weights,
            transitions,
        )
        weight_grad_sq = np.full_like(weights, 0.1)
        transition_grad_sq = np.full_like(transitions, 0.1)

        rng = random.Random(0)
        for _ in range(epochs):
            for lattice, entities in rng.sample(list(examples), len(examples)):
                gold_labels, gold_transitions = model._observed(lattice, entities)
                marginals, expected_transitions = model.expectations(lattice)
                for candidate, gradient in zip(
                    lattice.candidates, (gold_labels - marginals)[:, 1:]
                ):
                    rows = model._rows(candidate)
                    weight_grad_sq[rows] += gradient**2
                    weights[rows] += (
                        _LEARNING_RATE * gradient / np.sqrt(weight_grad_sq[rows])
                    )
                transition_grad_sq += (gold_transitions - expected_transitions) ** 2
                transitions += (
                    _LEARNING_RATE
                    * (gold_transitions - expected_transitions)
                    / np.sqrt(transition_grad_sq)
                )
        return model
