"""Find the links between two tiles of documents within a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from playtally.llm.near_duplicates.prefixes import SimilarityConfig

LINKS_SCHEMA = "node long, root long, links long"

_TOKEN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Tile:
    """A bounded batch of profiles. `rows` holds the number of corpus rows that each node represents."""

    nodes: np.ndarray
    rows: np.ndarray
    sizes: np.ndarray
    prefix_lengths: np.ndarray
    tokens: list[np.ndarray]

    @classmethod
    def of(cls, members: pa.StructArray) -> Tile:
        numeric_fields = [
            members.field(name).to_numpy()
            for name in ("node", "rows", "size", "prefix")
        ]
        return cls(
            *numeric_fields,
            [tokens.values.to_numpy() for tokens in members.field("tokens")],
        )

    @property
    def prefixes(self) -> list[np.ndarray]:
        return [
            tokens[:length] for tokens, length in zip(self.tokens, self.prefix_lengths)
        ]

    @property
    def suffix_lengths(self) -> np.ndarray:
        return np.array([len(tokens) for tokens in self.tokens]) - self.prefix_lengths


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the matrix of intersection sizes between each left and each right token set."""
    common_tokens = np.intersect1d(
        _distinct_tokens(left), _distinct_tokens(right), assume_unique=True
    )
    counts = np.zeros((len(left), len(right)), np.int64)
    for left_block, right_block in zip(
        _iter_incidence_blocks(left, common_tokens),
        _iter_incidence_blocks(right, common_tokens),
    ):
        counts += (left_block @ right_block.T).astype(np.int64)
    return counts


def candidates(left: Tile, right: Tile, similarity: SimilarityConfig) -> np.ndarray:
    """Return a boolean mask of the pairs that pass the prefix filter and need verification.

    Any shared token outside the prefix overlap lies in the suffix of the set whose prefix ends first in the
    global token order. So the longer both prefixes are, the more of the required overlap they must contain.
    """
    max_overlap = intersection_sizes(left.prefixes, right.prefixes) + np.maximum.outer(
        left.suffix_lengths, right.suffix_lengths
    )
    max_overlap = np.minimum(max_overlap, np.minimum.outer(left.sizes, right.sizes))
    return similarity.links(max_overlap, left.sizes[:, None], right.sizes) & (
        left.nodes[:, None] != right.nodes
    )


def link_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each tile pair, emit one row per linked node with its link count and a root node connected to it.

    A null `right` compares the left tile with itself. Individual links are not emitted, because nearly all
    pairs may be linked.
    """
    for batch in batches:
        summaries = [np.empty((0, 3), np.int64)]
        for left, right in zip(batch["left"], batch["right"]):
            left_tile = Tile.of(left.values)
            summaries += _summarise_links(
                left_tile,
                Tile.of(right.values) if right.is_valid else left_tile,
                similarity,
            )
        yield pa.record_batch(
            list(np.concatenate(summaries).T), ["node", "root", "links"]
        )


def _summarise_links(
    left: Tile, right: Tile, similarity: SimilarityConfig
) -> list[np.ndarray]:
    is_candidate = candidates(left, right, similarity)
    left_idx = np.flatnonzero(is_candidate.any(axis=1))
    right_idx = np.flatnonzero(is_candidate.any(axis=0))
    if not len(left_idx):
        return []
    overlaps = intersection_sizes(
        [left.tokens[i] for i in left_idx], [right.tokens[i] for i in right_idx]
    )
    adjacency = is_candidate[np.ix_(left_idx, right_idx)] & similarity.links(
        overlaps, left.sizes[left_idx, None], right.sizes[right_idx]
    )

    left_roots, right_roots = _propagate_min_labels(
        adjacency, left.nodes[left_idx], right.nodes[right_idx]
    )
    summaries = [
        np.column_stack(
            [left.nodes[left_idx], left_roots, adjacency @ right.rows[right_idx]]
        )
    ]
    if right is not left:
        summaries.append(
            np.column_stack(
                [right.nodes[right_idx], right_roots, left.rows[left_idx] @ adjacency]
            )
        )
    return [summary[summary[:, 2] > 0] for summary in summaries]


def _propagate_min_labels(
    adjacency: np.ndarray, left_labels: np.ndarray, right_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    while True:
        right_labels = np.minimum(
            right_labels,
            np.where(adjacency, left_labels[:, None], right_labels).min(axis=0),
        )
        new_left_labels = np.minimum(
            left_labels,
            np.where(adjacency, right_labels, left_labels[:, None]).min(axis=1),
        )
        if np.array_equal(new_left_labels, left_labels):
            return left_labels, right_labels
        left_labels = new_left_labels


def _distinct_tokens(token_sets: Sequence[np.ndarray]) -> np.ndarray:
    tokens = np.sort(np.concatenate(token_sets))
    return tokens[np.append(True, tokens[1:] != tokens[:-1])]


def _iter_incidence_blocks(
    token_sets: Sequence[np.ndarray], vocabulary: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the set-by-token incidence matrix for the sorted `vocabulary`, in column blocks of bounded width."""
    if not len(vocabulary):
        return
    tokens, row_idx = np.concatenate(token_sets), np.repeat(
        np.arange(len(token_sets)), [len(tokens) for tokens in token_sets]
    )
    col_idx = np.minimum(np.searchsorted(vocabulary, tokens), len(vocabulary) - 1)
    in_vocabulary = vocabulary[col_idx] == tokens
    for start in range(0, len(vocabulary), _TOKEN_BATCH_SIZE):
        block = np.zeros(
            (len(token_sets), min(_TOKEN_BATCH_SIZE, len(vocabulary) - start)),
            np.float32,
        )
        in_block = (
            in_vocabulary & (col_idx >= start) & (col_idx < start + _TOKEN_BATCH_SIZE)
        )
        block[row_idx[in_block], col_idx[in_block] - start] = 1
        yield block
