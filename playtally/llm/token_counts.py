"""Count byte-level BPE tokens without materializing them.

Each word starts as a doubly linked list with one symbol per byte. A min-heap ordered by merge rank holds the
adjacent pairs that can be merged. Each merge removes one symbol, so the token count is the number of bytes
minus the number of merges. This takes O(n log n), even for multi-megabyte words. No shuffle is required,
and each worker keeps a bounded cache of per-word token counts.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from playtally.llm.byte_level import BYTE_SYMBOLS, WordCache
from playtally.llm.corpus import doc_id, text_or_empty
from playtally.llm.workers import apply_text_udf

# Byte-level pre-tokenization: splits a text into pieces that BPE processes independently.
_PRETOKENIZER_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A space followed by non-whitespace always starts a piece, so texts can be split there into cacheable chunks.
_CHUNK_START_PATTERN = re.compile(r" (?=\S)")

# Above U+052F, libraries built on different Unicode versions may disagree on which characters are letters.
_FALLBACK_CHAR_PATTERN = re.compile(r"[^\x00-\u052f]")

# Maps left symbol id -> right symbol id -> (merge rank, merged symbol id).
MergeTable = Sequence[Mapping[int, tuple[int, int]]]

_REMOVED_SYMBOL = -1


def build_merge_table(merges: Iterable[Sequence[str]]) -> MergeTable:
    """Build the merge lookup table, using the byte value as the id of each single-byte symbol.

    The last entry is empty, so lookups for `_REMOVED_SYMBOL` never match.
    """
    symbol_ids = {symbol: byte for byte, symbol in enumerate(BYTE_SYMBOLS)}
    merges_by_left = defaultdict(dict)
    for rank, pair in enumerate(merges):
        left, right, merged = (
            symbol_ids.setdefault(symbol, len(symbol_ids))
            for symbol in (*pair, "".join(pair))
        )
        merges_by_left[left][right] = (rank, merged)
    return [merges_by_left[left] for left in range(len(symbol_ids) + 1)]


def count_merges(symbols: bytes, table: MergeTable) -> int:
    """Return the number of BPE merges applied to `symbols`. Rank ties are resolved leftmost first."""
    heap = [
        (merge, idx)
        for idx, (left, right) in enumerate(pairwise(symbols))
        if (merge := table[left].get(right))
    ]
    heapify(heap)
    # The last node is a sentinel, already marked as removed, that also acts as the first node's predecessor.
    nodes = [*symbols, _REMOVED_SYMBOL]
    next_idx = list(range(1, len(nodes) + 1))
    prev_idx = list(range(-1, len(symbols)))
    num_merges = 0
    while heap:
        merge, left = heappop(heap)
        right = next_idx[left]
        if table[nodes[left]].get(nodes[right]) is not merge:
            continue
        merged = nodes[left] = merge[1]
        nodes[right] = _REMOVED_SYMBOL
        num_merges += 1
        before, after = prev_idx[left], next_idx[right]
        next_idx[left], prev_idx[after] = after, left
        if merge := table[nodes[before]].get(merged):
            heappush(heap, (merge, before))
        if merge := table[merged].get(nodes[after]):
            heappush(heap, (merge, left))
    return num_merges


class TokenCounter:
    """Token counter that matches the tokenizer defined in a Hugging Face `tokenizers` JSON file."""

    def __init__(self, tokenizer_file: str) -> None:
        with open(tokenizer_file, encoding="utf-8") as file:
            config = json.load(file)
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer"
            )
        merges = config["model"]["merges"]
        self._table = build_merge_table(
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._splitter = ByteLevel(add_prefix_space=False)
        self._after_space, self._of_piece = WordCache(
            self._count_after_space
        ), WordCache(self._count_piece)

    def count(self, text: str) -> int:
        """Return the number of tokens in `text`. Each occurrence of a special token counts as one."""
        segments = self._specials.split(text)
        total = len(segments) - 1
        for segment in segments:
            first, *chunks = _CHUNK_START_PATTERN.split(segment)
            total += self._count_chunk(first) + sum(
                map(self._after_space.__getitem__, chunks)
            )
        return total

    def _count_after_space(self, chunk: str) -> int:
        if chunk.isascii() and chunk.isalpha():
            return self._of_piece[" " + chunk]
        return self._count_chunk(" " + chunk)

    def _count_chunk(self, chunk: str) -> int:
        if _FALLBACK_CHAR_PATTERN.search(chunk):
            pieces = [
                chunk[start:end]
                for _, (start, end) in self._splitter.pre_tokenize_str(chunk)
            ]
        else:
            pieces = _PRETOKENIZER_PATTERN.findall(chunk)
        return sum(map(self._of_piece.__getitem__, pieces))

    def _count_piece(self, piece: str) -> int:
        symbols = piece.encode()
        return len(symbols) - count_merges(symbols, self._table)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8 length of the text) and `n_tokens` for each row.

    No BOS or EOS token is added and nothing is truncated. Null and empty texts count as 0. Rows are counted
    independently, regardless of id. `tokenizer_file` must exist at the same path on every executor.
    """
    n_tokens = apply_text_udf(
        docs.sparkSession,
        lambda text: _get_token_counter(tokenizer_file).count(text),
        "long",
    )
    return docs.select(
        doc_id(),
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
    )


@lru_cache(maxsize=1)
def _get_token_counter(tokenizer_file: str) -> TokenCounter:
    return TokenCounter(tokenizer_file)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or any(map(model.get, unsupported_options))
        )
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )
