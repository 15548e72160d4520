"""The byte-to-Unicode mapping used in byte-level tokenizer vocabularies, and a cache of per-word results."""

from __future__ import annotations

import codecs
from collections.abc import Callable
from typing import Any

# Printable Latin-1 bytes map to themselves; the others map to code points starting at 256.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_REMAPPED_CODE_POINTS = {
    byte: 256 + index
    for index, byte in enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES))
}
BYTE_SYMBOLS = "".join(
    chr(_REMAPPED_CODE_POINTS.get(byte, byte)) for byte in range(256)
)

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 48


def to_byte_symbols(text: str) -> str:
    """Map each UTF-8 byte of `text` to its character in `BYTE_SYMBOLS`."""
    return codecs.charmap_decode(text.encode(), "strict", BYTE_SYMBOLS)[0]


class WordCache(dict):
    """Bounded cache that computes a word's value on a miss and stores it only if the word is short.

    Frequent words tend to appear early, so a full cache evicts the newer half of its entries.
    """

    def __init__(self, compute: Callable[[str], Any]) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, word: str) -> Any:
        value = self._compute(word)
        if len(self) >= _MAX_CACHED_WORDS:
            for _ in range(_MAX_CACHED_WORDS // 2):
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = value
        return value
