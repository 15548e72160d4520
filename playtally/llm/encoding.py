"""Tokenize texts and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import string
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playtally.llm.byte_level import WordCache, to_byte_symbols
from playtally.llm.corpus import doc_id
from playtally.llm.workers import apply_batch_udf, iter_values
from playtally.validation import require_positive

ID_BYTES = 4

# The fast path handles Latin-1 letters with optional trailing punctuation. Other words use the full tokenizer.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_LOWER_CASE = "".join(filter(str.islower, _LETTERS))
_PUNCTUATION = ".,!?;:#*$%&"

# Encoding this text word by word gives the correct ids only if the tokenizer drops whitespace, lowercases,
# splits on punctuation and uses byte-level encoding.
_PROBE_TEXT = "Ab  cd,\nÉcole öl!! it's\t12 X. Unwordlike%% y?! "


class Encoder:
    """Encodes texts as token ids packed into little-endian 32-bit integers.

    A tokenizer spends most of its time tracking offsets. If it tokenizes words independently, encoding each
    distinct word once gives the same ids many times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._ids_of = WordCache(self._one_word)
        self.wordwise = self._by_word(pa.array([_PROBE_TEXT])).to_pylist() == [
            self._whole(_PROBE_TEXT)
        ]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Return the packed token ids of each text, without adding special tokens."""
        return (
            iter_values(self._by_word(texts))
            if self.wordwise
            else map(self._whole, iter_values(texts))
        )

    def _whole(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _by_word(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        unique_words = dict_encoded.dictionary
        is_simple_word = pc.match_substring_regex(
            unique_words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
        )
        stems = pc.if_else(
            is_simple_word,
            pc.utf8_lower(pc.utf8_rtrim(unique_words, _PUNCTUATION)),
            unique_words,
        )
        suffixes = pc.if_else(is_simple_word, pc.utf8_ltrim(unique_words, _LETTERS), "")
        ids = pc.binary_join_element_wise(
            self._look_up(stems), self._look_up(suffixes), b""
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids.take(dict_encoded.indices)), b""
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        return pa.array(map(self._ids_of.__getitem__, unique_words), pa.binary()).take(
            dict_encoded.indices
        )

    def _one_word(self, word: str) -> bytes:
        if word.strip(_LOWER_CASE):
            return self._whole(word)
        return _pack_ids([token.id for token in self._merge(to_byte_symbols(word))])


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the ids into chunks of `max_tokens` (the last may be shorter).

    Returns `doc_id`, the chunk index `piece`, its `start` token offset in the document, its `length`, and its
    `ids` as little-endian 32-bit integers. A null or empty text gives one chunk containing only `end_id`. Each row
    is chunked independently, regardless of its id. `tokenizer_file` must exist at that path on every executor.
    """
    chunk_bytes = require_positive(max_tokens, "capacity") * ID_BYTES

    def encode_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
        for ids in _get_encoder(tokenizer_file).encode(texts):
            ids += _pack_ids([end_id])
            yield [
                ids[start : start + chunk_bytes]
                for start in range(0, len(ids), chunk_bytes)
            ]

    chunks = F.posexplode_outer(
        apply_batch_udf(docs.sparkSession, encode_chunks, "array<binary>")
    ).alias("piece", "ids")
    return docs.select(doc_id(), chunks).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * max_tokens).alias("start"),
        (F.length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_file: str) -> Encoder:
    return Encoder(tokenizer_file)


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
