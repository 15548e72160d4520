"""Sort each document's shingles by ascending frequency and choose its prefix length.

If two sets share at least t items, then their first |set| - t + m items share at least m (Wang, Li and
Feng, "Can we beat the prefix filtering?", 2012). A larger m scans more postings but leaves fewer
candidates to verify, so each document uses the m with the lowest estimated cost.

Shingles are represented as 64-bit hashes, called tokens, and are counted over the whole corpus. Documents
are hash-partitioned into blocks (`slab`) of a few megabytes. Each block sends one array of counts to each
counting shard (`lane`) and receives the totals in the same order. A frequent shingle therefore costs its
shard one value per block, no document ids are shuffled for counting, and a counter takes four bytes.
Counter collisions only overestimate token frequencies, which does not affect correctness.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from playtally.llm.corpus import row_key, text_or_empty
from playtally.llm.workers import to_binary_array, iter_values

BLOCK_BYTES = 4 << 20

_ROW_BYTES = 64

# An odd constant with evenly mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_PROFILE_SCHEMA = pa.schema(
    {
        "size": pa.int64(),  # number of distinct shingles
        "twin": pa.binary(),  # hash of `size` and `tokens`; this and all fields below are null if no link is possible
        "tokens": pa.list_(pa.int64()),  # tokens shared with other rows, rarest first
        "probe": pa.int32(),  # number of `tokens` in the minimal prefix, which requires one match
        "prefix": pa.int32(),  # number of `tokens` in the chosen prefix
        "busiest": pa.int64(),  # maximum token frequency in the minimal prefix
        "cell": pa.int64(),  # bucket key: a frequent token in the minimal prefix, which near duplicates tend to share
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if their sets of `width`-word shingles have a Jaccard index of at least `percent`.

    `max_matches` caps the number of prefix matches that a document can require. It does not affect results.
    """

    width: int = 5
    percent: int = 80
    max_matches: int = 32

    def __post_init__(self) -> None:
        if self.width < 1 or self.max_matches < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"width and max_matches must be positive, and percent from 1 to 100: {self}"
            )

    def links(self, overlap, size, other_size):
        """Return whether the overlap and set sizes meet the Jaccard threshold. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def links_all_as_close(self, overlap, size, pivot_size):
        """Return whether a set's overlap with a pivot guarantees a link to every other set that passes this check.

        The overlap of two sets is at least the sum of their pivot overlaps minus the pivot size. The link test is
        linear in sizes and overlap, so it holds for the pair if each set passes it against a set with its own
        size and pivot overlap.
        """
        return self.links(2 * overlap - pivot_size, size, size)

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of tokens that a set of `size` shares with any set linked to it."""
        return -(-self.percent * size // 100)


def shingle_tokens(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct shingle hashes of a text. Fewer than `width` words form a single shingle."""
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return word_hashes
    width = min(width, len(words))
    tokens = np.zeros(len(words) - width + 1, np.uint64)
    for offset in range(width):
        tokens += word_hashes[offset : offset + len(tokens)]
        tokens *= _HASH_MULTIPLIER
        tokens ^= tokens >> 32
    tokens.sort()
    return tokens[np.append(True, tokens[1:] != tokens[:-1])]


def choose_required_matches(frequencies: np.ndarray, probe: int, most: int) -> int:
    """Return the cheapest number of required prefix matches, up to `most`.

    `frequencies` holds the ascending frequencies of a document's shared tokens. Filtering scans the postings
    of the prefix. A candidate with m matches accounts for m postings, which bounds the number of candidates,
    and verifying each one costs a pass over the document's tokens.
    """
    posting_counts = np.cumsum(frequencies[: probe + most - 1] - 1.0)[probe - 1 :]
    max_candidates = posting_counts / np.arange(1, len(posting_counts) + 1)
    return int(np.argmin(posting_counts + max_candidates * len(frequencies))) + 1


def profile_documents(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's `key` and profile. The texts are shuffled once, and the shuffle output is read twice."""
    total_bytes = (
        docs.agg(
            F.sum(F.octet_length(text_or_empty()).cast("long") + _ROW_BYTES)
        ).first()[0]
        or 0
    )
    num_shards = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    block_id = F.pmod(F.xxhash64("key", F.spark_partition_id()), num_shards)
    texts = docs.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("text")
    ).withColumn("slab", block_id)

    def count_block(rows: pa.Table) -> pa.Table:
        return _count_block_tokens(rows, similarity, num_shards)

    def profile_block(rows: pa.Table, totals: pa.Table) -> pa.Table:
        return _profile_block(rows, totals, similarity, num_shards)

    block_counts = texts.groupBy("slab").applyInArrow(
        count_block, "slab long, lane long, counters binary, counts binary"
    )
    totals = block_counts.groupBy("lane").applyInArrow(
        _sum_shard_counts, "slab long, lane long, totals binary"
    )
    schema = from_arrow_schema(_PROFILE_SCHEMA).add(texts.schema["key"])
    return (
        texts.groupBy("slab")
        .cogroup(totals.groupBy("slab"))
        .applyInArrow(profile_block, schema)
    )


def _get_counter_ids(token_sets: list[np.ndarray], num_shards: int) -> np.ndarray:
    """Return an id per token, with its shard in the upper 32 bits and its counter within that shard in the lower."""
    tokens = np.concatenate(token_sets)
    return (
        ((tokens >> 32) * np.uint64(num_shards)) >> 32 << 32 | tokens & 0xFFFFFFFF
    ).view(np.int64)


def _count_block_tokens(
    rows: pa.Table, similarity: SimilarityConfig, num_shards: int
) -> pa.Table:
    token_sets = [
        shingle_tokens(text, similarity.width) for text in iter_values(rows["text"])
    ]
    counter_ids, counts = np.unique(
        _get_counter_ids(token_sets, num_shards), return_counts=True
    )
    shard_starts = np.flatnonzero(np.diff(counter_ids >> 32, prepend=-1))
    return pa.table(
        {
            "slab": pa.repeat(rows["slab"][0], len(shard_starts)),
            "lane": counter_ids[shard_starts] >> 32,
            "counters": to_binary_array(counter_ids.astype(np.uint32), shard_starts),
            "counts": to_binary_array(counts.astype(np.uint32), shard_starts),
        }
    )


def _concat_blobs(blobs: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype)


def _sum_shard_counts(blocks: pa.Table) -> pa.Table:
    _, inverse = np.unique(
        _concat_blobs(blocks["counters"], np.uint32), return_inverse=True
    )
    totals = np.bincount(inverse, _concat_blobs(blocks["counts"], np.uint32)).astype(
        np.int64
    )[inverse]
    lengths = np.array([len(blob) // 4 for blob in iter_values(blocks["counters"])])
    return blocks.select(["slab", "lane"]).append_column(
        "totals", to_binary_array(totals, np.cumsum(lengths) - lengths)
    )


def _profile_block(
    rows: pa.Table, totals: pa.Table, similarity: SimilarityConfig, num_shards: int
) -> pa.Table:
    token_sets = [
        shingle_tokens(text, similarity.width) for text in iter_values(rows["text"])
    ]
    counter_ids, inverse = np.unique(
        _get_counter_ids(token_sets, num_shards), return_inverse=True
    )
    frequencies = _concat_blobs(totals.sort_by("lane")["totals"], np.int64)
    if len(frequencies) != len(counter_ids):
        raise RuntimeError(
            "the documents changed while their shingles were being counted"
        )
    frequencies_per_doc = np.split(
        frequencies[inverse],
        np.cumsum([len(tokens) for tokens in token_sets[:-1]], dtype=np.int64),
    )
    profiles = [
        _build_profile(tokens, counts, similarity)
        for tokens, counts in zip(token_sets, frequencies_per_doc)
    ]
    return pa.Table.from_pylist(profiles, _PROFILE_SCHEMA).append_column(
        rows.field("key"), rows["key"]
    )


def _build_profile(
    tokens: np.ndarray, frequencies: np.ndarray, similarity: SimilarityConfig
) -> dict:
    """Build a document's profile. Tokens unique to it sort first and can never match, so only their count is kept."""
    size, is_shared = len(tokens), frequencies > 1
    min_overlap = similarity.least_overlap(size)
    probe = np.count_nonzero(is_shared) - min_overlap + 1
    if size == 0 or probe < 1:
        return {"size": size}
    order = np.argsort(frequencies[is_shared], kind="stable")
    tokens = tokens[is_shared][order].view(np.int64)
    frequencies = frequencies[is_shared][order]
    max_frequency = frequencies[probe - 1]
    return {
        "size": size,
        "twin": xxh3_128_digest(tokens, seed=size),
        "tokens": tokens,
        "probe": probe,
        "prefix": probe
        + choose_required_matches(
            frequencies, probe, min(min_overlap, similarity.max_matches)
        )
        - 1,
        "busiest": max_frequency,
        "cell": tokens[:probe][2 * frequencies[:probe] > max_frequency]
        .view(np.uint64)
        .min()
        .view(np.int64),
    }
