"""Exact deduplication using an extendible hash index on shared storage.

Two texts are duplicates if they are byte-identical after removing ASCII whitespace. The index stores one
canonical row per distinct text: the one with the longest original text, with ties broken by the smallest id.
The index is therefore also the deduplicated corpus, and new documents can be added incrementally.

The leading bits of a text's hash select a directory slot, which points to a bucket. An overflowing bucket
is split on one more bit, and the directory doubles when a bucket's local depth exceeds the global depth.
One task processes each bucket's key range. It chains the texts that share a key and compares their bytes,
so a hash collision can never merge different texts.

Duplicates are first merged within each input batch to limit skew. Even if one text makes up a third of the
corpus, its task receives one entry for it per batch and holds only one chain in memory.

Each `add` writes a `generation=N` folder with the buckets it modified, and commits by writing the bucket
directory last. A run interrupted before then leaves the index unchanged. Concurrent writers are not supported.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm.corpus import doc_id, text_or_empty
from playtally.llm.staging import save
from playtally.llm.workers import ship_library, iter_values
from playtally.session import scratch_path, get_checkpoint_dir
from playtally.sources.files import children, exists, working_folder

KEY_BITS = 63
BUCKET_BYTES = 32 << 20

# The directory starts with 8 slots and is capped at 4 million to bound the broadcast size. With 32 MB
# buckets that is 128 TB of distinct texts; beyond that, buckets grow instead of splitting.
FIRST_DEPTH, MAX_DEPTH = 3, 22

_WHITESPACE = b" \t\n\x0b\x0c\r"
_ENTRY_BYTES = 80
_NO_PAGE = -1


@dataclass(frozen=True)
class BucketDirectory:
    """Maps each slot to its bucket's local depth and the generation that last wrote that bucket."""

    local_depths: np.ndarray
    generations: np.ndarray

    @classmethod
    def empty(cls) -> BucketDirectory:
        return cls(
            np.full(1 << FIRST_DEPTH, FIRST_DEPTH), np.full(1 << FIRST_DEPTH, _NO_PAGE)
        )

    @property
    def depth(self) -> int:
        """The global depth: the number of leading key bits that select a slot."""
        return len(self.local_depths).bit_length() - 1

    @property
    def buckets(self) -> np.ndarray:
        """The bucket id of each slot, encoded as a 1 bit followed by the bucket's key prefix."""
        slots = np.arange(len(self.local_depths))
        return (1 << self.local_depths) | (slots >> (self.depth - self.local_depths))

    def per_bucket(self, histogram: np.ndarray) -> np.ndarray:
        """Sum a histogram over key prefixes of at least `depth` bits by bucket, and return each slot's bucket total."""
        buckets = self.buckets
        return np.bincount(buckets, histogram.reshape(len(buckets), -1).sum(axis=1))[
            buckets
        ]

    def pages(self, selected_slots: np.ndarray | slice = slice(None)) -> list[str]:
        """Return the paths, relative to the index root, of the stored buckets for `selected_slots`."""
        page_ids = np.unique(
            np.column_stack([self.generations, self.buckets])[selected_slots], axis=0
        )
        return [
            f"generation={gen}/pages/bucket={bucket}"
            for gen, bucket in page_ids.tolist()
            if gen != _NO_PAGE
        ]

    def grown(
        self,
        modified_slots: np.ndarray,
        prefix_bytes: np.ndarray,
        capacity: int,
        generation: int,
    ) -> BucketDirectory:
        """Return the directory after `generation` rewrites `modified_slots`.

        Buckets over `capacity` are split, down to the granularity of the `prefix_bytes` histogram.
        """
        directory = BucketDirectory(
            self.local_depths, np.where(modified_slots, generation, self.generations)
        )
        while True:
            rewritten = directory.generations == generation
            sizes = directory.per_bucket(prefix_bytes)
            needs_split = (
                rewritten
                & (sizes > capacity)
                & ((1 << directory.local_depths) < len(prefix_bytes))
            )
            if not needs_split.any():
                return BucketDirectory(
                    directory.local_depths,
                    np.where(rewritten & (sizes == 0), _NO_PAGE, directory.generations),
                )
            local_depths = directory.local_depths + needs_split
            growth_factor = 2 if local_depths.max() > directory.depth else 1
            directory = BucketDirectory(
                np.repeat(local_depths, growth_factor),
                np.repeat(directory.generations, growth_factor),
            )


@dataclass(frozen=True)
class DedupIndex:
    """Deduplication index at `path`, which all executors must share. `key_bits` must not change after creation."""

    spark: SparkSession
    path: str
    bucket_bytes: int = BUCKET_BYTES
    key_bits: int = KEY_BITS

    def add(self, docs: DataFrame) -> DataFrame:
        """Index `docs` and deduplicate them against all rows added so far. All calls must use the same schema.

        Returns each row's `doc_id`, the `keep_id` of its canonical row, `group_size`, `kept` and the
        SHA-256 `digest` of the text without whitespace. A longer duplicate replaces the stored row.
        Null, empty and blank texts are all equal. Null ids rank last in ties. Only one of identical rows is kept.
        """
        ship_library(self.spark)
        generation = max(self._generations(), default=-1) + 1
        generation_dir = f"{self.path}/generation={generation}"
        with working_folder(self.spark, get_checkpoint_dir(self.spark)) as work_dir:
            entries = _to_index_entries(docs)
            merged = entries.mapInArrow(
                partial(_hash_and_merge, self.key_bits), entries.schema.toNullable()
            )
            members = save(merged, f"{work_dir}/members")
            directory, entries_to_merge = self._make_room(
                members.filter(_is_canonical()), generation
            )
            pages = save(
                self._merge_in_owners(entries_to_merge, directory, generation),
                f"{generation_dir}/pages",
                ["bucket"],
            )
            results = save(
                _resolve_duplicates(members, pages), f"{generation_dir}/verdicts"
            )
        slot_columns = {
            "local_depth": directory.local_depths,
            "generation": directory.generations,
        }
        save(self._by_slot(slot_columns).coalesce(1), f"{generation_dir}/directory")
        return results

    def documents(self) -> DataFrame:
        """Return the canonical row for each distinct text, with all its columns."""
        pages = self.directory().pages()
        if not pages:
            raise ValueError(f"the index at {self.path} holds no documents")
        return self._stored(pages).select("row.*")

    def directory(self) -> BucketDirectory:
        """Load the bucket directory of the latest committed generation."""
        committed = self._finished()
        if not committed:
            return BucketDirectory.empty()
        slots = (
            self.spark.read.parquet(
                f"{self.path}/generation={max(committed)}/directory"
            )
            .toArrow()
            .sort_by("slot")
        )
        return BucketDirectory(
            slots["local_depth"].to_numpy(), slots["generation"].to_numpy()
        )

    def _generations(self) -> list[int]:
        names = children(self.spark, self.path)
        return [
            int(name.removeprefix("generation="))
            for name in names
            if name.startswith("generation=")
        ]

    def _finished(self) -> list[int]:
        markers = {
            gen: f"{self.path}/generation={gen}/directory/_SUCCESS"
            for gen in self._generations()
        }
        return [gen for gen, marker in markers.items() if exists(self.spark, marker)]

    def _stored(self, pages: list[str]) -> DataFrame:
        return self.spark.read.parquet(
            *[f"{self.path}/{page}" for page in pages]
        ).filter(_is_canonical())

    def _by_slot(self, columns: dict[str, np.ndarray]) -> DataFrame:
        slots = np.arange(len(next(iter(columns.values()))))
        return self.spark.createDataFrame(pa.table({"slot": slots, **columns}))

    def _make_room(
        self, entries: DataFrame, generation: int
    ) -> tuple[BucketDirectory, DataFrame]:
        """Return the updated directory, and the new and existing entries of the buckets that must be rewritten."""
        directory = self.directory()
        modified_slots = (
            directory.per_bucket(_bytes_per_prefix(entries, directory.depth)) > 0
        )
        if pages := directory.pages(modified_slots):
            entry_id = -1 - F.monotonically_increasing_id()
            existing_entries = (
                self._stored(pages)
                .withColumn("entry", entry_id)
                .withColumn("head", F.col("entry"))
            )
            entries = entries.unionByName(existing_entries)

        # Hashes are uniform, so two bits more than the mean size requires will split any bucket without a hot key.
        estimated_bytes = (entries.agg(F.sum("size")).first()[0] or 0) / max(
            modified_slots.mean(), 1 / len(modified_slots)
        )
        required_depth = (
            math.ceil(math.log2(max(1, estimated_bytes / self.bucket_bytes))) + 2
        )
        prefix_bytes = _bytes_per_prefix(
            entries, min(max(required_depth, directory.depth), MAX_DEPTH)
        )
        return (
            directory.grown(
                modified_slots, prefix_bytes, self.bucket_bytes, generation
            ),
            entries,
        )

    def _merge_in_owners(
        self, entries: DataFrame, directory: BucketDirectory, generation: int
    ) -> DataFrame:
        buckets = directory.buckets
        modified_buckets = np.unique(buckets[directory.generations == generation])
        partition_map = self._by_slot(
            {
                "bucket": buckets,
                "owner": np.searchsorted(modified_buckets, buckets).astype(np.int32),
            }
        )
        assigned_entries = entries.withColumn(
            "slot", _directory_slot(directory.depth)
        ).join(F.broadcast(partition_map), "slot")
        sorted_entries = (
            assigned_entries.repartitionById(max(1, len(modified_buckets)), "owner")
            .select(*entries.columns, "bucket")
            .sortWithinPartitions(
                "key", F.desc("length"), F.asc_nulls_last("doc_id"), "entry"
            )
        )
        return sorted_entries.mapInArrow(_merge_key_range, sorted_entries.schema)


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the result of `DedupIndex.add` on a new index in the shared scratch directory."""
    return DedupIndex(
        docs.sparkSession, scratch_path(docs.sparkSession, "dedup-index")
    ).add(docs)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all their columns. Empty input is returned as is."""
    index = DedupIndex(
        docs.sparkSession, scratch_path(docs.sparkSession, "dedup-index")
    )
    return docs if index.add(docs).isEmpty() else index.documents()


def _is_canonical() -> Column:
    """Check whether an entry is canonical for its text. Other entries only point to the `head` they merged into."""
    return F.col("entry") == F.col("head")


def _directory_slot(depth: int) -> Column:
    return F.shiftright("key", KEY_BITS - depth)


def _bytes_per_prefix(entries: DataFrame, depth: int) -> np.ndarray:
    """Return the total size in bytes for each key prefix of `depth` bits."""
    totals = (
        entries.groupBy(_directory_slot(depth).alias("slot"))
        .agg(F.sum("size").alias("size"))
        .toArrow()
    )
    prefix_bytes = np.zeros(1 << depth)
    prefix_bytes[totals["slot"].to_numpy()] = totals["size"].to_numpy()
    return prefix_bytes


def _to_index_entries(docs: DataFrame) -> DataFrame:
    null_long = F.lit(None).cast("long")
    return docs.select(
        F.monotonically_increasing_id().alias("entry"),
        null_long.alias("head"),
        null_long.alias("key"),
        F.lit(None).cast("binary").alias("digest"),
        F.lit(1).cast("long").alias("copies"),
        doc_id(),
        F.length(text_or_empty()).alias("length"),
        (F.octet_length(text_or_empty()).cast("long") + _ENTRY_BYTES).alias("size"),
        F.struct("*").alias("row"),
    )


def _resolve_duplicates(members: DataFrame, pages: DataFrame) -> DataFrame:
    """Map each row to its canonical entry within its batch, then to the canonical entry in its bucket."""
    canonical_entries = pages.filter(_is_canonical()).select(
        F.col("head").alias("keeper"),
        F.col("doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
    )
    entry_to_canonical = pages.select(
        F.col("entry").alias("head"), F.col("head").alias("keeper")
    )
    duplicates = entry_to_canonical.join(
        canonical_entries.filter(F.col("group_size") > 1), "keeper"
    )
    return members.join(duplicates, "head", "left").select(
        "doc_id",
        F.when(F.col("keeper").isNull(), F.col("doc_id"))
        .otherwise(F.col("keep_id"))
        .alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("keeper") == F.col("entry"), F.lit(True)).alias("kept"),
        "digest",
    )


def _remove_whitespace(text: bytes | None) -> bytes:
    return (text or b"").translate(None, _WHITESPACE)


def _get_texts(entries: pa.RecordBatch) -> pa.Array:
    return entries["row"].field("text").cast(pa.large_binary())


def _replace_columns(
    entries: pa.RecordBatch, **columns: pa.Array | np.ndarray | list
) -> pa.RecordBatch:
    return pa.record_batch(
        [columns.get(name, entries[name]) for name in entries.schema.names],
        entries.schema,
    )


def _hash_and_merge(
    key_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entries in batches:
        digests = [
            hashlib.sha256(_remove_whitespace(text)).digest()
            for text in iter_values(_get_texts(entries))
        ]
        keys = [
            int.from_bytes(digest[:8]) >> (64 - key_bits) << (KEY_BITS - key_bits)
            for digest in digests
        ]
        yield _merge(_replace_columns(entries, key=keys, digest=digests))


def _merge_key_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge entries sorted by key, then by rank. The last key's chain is carried over to the next batch."""
    chain: list[pa.RecordBatch] = []
    for batch in batches:
        merged = _merge(pa.concat_batches([*chain, batch]))
        carryover_mask = pc.and_(
            pc.equal(merged["key"], merged["key"][-1]),
            pc.equal(merged["entry"], merged["head"]),
        )
        chain = [merged.filter(carryover_mask)]
        yield merged.filter(pc.invert(carryover_mask))
    yield from chain


def _merge(entries: pa.RecordBatch) -> pa.RecordBatch:
    """Merge duplicates into the top-ranked entry for each text, summing `copies` and nulling the others' `row`."""
    sort_keys = [
        ("key", "ascending"),
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("entry", "ascending"),
    ]
    order = pc.sort_indices(entries, sort_keys).to_numpy()
    _, starts, counts = np.unique(
        entries["key"].to_numpy()[order], return_index=True, return_counts=True
    )

    texts = _get_texts(entries)
    positions = np.arange(len(entries))
    heads = positions.copy()
    for start, count in zip(starts[counts > 1], counts[counts > 1]):
        chain: list[tuple[bytes, int]] = []
        for position in order[start : start + count].tolist():
            text = _remove_whitespace(texts[position].as_py())
            heads[position] = next(
                (head for seen_text, head in chain if seen_text == text), position
            )
            if heads[position] == position:
                chain.append((text, position))

    return _replace_columns(
        entries,
        head=entries["entry"].take(heads),
        copies=np.bincount(heads, entries["copies"].to_numpy(), len(entries)).astype(
            np.int64
        ),
        row=entries["row"].take(pa.array(positions, mask=heads != positions)),
    )
