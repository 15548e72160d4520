"""Mix sources to target weights using systematic sampling.

Each document has an expected copy count of target / source_size. The cumulative sum of these counts,
shifted by one random offset per source, assigns each document an interval, and the document is sampled once
per integer boundary that the interval crosses. Its copy count is therefore its expected count rounded down
or up. Documents are sorted by size, so a source's sampled word count differs from its target by at most the
size of its longest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.corpus import WORD_PATTERN, resample_rows, row_key, text_or_empty
from playtally.llm.lookups import join_groups
from playtally.llm.prefix_sums import with_prefix_sums
from playtally.llm.staging import stage
from playtally.session import materialize

# Decimal sums are exact in any order, so the result does not depend on partitioning.
_DECIMAL_TYPE = "decimal(20, 12)"
_OFFSET_RESOLUTION = 10**9


@dataclass(frozen=True)
class MixConfig:
    """Source weights and limits for a mix of `budget` times the corpus word count.

    Each source is capped at `max_epochs` times its own word count, and any shortfall is redistributed among
    the other sources. `weights` maps sources to weights, with unlisted sources defaulting to 0. If it is a
    list, the weights are assigned round-robin to the sources in code point order, nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(f"a recipe needs weights, and no negative number: {self}")


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size` in words, `source_size`, source `target` and `copies`.

    Rows with a null source are treated as one source. Null and blank texts have size 0, and a source with
    only such texts has target 0 and no copies. Duplicate rows are counted and sampled separately. The result
    is deterministic for the same rows and seed, regardless of partitioning.
    """
    return _systematic_sample(docs, config).select(
        "key.doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Resample `docs` to the copy counts from `plan_mix`, preserving all columns."""
    copy_counts = (
        _systematic_sample(docs, config)
        .groupBy("key")
        .agg(F.count("*").alias("rows"), F.sum("copies").alias("copies"))
    )
    return resample_rows(docs, row_key("source"), copy_counts)


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a `target` word count to `sources`, which has one row per `source` with its `source_size`.

    Uses water-filling: all uncapped sources get the same number of words per unit of weight. That rate is
    raised until the budget is allocated, and each further iteration caps at least one more source.
    """
    weighted = materialize(_with_weights(sources, config.weights))
    max_words = F.col("source_size") * float(config.max_epochs)
    weight = F.col("weight")
    rate = 0.0
    while True:
        is_capped = (weight > 0) & (max_words <= weight * rate)
        remaining_budget = F.sum("source_size") * float(config.budget) - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_rate = weighted.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return weighted.select(
                *sources.columns, F.least(max_words, weight * rate).alias("target")
            )
        rate = next_rate


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = [
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    ranked = with_prefix_sums(sources, [F.asc_nulls_last("source")], {"rank": F.lit(1)})
    return ranked.withColumn(
        "weight",
        F.lit([float(weight) for weight in weights])[F.col("rank") % len(weights)],
    )


def _systematic_sample(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = stage(
        docs.select(row_key("source").alias("key"), "source", word_count.alias("size")),
        "sizes",
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("members")
    )

    expected_copies = F.zeroifnull(F.try_divide("target", "source_size")).cast(
        _DECIMAL_TYPE
    )
    join_key = {"origin": F.struct("source")}
    rates = (
        compute_source_targets(sources, config)
        .withColumns({**join_key, "expected": expected_copies})
        .drop("source")
    )
    with_rates = join_groups(
        doc_sizes.withColumns(join_key), rates, "origin", salt="key"
    ).drop("origin")
    sort_keys = ["size", F.xxhash64(F.lit(config.seed), "key")]
    cumulative = with_prefix_sums(
        with_rates, sort_keys, {"before": F.col("expected")}, within=["source"]
    )

    start = F.col("before") + _sampling_offset(config.seed)
    return cumulative.withColumn(
        "copies", (F.floor(start + F.col("expected")) - F.floor(start)).cast("long")
    )


def _sampling_offset(seed: int) -> Column:
    return (
        F.pmod(F.xxhash64(F.lit(seed), "source"), _OFFSET_RESOLUTION)
        / _OFFSET_RESOLUTION
    ).cast(_DECIMAL_TYPE)
