"""Remove boilerplate, defined as lines that appear on many distinct sites.

A line repeated within one site may be real content, but a line shared by many sites is a notice, menu or
signature. Distinct sites per line are estimated with a HyperLogLog sketch. Sketches merge on the map side, so
a line on millions of sites costs one small sketch per task. Only lines whose estimate is within the error
margin of the threshold get an exact count, and those have few sites by definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.corpus import bind_once, doc_id, row_key, text_or_empty
from playtally.llm.lookups import join_groups
from playtally.llm.staging import stage
from playtally.operators.combine import union_by_name
from playtally.operators.sieve import split_by_bloom_filter
from playtally.validation import require_positive

MIN_SITES = 10
SKETCH_BITS = 12

# An estimate is trusted only if it is at least this many standard errors from the threshold.
_STANDARD_ERRORS = 8

_WHITESPACE = " \t\x0b\x0c\r"


def hash_lines(docs: DataFrame, site: Column | str = "source") -> DataFrame:
    """Return the row `key`, `position`, 128-bit hash `line` and hashed `site` of each non-blank line.

    Leading and trailing whitespace is ignored. Rows with a null site count as one site.
    """
    # Compute the key in a separate projection, or Spark would rehash the whole text for every line.
    keyed_docs = docs.select(
        row_key().alias("key"), F.xxhash64(site).alias("site"), "text"
    )
    lines = keyed_docs.select(
        "key", "site", F.posexplode(_split_lines()).alias("position", "text")
    )
    trimmed_text = F.btrim("text", F.lit(_WHITESPACE))
    return lines.filter(trimmed_text != "").select(
        "key", "position", F.unhex(F.md5(trimmed_text)).alias("line"), "site"
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each `line` in the output of `hash_lines` that appears on at least `min_sites` sites.

    Includes its site count in `sites`, whether that count is `exact`, and its occurrence count in `members`.
    """
    require_positive(min_sites, "min_sites")
    margin = 1 + min_sites * _STANDARD_ERRORS * 1.04 / 2 ** (sketch_bits / 2)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    occurrences = F.count("*").alias("members")
    approx_counts = lines.groupBy("line").agg(estimate.alias("sites"), occurrences)
    candidates = stage(
        approx_counts.filter(F.col("sites") >= min_sites - margin), "widespread-lines"
    )

    above_margin = F.col("sites") > min_sites + margin
    borderline = join_groups(
        lines.select("line", "site"),
        candidates.filter(~above_margin),
        "line",
        "site",
        "left_semi",
    )
    exact_counts = borderline.groupBy("line").agg(
        F.count_distinct("site").alias("sites"), occurrences
    )
    confirmed = exact_counts.filter(F.col("sites") >= min_sites).withColumn(
        "exact", F.lit(True)
    )
    return confirmed.union(
        candidates.filter(above_margin).withColumn("exact", F.lit(False))
    )


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return each row's `doc_id`, `text` without boilerplate, original line count `n_lines`, and `n_removed`.

    All other lines, including blank ones, are preserved in order. A null or empty text counts as one blank line,
    and a text with only boilerplate becomes empty. Duplicate rows do not affect site counts and are all returned.
    Texts that contain boilerplate are shuffled once; most others are not shuffled.
    """
    lines = stage(hash_lines(docs, site), "lines")
    boilerplate = stage(
        find_boilerplate_lines(lines, min_sites, sketch_bits), "boilerplate"
    )
    lines_to_remove = join_groups(
        lines, boilerplate, "line", salt="key", how="left_semi"
    )
    removed_positions = F.collect_set("position")
    # Rows with the same key have the same text, so the same lines are removed from each.
    rows_per_key = (F.count("*") / F.size(removed_positions)).alias("members")
    removals = stage(
        lines_to_remove.groupBy("key").agg(
            removed_positions.alias("removed"), rows_per_key
        ),
        "removals",
    )

    def join_remaining_lines(text_lines: Column) -> Column:
        positions = F.array_except(
            F.sequence(F.lit(0), F.size(text_lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(positions, lambda position: text_lines[position]), "\n"
        )

    texts = docs.select(doc_id(), row_key().alias("key"), text_or_empty().alias("text"))
    candidates, unmatched_df = split_by_bloom_filter(texts, removals, "key")
    # `removals` grows with the corpus, so it is not broadcast. A sort-merge join would sort and spill the texts.
    joined_df = join_groups(
        candidates, removals, "key", salt="key", how="left", strategy="shuffle_hash"
    )

    is_unchanged = F.col("removed").isNull()
    return union_by_name([joined_df, unmatched_df]).select(
        "doc_id",
        F.when(is_unchanged, F.col("text"))
        .otherwise(bind_once(_split_lines(), join_remaining_lines))
        .alias("text"),
        F.size(_split_lines()).cast("long").alias("n_lines"),
        F.when(is_unchanged, 0)
        .otherwise(F.size("removed"))
        .cast("long")
        .alias("n_removed"),
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")
