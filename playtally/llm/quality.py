"""Rule-based quality filtering with cutoffs certified on labelled documents, using only Spark SQL expressions.

Two fixed rules reject documents that are too short or too repetitive. Each remaining rule divides a ratio, such
as symbols per word, by a conventional limit, and a document's score is the maximum across rules. `risk_control`
selects a score cutoff per stratum, so that good documents are not rejected in languages with different writing
conventions. The text column is read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.corpus import WORD_PATTERN, bind_once, doc_id, text_or_empty
from playtally.llm.risk_control import RiskGuarantee, certify_cutoffs
from playtally.llm.staging import stage
from playtally.operators.skew import salted_join

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

SYMBOL_CHARS = "#*$%&|<>"


@dataclass(frozen=True)
class QualityRule:
    """A conventional upper `limit` on the ratio of the metric `part` to the metric `whole`."""

    part: str
    whole: str
    limit: float


QUALITY_RULES = {
    "symbols": QualityRule("n_symbols", "n_words", 0.1),
    "exclamations": QualityRule("n_exclamations", "n_words", 0.2),
    "capitals": QualityRule("n_capitals", "word_chars", 0.25),
    "repeated_lines": QualityRule("n_dup_lines", "n_lines", 0.3),
    "long_words": QualityRule("word_chars", "n_words", 10),
}


@dataclass(frozen=True)
class QualityReport:
    """Per-document filter results (`verdicts`) and the per-stratum `cutoffs` selected by `certify_cutoffs`."""

    verdicts: DataFrame
    cutoffs: DataFrame


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of text metrics, all 0 for a text without words.

    The fields are `n_words`; `word_chars` (code points in words); `n_symbols`, `n_exclamations` and `n_capitals`;
    `n_lines` (lines containing a word); `n_dup_lines` (those that duplicate an earlier line); and
    `n_repeat_words` (words covered by any 5-gram that occurs more than once).
    """

    def count_chars(characters: str) -> Column:
        stripped = text
        for character in characters:
            stripped = F.replace(stripped, F.lit(character))
        return F.octet_length(text) - F.octet_length(stripped)

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_chars(SYMBOL_CHARS),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_exclamations": count_chars("!"),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return bind_once(
        all_words,
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_metrics(words, lines)
        ),
    )


def evaluate_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    stratum: str = "lang",
    rules: Mapping[str, QualityRule] = QUALITY_RULES,
    guarantee: RiskGuarantee = RiskGuarantee(),
) -> QualityReport:
    """Evaluate every document, with cutoffs certified on those that have a `quality` label (1 or 0) in `labels_df`.

    Each verdict has `doc_id`, the `compute_text_metrics` fields, `base_failed`, `kept`, `score`, `worst_rule` and
    `cutoff`. The guarantee covers good documents that pass the fixed rules. Identical texts are deduplicated in
    the holdout and count as good if any of their labels is positive. A stratum with too few labels gets no cutoff,
    so only the fixed rules apply. Null is treated as its own stratum. Null and blank texts fail the length rule,
    and null ids and labels are excluded from the holdout. Duplicate input rows each get a verdict.
    """
    metrics_df = docs_df.select(
        doc_id(),
        F.struct(F.col(stratum).alias("value")).alias("stratum"),
        F.xxhash64("text").alias("content"),
        F.inline(F.array(compute_text_metrics(text_or_empty()))),
    )
    staged_df = stage(metrics_df, "quality-measures")
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    scored_df = staged_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )
    scored_df = scored_df.withColumn("worst", _worst_rule_violation(rules)).select(
        *scored_df.columns, "worst.*"
    )

    doc_labels_df = (
        labels_df.groupBy(doc_id())
        .agg(F.bool_or(F.col("quality") == 1).alias("good"))
        .dropna()
    )
    labelled_df = salted_join(
        scored_df.filter(~F.col("base_failed")),
        doc_labels_df,
        "doc_id",
        salt=["content"],
    )
    holdout_df = labelled_df.groupBy("stratum", "content", "score").agg(
        F.bool_or("good").alias("good")
    )
    cutoffs_df = stage(certify_cutoffs(holdout_df, guarantee), "quality-cutoffs")

    is_kept = ~F.col("base_failed") & F.coalesce(
        F.col("score") <= F.col("cutoff"), F.lit(True)
    )
    verdicts_df = salted_join(
        scored_df, cutoffs_df.select("stratum", "cutoff"), "stratum", "left"
    ).withColumn("kept", is_kept)
    return QualityReport(
        verdicts_df.drop("stratum", "content"),
        cutoffs_df.withColumn("stratum", F.col("stratum.value")),
    )


def _worst_rule_violation(rules: Mapping[str, QualityRule]) -> Column:
    def score_rule(name: str, rule: QualityRule) -> Column:
        score = F.zeroifnull(F.try_divide(rule.part, rule.whole)) / rule.limit
        return F.struct(score.alias("score"), F.lit(name).alias("worst_rule"))

    return F.array_max(
        F.array(*[score_rule(name, rule) for name, rule in rules.items()])
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, in O(n log n) by sorting to make duplicates adjacent.

    The first pass sorts integers that pack a 32-bit n-gram hash and the start index. Only n-grams with a duplicate
    hash are built as strings and sorted again, which rules out hash collisions and makes the count exact.
    """

    def find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
        def has_equal_neighbour(ordered: Column, item: Column, idx: Column) -> Column:
            return (key(item) == key(F.get(ordered, idx - 1))) | (
                key(item) == key(F.get(ordered, idx + 1))
            )

        return bind_once(
            F.sort_array(items),
            lambda ordered: F.filter(ordered, partial(has_equal_neighbour, ordered)),
        )

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(dup_starts: Column) -> Column:
        increments = F.transform(
            dup_starts,
            lambda start, idx: F.least(
                start - F.get(dup_starts, idx - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    candidates = find_duplicates(
        F.transform(starts, pack_hash_and_start),
        lambda packed: F.shiftright(packed, 32),
    )
    duplicates = find_duplicates(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    return bind_once(F.sort_array(duplicates["start"]), count_covered_words)
