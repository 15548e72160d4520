"""Fit the toxicity grammar to labelled documents and use it to score a corpus.

Training runs on a bounded sample. It adds the words and stems that are predictive of toxicity to the insult
lexicon, then fits a logistic regression on each text's total clause weight and length.
Scoring is a single pass with no shuffle, and scores depend only on the text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm.corpus import doc_id, sample_by_id, text_or_empty
from playtally.llm.staging import save
from playtally.llm.toxicity.grammar import ABUSE, UNTARGETED_WEIGHTS, Lexicon
from playtally.llm.workers import apply_text_udf
from playtally.session import get_checkpoint_dir
from playtally.sources.files import working_folder

MAX_EXAMPLES = 50_000

# Coefficients for the intercept, clause weight and text length. Untrained, a sentence with an untargeted insult
# scores just above 0.5. Training is initialized with these values and regularized towards them.
PRIOR_COEFFICIENTS = (-3.0, 7.0, -0.5)
_PRIOR_STRENGTH = 0.2

_WORD_PATTERN = r"\p{L}+(?:'\p{L}+)?"
_STEM_LENGTHS = range(4, 10)
_MIN_PRECISION = 0.75
_MAX_CLEAN_SHARE = 0.02
_VOTES_PER_DOCUMENT = 3
_MIN_VOTE_SHARE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """The grammar's `lexicon` and the logistic regression `coefficients` that map its weights to a probability."""

    lexicon: Lexicon = Lexicon()
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS

    def features(self, text: str) -> list[float]:
        total_weight = sum(weight for _, weight in self.lexicon.matches(text))
        return [
            1.0,
            math.log1p(total_weight / UNTARGETED_WEIGHTS[ABUSE]),
            math.log1p(len(text) / 6),
        ]

    def score(self, text: str) -> float:
        """Return the probability that `text` is toxic."""
        logit = sum(
            feature * coefficient
            for feature, coefficient in zip(self.features(text), self.coefficients)
        )
        return (1 + math.tanh(logit / 2)) / 2


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    lexicon: Lexicon = Lexicon(),
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Extend `lexicon` and fit the model on up to `max_examples` texts that have a `toxic` label in `labels`.

    Examples are sampled by id hash, then by text hash if duplicate ids push the sample over the limit. Identical
    texts are deduplicated and treated as toxic if any of their labels is. Null ids and labels are ignored. If
    either class has no examples, the model uses the unchanged `lexicon` and `PRIOR_COEFFICIENTS`.
    """
    valid_labels_df = (
        labels.groupBy(doc_id())
        .agg(F.bool_or(F.col("toxic") == 1).alias("toxic"))
        .dropna()
    )
    sampled_labels_df = F.broadcast(sample_by_id(valid_labels_df, max_examples))
    labelled_df = docs.select(doc_id(), text_or_empty().alias("text")).join(
        sampled_labels_df, "doc_id"
    )
    deduplicated_df = labelled_df.groupBy(F.xxhash64("text").alias("example")).agg(
        F.first("text").alias("text"), F.bool_or("toxic").alias("toxic")
    )
    spark = docs.sparkSession
    with working_folder(spark, get_checkpoint_dir(spark)) as work_dir:
        examples_df = save(deduplicated_df, f"{work_dir}/examples")
        if examples_df.count() > max_examples:
            sampled_keys_df = F.broadcast(
                sample_by_id(examples_df.select("example"), max_examples, "example")
            )
            examples_df = save(
                examples_df.join(sampled_keys_df, "example"), f"{work_dir}/chosen"
            )
        num_toxic, num_clean = examples_df.agg(
            F.count_if("toxic"), F.count_if(~F.col("toxic"))
        ).first()
        if not (num_toxic and num_clean):
            return ToxicityModel(lexicon)
        model = ToxicityModel(_learn_insults(examples_df, num_clean, lexicon, work_dir))
        rows = examples_df.select(
            apply_text_udf(spark, model.features, "array<double>"), "toxic", "example"
        ).collect()
    features, targets, _ = zip(*sorted(rows, key=lambda row: row.example))
    return replace(
        model, coefficients=_fit_logistic(np.array(features), np.array(targets, float))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score` for each row. Null and empty texts match no clauses. Ids do not affect scores."""
    return docs.select(
        doc_id(),
        apply_text_udf(docs.sparkSession, model.score, "double").alias("score"),
    )


def find_toxic_clauses(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Explain the scores by returning `doc_id`, `clause` and `weight` for each matched clause."""
    matches = apply_text_udf(
        docs.sparkSession,
        model.lexicon.matches,
        "array<struct<clause: string, weight: double>>",
    )
    return docs.select(doc_id(), F.inline(matches))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns and duplicates."""
    return docs.filter(
        apply_text_udf(docs.sparkSession, model.score, "double") < threshold
    )


def _learn_insults(
    examples_df: DataFrame, num_clean: int, lexicon: Lexicon, work_dir: str
) -> Lexicon:
    """Return `lexicon` extended with the insults and stems learned from the examples.

    Each toxic document votes for only its top few discriminative words, which bounds the data collected to the
    driver. A term needs votes from a minimum fraction of the toxic documents that contain it. Otherwise, many
    near-duplicates of one toxic text would turn all of its rare words into insults.
    """
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    )
    postings_df = examples_df.select("example", "toxic", F.explode(words).alias("word"))
    class_counts = [
        F.count_if("toxic").alias("toxic"),
        F.count_if(~F.col("toxic")).alias("clean"),
    ]
    vocabulary_df = save(
        postings_df.groupBy("word").agg(*class_counts), f"{work_dir}/vocabulary"
    )

    rank_window = Window.partitionBy("example").orderBy(F.desc("best"), "word")
    candidates_df = postings_df.filter("toxic").join(
        _find_discriminative_terms(vocabulary_df, num_clean), "word"
    )
    votes_df = candidates_df.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= _VOTES_PER_DOCUMENT)
    vote_counts_df = votes_df.groupBy(
        "best.term", "best.is_stem", "best.holders"
    ).count()
    selected_terms = (
        vote_counts_df.filter(F.col("count") >= _MIN_VOTE_SHARE * F.col("holders"))
        .select("term", "is_stem")
        .collect()
    )
    return replace(
        lexicon,
        insults=lexicon.insults
        | {term for term, is_stem in selected_terms if not is_stem},
        stems=lexicon.stems | {term for term, is_stem in selected_terms if is_stem},
    )


def _find_discriminative_terms(vocabulary_df: DataFrame, num_clean: int) -> DataFrame:
    """Return each `word` with its `best` term: the word or stem most strongly associated with toxic documents.

    Words with no qualifying term are omitted. To correct for multiple comparisons, a term's likelihood ratio
    must exceed the vocabulary size. A single word must account for less than half of a stem's toxic count;
    otherwise "loser" would cause "lose" to be flagged.
    """
    total_toxic, total_clean, vocab_size = vocabulary_df.agg(
        F.sum("toxic"), F.sum("clean"), F.count("*")
    ).first()
    base_rate = ((total_toxic or 0) + 1) / ((total_toxic or 0) + (total_clean or 0) + 2)

    lengths = F.filter(
        F.lit([0, *_STEM_LENGTHS]), lambda length: length <= F.length("word")
    )
    is_stem = F.col("length") > 0
    terms_df = vocabulary_df.withColumn("length", F.explode(lengths)).withColumns(
        {
            "is_stem": is_stem,
            "term": F.when(is_stem, F.left("word", "length")).otherwise(F.col("word")),
        }
    )
    term_counts_df = terms_df.groupBy("term", "is_stem").agg(
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        F.max("toxic").alias("commonest_form"),
    )

    toxic, clean = F.col("toxic"), F.col("clean")

    def log_ratio_term(count: Column, expected_rate: float) -> Column:
        return F.zeroifnull(count * F.log(count / ((toxic + clean) * expected_rate)))

    significant_df = term_counts_df.withColumn(
        "evidence",
        log_ratio_term(toxic, base_rate) + log_ratio_term(clean, 1 - base_rate),
    ).filter(
        (F.col("evidence") > math.log(vocab_size + 1))
        & (toxic >= max(_MIN_PRECISION, base_rate) * (toxic + clean))
        & (clean <= _MAX_CLEAN_SHARE * num_clean)
        & (~F.col("is_stem") | (2 * F.col("commonest_form") < toxic))
    )
    candidates_df = terms_df.filter(toxic > 0).join(
        significant_df.withColumnRenamed("toxic", "holders"), ["term", "is_stem"]
    )
    best_term = F.max(F.struct("evidence", "length", "term", "is_stem", "holders"))
    return candidates_df.groupBy("word").agg(best_term.alias("best"))


def _fit_logistic(features: np.ndarray, targets: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression by Newton's method, damping steps for stability when the classes are separable."""
    coefficients = np.array(PRIOR_COEFFICIENTS)
    for _ in range(200):
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (probs - targets) + _PRIOR_STRENGTH * (
            coefficients - PRIOR_COEFFICIENTS
        )
        hessian = (features.T * np.maximum(probs * (1 - probs), 1e-4)) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(len(PRIOR_COEFFICIENTS)), gradient
        )
        coefficients -= step / max(1.0, np.abs(features @ step).max() / 2)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(coefficients.tolist())
