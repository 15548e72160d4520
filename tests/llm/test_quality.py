"""Tests for text quality metrics and risk-controlled cutoffs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from playtally.llm.quality import evaluate_quality, compute_text_metrics
from playtally.llm.risk_control import (
    RiskGuarantee,
    binomial_cdf,
    certify_cutoffs,
    clopper_pearson_upper_bound,
)
from tests.llm.corpora import (
    LABELS_SCHEMA,
    documents,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, rows_of

HOLDOUT_SCHEMA = "stratum int, score double, good boolean"


def test_repeated_ngrams_count_each_word_once_and_include_first_occurrence(spark):
    texts = [
        "a b c d e x a b c d e f",
        "a a a a a a",
        "a a a a a",
        "a b c d e A b c d e",
        "#x\n \n#x\n \n#x \n<É>",
    ]
    metrics_df = create_documents_df(spark, texts).select(
        "doc_id", compute_text_metrics(F.col("text")).alias("m")
    )
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert [
        row[1:]
        for row in rows_of(
            metrics_df.select("doc_id", *[f"m.{name}" for name in metric_names])
        )
    ] == [
        (12, 12, 0, 0, 10),
        (6, 6, 0, 0, 6),
        (5, 5, 0, 0, 0),
        (10, 10, 0, 0, 0),
        (4, 9, 5, 1, 0),
    ]


def test_binomial_tails_are_exact_and_do_not_underflow(spark):
    cases = [(0, 0), (0, 50), (3, 50), (50, 50), (900, 2000), (2400, 5000)]
    cdf_df = create_df(spark, "k bigint, n bigint", cases).select(
        "k", "n", binomial_cdf(F.col("k"), F.col("n"), F.lit(0.5))
    )
    assert_same_rows(
        cdf_df,
        [(k, n, sum(math.comb(n, i) for i in range(k + 1)) / 2**n) for k, n in cases],
    )
    [(upper_bound,)] = (
        spark.range(1)
        .select(clopper_pearson_upper_bound(F.lit(0), F.lit(100), F.lit(0.05)))
        .collect()
    )
    assert upper_bound == pytest.approx(1 - 0.05 ** (1 / 100), abs=1e-8)


@pytest.mark.parametrize(("other_strata", "certified"), [(0, True), (1, False)])
def test_more_strata_require_more_samples(spark, other_strata, certified):
    # With a single stratum, 59 good documents and no rejections is the minimum sample for 5% risk at 95% confidence.
    holdout_df = create_df(
        spark,
        HOLDOUT_SCHEMA,
        [(None, 0.0, True)] * 59 + [(1, 0.0, True)] * other_strata,
    )
    assert certify_cutoffs(holdout_df, RiskGuarantee(0.05, 0.95)).count() == certified


def test_false_rejection_bound_holds_per_stratum_even_when_bad_documents_dominate(
    spark,
):
    rng = random.Random(1)
    rows = [
        (stratum, rng.uniform(0, 1 + stratum / 10), True)
        for stratum in range(20)
        for _ in range(800)
    ]
    rows += [
        (stratum, rng.uniform(0, 1 + stratum / 10), False)
        for stratum in range(20)
        for _ in range(3200)
    ]
    guarantee = RiskGuarantee(0.1, 0.95, tuple(step / 50 for step in range(160)))
    cutoffs = certify_cutoffs(
        create_df(spark, HOLDOUT_SCHEMA, rows), guarantee
    ).collect()
    assert len(cutoffs) == 20
    for row in cutoffs:
        assert 0.03 < 1 - row.cutoff / (1 + row.stratum / 10) <= 0.1
        assert row.good_rejected / row.n_good < row.false_rejection_bound <= 0.1


def test_cutoff_applies_only_to_strata_with_enough_labels(spark):
    rng = random.Random(2)
    low_quality_text = generate_random_text(rng, 30).replace(" ", " | ")
    rows = [(i, generate_random_text(rng, 30), None) for i in range(300)] + [
        (300, low_quality_text, None),
        (301, low_quality_text, "rare"),
    ]
    rows += [(302, generate_random_text(rng, 30), "rare")] * 400 + [
        (None, generate_random_text(rng, 9), None),
        (303, None, None),
    ]
    labels = [(i, 1) for i in range(300)] + [
        (300, 0),
        (301, 0),
        (302, 1),
        (303, None),
        (None, 0),
    ]
    report = evaluate_quality(
        with_conflicting_columns(documents(spark, rows)),
        create_df(spark, LABELS_SCHEMA, labels),
    )
    assert report.verdicts.count() == len(rows)
    rejected_df = report.verdicts.filter("NOT kept").select("doc_id", "base_failed")
    assert rows_of(rejected_df) == [(None, True), (300, False), (303, True)]
    assert rows_of(
        report.cutoffs.select("stratum", "n_good", "good_rejected", "bad_kept")
    ) == [(None, 300, 0, 0)]
