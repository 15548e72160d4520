"""Select cutoffs with a bounded false rejection rate, following "Learn then Test" (Angelopoulos et al., 2021).

For each stratum and cutoff, the null hypothesis is that more than `max_false_rejection` of the good
documents score above the cutoff. An exact binomial p-value is computed from the good documents in a labelled
holdout. The significance level is split equally across strata (Bonferroni correction). Within a stratum,
fixed-sequence testing starts at the most lenient cutoff and stops at the first failure, so no further
correction is needed. The guarantee holds simultaneously for all certified cutoffs, so any of them may be
selected. The implementation uses only Spark SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BISECTION_STEPS = 30


@dataclass(frozen=True)
class RiskGuarantee:
    """With probability `confidence`, no stratum's false rejection rate exceeds `max_false_rejection`.

    `cutoffs` are the candidate score thresholds. They must be fixed before the holdout is observed.
    """

    max_false_rejection: float = 0.02
    confidence: float = 0.95
    cutoffs: tuple[float, ...] = tuple(2 ** (step / 4) for step in range(-4, 17))

    def __post_init__(self) -> None:
        if not (
            0 < self.max_false_rejection < 1
            and 0.5 < self.confidence < 1
            and self.cutoffs
        ):
            raise ValueError(
                f"need a share between 0 and 1, a confidence between 0.5 and 1, and cutoffs: {self}"
            )


def binomial_cdf(events: Column, trials: Column, prob: Column) -> Column:
    """Return the exact probability of at most `events` in `trials`, summed in log space to avoid underflow."""
    log_odds = F.log(prob) - F.log1p(-prob)
    log_pmf_zero = trials * F.log1p(-prob)

    def add_term(acc: Column, count: Column) -> Column:
        log_term = acc["term"] + F.log((trials - count + 1) / count) + log_odds
        log_total = F.greatest(acc["total"], log_term) + F.log1p(
            F.exp(-F.abs(acc["total"] - log_term))
        )
        return F.struct(log_term.alias("term"), log_total.alias("total"))

    counts = F.array_remove(F.sequence(F.lit(0), events), 0)
    initial = F.struct(log_pmf_zero.alias("term"), log_pmf_zero.alias("total"))
    return F.aggregate(
        counts, initial, add_term, lambda acc: F.least(F.exp(acc["total"]), F.lit(1.0))
    )


def clopper_pearson_upper_bound(
    events: Column, trials: Column, alpha: Column
) -> Column:
    """Return the Clopper-Pearson upper bound: the rate at which the binomial CDF at `events` equals `alpha`."""

    def tighten_bound(bound: Column, step_size: Column) -> Column:
        return F.when(
            binomial_cdf(events, trials, bound - step_size) <= alpha, bound - step_size
        ).otherwise(bound)

    return F.aggregate(
        F.lit([0.5**step for step in range(1, _BISECTION_STEPS + 1)]),
        F.lit(1.0),
        tighten_bound,
    )


def certify_cutoffs(
    holdout_df: DataFrame, guarantee: RiskGuarantee = RiskGuarantee()
) -> DataFrame:
    """Select a cutoff per stratum from independent holdout rows with columns `stratum`, `score` and `good`.

    Picks the certified cutoff with the fewest misclassifications on the holdout. Ties go to the most lenient
    cutoff, to avoid unnecessary false rejections. Returns `stratum`, `cutoff`, `n_good`, `good_rejected`,
    `bad_kept` and `false_rejection_bound`. Strata with no certified cutoff are omitted.
    """
    exploded_df = holdout_df.withColumn(
        "cutoff", F.explode(F.lit(sorted(set(map(float, guarantee.cutoffs)))))
    )
    is_good = F.col("good")
    is_rejected = F.col("score") > F.col("cutoff")
    counts_df = exploded_df.groupBy("stratum", "cutoff").agg(
        F.count_if(is_good).alias("n_good"),
        F.count_if(is_good & is_rejected).alias("good_rejected"),
        F.count_if(~is_good & ~is_rejected).alias("bad_kept"),
    )

    num_strata = holdout_df.agg(F.count_distinct(F.struct("stratum"))).scalar()
    events = F.col("good_rejected")
    trials = F.col("n_good")
    max_risk = F.lit(guarantee.max_false_rejection)
    # At or above the mean, the p-value is at least 0.5 and can never be significant, so skip the CDF.
    p_value = F.when(
        events < trials * max_risk, binomial_cdf(events, trials, max_risk)
    ).otherwise(1.0)
    cutoff_window = Window.partitionBy("stratum").orderBy(F.desc("cutoff"))
    alpha = F.try_divide(F.lit(1 - guarantee.confidence), num_strata)
    tested_df = counts_df.withColumn(
        "worst_so_far", F.max(p_value).over(cutoff_window)
    ).withColumn("error", alpha)

    cutoff_stats = F.struct("cutoff", "n_good", "good_rejected", "bad_kept", "error")
    sort_key = F.struct(events + F.col("bad_kept"), -F.col("cutoff"))
    certified_df = tested_df.filter(F.col("worst_so_far") <= F.col("error"))
    best_df = (
        certified_df.groupBy("stratum")
        .agg(F.min_by(cutoff_stats, sort_key).alias("best"))
        .select("stratum", "best.*")
    )
    return best_df.withColumn(
        "false_rejection_bound",
        clopper_pearson_upper_bound(events, trials, F.col("error")),
    ).drop("error")
