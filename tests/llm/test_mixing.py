"""Tests for source mixing: water-filling target allocation and systematic sampling."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from playtally.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from playtally.llm.prefix_sums import with_prefix_sums
from playtally.session import overriding
from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import assert_same_rows, create_df, rows_of

RECIPE = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_redistributes_shortfall_from_small_sources(spark):
    sizes = [("Z", 10), ("a", 150), ("é", 440), (None, 400)]
    sources_df = create_df(spark, "source string, source_size bigint", sizes)
    targets_df = compute_source_targets(sources_df, RECIPE).drop("source_size")
    assert_same_rows(
        targets_df, [("Z", 20.0), ("a", 300.0), ("é", 380.0), (None, 800.0)]
    )
    named_targets_df = compute_source_targets(
        sources_df, MixConfig({"a": 1, None: 3}, budget=0.4)
    ).drop("source_size")
    assert_same_rows(
        named_targets_df, [("Z", 0.0), ("a", 100.0), ("é", 0.0), (None, 300.0)]
    )


def test_each_source_is_within_one_document_of_target_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["a", "b", "b", "c", "c", "d", None]
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), "en", rng.choice(sources))
        for doc_id in range(3000)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (-1, None, "en", "blank"), (-2, " ", "en", "blank")])
    )
    plan = plan_mix(docs_df, RECIPE).collect()

    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    assert math.isclose(
        sum(source_rows[0].target for source_rows in rows_by_source.values()),
        1.5 * sum(row.size for row in plan),
    )
    for source_rows in rows_by_source.values():
        expected_copies = source_rows[0].target / max(source_rows[0].source_size, 1)
        assert (
            {row.copies for row in source_rows}
            <= {math.floor(expected_copies), math.ceil(expected_copies)}
            <= {0, 1, 2}
        )
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - expected_copies * len(source_rows)
            )
            < 1
        )
        assert abs(
            sum(row.copies * row.size for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)
    with overriding(spark, NO_COALESCE_SETTINGS):
        assert_same_rows(plan_mix(docs_df.repartition(5), RECIPE), plan)


def test_mix_emits_planned_copy_counts_with_duplicate_rows(spark):
    rows = [(1, "a b", "en", "x")] * 4 + [
        (None, "c d", None, "x"),
        (2, "e f", "en", "x"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    mixed_df = mix_sources(docs_df, RECIPE)
    assert mixed_df.columns == docs_df.columns
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert copy_counts[1] == 6 and sorted([copy_counts[None], copy_counts[2]]) == [1, 2]


def test_prefix_sums_split_skewed_sort_key_across_partitions(spark):
    skewed_df = spark.range(20_000).selectExpr(
        "id % 2 * id AS place", "CAST(NULL AS INT) AS source"
    )
    with overriding(spark, NO_COALESCE_SETTINGS):
        ranked_df = with_prefix_sums(
            skewed_df, ["place"], {"rank": F.lit(1)}, ["source"]
        ).select("rank", "place")
        ranked_rows = rows_of(ranked_df.withColumn("task", F.spark_partition_id()))
    assert [row[:2] for row in ranked_rows] == list(
        enumerate(sorted(i % 2 * i for i in range(20_000)))
    )
    assert (
        len(
            {partition_id for _, sort_key, partition_id in ranked_rows if sort_key == 0}
        )
        > 1
    )


def test_mix_config_rejects_empty_weights_and_negative_values():
    for args in [((),), ((1, -1),), ((1,), -0.5)]:
        with pytest.raises(ValueError, match="recipe"):
            MixConfig(*args)
