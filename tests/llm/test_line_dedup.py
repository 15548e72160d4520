"""Tests for removing boilerplate lines that appear on many sites."""

import random

from playtally.llm.line_dedup import (
    find_boilerplate_lines,
    hash_lines,
    remove_boilerplate,
)
from playtally.session import overriding
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of


def count_shuffled_text_rows(plan):
    """Count the rows written by shuffles that include the `text` column in an executed plan."""
    is_text_shuffle = (
        plan.nodeName() == "Exchange" and "text" in plan.schema().fieldNames()
    )
    row_count = (
        plan.metrics().apply("shuffleRecordsWritten").value() if is_text_shuffle else 0
    )
    children = plan.children()
    return row_count + sum(
        count_shuffled_text_rows(children.apply(i)) for i in range(children.size())
    )


def test_removes_lines_by_distinct_site_count_not_occurrence_count(spark):
    rows = [
        (1, "menu\nown text\n\nmenu", "en", "a"),
        (2, " menu\r\nslogan\n", "en", "b"),
        (None, "menu", "en", None),
    ]
    rows += [(4, "slogan\n\nMenu", "en", "c")] * 5
    cleaned_df = remove_boilerplate(
        with_conflicting_columns(documents(spark, rows)), min_sites=3
    )
    expected = [
        (1, "own text\n", 4, 2),
        (2, "slogan\n", 3, 1),
        (None, "", 1, 1),
        *[(4, "slogan\n\nMenu", 3, 0)] * 5,
    ]
    assert_same_rows(cleaned_df, expected)


def test_texts_without_boilerplate_are_unchanged(spark):
    cleaned_df = remove_boilerplate(
        create_documents_df(spark, EDGE_CASE_TEXTS), min_sites=2
    )
    assert rows_of(cleaned_df.select("doc_id", "text")) == [
        (doc_id, text or "") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_falls_back_to_exact_counts_when_sketch_estimate_is_near_threshold(spark):
    rng = random.Random(1)
    site_counts = [3, *range(380, 421), 3000]
    rows = [
        (0, f"line {num_sites}", "en", str(site))
        for num_sites in site_counts
        for site in rng.sample(range(10**6), num_sites)
    ]
    boilerplate_lines = find_boilerplate_lines(
        hash_lines(documents(spark, rows)), min_sites=400, sketch_bits=8
    ).collect()
    assert sorted(row.sites for row in boilerplate_lines if row.exact) == list(
        range(400, 421)
    )
    [estimated_sites] = [row.sites for row in boilerplate_lines if not row.exact]
    assert 2400 < estimated_sites < 3600


def test_avoids_shuffling_most_texts_without_boilerplate(spark):
    rows = [
        (i, f"own {i}\nmenu" if i < 100 else f"own {i}", "en", str(i))
        for i in range(1000)
    ]
    with overriding(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        cleaned_df = remove_boilerplate(documents(spark, rows))
        assert_same_rows(
            cleaned_df,
            [(i, f"own {i}", 1 + (i < 100), int(i < 100)) for i in range(1000)],
        )
    assert (
        100
        <= count_shuffled_text_rows(cleaned_df._jdf.queryExecution().executedPlan())
        < 250
    )
