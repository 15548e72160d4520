"""Tests for the generic operators, checked against brute-force Python implementations."""

import itertools
import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from playtally.functions.times import epoch_micros, from_epoch_micros
from playtally.operators.bitmaps import distinct_key_dates
from playtally.operators.calendar import build_date_spine, fill_missing_dates
from playtally.operators.combine import full_outer_join
from playtally.operators.components import connected_components
from playtally.operators.intervals import split_at_midnight
from playtally.operators.ordered import with_next, with_running
from playtally.operators.ranking import percentile, with_ranks
from playtally.operators.skew import (
    find_hot_keys,
    when_hot_key,
    salted_join,
    with_salt_bucket_count,
)
from playtally.session import overriding
from tests.support import assert_same_rows, parse_time, create_df, parse_day, rows_of


def generate_timelines(
    seed: int,
) -> dict[int | None, list[tuple[int, int, int | None]]]:
    """Generate sorted (position, amount, mark) rows per key, including one hot key and one null key."""
    rng = random.Random(seed)

    def generate_timeline(size):
        positions = sorted(rng.sample(range(400), size))
        return [
            (position, rng.randint(-9, 9), rng.choice([None, rng.randrange(1000)]))
            for position in positions
        ]

    return {
        1: generate_timeline(300),
        2: generate_timeline(20),
        3: generate_timeline(1),
        None: generate_timeline(40),
    }


def create_timeline_df(spark, timelines):
    rows = [(key, *row) for key, timeline in timelines.items() for row in timeline]
    return create_df(
        spark, "key int, position int, amount bigint, mark int", rows
    ).repartition(5)


def chunk_except_key_two(width):
    return F.when(~F.col("key").eqNullSafe(2), F.floor(F.col("position") / width))


@pytest.mark.parametrize("width", [1, 2, 7, 1000])
@pytest.mark.parametrize("descending", [False, True])
def test_with_next_row_matches_lead(spark, width, descending):
    timelines = generate_timelines(width)
    order = F.desc("position") if descending else "position"
    chunk = chunk_except_key_two(width)
    result_df = with_next(
        create_timeline_df(spark, timelines),
        ["key"],
        [order],
        chunk,
        ["position", "mark"],
    )
    expected = []
    for key, rows in timelines.items():
        rows = rows[::-1] if descending else rows
        expected += [
            (key, row[0], next_row[0], next_row[2])
            for row, next_row in zip(rows, [*rows[1:], (None, None, None)])
        ]
    assert_same_rows(
        result_df.select("key", "position", "next.position", "next.mark"), expected
    )


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_with_running_aggregates_matches_brute_force(spark, width):
    timelines = generate_timelines(width)
    events_df = create_timeline_df(spark, timelines)
    chunk = chunk_except_key_two(width)
    result_df = with_running(
        events_df, ["key"], ["position"], chunk, sums=["amount"], minima=["mark"]
    )

    def aggregate(rows):
        return sum(row[1] for row in rows), min(
            (row[2] for row in rows if row[2] is not None), default=None
        )

    expected = [
        (key, row[0], *aggregate(rows[: index + 1]), *aggregate(rows))
        for key, rows in timelines.items()
        for index, row in enumerate(rows)
    ]
    columns = [
        "key",
        "position",
        "amount_so_far",
        "mark_so_far",
        "amount_overall",
        "mark_overall",
    ]
    assert_same_rows(result_df.select(*columns), expected)


def test_percentiles_match_nearest_rank_in_sorted_list(spark):
    rng = random.Random(3)
    groups = {
        "wide": [rng.choice([-1, 1]) * int(2 ** rng.uniform(0, 62)) for _ in range(500)]
        + [-(2**63), 2**63 - 1],
        "tied": [rng.choice([0, 5, 5, 5, 6]) for _ in range(200)],
        "single": [4],
    }
    percents = [1, 25, 50, 90, 99, 100]
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = create_df(spark, "key string, value bigint", pairs)
    ranked_df = with_ranks(
        df.groupBy("key", "value").count(), ["key"], "value", "count"
    )
    expected = [
        (key, *[sorted(values)[(p * len(values) - 1) // 100] for p in percents])
        for key, values in groups.items()
    ]
    assert_same_rows(
        ranked_df.groupBy("key").agg(*[percentile("value", p) for p in percents]),
        expected,
    )


@pytest.fixture
def skewed_rows(spark):
    keys = ["busy"] * 300 + ["unmatched"] * 50 + [None] * 30 + ["quiet"] * 3
    return create_df(spark, "id int, key string", enumerate(keys))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed_rows, how):
    lookup_df = create_df(
        spark,
        "key string, label int",
        [("busy", 1), ("quiet", 2), ("unused", 3), (None, 4)],
    )
    salted_df = salted_join(skewed_rows, lookup_df, "key", how, rows_per_lane=10)
    assert_same_rows(salted_df, skewed_rows.join(lookup_df, "key", how))


def test_only_hot_keys_get_salt_buckets_proportional_to_row_count(skewed_rows):
    assert rows_of(
        find_hot_keys(skewed_rows, "key", rows_per_lane=10).select("_lanes")
    ) == [(3,), (5,), (30,)]


@pytest.mark.parametrize(
    ("busy_above", "keys"),
    [(300, []), (30, ["busy", "unmatched"]), (29, ["busy", "unmatched", None])],
)
def test_only_hot_key_rows_are_flagged(skewed_rows, busy_above, keys):
    flagged_df = with_salt_bucket_count(
        skewed_rows, "key", find_hot_keys(skewed_rows, "key", busy_above)
    )
    expected = [
        (row.id, 1 if row.key in keys else None) for row in skewed_rows.collect()
    ]
    assert_same_rows(flagged_df.select("id", when_hot_key(F.lit(1))), expected)


def test_exceeding_hot_key_limit_is_logged_and_keeps_most_frequent_keys(
    skewed_rows, caplog
):
    assert rows_of(
        find_hot_keys(skewed_rows, "key", rows_per_lane=10, limit=2).select("_lanes")
    ) == [(5,), (30,)]
    assert "3 values of key are busy, and only 2" in caplog.text


def test_salted_join_rejects_unsupported_join_type(skewed_rows):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed_rows, skewed_rows, "key", "full")


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_next(df, ["key"], ["id"], F.floor(F.col("id") / 200), ["id"]),
        lambda df: with_running(
            df, ["key"], ["id"], F.floor(F.col("id") / 200), sums=["id"]
        ),
        lambda df: with_ranks(df.withColumn("count", F.lit(1)), ["key"], "id", "count"),
        lambda df: salted_join(df, df.groupBy("key").count(), "key", rows_per_lane=100),
    ],
    ids=["with_next", "with_running", "with_ranks", "salted_join"],
)
def test_hot_key_is_spread_across_partitions(spark, operator):
    df = spark.range(60_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id"))
    )
    no_aqe_or_broadcast = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overriding(spark, no_aqe_or_broadcast):
        partition_ids = [
            row.task
            for row in operator(df).withColumn("task", F.spark_partition_id()).collect()
        ]
    assert len(partition_ids) == 60_000
    assert max(Counter(partition_ids).values()) < 0.2 * len(partition_ids)


def brute_force_components(edges) -> set[frozenset[int]]:
    components: list[set[int]] = []
    for edge in edges:
        if edge[0] != edge[1]:
            overlapping = [
                component for component in components if component.intersection(edge)
            ]
            components = [
                component for component in components if component not in overlapping
            ] + [set(edge).union(*overlapping)]
    return set(map(frozenset, components))


def collect_component_sets(labels_df) -> set[frozenset[int]]:
    nodes_by_component: dict[int, list[int]] = {}
    for node, component in labels_df.collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert all(
        component in nodes and len(nodes) == len(set(nodes))
        for component, nodes in nodes_by_component.items()
    )
    return set(map(frozenset, nodes_by_component.values()))


@pytest.mark.parametrize("max_broadcast_edges", [100, 10_000])
def test_connected_components_handles_long_chains_stars_and_loops(
    spark, max_broadcast_edges
):
    rng = random.Random(5)
    edges = list(itertools.pairwise(range(1500)))
    edges += [(10_000, 10_000 + leaf) for leaf in range(300)]
    edges += [(-rng.randrange(1, 400), -rng.randrange(1, 400)) for _ in range(250)]
    edges += [(2**62, 2**62), (1, 0), (0, 1)]
    labels_df = connected_components(
        create_df(spark, "a bigint, b bigint", edges), max_broadcast_edges
    )
    assert collect_component_sets(labels_df) == brute_force_components(edges)


def test_connected_components_above_broadcast_limit(spark):
    edges = [
        *itertools.pairwise(range(12)),
        *[(100, 100 + leaf) for leaf in range(1, 30)],
        (-1, -2),
    ]
    labels_df = connected_components(
        create_df(spark, "a bigint, b bigint", edges), max_broadcast_edges=0
    )
    assert collect_component_sets(labels_df) == brute_force_components(edges)


def test_connected_components_is_empty_with_only_self_loops(spark):
    assert (
        connected_components(create_df(spark, "a bigint, b bigint", [(1, 1)])).collect()
        == []
    )


def test_missing_dates_are_filled_within_each_series(spark):
    rows = [
        ("a", parse_day("02-28"), 1),
        ("a", parse_day("03-02"), 2),
        ("b", parse_day("03-05"), 3),
    ]
    filled_df = fill_missing_dates(
        create_df(spark, "series string, created_date date, value int", rows), "series"
    )
    assert_same_rows(
        filled_df,
        [*rows, ("a", parse_day("02-29"), None), ("a", parse_day("03-01"), None)],
    )


def test_distinct_key_dates_removes_duplicates(spark):
    rng = random.Random(7)
    dates_around_epoch = [
        date(1970, 1, 1) + timedelta(days=offset) for offset in range(-130, 130)
    ]
    pairs = [(1, day) for day in dates_around_epoch] * 2 + [
        (2, date(1000, 1, 1)),
        (2, date.max),
    ]
    pairs += [
        (rng.choice([None, 3, 4]), rng.choice(dates_around_epoch)) for _ in range(300)
    ]
    assert_same_rows(
        distinct_key_dates(
            create_df(spark, "key int, created_date date", pairs), "key"
        ),
        set(pairs),
    )


def test_date_spine_contains_exactly_the_given_dates(spark):
    days = [date(2023, 12, 31), parse_day("01-01"), parse_day("03-10")]
    assert rows_of(build_date_spine(spark, days)) == [(day,) for day in days]


def test_full_outer_join_matches_null_keys(spark):
    left_df = create_df(spark, "key int, x int", [(1, 10), (None, 11)])
    right_df = create_df(spark, "key int, y int", [(2, 20), (None, 21)])
    assert rows_of(full_outer_join([left_df, right_df], "key")) == [
        (None, 11, 21),
        (1, 10, None),
        (2, None, 20),
    ]


def test_interval_ending_at_midnight_has_no_segment_on_next_date(spark):
    intervals_df = create_df(
        spark,
        "start timestamp_ntz, end timestamp_ntz",
        [(parse_time("03-09 23:00"), parse_time("03-11 00:00"))],
    )
    segments_df = split_at_midnight(
        intervals_df.withColumns(
            {name: epoch_micros(name) for name in intervals_df.columns}
        )
    )
    assert rows_of(
        segments_df.withColumns(
            {name: from_epoch_micros(name) for name in intervals_df.columns}
        )
    ) == [
        (parse_time("03-09 23:00"), parse_time("03-10 00:00"), parse_day("03-09")),
        (parse_time("03-10 00:00"), parse_time("03-11 00:00"), parse_day("03-10")),
    ]
