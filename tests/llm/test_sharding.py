"""Tests for Hilbert curve indexing and sharding."""

import random
import re
import zlib
from itertools import groupby, pairwise, product

import pytest
from pyspark.sql import functions as F

from playtally.llm.sharding import assign_shards, hilbert_index, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_same_rows, create_df, get_physical_plan, rows_of


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, axes, bits):
    axis_cols = [f"axis_{axis}" for axis in range(axes)]
    cells_df = create_df(
        spark,
        ", ".join(f"{name} int" for name in axis_cols),
        product(range(2**bits), repeat=axes),
    )
    points = rows_of(
        cells_df.select(hilbert_index(list(map(F.col, axis_cols)), bits), *axis_cols)
    )
    assert [point[0] for point in points] == list(range(2 ** (axes * bits)))
    assert all(
        sum(abs(a - b) for a, b in zip(prev[1:], curr[1:])) == 1
        for prev, curr in pairwise(points)
    )


def test_shards_are_balanced_curve_ranges_with_contiguous_slots(spark):
    rng = random.Random(1)
    sources = ["hot"] * 5 + [None, *"abcdefg"]
    lengths = enumerate(rng.choices(range(3000), k=900))
    rows = [
        (i, "é" * length, rng.choice(["en", "de", None]), rng.choice(sources), length)
        for i, length in lengths
    ]
    rows += [(None, "same" * 500, "en", "hot", 2000)] * 400 + [
        (-i, text) for i, text in enumerate(EDGE_CASE_TEXTS, 1)
    ]
    layout_df = assign_shards(with_conflicting_columns(documents(spark, rows)), 8)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(layout_df))

    encoded = [(row[0], (row[1] or "").encode()) for row in rows]
    expected_metadata = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded
    ]
    assert_same_rows(
        layout_df.select("doc_id", "size", "text_crc32"), expected_metadata
    )
    assignments = rows_of(layout_df.select("shard", "slot", "curve_index", "size"))
    assert [row[2] for row in assignments] == sorted(row[2] for row in assignments)
    sizes = [row[3] for row in assignments]
    rows_by_shard = {
        shard: list(group) for shard, group in groupby(assignments, lambda row: row[0])
    }
    assert list(rows_by_shard) == list(range(8))
    for shard_rows in rows_by_shard.values():
        assert [row[1] for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(sum(row[3] for row in shard_rows) - sum(sizes) / 8) <= max(sizes)


def test_filter_on_either_dimension_skips_three_quarters_of_files(spark, tmp_path):
    rows = [(32 * x + y, "t", x, y) for x in range(32) for y in range(32)]
    grid_df = create_df(
        spark, "doc_id bigint, text string, x int, y int, shard string", rows
    )
    manifest = write_shards(grid_df, f"{tmp_path}/shards", 16, ["x", "y"]).collect()
    assert [row.rows for row in manifest] == [64] * 16
    assert sum(row.min_x <= 13 <= row.max_x for row in manifest) == 4
    assert sum(row.min_y <= 13 <= row.max_y for row in manifest) == 4
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shards").drop("shard"), grid_df.drop("shard")
    )
