"""Group near duplicates into connected components, where a link is a pair with high Jaccard similarity.

The join is exact over the 64-bit shingle hashes, and no step materializes all pairs within a group:

1. Documents whose prefix contains only shingles unique to them cannot have links. This filters out most rows.
2. Documents with identical profiles (the same size and shared shingles, hashed as `twin`) are merged into one
   node. This handles any number of exact duplicates and filled-in templates.
3. Nodes that are likely to be linked are bucketed into the same cell, and cells are split into tiles of bounded
   size. Two tiles are a candidate pair if their nodes' minimal prefixes share a token.
4. Each tile pair emits one edge per linked node, and the connected components of those edges are the groups.

Each node is first compared with its cell's pivot. Nodes assigned to the same pivot (`settled`) are never compared
with each other, so a large cluster of near duplicates takes linear time. If only the groups are needed, a link to
the pivot is enough to assign a node. If links are counted, the node must be so similar that all assigned nodes are
provably linked to each other; less similar nodes are compared with all their candidates, across many tasks.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.corpus import resample_rows, row_key
from playtally.llm.lookups import join_groups
from playtally.llm.near_duplicates.matching import LINKS_SCHEMA, link_tiles
from playtally.llm.near_duplicates.prefixes import (
    BLOCK_BYTES,
    SimilarityConfig,
    profile_documents,
)
from playtally.llm.staging import save, stage
from playtally.llm.workers import ship_library
from playtally.operators.components import connected_components
from playtally.operators.skew import find_hot_keys, salted_join
from playtally.session import materialize, get_checkpoint_dir
from playtally.sources.files import working_folder

MAX_TILE_NODES = 256
MAX_TILE_TOKENS = 200_000

# Node and tile rows are large, so use low salting thresholds for big cells and frequently paired tiles.
_NODES_PER_LANE, _MEETINGS_PER_LANE = 100, 4

_NODE_COLUMNS = ("node", "rows", "size", "tokens", "probe", "prefix")


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
    tile_nodes: int = MAX_TILE_NODES,
    slab_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` and, if `count_links` is set, `n_links`.

    `component_id` is the smallest id in the row's group, and `n_links` is the number of other rows directly
    linked to it. Matching is case-insensitive for ASCII letters. Null and blank texts have no shingles or links.
    Rows with null or duplicate ids are compared normally, and `component_id` is null only if all ids in the
    group are null. `tile_nodes` and `slab_bytes` limit memory per task and do not affect the result.
    """
    groups = _find_duplicate_groups(
        docs, similarity, count_links, tile_nodes, slab_bytes
    )
    count_columns = ["n_links"] if count_links else []
    return groups.select(
        "key.doc_id",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        *count_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all columns. Identical rows are deduplicated too."""
    groups = _find_duplicate_groups(
        docs, similarity, False, MAX_TILE_NODES, BLOCK_BYTES
    )
    is_canonical = (F.col("key") == F.col("keeper")).cast("long")
    copy_counts = groups.groupBy("key").agg(
        F.count("*").alias("rows"), F.max(is_canonical).alias("copies")
    )
    return resample_rows(docs, row_key(), copy_counts)


def _find_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
    tile_nodes: int,
    slab_bytes: int,
) -> DataFrame:
    """Return each row's `key`, `n_shingles`, canonical key (`keeper`) and `n_links` (complete only with `count_links`)."""
    spark = docs.sparkSession
    ship_library(spark)
    with working_folder(spark, get_checkpoint_dir(spark)) as work_dir:
        profiles = save(
            profile_documents(docs, similarity, slab_bytes), f"{work_dir}/profiles"
        )
        nodes = save(
            _merge_identical_profiles(profiles, similarity), f"{work_dir}/nodes"
        )
        tiled = save(
            _assign_tiles(nodes, similarity, count_links, tile_nodes),
            f"{work_dir}/tiled",
        )
        if not count_links:
            tiled = save(
                _merge_connected_pivots(tiled, similarity), f"{work_dir}/settled"
            )
        tile_links = _compare_tiles(tiled, _meetings(tiled), similarity)
        links = save(
            tile_links.union(_build_pivot_links(tiled, count_links)),
            f"{work_dir}/links",
        )
        components = connected_components(links.select("node", "root"))
        return stage(
            _assign_components(profiles, nodes, links, components), "near-duplicates"
        )


def _keep_order(key: str) -> Column:
    return F.struct(F.col(f"{key}.doc_id").isNull(), key)


def _merge_identical_profiles(
    profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    profile_aggs = [
        F.first(name).alias(name)
        for name in ("size", "tokens", "probe", "prefix", "busiest", "cell")
    ]
    merged = (
        profiles.filter(F.col("twin").isNotNull())
        .groupBy("twin")
        .agg(
            F.count("*").alias("rows"),
            F.min_by("key", _keep_order("key")).alias("first"),
            *profile_aggs,
        )
    )
    is_self_linked = similarity.links(
        F.size("tokens").cast("long"), F.col("size"), F.col("size")
    )
    return merged.withColumns(
        {"node": F.monotonically_increasing_id(), "mutual": is_self_linked}
    )


def _assign_tiles(
    nodes: DataFrame, similarity: SimilarityConfig, count_links: bool, tile_nodes: int
) -> DataFrame:
    """Assign a `tile` to each node with a prefix token found in other rows, and a `pivot` where similar enough."""
    candidate_nodes = nodes.filter(F.col("busiest") > F.col("rows"))
    num_tiles = F.ceil(
        F.greatest(F.count("*") / tile_nodes, F.sum(F.size("tokens")) / MAX_TILE_TOKENS)
    )
    centrality = F.struct(F.size("tokens") / F.col("size"), "busiest", "twin")
    pivot = F.max_by(F.struct(*_NODE_COLUMNS), centrality).alias("pivot")
    cells = materialize(
        candidate_nodes.groupBy("cell").agg(
            num_tiles.alias("parts"), pivot, F.count("*").alias("members")
        )
    )

    overlap = F.size(F.array_intersect("tokens", "pivot.tokens")).cast("long")
    matches_pivot = similarity.links(
        F.col("overlap"), F.col("size"), F.col("pivot.size")
    )
    if count_links:
        cells = _merge_large_cell_pivots(cells, similarity)
        matches_pivot &= similarity.links_all_as_close(
            F.col("overlap"), F.col("size"), F.size("pivot.tokens")
        )
    tile = F.struct(
        "cell",
        F.col("settled"),
        F.pmod(F.xxhash64("twin"), F.col("parts")).alias("part"),
    )
    return (
        join_groups(
            candidate_nodes, cells, "cell", salt="twin", rows_per_lane=_NODES_PER_LANE
        )
        .withColumn("overlap", overlap)
        .withColumn("settled", F.col("pivot").isNotNull() & matches_pivot)
        .select(
            *_NODE_COLUMNS,
            tile.alias("tile"),
            F.when(F.col("settled"), F.col("pivot.node")).alias("pivot"),
        )
    )


def _merge_large_cell_pivots(
    cells: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Give multi-tile cells with connected pivots the largest cell's pivot. Single-tile cells need no pivot."""
    is_large = F.col("parts") > 1
    large_cells = cells.filter(is_large)
    small_cells = cells.filter(~is_large).drop("pivot")
    if large_cells.count() > 1:
        tile = F.struct("cell", F.lit(True).alias("settled")).alias("tile")
        components = _find_pivot_components(
            large_cells.select("pivot.*", tile, F.col("pivot.node").alias("pivot")),
            similarity,
        )
        labelled = large_cells.withColumn("node", F.col("pivot.node")).join(
            components, "node", "left"
        )
        labelled = materialize(
            labelled.withColumn("component", F.coalesce("component", "node"))
        )
        largest_cell_pivot = F.max_by("pivot", F.struct("members", "cell")).alias(
            "pivot"
        )
        component_pivots = labelled.groupBy("component").agg(
            largest_cell_pivot, F.count("*").alias("members")
        )
        large_cells = materialize(
            join_groups(
                labelled.drop("pivot"), component_pivots, "component", "cell"
            ).select(*cells.columns)
        )
    return large_cells.unionByName(small_cells, allowMissingColumns=True)


def _merge_connected_pivots(
    tiled: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the pivots first, so that cells whose pivots are in the same component share one pivot."""
    components = _find_pivot_components(
        tiled.filter(F.col("pivot") == F.col("node")), similarity
    )
    joined = salted_join(
        tiled,
        components.toDF("pivot", "component"),
        "pivot",
        "left",
        _NODES_PER_LANE,
        salt=["node"],
    )
    return joined.withColumn("pivot", F.coalesce("component", "pivot")).drop(
        "component"
    )


def _find_pivot_components(
    pivots: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    return connected_components(
        _compare_tiles(pivots, _meetings(pivots), similarity).select("node", "root")
    )


def _meetings(tiled: DataFrame) -> DataFrame:
    """Return (`tile`, `other`) pairs that share a minimal-prefix token and are not assigned to the same pivot.

    All tiles of a pivot share one group key (`party`). Groups are joined first, so pairs within a group are
    never generated.
    """
    group_key = F.struct(
        "pivot", F.when(F.col("pivot").isNull(), F.col("tile")).alias("tile")
    )
    probe_tokens = tiled.select(
        "tile",
        group_key.alias("party"),
        F.explode(F.slice("tokens", 1, F.col("probe"))).alias("token"),
    )
    postings = probe_tokens.distinct()
    other_postings = postings.toDF("other", "other_party", "token")
    group_matches = postings.join(
        other_postings.drop("other").distinct(), "token"
    ).filter(F.col("party") < F.col("other_party"))
    return (
        group_matches.join(other_postings, ["token", "other_party"])
        .select("tile", "other")
        .distinct()
    )


def _compare_tiles(
    tiled: DataFrame, tile_pairs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    member = F.struct("node", "rows", "size", "prefix", "tokens")
    tiles = tiled.groupBy("tile").agg(F.collect_list(member).alias("left"))
    tile_pairs = materialize(tile_pairs)
    hot_keys = find_hot_keys(
        tile_pairs.select(F.explode(F.array("tile", "other")).alias("tile")),
        "tile",
        _MEETINGS_PER_LANE,
    )
    with_left = salted_join(tile_pairs, tiles, "tile", busy=hot_keys)
    cross_pairs = salted_join(
        with_left, tiles.toDF("other", "right"), "other", busy=hot_keys, salt=["tile"]
    )
    self_pairs = tiles.filter(~F.col("tile.settled") & (F.size("left") > 1)).select(
        "left"
    )
    pairs = cross_pairs.select("left", "right").unionByName(
        self_pairs, allowMissingColumns=True
    )
    return pairs.mapInArrow(partial(link_tiles, similarity), LINKS_SCHEMA)


def _build_pivot_links(tiled: DataFrame, count_links: bool) -> DataFrame:
    """Return an edge from each assigned node to its pivot. With `count_links`, count the rows of the pivot's other nodes."""
    assigned = tiled.filter(F.col("pivot").isNotNull()).select("node", "pivot", "rows")
    if not count_links:
        return assigned.select("node", "pivot", F.lit(0))
    pivot_totals = assigned.groupBy("pivot").agg(
        F.sum("rows").alias("crowd"), F.count("*").alias("members")
    )
    return join_groups(assigned, pivot_totals, "pivot", salt="node").select(
        "node", "pivot", F.col("crowd") - F.col("rows")
    )


def _assign_components(
    profiles: DataFrame, nodes: DataFrame, links: DataFrame, components: DataFrame
) -> DataFrame:
    """Map components back to rows. Rows of one node stay separate unless linked to each other or to another node."""
    intra_node_links = F.when(F.col("mutual"), F.col("rows") - 1).otherwise(0)
    linked_nodes = materialize(
        nodes.join(components, "node", "left")
        .filter(F.col("mutual") | F.col("component").isNotNull())
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .select(
            "twin",
            "first",
            "rows",
            F.coalesce("component", "node").alias("component"),
            (F.zeroifnull("links") + intra_node_links).alias("n_links"),
        )
    )
    canonical_key = F.min_by("first", _keep_order("first")).alias("keeper")
    canonical_keys = linked_nodes.groupBy("component").agg(
        canonical_key, F.count("*").alias("members")
    )
    node_results = join_groups(
        linked_nodes, canonical_keys, "component", salt="twin"
    ).withColumnRenamed("rows", "members")
    candidate_rows = join_groups(
        profiles.filter(F.col("twin").isNotNull()),
        node_results,
        "twin",
        salt="key",
        how="left",
    )
    singleton_rows = profiles.filter(F.col("twin").isNull())
    return candidate_rows.unionByName(singleton_rows, allowMissingColumns=True).select(
        "key",
        F.col("size").alias("n_shingles"),
        F.coalesce("keeper", "key").alias("keeper"),
        F.zeroifnull("n_links").alias("n_links"),
    )
