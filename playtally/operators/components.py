"""Connected components by iterative graph contraction, based on Boruvka's algorithm.

In each iteration every node points to its neighbour with the lowest hash. Following the pointers leads to
a pair of nodes that point to each other, and the one with the lower hash becomes the group's representative.
Edges are then remapped to the representatives. A star collapses in one iteration, and reseeding the hash each
time shrinks even a long chain by a constant factor, so there are few iterations and each is cheaper than the last.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from playtally.operators.skew import find_hot_keys, salted_join
from playtally.session import materialize, get_checkpoint_dir
from playtally.sources.files import working_folder

# A graph with this many edges has at most a million nodes, whose pointers take 16 MB.
MAX_BROADCAST_EDGES = 500_000

# Pointer hops per iteration. Stopping before the final pair only defers work to the next iteration.
_POINTER_JUMP_STEPS = 3


@dataclass(frozen=True)
class _NodeMapping:
    """A mapping from `node` to `target`. `few` is true if it is known to be small enough to broadcast."""

    rows: DataFrame
    few: bool

    def follow(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace each node in `columns` with its target, if it has one. `few` only affects the join strategy."""
        hot_keys = None
        if not self.few:
            df = materialize(df)
            hot_keys = find_hot_keys(
                df.select(F.explode(F.array(*columns)).alias("node")), "node"
            )
        for column in columns:
            lookup_df = self.rows.toDF(column, "_target")
            if self.few:
                joined_df = df.join(F.broadcast(lookup_df), column, "left")
            else:
                joined_df = salted_join(df, lookup_df, column, "left", busy=hot_keys)
            df = joined_df.withColumn(column, F.coalesce("_target", column)).select(
                *df.columns
            )
        return df


def connected_components(
    edges: DataFrame, max_broadcast_edges: int = MAX_BROADCAST_EDGES
) -> DataFrame:
    """Label each `node` that has an edge to another node with its `component`, one of the component's node IDs.

    `edges` must have two non-null bigint columns. Each iteration is written to the shared checkpoint
    directory, so losing an executor costs at most one iteration.
    """
    spark = edges.sparkSession
    with working_folder(spark, get_checkpoint_dir(spark)) as work_dir:
        mappings: list[_NodeMapping] = []
        edges, edge_count = _save_edges(edges.toDF("a", "b"), f"{work_dir}/0")
        while edge_count:
            representatives = _select_representatives(
                edges, seed=len(mappings), few=edge_count <= max_broadcast_edges
            )
            mappings.append(representatives)
            contracted_edges = representatives.follow(edges, "a", "b")
            edges, edge_count = _save_edges(
                contracted_edges, f"{work_dir}/{len(mappings)}"
            )

        components = mappings.pop() if mappings else _NodeMapping(edges, few=True)
        for mapping in reversed(mappings):
            components = _NodeMapping(
                components.follow(mapping.rows, "target"), mapping.few
            )
        return materialize(components.rows.toDF("node", "component"))


def _save_edges(edges: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicate edges, write to Parquet, and return the reloaded edges and their count.

    Unlike a checkpoint, reloading from Parquet also resets Spark's size estimate, which every join multiplies.
    """
    normalised_edges = edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    observation = Observation()
    normalised_edges.distinct().observe(
        observation, F.count("*").alias("edges")
    ).write.parquet(path)
    return (
        edges.sparkSession.read.schema(normalised_edges.schema).parquet(path),
        observation.get["edges"],
    )


def _select_representatives(edges: DataFrame, seed: int, few: bool) -> _NodeMapping:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    neighbours = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "target")
    )
    min_hash_neighbours = _NodeMapping(
        neighbours.groupBy("node").agg(
            F.min_by("target", hash_node("target")).alias("target")
        ),
        few,
    )
    pointers = min_hash_neighbours.rows
    for _ in range(_POINTER_JUMP_STEPS):
        pointers = min_hash_neighbours.follow(
            pointers.withColumn("previous", F.col("target")), "target"
        )
    representative = F.when(
        hash_node("previous") < hash_node("target"), F.col("previous")
    ).otherwise(F.col("target"))
    return _NodeMapping(
        materialize(pointers.select("node", representative.alias("target"))), few
    )
