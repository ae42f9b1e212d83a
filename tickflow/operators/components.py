"""Connected components, for grouping transitively linked ids."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.skew import salt_column, salted_left_join

MaterializeFn = Callable[[DataFrame], DataFrame]

STEPS_PER_HASH = 6
# Contraction steps to backtrack per query plan. Bounds the memory used for planning.
STEPS_PER_PLAN = 4


def summarise_components(
    ids: DataFrame, edges: DataFrame, materialize: MaterializeFn
) -> DataFrame:
    """Return each `id` with its component's minimum id and size, and its own degree.

    Args:
        ids: Distinct ids, including isolated nodes.
        edges: One row per edge, with columns `id_a` and `id_b`.
        materialize: Writes a DataFrame to durable storage and reads it back to truncate lineage.
    """
    edges = materialize(
        edges.select(F.col("id_a").alias("node"), F.col("id_b").alias("peer"))
    )
    degrees = (
        _symmetrise_edges(edges).groupBy("node").agg(F.count("*").alias("n_links"))
    )
    assignments = find_connected_components(edges, materialize)
    component_stats = assignments.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    node_stats = salted_left_join(
        assignments, component_stats, "component", spread_by="node"
    ).join(degrees, "node")
    return ids.join(node_stats.withColumnRenamed("node", "id"), "id", "left").select(
        "id",
        F.coalesce("group_id", "id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def find_connected_components(
    edges: DataFrame, materialize: MaterializeFn
) -> DataFrame:
    """Assign each `node` in `edges` to a `component`, identified by a representative node.

    All joins are salted to avoid skew from high-degree nodes and giant components. Broadcast joins
    are avoided because a small file can hold millions of edges.

    Args:
        edges: Materialized `node` and `peer` pairs, both of the same orderable type.
        materialize: Writes a DataFrame to durable storage and reads it back to truncate lineage.
    """
    steps = _contract_graph(_symmetrise_edges(edges), materialize)
    assignments = (steps.pop() if steps else edges).toDF("node", "component")
    for n_backtracked, node_mapping in enumerate(reversed(steps)):
        if n_backtracked and n_backtracked % STEPS_PER_PLAN == 0:
            assignments = materialize(assignments)
        hub_components = assignments.withColumnRenamed("node", "hub")
        assignments = salted_left_join(
            node_mapping, hub_components, "hub", spread_by="node"
        ).select("node", F.coalesce("component", "hub").alias("component"))
    return materialize(assignments)


def _contract_graph(edges: DataFrame, materialize: MaterializeFn) -> list[DataFrame]:
    """Contract the graph until no edges remain, returning each step's `node` to `hub` mapping.

    Each step relabels every node with the id that has the minimum hash among itself and its
    neighbours. A new hash seed is expected to eliminate a constant fraction of the nodes in any
    graph, so even a long chain takes a logarithmic number of steps (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020). Each seed is reused for a few steps,
    so a low-diameter component of any size collapses into its minimum-hash node.
    """
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        seed = F.lit(len(steps) // STEPS_PER_HASH)
        candidates = (
            F.struct(
                F.xxhash64(seed, endpoint).alias("hash"), F.col(endpoint).alias("name")
            )
            for endpoint in ("node", "peer")
        )
        salted = edges.withColumns(
            {"node_part": salt_column("peer"), "peer_part": salt_column("node")}
        )
        node_window = Window.partitionBy("node")
        node_mapping = materialize(
            salted.groupBy("node", "node_part")
            .agg(F.min(F.least(*candidates)).alias("least"))
            .select(
                "node",
                "node_part",
                F.min("least").over(node_window)["name"].alias("hub"),
            )
        )
        steps.append(node_mapping.select("node", "hub").distinct())
        peer_mapping = node_mapping.toDF("peer", "peer_part", "peer_hub")
        edges = materialize(
            salted.join(node_mapping.hint("merge"), ["node", "node_part"])
            .join(peer_mapping.hint("merge"), ["peer", "peer_part"])
            .filter(F.col("hub") != F.col("peer_hub"))
            .select(F.col("hub").alias("node"), F.col("peer_hub").alias("peer"))
            .distinct()
        )
    return steps


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = F.struct(F.col("peer").alias("node"), F.col("node").alias("peer"))
    return edges.select(F.inline(F.array(F.struct("node", "peer"), reverse_edge)))
