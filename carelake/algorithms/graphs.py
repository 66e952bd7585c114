"""Join-based graph algorithms whose iteration count is logarithmic in the length of the longest path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.frames import join_lookup, union_all
from carelake.storage.scratch import materialize


def find_reachable_nodes(start_nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the nodes reachable from ``start_nodes(node)`` via ``links(node, successor)``, which has one row per node.

    ``is_last`` flags reachable nodes with no successor. Each iteration advances all reached nodes by one jump
    and doubles the jump length (pointer jumping). Cycles are supported.
    """
    initial_state = state = materialize(union_all(start_nodes, links))
    reached_count = None
    while True:
        reached = state.where("successor IS NULL")
        previous_count = reached_count
        reached_count = reached.count()
        if reached_count == previous_count:
            with_successors = reached.select("node").join(
                initial_state.where("successor IS NOT NULL"), "node", "left"
            )
            return with_successors.select(
                "node", F.isnull("successor").alias("is_last")
            )
        jumps = state.where("successor IS NOT NULL").selectExpr(
            "node AS head", "successor AS landing"
        )
        advanced = join_lookup(
            state.withColumn("head", F.coalesce("successor", "node")), jumps, ["head"]
        ).selectExpr(
            "if(successor IS NULL, landing, node) AS node",
            "if(successor IS NULL, NULL, landing) AS successor",
        )
        state = materialize(reached.unionByName(advanced).distinct())


def find_connected_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Map each node ``high`` to its component's minimum ``low``, given edges ``(*scope, high, low)`` with high > low.

    A component's minimum node has no row of its own. This alternates the large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014). Each step is a per-node minimum and a join, so
    adjacency lists are never collected and the number of edges never grows.
    """

    def with_min_neighbour(node_col: str, df: DataFrame) -> DataFrame:
        min_neighbours = df.groupBy(*scope, F.col("high").alias(node_col)).agg(
            F.min("low").alias("least")
        )
        return join_lookup(df, min_neighbours, [*scope, node_col], "left")

    edges = materialize(edges.distinct())
    while True:
        large_star = with_min_neighbour("low", edges).selectExpr(
            *scope, "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
        )
        small_star = with_min_neighbour("high", large_star).selectExpr(
            *scope,
            "if(low = least, high, low) AS high",
            "least AS low",
            "moved OR low != least AS moved",
        )
        edges = materialize(
            small_star.groupBy(*scope, "high", "low").agg(
                F.bool_or("moved").alias("moved")
            )
        )
        if edges.where("moved").isEmpty():
            return edges.drop("moved")
