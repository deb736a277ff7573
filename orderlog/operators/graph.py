"""Graph algorithms that handle paths of any length in a logarithmic number of iterations.

Each iteration is staged to scratch storage, which keeps query plans small and limits
recomputation after an executor failure to one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.operators.keyed import join_lookup, union_all
from orderlog.storage.scratch import ScratchSpace

JUMPS_PER_PASS = 4


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each ``node`` linked by edges ``(a, b)`` with its ``component``, the id of one member.

    Each iteration merges every node with a neighbour, which shrinks the graph geometrically; a hub
    and all its leaves merge at once. The resulting mappings are then composed in reverse order.
    """
    mappings = []
    graph = scratch.stage(_normalize_edges(edges))
    while graph.count:
        mapping = scratch.stage(_contract_graph(graph.rows, seed=len(mappings))).rows
        mappings.append(mapping)
        contracted = graph.rows
        for endpoint in ("a", "b"):
            contracted = join_lookup(
                contracted.withColumnRenamed(endpoint, "node"), mapping, "node"
            )
            contracted = contracted.drop("node").withColumnRenamed(
                "component", endpoint
            )
        graph = scratch.stage(_normalize_edges(contracted))

    labels = mappings.pop() if mappings else graph.rows.toDF("node", "component")
    for earlier_mapping in reversed(mappings):
        labels = join_lookup(
            earlier_mapping, labels.toDF("component", "later"), "component", "left"
        ).select("node", F.coalesce("later", "component").alias("component"))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_graph(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-hash neighbour or that neighbour's own, whichever hashes lower."""
    symmetric_edges = edges.union(edges.select("b", "a"))
    min_neighbours = symmetric_edges.groupBy(F.col("a").alias("node")).agg(
        F.min(F.struct(F.xxhash64("b", F.lit(seed)).alias("draw"), "b")).alias("pick")
    )
    second_hop = min_neighbours.toDF("picked", "onward")
    return join_lookup(
        min_neighbours.withColumn("picked", F.col("pick.b")), second_hop, "picked"
    ).select("node", F.least("pick", "onward")["b"].alias("component"))


def resolve_chain_ends(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each node's final ``target`` and the number of ``hops`` to reach it.

    The ``(node, target)`` edges must be acyclic, with one per node. Uses pointer jumping: each
    unresolved path is extended by its target's known path, so every iteration multiplies the
    distance covered.
    """
    resolved = []
    paths = edges.selectExpr("node", "target", "1L AS hops", "false AS done")
    while True:
        target_paths = union_all([paths, *resolved]).selectExpr(
            "node AS target", "struct(*) AS ahead"
        )
        resolved.append(paths.filter("done"))
        extended = paths.filter("NOT done")
        for _ in range(JUMPS_PER_PASS):
            extended = join_lookup(extended, target_paths, "target", "left").selectExpr(
                "node",
                "coalesce(ahead.target, target) AS target",
                "hops + coalesce(ahead.hops, 0) AS hops",
                "coalesce(ahead.done, true) AS done",
            )
        staged = scratch.stage(extended, unfinished=F.expr("count_if(NOT done)"))
        paths = staged.rows
        if not staged.observed["unfinished"]:
            return union_all([paths, *resolved]).drop("done")
