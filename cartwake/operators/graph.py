"""Graph algorithms implemented as iterative joins. Edges go from ``src`` to ``dst``.

Every loop checkpoints its state to shared storage, so query plans stay short and losing an executor
requires recomputing at most a few iterations.
"""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.operators.adjacency import adjacency
from cartwake.operators.frames import create_literal_df
from cartwake.operators.joins import lookup_join
from cartwake.workspace import (
    CHECKPOINT_INTERVAL,
    LoopState,
    materialize,
    materialize_with_metrics,
)

_TELEPORT_NODE = -1
_SCORES_SCHEMA = "src BIGINT, score DOUBLE"
_VISITED_COLUMNS = ("src", "hops", "via")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another with the smallest node in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so that even a long chain takes a logarithmic number of steps.
    """
    state = LoopState()
    oriented_edges = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    )
    oriented_edges, metrics = state.save_measured(
        oriented_edges.distinct(), moved=F.count("*")
    )
    while metrics["moved"]:
        updated_edges = _small_star(_large_star(oriented_edges))
        oriented_edges, metrics = state.save_measured(
            updated_edges, moved=F.count_if("moved")
        )
    roots = oriented_edges.select("low", F.col("low").alias("component")).distinct()
    return oriented_edges.select("high", "low").union(roots).toDF("node", "component")


def _find_min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_column)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest lower neighbour, if any."""
    return lookup_join(
        edges, _find_min_neighbours(edges, "low"), ["low"], "left"
    ).select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's lower neighbours to the smallest of them instead of to the node."""
    should_reconnect = F.col("low") != F.col("lowest")
    return (
        lookup_join(edges, _find_min_neighbours(edges, "high"), ["high"])
        .groupBy(
            F.when(should_reconnect, F.col("low"))
            .otherwise(F.col("high"))
            .alias("high"),
            F.col("lowest").alias("low"),
        )
        .agg(F.bool_or(F.col("moved") | should_reconnect).alias("moved"))
    )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from distinct edges with a ``weight``.

    Node IDs must be non-negative integers. Each iteration is one join and one aggregation.
    """
    edges = materialize(edges)
    endpoints = edges.select("src", "weight").union(edges.select("dst", F.lit(0)))
    # Rank that isn't propagated along edges is redistributed uniformly across all nodes.
    nodes, metrics = materialize_with_metrics(
        endpoints.groupBy("src")
        .agg(F.sum("weight").alias("outflow"))
        .withColumn("leak", F.when(F.col("outflow") > 0, 1 - damping).otherwise(1.0)),
        size=F.greatest(F.count("*"), F.lit(1)),
        leak=F.zeroifnull(F.avg("leak")),
    )
    node_count = metrics["size"]
    teleport_score = create_literal_df(
        edges.sparkSession,
        [(_TELEPORT_NODE, metrics["leak"] / node_count)],
        _SCORES_SCHEMA,
    )
    scores = nodes.select("src", F.lit(1 / node_count).alias("score")).union(
        teleport_score
    )

    state = LoopState()
    with adjacency(
        materialize(_build_transition_edges(edges, nodes, damping, node_count)), "src"
    ) as outgoing:
        for iteration_batch in batched(range(iterations), CHECKPOINT_INTERVAL):
            for _ in iteration_batch:
                incoming_score = F.sum(F.col("score") * F.col("share"))
                scores = outgoing.with_values(scores).groupBy("dst").agg(incoming_score)
                scores = scores.toDF("src", "score")
            scores = state.save(scores)
    return scores.where(F.col("src") != _TELEPORT_NODE).toDF("node", "score")


def _build_transition_edges(
    edges: DataFrame, nodes: DataFrame, damping: float, node_count: int
) -> DataFrame:
    """Compute the ``share`` of its score that each ``src`` sends to each ``dst`` per iteration.

    A virtual teleport node holds the score that every node receives from uniform redistribution.
    Each transition sends it, one iteration in advance, the portion that its target will
    redistribute. This avoids waiting for a global aggregation in each iteration.
    """
    share = (damping * F.col("weight") / F.col("outflow")).alias("share")
    edge_transitions = edges.join(nodes, "src").select("src", "dst", share)
    transitions = edge_transitions.union(
        nodes.select(F.lit(_TELEPORT_NODE), "src", F.lit(1.0))
    )
    transitions_to_teleport = (
        transitions.join(nodes.select(F.col("src").alias("dst"), "leak"), "dst")
        .groupBy("src")
        .agg(F.lit(_TELEPORT_NODE), F.sum(F.col("share") * F.col("leak")) / node_count)
    )
    return transitions.union(transitions_to_teleport)


def shortest_hops(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find each ``node`` reachable from ``sources`` using breadth-first search.

    ``hops`` is the shortest path length, and ``via`` is the smallest predecessor on such a path.
    """
    state = LoopState()
    null_node = F.lit(None).cast(sources.schema["node"].dataType)
    visited = state.save(
        sources.select("node", F.lit(0).cast("long"), null_node).toDF(*_VISITED_COLUMNS)
    )
    # Self-loops carry each node's state into the next iteration.
    self_loops = (
        edges.select("dst").union(visited.select("src")).distinct().select("dst", "dst")
    )
    edges_with_loops = (
        edges.where(F.col("src") != F.col("dst")).select("src", "dst").union(self_loops)
    )
    is_self_loop = F.col("src") == F.col("dst")
    extended_path = F.struct(
        (F.col("hops") + 1).alias("hops"), F.col("src").alias("via")
    )
    shortest_path = F.min(
        F.when(is_self_loop, F.struct("hops", "via")).otherwise(extended_path)
    )

    depth = 0
    with adjacency(materialize(edges_with_loops), "src") as outgoing:
        while True:
            for _ in range(CHECKPOINT_INTERVAL):
                candidates = outgoing.with_values(visited).where(
                    is_self_loop | (F.col("hops") == depth)
                )
                visited = (
                    candidates.groupBy("dst")
                    .agg(shortest_path["hops"], shortest_path["via"])
                    .toDF(*_VISITED_COLUMNS)
                )
                depth += 1
            visited, metrics = state.save_measured(visited, depth=F.max("hops"))
            if metrics["depth"] != depth:
                return visited.withColumnRenamed("src", "node")
