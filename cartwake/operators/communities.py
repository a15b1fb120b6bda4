"""Community detection using the Louvain method of Blondel et al. (2008).

Nodes move to the neighbouring community with the highest modularity gain. Communities are then
collapsed into the nodes of a smaller graph, and the process repeats until modularity stops
improving. Moves are decided by hashes and integer sums, so the result doesn't depend on
partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.operators.adjacency import Adjacency, adjacency
from cartwake.operators.joins import lookup_join
from cartwake.workspace import LoopState, materialize, materialize_with_metrics

# Moving all nodes at once would make neighbours oscillate between communities.
ACTIVE_NODE_PERCENT = 60
# Minimum modularity gain that counts as an improvement.
TOLERANCE = 1e-3
# Simultaneous moves can cancel out, so allow this many sweeps per level without improvement.
PATIENCE = 3


def louvain_communities(edges: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return each ``node`` with its ``strength`` and ``community`` (labelled by its smallest node).

    ``edges`` has ``src``, ``dst`` and an integer ``weight``. Direction is ignored.
    """
    reversed_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    both_directions = F.array(F.struct("src", "dst"), reversed_edge)
    level_edges, metrics = materialize_with_metrics(
        _sum_edge_weights(edges.select(F.inline(both_directions), "weight")),
        total=F.sum("weight"),
    )
    membership = materialize(
        level_edges.groupBy(F.col("src").alias("node"))
        .agg(F.sum("weight").alias("strength"))
        .withColumn("community", F.col("node"))
    )
    while metrics["total"]:
        nodes = membership.groupBy("community").agg(F.sum("strength").alias("strength"))
        state = LoopState()
        with adjacency(level_edges, "dst") as incoming:
            nodes, modularity_gain = _optimize_modularity(
                nodes, incoming, metrics["total"], tolerance, state
            )
        if modularity_gain < tolerance:
            state.discard()
            break
        membership = materialize(_map_to_communities(membership, "community", nodes))
        level_edges = materialize(
            _sum_edge_weights(
                _map_to_communities(
                    _map_to_communities(level_edges, "src", nodes), "dst", nodes
                )
            )
        )
        state.discard()
    labels = (
        membership.groupBy("community").agg(F.min("node")).toDF("node", "community")
    )
    return _map_to_communities(membership, "community", labels)


def _optimize_modularity(
    nodes: DataFrame,
    incoming: Adjacency,
    total_strength: int,
    tolerance: float,
    state: LoopState,
) -> tuple[DataFrame, float]:
    """Run sweeps until convergence and return the best assignment seen and its modularity gain."""
    nodes = nodes.withColumns(dict.fromkeys(("node", "best"), F.col("community")))
    scores: list[float] = []
    while (
        len(scores) <= PATIENCE
        or max(scores) - max(scores[:-PATIENCE]) >= tolerance * PATIENCE
    ):
        nodes, metrics = state.save_measured(
            _sweep(nodes, incoming, total_strength, len(scores)),
            merit=F.round(F.sum("merit") / total_strength, 9),
            chance=F.round(2 * F.sum("chance") / total_strength, 9),
        )
        scores.append(metrics["merit"])
        if metrics["merit"] == max(scores):
            nodes = nodes.withColumn("best", F.col("before"))
        if metrics["chance"] < tolerance:
            break
    return (
        nodes.select("node", F.col("best").alias("community")),
        max(scores) - scores[0],
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(F.col("src") != F.col("dst"))
    return non_loop_edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _map_to_communities(df: DataFrame, column: str, nodes: DataFrame) -> DataFrame:
    """Replace the node in ``column`` with its community."""
    labels = nodes.select(
        F.col("node").alias(column), F.col("community").alias("label")
    )
    labelled = lookup_join(df, labels, [column])
    return labelled.withColumn(column, F.col("label")).select(*df.columns)


def _sweep(
    nodes: DataFrame, incoming: Adjacency, total_strength: int, iteration: int
) -> DataFrame:
    """Assign each node in a sampled subset to the best of its current and neighbouring communities.

    Also scores the previous assignment, ``before``: ``merit`` sums to its modularity, up to an
    offset and a scale factor, and ``chance`` is a node's potential gain from moving.
    """
    labels = nodes.select(
        F.col("node").alias("dst"), F.col("community").alias("option")
    )
    candidate_weights = (
        incoming.with_values(labels)
        .select(F.col("src").alias("node"), "option", "weight")
        .union(nodes.select("node", "community", F.lit(0)))
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("weight"))
    )
    community_strengths = nodes.groupBy(F.col("community").alias("option")).agg(
        F.sum("strength").alias("size")
    )

    is_current = F.col("option") == F.col("community")
    is_active = (
        F.pmod(F.xxhash64("node", F.lit(iteration)), F.lit(100)) < ACTIVE_NODE_PERCENT
    )
    strength_without_node = F.col("size") - F.when(
        is_current, F.col("strength")
    ).otherwise(0)
    gain = F.col("weight") - F.col("strength") * (
        strength_without_node / F.lit(total_strength)
    )
    priority = F.struct(gain, is_current, "option")
    current_gain = F.max(F.when(is_current, gain))
    return (
        lookup_join(candidate_weights, community_strengths, ["option"])
        .join(nodes, "node")
        .groupBy("node", "strength", "best", F.col("community").alias("before"))
        .agg(
            F.max_by("option", F.when(is_current | is_active, priority)).alias(
                "community"
            ),
            current_gain.alias("merit"),
            (F.max(gain) - current_gain).alias("chance"),
        )
    )
