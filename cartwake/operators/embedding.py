"""Node embeddings computed by smoothing random vectors along graph edges.

Based on Chen et al., "Fast and Accurate Network Embeddings via Very Sparse Random Projection"
(2019). It uses only joins and sums, so unlike Word2Vec no single machine holds all vectors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.operators.adjacency import adjacency
from cartwake.workspace import LoopState, materialize

# Each task aggregates one block of nodes. A vector is shuffled at most once to each block.
NODES_PER_BLOCK = 1_000_000
MIN_BLOCKS = 4

_MIN_NORM = 1e-9


def _random_vector(dimensions: int) -> Column:
    """Return a unit vector with random signs, using the node only as a seed."""
    scale = dimensions**-0.5
    return F.transform(
        F.sequence(F.lit(1), F.lit(dimensions)),
        lambda dim: F.when(F.xxhash64("node", dim) < 0, -scale).otherwise(scale),
    )


def _center_and_normalize(nodes: DataFrame, centroid: Sequence[float]) -> DataFrame:
    """Subtract ``centroid`` and L2-normalize each ``vector``; use a random one if near zero."""
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    unit_vector = F.when(
        F.col("length") > _MIN_NORM,
        F.transform("vector", lambda x: x / F.col("length")),
    ).otherwise(_random_vector(len(centroid)))
    return (
        nodes.withColumn(
            "vector", F.zip_with("vector", F.lit(list(centroid)), lambda a, b: a - b)
        )
        .withColumn("length", norm)
        .select("node", unit_vector.alias("vector"))
    )


def _group_edges_by_block(edges: DataFrame, num_blocks: int) -> DataFrame:
    """Collect edges into a ``links`` array per ``dst`` and hash ``block`` of ``src``."""
    block = F.pmod(F.hash("src"), F.lit(num_blocks)).alias("block")
    return edges.groupBy("dst", block).agg(
        F.collect_list(F.struct("src", "weight")).alias("links")
    )


def embed_nodes(edges: DataFrame, dimensions: int, iterations: int = 4) -> DataFrame:
    """Compute a unit ``vector`` for each ``node`` that is the ``src`` of a weighted edge.

    Each iteration sets a node's vector to the weighted mean of its ``dst`` nodes' vectors. The
    global mean is subtracted so that vectors don't drift towards those of the most popular nodes.

    Vectors are far larger than edges, so they are replicated per edge only after the shuffle.
    """
    (node_count,) = edges.agg(F.approx_count_distinct("src")).first()
    num_blocks = max(MIN_BLOCKS, math.ceil(node_count / NODES_PER_BLOCK))
    edge_blocks = materialize(_group_edges_by_block(edges, num_blocks))
    components_sql = ", ".join(
        f"sum(weight * vector[{dim}]) / sum(weight)" for dim in range(dimensions)
    )
    weighted_mean = F.expr(f"array({components_sql})")
    nodes = edge_blocks.select(F.col("dst").alias("node")).distinct()
    vectors = nodes.withColumn("vector", _random_vector(dimensions))
    state = LoopState()
    with adjacency(edge_blocks, "dst") as incoming:
        for _ in range(iterations):
            smoothed = state.save(
                incoming.with_values(vectors.withColumnRenamed("node", "dst"))
                .repartitionById(num_blocks, F.col("block"))
                .select("block", "vector", F.inline("links"))
                .groupBy("block", F.col("src").alias("node"))
                .agg(weighted_mean.alias("vector"), F.sum("weight").alias("weight"))
            )
            centroid = [
                value or 0.0 for value in smoothed.agg(weighted_mean).first()[0]
            ]
            vectors = _center_and_normalize(smoothed, centroid)
    return vectors
