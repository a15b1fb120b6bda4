"""Graph edges partitioned and cached for repeated joins."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.operators.spreading import shuffle_partitions, spread
from cartwake.workspace import cached

MIN_EDGES_PER_SHARD = 10_000


@dataclass(frozen=True)
class Adjacency:
    """Edges partitioned by the column ``node``. Create instances with :func:`adjacency`."""

    edges: DataFrame
    node: str
    hubs: DataFrame | None

    def with_values(self, values: DataFrame) -> DataFrame:
        """Join the edges to ``values`` on the node column without reshuffling the edges."""
        if self.hubs is None:
            return self.edges.join(values.hint("merge"), self.node)
        shard_ids = F.sequence(F.lit(0), F.coalesce("_shards", F.lit(1)) - 1)
        replicated = values.join(F.broadcast(self.hubs), self.node, "left").select(
            *values.columns, F.explode(shard_ids).alias("_shard")
        )
        return self.edges.join(replicated.hint("merge"), [self.node, "_shard"]).drop(
            "_shard"
        )


@contextmanager
def adjacency(
    edges: DataFrame, node: str, min_shard: int = MIN_EDGES_PER_SHARD
) -> Iterator[Adjacency]:
    """Shuffle materialized ``edges`` by ``node`` once, and cache them for the ``with`` block.

    Hubs (nodes with more than half an average partition's edges) are salted into multiple shards.
    This threshold allows fewer than two hubs per partition, which bounds the broadcast size.
    """
    spark = edges.sparkSession
    edge_count = edges.count()
    shard_size = max(min_shard, edge_count / (2 * shuffle_partitions(spark)))
    hubs = None
    if edge_count > shard_size:
        shard_counts = edges.groupBy(node).agg(
            F.ceil(F.count("*") / shard_size).alias("_shards")
        )
        hub_table = shard_counts.where(F.col("_shards") > 1).toArrow()
        hubs = (
            spark.createDataFrame(hub_table, shard_counts.schema)
            if hub_table.num_rows
            else None
        )
    partition_keys = [node]
    if hubs is not None:
        shard_id = F.pmod(F.xxhash64(*edges.columns), F.coalesce("_shards", F.lit(1)))
        edges = edges.join(F.broadcast(hubs), node, "left").select(
            *edges.columns, shard_id.alias("_shard")
        )
        partition_keys.append("_shard")
    with cached(
        spread(edges, *partition_keys).sortWithinPartitions(*partition_keys)
    ) as partitioned_edges:
        yield Adjacency(partitioned_edges, node, hubs)
