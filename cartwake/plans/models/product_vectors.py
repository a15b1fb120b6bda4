"""Product embeddings learned from click co-occurrence, and each product's nearest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.operators.embedding import embed_nodes
from cartwake.operators.neighbours import nearest_neighbours
from cartwake.plans.facts import product_clicks, session_timeline
from cartwake.sinks.destinations import open_folder
from cartwake.sources.tables import ACTIONS, read_table
from cartwake.workspace import materialize

TABLE = "product_vectors"
DIMENSIONS = 32
CONTEXT_CLICKS = 2
COSINE_TOLERANCE = 0.04


def learn_product_vectors(actions: DataFrame, min_clicks: int = 20) -> DataFrame:
    """Learn a unit-length ``vector`` for each product with at least ``min_clicks`` clicks.

    Two products share an edge when a session clicks them within ``CONTEXT_CLICKS`` of each other.
    Products below the threshold are omitted from the output but still connect others in the graph.
    """
    clicks = session_timeline(product_clicks(actions), "product_id")
    # Append a null sentinel for the click itself, so the same aggregation also counts clicks.
    context = F.explode(F.array_append("onward", F.lit(None).cast("long")))
    counts = materialize(
        clicks.with_following("onward", "product_id", CONTEXT_CLICKS)
        .frame()
        .select(F.col("product_id").alias("src"), context.alias("dst"))
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )
    products = (
        counts.where(F.col("dst").isNull()).drop("dst").toDF("node", "click_count")
    )
    forward_edges = counts.where(F.col("src") != F.col("dst"))
    self_loops = products.select("node", "node", F.lit(1))
    edges = forward_edges.union(forward_edges.select("dst", "src", "weight")).union(
        self_loops
    )
    frequent_products = products.where(F.col("click_count") >= min_clicks)
    vectors = embed_nodes(edges, DIMENSIONS)
    return frequent_products.join(vectors, "node").withColumnRenamed(
        "node", "product_id"
    )


def similar_product_vectors(
    spark: SparkSession, data_dir: str, *, destination: str | None = None
) -> DataFrame:
    """Save an embedding for each frequently clicked product and find its nearest neighbour."""
    vectors = learn_product_vectors(read_table(spark, data_dir, ACTIONS))
    saved_vectors = open_folder(spark, destination).replace(TABLE, vectors)
    neighbours = nearest_neighbours(
        saved_vectors.withColumnRenamed("product_id", "node"), COSINE_TOLERANCE
    )
    return saved_vectors.join(
        neighbours.toDF("product_id", "similar_product_id"), "product_id", "left"
    )
