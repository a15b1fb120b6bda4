"""Graph analysis of transitions between consecutively clicked products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.operators.communities import louvain_communities
from cartwake.operators.graph import page_rank, shortest_hops
from cartwake.operators.ranking import RANK, top_n_per_group
from cartwake.plans.facts import product_moves, product_click_transitions
from cartwake.sources.tables import ACTIONS, PRODUCTS, read_table
from cartwake.workspace import materialize

_TRANSITION_KEYS = ("product_id", "next_product_id")


def _transition_edges(actions: DataFrame) -> DataFrame:
    return (
        product_moves(actions)
        .groupBy(*_TRANSITION_KEYS)
        .count()
        .toDF("src", "dst", "weight")
    )


def next_products(actions: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` products clicked directly after each product, by session count."""
    transitions = product_moves(actions).groupBy(*_TRANSITION_KEYS)
    session_counts = transitions.agg(
        F.count_distinct("session_id").alias("session_count")
    )
    product_names = products.select(
        F.col("product_id").alias("next_product_id"),
        F.col("product_name").alias("next_product_name"),
    )
    return (
        top_n_per_group(
            session_counts,
            ["product_id"],
            [F.desc("session_count"), "next_product_id"],
            n,
        )
        .join(product_names, "next_product_id", "left")
        .select(*_TRANSITION_KEYS, "next_product_name", "session_count", RANK)
    )


def product_pagerank(actions: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each product's PageRank, with edges weighted by transition count."""
    return page_rank(_transition_edges(actions), iterations).toDF("product_id", "score")


def click_distances(actions: DataFrame, min_sessions: int = 2) -> DataFrame:
    """Compute each product's shortest-path distance in hops from the most clicked product.

    Only transitions that occur in at least ``min_sessions`` sessions count as edges.
    """
    transitions = materialize(
        product_click_transitions(actions)
        .groupBy(*_TRANSITION_KEYS)
        .agg(F.count("*"), F.count_distinct("session_id"))
        .toDF("src", "dst", "clicks", "sessions")
    )
    products = transitions.groupBy(F.col("src").alias("node")).agg(
        F.sum("clicks").alias("clicks")
    )
    source = products.orderBy(F.desc("clicks"), "node").limit(1).select("node")
    edges = transitions.where(
        (F.col("src") != F.col("dst")) & (F.col("sessions") >= min_sessions)
    )
    return products.join(shortest_hops(edges, source), "node", "left").select(
        F.col("node").alias("product_id"), "hops", F.col("via").alias("via_product_id")
    )


def browsing_communities(actions: DataFrame) -> DataFrame:
    """Detect communities in the product transition graph with the Louvain method."""
    return louvain_communities(_transition_edges(actions)).toDF(
        "product_id", "strength", "community_id"
    )


def next_clicked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List for each product the five products that visitors most often click next."""
    actions = read_table(spark, data_dir, ACTIONS)
    return next_products(actions, read_table(spark, data_dir, PRODUCTS))


def product_click_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by their PageRank in the click transition graph."""
    return product_pagerank(read_table(spark, data_dir, ACTIONS))


def product_click_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hop distances from the most clicked product to identify hard-to-reach products."""
    return click_distances(read_table(spark, data_dir, ACTIONS))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that are browsed together, to compare with the shop's categories."""
    return browsing_communities(read_table(spark, data_dir, ACTIONS))
