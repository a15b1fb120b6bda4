"""Product recommendations based on category affinity and product popularity.

The model assumes a user chooses a category in proportion to the number of products they clicked in
it, then a product within that category by popularity. Scores are smoothed with a global popularity
prior.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.actions import NO_CLICK_ID, is_click
from cartwake.operators.joins import lookup_join
from cartwake.operators.ranking import RANK, number_rows, top_n_per_group
from cartwake.operators.spreading import replicate_rows, shuffle_partitions
from cartwake.plans.facts import product_clicks
from cartwake.plans.models.evaluation import DEFAULT_CUTOFF, report_quality
from cartwake.sinks.destinations import open_folder
from cartwake.sources.tables import ACTIONS, read_table
from cartwake.workspace import materialize

TABLE = "product_recommendations"
# Weight of the global popularity prior, as a pseudocount of clicked products.
POPULARITY_WEIGHT = 3
CANDIDATES_PER_TASK = 500_000

_USER_PRODUCT = ("user_id", "product_id")
_ALL_CATEGORIES = "all"


def _product_popularity(interactions: DataFrame) -> DataFrame:
    """Compute each product's ``popularity``.

    Each product gets two rows: one with its most frequent category as ``shelf``, and one with
    ``_ALL_CATEGORIES`` for the global ranking.
    """
    primary_category = F.ifnull(
        F.mode("category", deterministic=True), F.lit(NO_CLICK_ID)
    )
    return (
        interactions.groupBy("product_id")
        .agg(
            F.count("*").alias("popularity"),
            primary_category.cast("string").alias("shelf"),
        )
        .withColumn("shelf", F.explode(F.array("shelf", F.lit(_ALL_CATEGORIES))))
    )


def _user_affinities(interactions: DataFrame, popularity: DataFrame) -> DataFrame:
    """Compute the ``clicked`` product count and affinity per user and category (``shelf``).

    Affinity (``appetite``) is the score per unit of product popularity.
    """
    by_user_category = lookup_join(interactions, popularity, ["product_id"]).groupBy(
        "user_id", "shelf"
    )
    category_counts = materialize(by_user_category.agg(F.count("*").alias("clicked")))
    is_global = F.col("shelf") == _ALL_CATEGORIES
    smoothed_total = (F.col("clicked") + POPULARITY_WEIGHT).alias("picks")
    user_totals = category_counts.where(is_global).select("user_id", smoothed_total)
    category_popularity = popularity.groupBy("shelf").agg(
        F.sum("popularity").alias("shelf_popularity")
    )
    preference = F.when(is_global, 0).otherwise(
        F.col("clicked") / F.col("shelf_popularity")
    )
    affinity = (preference + POPULARITY_WEIGHT / max(interactions.count(), 1)) / F.col(
        "picks"
    )
    return lookup_join(
        category_counts.join(user_totals, "user_id"), category_popularity, ["shelf"]
    ).select("user_id", "shelf", "clicked", affinity.alias("appetite"))


def scored_candidates(clicks: DataFrame, n: int) -> DataFrame:
    """Generate candidate products each user has not clicked, with ``score`` and ``popularity``.

    Within a category, and outside the user's categories, the score increases with popularity. It is
    therefore enough to take the top ``n + clicked`` products from each of the user's categories and
    from the global ranking. This covers the user's top ``n`` by both score and popularity without a
    cross join of users and products.
    """
    category = F.max(F.when(is_click(), F.col("click_category_id"))).alias("category")
    interactions = materialize(clicks.groupBy(*_USER_PRODUCT).agg(category))
    popularity = materialize(_product_popularity(interactions))
    ranked_products = number_rows(
        popularity.withColumn("rarity", -F.col("popularity")),
        ["shelf"],
        ["rarity", "product_id"],
    )
    affinities = materialize(_user_affinities(interactions, popularity))
    max_rank = F.col("clicked") + n
    candidate_ranks = replicate_rows(affinities, max_rank, RANK)
    candidates = lookup_join(
        candidate_ranks, materialize(ranked_products), ["shelf", RANK]
    ).select(
        *_USER_PRODUCT,
        (F.col("appetite") * F.col("popularity")).alias("score"),
        "popularity",
    )
    (num_candidates,) = affinities.agg(F.zeroifnull(F.sum(max_rank))).first()
    num_partitions = max(
        shuffle_partitions(clicks.sparkSession),
        1 + num_candidates // CANDIDATES_PER_TASK,
    )
    # Range partitioning splits skewed users such as crawlers across partitions but keeps other
    # users' candidates co-located, so most candidates can be pruned before the ranking shuffle.
    return (
        candidates.unionByName(
            interactions.select(*_USER_PRODUCT), allowMissingColumns=True
        )
        .repartitionByRange(num_partitions, *_USER_PRODUCT)
        .groupBy(*_USER_PRODUCT)
        .agg(
            F.max("score").alias("score"),
            F.max("popularity").alias("popularity"),
            F.bool_or(F.col("popularity").isNull()).alias("is_seen"),
        )
        .where(~F.col("is_seen"))
        .drop("is_seen")
    )


def count_hits(
    recommendations: DataFrame, baseline: DataFrame, held_out: DataFrame
) -> DataFrame:
    """Return one row counting held-out hits for the recommendations and the popularity baseline."""
    combined = recommendations.unionByName(baseline, allowMissingColumns=True)
    return combined.join(
        held_out.select(*_USER_PRODUCT).distinct(), list(_USER_PRODUCT)
    ).agg(
        F.count("score").alias("hits"), F.count("popularity").alias("popularity_hits")
    )


def top_candidates(candidates: DataFrame, sort_column: str, n: int) -> DataFrame:
    """Return each user's top ``n`` candidates by ``sort_column`` (``score`` or ``popularity``)."""
    ranked = top_n_per_group(
        candidates, ["user_id"], [F.desc(sort_column), "product_id"], n
    )
    return ranked.select("user_id", RANK, "product_id", sort_column)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 10,
    cutoff: datetime = DEFAULT_CUTOFF,
    destination: str | None = None,
) -> DataFrame:
    """Recommend ``n`` products to each user based on clicks before ``cutoff``.

    The quality report counts the recommended products that users later clicked, alongside the same
    count for a baseline that recommends the most popular products.
    """
    sink = open_folder(spark, destination)
    clicks = product_clicks(read_table(spark, data_dir, ACTIONS)).dropna(
        subset=["user_id"]
    )
    candidates = materialize(
        scored_candidates(clicks.where(F.col("action_time") < cutoff), n)
    )
    recommendations = sink.replace(TABLE, top_candidates(candidates, "score", n))

    baseline = top_candidates(candidates, "popularity", n)
    held_out = clicks.where(F.col("action_time") >= cutoff)
    report_quality(sink, TABLE, count_hits(recommendations, baseline, held_out))
    return recommendations
