"""Market basket analysis of ordered categories and sequential pattern mining of category clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.actions import is_click, is_order
from cartwake.functions.text import split_list
from cartwake.operators.patterns import frequent_patterns
from cartwake.operators.timeline import Timeline
from cartwake.plans.facts import SESSION_ORDER, session_timeline
from cartwake.sources.tables import ACTIONS, read_table
from cartwake.workspace import materialize, materialize_with_metrics


def order_baskets(actions: DataFrame) -> DataFrame:
    """Return deduplicated, non-empty orders with their sorted distinct categories as ``basket``."""
    basket = F.sort_array(F.array_distinct(split_list("order_category_ids")))
    baskets = actions.where(is_order()).select("action_id", basket.alias("basket"))
    return baskets.where(F.size("basket") > 0).distinct()


def association_rules(actions: DataFrame, min_count: int = 3) -> DataFrame:
    """Compute confidence and lift for category pairs found in at least ``min_count`` baskets.

    Each pair yields a rule in both directions. Identical baskets are aggregated and infrequent
    categories pruned first. Each category is then paired with the distinct basket suffixes that
    follow it, which distributes pair generation for a large basket across many tasks.
    """
    baskets, metrics = materialize_with_metrics(
        order_baskets(actions)
        .groupBy("basket")
        .agg(F.min("action_id").alias("basket_id"), F.count("*").alias("orders")),
        orders=F.sum("orders"),
    )
    items = baskets.select(
        "basket_id", "orders", F.explode("basket").alias("category_id")
    )
    frequent_items = materialize(
        items.groupBy("category_id")
        .agg(F.sum("orders").alias("holding"))
        .where(F.col("holding") >= min_count)
    )
    suffixes = (
        items.join(frequent_items, "category_id", "left_semi")
        .groupBy("basket_id", "orders")
        .agg(F.sort_array(F.collect_list("category_id")).alias("basket"))
        .select("orders", "basket", F.posexplode("basket").alias("index", "a"))
        .groupBy(
            "a", F.slice("basket", F.col("index") + 2, F.size("basket")).alias("rest")
        )
        .agg(F.sum("orders").alias("orders"))
    )
    directed_pairs = F.array(F.array("a", "b"), F.array("b", "a"))
    pair_counts = (
        suffixes.select("a", F.explode("rest").alias("b"), "orders")
        .groupBy("a", "b")
        .agg(F.sum("orders").alias("pair_count"))
        .where(F.col("pair_count") >= min_count)
        .select("pair_count", F.explode(directed_pairs).alias("pair"))
        .withColumns(
            {"category_id": F.get("pair", 0), "other_category_id": F.get("pair", 1)}
        )
    )
    confidence = F.col("pair_count") / F.col("holding")
    return (
        pair_counts.join(frequent_items, "category_id")
        .join(
            frequent_items.toDF("other_category_id", "holding_other"),
            "other_category_id",
        )
        .select(
            "category_id",
            "other_category_id",
            "pair_count",
            confidence.alias("confidence"),
            (confidence / (F.col("holding_other") / F.lit(metrics["orders"]))).alias(
                "lift"
            ),
        )
    )


def frequent_itemsets(
    actions: DataFrame,
    max_size: int = 4,
    min_count: int = 3,
    min_support: float = 0.002,
) -> DataFrame:
    """Mine sets of two to ``max_size`` categories that meet ``min_count`` and ``min_support``."""
    baskets = order_baskets(actions).select(
        F.col("action_id").alias("id"), F.array("basket").alias("sequence")
    )
    categories = F.sort_array(F.flatten("pattern"))
    return (
        frequent_patterns(baskets, max_size, min_count, min_support)
        .where(F.size(categories) >= 2)
        .select(
            F.array_join(categories, ",").alias("categories"),
            F.size(categories).cast("long").alias("set_size"),
            F.col("count").alias("basket_count"),
            "support",
        )
    )


def _prune_redundant_clicks(clicks: Timeline) -> Timeline:
    """Drop clicks that are not needed to match any pattern of up to three categories.

    If a sequence contains a, b, c, the pattern also matches its first a, the next b and its last
    c. It is therefore enough to keep each category's last click, plus its first click since the
    most recent new category appeared. This bounds sequence length in terms of the number of
    distinct categories, regardless of click count.
    """
    category_window = clicks.in_slice("category")
    position = F.struct(*SESSION_ORDER)
    previous_position = F.col("previous")
    return (
        clicks.with_columns(
            previous=F.lag(position).over(category_window),
            is_last=F.lead("category").over(category_window).isNull(),
        )
        .with_columns(
            last_new=F.max(F.when(previous_position.isNull(), position)).over(
                clicks.in_slice()
            )
        )
        .where(
            previous_position.isNull()
            | (previous_position < F.col("last_new"))
            | F.col("is_last")
        )
    )


def frequent_sequences(
    actions: DataFrame, min_count: int = 5, min_support: float = 0.0005
) -> DataFrame:
    """Mine frequent sequential patterns of two or three distinct categories from session clicks."""
    category = F.col("click_category_id").alias("category")
    clicks = session_timeline(actions.where(is_click()), category)
    if clicks.has_cuts:
        clicks = _prune_redundant_clicks(clicks).rejoined()
    click_sequence = F.sort_array(F.collect_list(F.struct(*SESSION_ORDER, "category")))[
        "category"
    ]
    sequences = (
        _prune_redundant_clicks(clicks)
        .summarize_slices("trail", click_sequence)
        .select(
            "session_id", F.transform(F.flatten("trail"), lambda item: F.array(item))
        )
        .toDF("id", "sequence")
    )
    categories = F.flatten("pattern")
    pattern_length = F.size(categories)
    return (
        frequent_patterns(sequences, 3, min_count, min_support)
        .where(
            (pattern_length >= 2)
            & (F.size(F.array_distinct(categories)) == pattern_length)
        )
        .select(
            F.array_join(categories.cast("array<string>"), "->").alias("pattern"),
            pattern_length.cast("long").alias("pattern_length"),
            F.col("count").alias("session_count"),
            "support",
        )
    )


def category_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine category association rules, with confidence and lift, for cross-selling."""
    return association_rules(read_table(spark, data_dir, ACTIONS))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sets of categories frequently ordered together to identify bundle candidates."""
    return frequent_itemsets(read_table(spark, data_dir, ACTIONS))


def frequent_category_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent category click sequences across sessions."""
    return frequent_sequences(read_table(spark, data_dir, ACTIONS))
