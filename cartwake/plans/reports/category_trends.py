"""Category rankings by day and by user segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.users import age_band, known_gender
from cartwake.functions.utc import utc_day
from cartwake.operators.ranking import RANK, top_n_per_group
from cartwake.plans.facts import KIND_COUNTS, category_counts, category_ranking_order
from cartwake.sources.tables import ACTIONS, USERS, read_table
from cartwake.workspace import materialize


def category_rank_moves(actions: DataFrame, n: int = 10) -> DataFrame:
    """Return the daily top ``n`` categories with their previous-day rank, even if it exceeds ``n``.

    The previous rank is the number of categories with an equal or smaller sort key, which avoids
    a full sort of each day's categories.
    """
    dated_actions = actions.where(F.col("action_time").isNotNull())
    counts = materialize(
        category_counts(dated_actions, [utc_day("action_time").alias("action_day")])
    )
    daily_top_n = top_n_per_group(counts, ["action_day"], category_ranking_order(), n)

    join_keys = ["action_day", "category_id"]
    sort_key = F.struct(
        *((-F.col(name)).alias(name) for name in KIND_COUNTS), "category_id"
    )
    previous_day = counts.select(
        F.date_add("action_day", 1).alias("action_day"),
        "category_id",
        sort_key.alias("standing"),
    )
    comparison_keys = previous_day.select(
        "action_day", F.col("standing").alias("rival")
    )
    previous_ranks = (
        previous_day.join(daily_top_n, join_keys, "left_semi")
        .join(comparison_keys, "action_day")
        .groupBy(*join_keys)
        .agg(F.count_if(F.col("rival") <= F.col("standing")).alias("previous_rank"))
    )
    return daily_top_n.join(previous_ranks, join_keys, "left").select(
        *join_keys,
        RANK,
        *KIND_COUNTS,
        "previous_rank",
        (F.col("previous_rank") - F.col(RANK)).alias("places_gained"),
    )


def top_categories_by_segment(
    actions: DataFrame, users: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` categories for each age band, gender and profession.

    Guests, unknown users and invalid values form a null segment in each dimension.
    """
    band_start = age_band()
    dimensions = {
        "age": F.concat(
            band_start.cast("string"), F.lit("-"), (band_start + 9).cast("string")
        ),
        "gender": known_gender().cast("string"),
        "professional": F.col("professional"),
    }
    profiles = users.select(
        "user_id", *(expr.alias(name) for name, expr in dimensions.items())
    )
    counts = (
        category_counts(actions.join(profiles, "user_id", "left"), list(dimensions))
        .unpivot(
            ["category_id", *KIND_COUNTS], list(dimensions), "dimension", "segment"
        )
        .groupBy("dimension", "segment", "category_id")
        .agg(*(F.sum(name).alias(name) for name in KIND_COUNTS))
    )
    return top_n_per_group(
        counts, ["dimension", "segment"], category_ranking_order(), n
    ).select("dimension", "segment", "category_id", RANK, *KIND_COUNTS)


def daily_category_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top ten categories and their day-over-day rank changes."""
    return category_rank_moves(read_table(spark, data_dir, ACTIONS))


def segment_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories for each age band, gender and profession."""
    actions = read_table(spark, data_dir, ACTIONS)
    return top_categories_by_segment(actions, read_table(spark, data_dir, USERS))
