"""Measure the impact of bot sessions on the category ranking, which weights all rows equally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.operators.joins import with_membership_flag
from cartwake.operators.ranking import RANK, top_n
from cartwake.plans.facts import KIND_COUNTS, category_counts, category_ranking_order
from cartwake.sources.tables import ACTIONS, read_table
from cartwake.workspace import materialize

# This many actions in a single session is implausible for a human user.
BOT_MIN_ACTIONS = 500


def detect_bot_sessions(
    actions: DataFrame, min_actions: int = BOT_MIN_ACTIONS
) -> DataFrame:
    """Return sessions with at least ``min_actions`` distinct actions."""
    return (
        actions.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.count_distinct("action_id").alias("action_count"))
        .where(F.col("action_count") >= min_actions)
    )


def compare_ranking_without_bots(
    actions: DataFrame, bot_sessions: DataFrame, n: int = 10
) -> DataFrame:
    """Compare the top ``n`` categories with and without ``bot_sessions``.

    ``rank_no`` is based on all rows and ``human_rank_no`` excludes bot sessions. Each is null when
    the category falls outside the top ``n`` of that ranking.
    """
    flagged_actions = with_membership_flag(
        actions, bot_sessions, ["session_id"], "is_robot"
    )
    counts = materialize(category_counts(flagged_actions, ["is_robot"]))
    bot_clicks = F.sum(F.when(F.col("is_robot"), F.col("click_count")).otherwise(0))
    totals = counts.groupBy("category_id").agg(
        *(F.sum(count_col).alias(count_col) for count_col in KIND_COUNTS),
        F.try_divide(bot_clicks, F.sum("click_count")).alias("robot_share"),
    )
    overall_ranking = top_n(totals, category_ranking_order(), n).select(
        "category_id", RANK
    )
    human_ranking = top_n(
        counts.where(~F.col("is_robot")), category_ranking_order(), n
    ).select("category_id", F.col(RANK).alias("human_rank_no"))
    return overall_ranking.join(human_ranking, "category_id", "full").join(
        totals.select("category_id", "click_count", "robot_share"), "category_id"
    )


def category_ranking_without_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which top categories have rankings inflated by bot traffic."""
    actions = read_table(spark, data_dir, ACTIONS)
    return compare_ranking_without_bots(
        actions, materialize(detect_bot_sessions(actions))
    )
