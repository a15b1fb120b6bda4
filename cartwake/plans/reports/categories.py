"""Top categories and their top sessions by click count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.actions import is_click
from cartwake.operators.ranking import top_n, top_n_per_group
from cartwake.plans.facts import category_counts, category_ranking_order
from cartwake.plans.reports import DEFAULT_RUN_ID
from cartwake.sinks.destinations import Destination, open_destination
from cartwake.sources.tables import ACTIONS, read_table

CATEGORY_TABLE = "category_top10"
SESSION_TABLE = "category_top10_session_count"


def with_task_id(report: DataFrame, task_id: str) -> DataFrame:
    """Prepend a ``task_id`` column containing the run id."""
    return report.select(F.lit(task_id).alias("task_id"), "*")


def top_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` categories by clicks, then orders, then payments.

    Duplicates are counted. Ids compare as strings, so ``7`` and ``07`` are different categories.
    """
    return top_n(category_counts(actions), category_ranking_order(), n)


def top_sessions(actions: DataFrame, categories: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` sessions by click count for each category in ``categories``."""
    session_clicks = (
        actions.where(is_click() & F.col("session_id").isNotNull())
        .select(
            F.col("click_category_id").cast("string").alias("category_id"), "session_id"
        )
        .join(categories, "category_id", "left_semi")
        .groupBy("category_id", "session_id")
        .agg(F.count("*").alias("click_count"))
    )
    return top_n_per_group(
        session_clicks, ["category_id"], [F.desc("click_count"), "session_id"], n
    )


def category_top10(
    spark: SparkSession,
    data_dir: str,
    *,
    task_id: str = DEFAULT_RUN_ID,
    destination: Destination | str | None = None,
) -> DataFrame:
    """Compute the top ten categories and overwrite the report table."""
    report = top_categories(read_table(spark, data_dir, ACTIONS))
    return open_destination(spark, destination).replace(
        CATEGORY_TABLE, with_task_id(report, task_id)
    )


def category_top_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    task_id: str = DEFAULT_RUN_ID,
    destination: Destination | str | None = None,
) -> DataFrame:
    """Compute the top ten sessions for each top category and overwrite the report table."""
    actions = read_table(spark, data_dir, ACTIONS)
    report = top_sessions(actions, top_categories(actions))
    return open_destination(spark, destination).replace(
        SESSION_TABLE, with_task_id(report, task_id)
    )
