"""Click-through and conversion metrics for search keywords."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.actions import is_click, is_order
from cartwake.operators.joins import lookup_join
from cartwake.plans.facts import SESSION_ORDER, session_rows, session_timeline
from cartwake.sources.tables import ACTIONS, read_table


def normalized_keyword() -> Column:
    """Lowercase and trim ``search_keyword``, collapsing runs of spaces and tabs to one space."""
    return F.trim(F.regexp_replace(F.lower("search_keyword"), "[ \t]+", " "))


def keyword_outcomes(actions: DataFrame) -> DataFrame:
    """Count searches, sessions, click-throughs and conversions per keyword.

    A search is a click-through if the next action is a click, and a conversion if an order follows
    later in the same session.
    """
    position = F.struct(*SESSION_ORDER)
    keyword = F.when(~is_click(), normalized_keyword()).alias("keyword")
    searches = (
        session_timeline(
            actions, keyword, is_click().alias("is_click"), look_ahead=["is_click"]
        )
        .frame()
        .where(F.col("keyword") != "")
    )
    last_orders = (
        session_rows(actions.where(is_order()))
        .groupBy("session_id")
        .agg(F.max(position).alias("last_order"))
    )
    return (
        lookup_join(searches, last_orders, ["session_id"], "left")
        .groupBy("keyword")
        .agg(
            F.count("*").alias("search_count"),
            F.count_distinct("session_id").alias("session_count"),
            F.count_if("next.is_click").alias("clicked_count"),
            F.count_if(position < F.col("last_order")).alias("ordered_count"),
        )
        .withColumn("click_rate", F.col("clicked_count") / F.col("search_count"))
    )


def search_keyword_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how often each search keyword is used and leads to a click or an order."""
    return keyword_outcomes(read_table(spark, data_dir, ACTIONS))
