"""Last-click and Markov chain attribution of orders to preceding ad clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.utc import DAY, millis_between, shift_time
from cartwake.operators.joins import lookup_join
from cartwake.operators.markov import (
    FAILURE,
    START,
    SUCCESS,
    AbsorbingChain,
    encode_state,
)
from cartwake.operators.timeline import Timeline
from cartwake.plans.facts import placed_orders
from cartwake.sources.clicks import read_clicks
from cartwake.sources.tables import ACTIONS, read_table
from cartwake.workspace import materialize


def last_click_attribution(
    clicks: DataFrame, actions: DataFrame, lookback: int = DAY
) -> DataFrame:
    """Match each order to the user's latest click within ``lookback`` seconds up to it, if any.

    This as-of join unions clicks and orders into one timeline per user and forward-fills the latest
    click, avoiding a Cartesian product of each user's clicks and orders.
    """
    # The max of this struct is the latest click, with ties broken by the smallest record ID.
    click = F.struct("ts", F.bitwise_not("record_id").alias("precedence"), "ad_id")
    click_events = clicks.select(
        F.col("user_id").alias("user"),
        F.col("ts").alias("time"),
        F.lit(False).alias("is_order"),
        F.col("record_id").alias("id"),
        click.alias("click"),
    )
    order_events = placed_orders(actions).select(
        F.col("user_id").cast("string"),
        "action_time",
        F.lit(True),
        "action_id",
        F.lit(None),
    )
    attributed_click = F.when(
        F.col("latest.ts") >= shift_time("time", -lookback), F.col("latest")
    )
    return (
        Timeline.of(
            click_events.union(order_events), ["user"], ["time", "is_order", "id"]
        )
        .with_max_before("latest", F.col("click"))
        .frame()
        .where("is_order")
        .select(
            F.col("id").alias("action_id"),
            F.col("user").try_cast("long").alias("user_id"),
            F.col("time").alias("action_time"),
            F.bitwise_not(attributed_click["precedence"]).alias("record_id"),
            attributed_click["ad_id"].alias("ad_id"),
            millis_between(attributed_click["ts"], "time").alias("lag_ms"),
        )
    )


def journey_transitions(clicks: DataFrame, actions: DataFrame) -> DataFrame:
    """Return each user's clicks up to their first order, with the next state for each click."""
    first_orders = (
        placed_orders(actions)
        .groupBy(F.col("user_id").cast("string").alias("user_id"))
        .agg(F.min("action_time").alias("ordered_at"))
    )
    journeys = materialize(
        lookup_join(clicks, first_orders, ["user_id"], "left")
        .where(F.col("ordered_at").isNull() | (F.col("ts") <= F.col("ordered_at")))
        .select(
            "user_id",
            "ts",
            "record_id",
            "ad_id",
            F.isnotnull("ordered_at").alias("orders"),
        )
    )
    terminal_state = F.when(F.col("orders"), SUCCESS).otherwise(FAILURE)
    return (
        Timeline.of(journeys, ["user_id"], ["ts", "record_id"], look_ahead=["ad_id"])
        .with_sum_before("earlier_clicks", F.lit(1))
        .frame()
        .select(
            "user_id",
            "ad_id",
            (F.col("earlier_clicks") == 0).alias("is_first"),
            F.coalesce(encode_state("next.ad_id"), terminal_state).alias("next_state"),
        )
    )


def removal_effects(clicks: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute each ad's removal effect: the share of first orders lost if journeys ended at the ad.

    The probability of converting via an ad is the probability of reaching it times that of
    converting from it. One Markov chain therefore covers all ads, instead of one per removed ad.
    """
    transitions = materialize(journey_transitions(clicks, actions)).withColumn(
        "state", encode_state("ad_id")
    )
    start_transitions = transitions.where("is_first").select(F.lit(START), "state")
    chain = AbsorbingChain(
        transitions.select("state", "next_state").union(start_transitions)
    )
    conversion_probs = chain.success_chances()
    baseline_prob = (
        conversion_probs.where(F.col("state") == START).agg(F.max("chance")).first()[0]
    )
    return (
        transitions.groupBy("ad_id", "state")
        .agg(F.count_distinct("user_id").alias("journey_count"))
        .join(conversion_probs, "state")
        .join(chain.visit_chances().withColumnRenamed("chance", "reach"), "state")
        .select(
            "ad_id",
            "journey_count",
            F.try_divide(F.col("reach") * F.col("chance"), F.lit(baseline_prob)).alias(
                "removal_effect"
            ),
        )
    )


def ad_last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the user's last ad click in the preceding 24 hours."""
    return last_click_attribution(
        read_clicks(spark, data_dir), read_table(spark, data_dir, ACTIONS)
    )


def ad_removal_effect_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ad by the relative drop in the probability of a first order when it is removed."""
    return removal_effects(
        read_clicks(spark, data_dir), read_table(spark, data_dir, ACTIONS)
    )
