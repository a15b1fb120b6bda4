"""Estimate incremental orders from ads by matching clickers with similar non-clickers.

Each calendar week with clicks is a cohort whose outcome is the order count for that week and the
next. Highly engaged users both click and order more, so a naive comparison overestimates uplift.
Users are therefore stratified by age band, gender and activity outside those two weeks, and an ad's
clickers are compared only with non-clickers in the same stratum. Weekly results are then pooled.
As in any study without a randomised control group, confounding not captured by these covariates
remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.actions import is_order
from cartwake.functions.users import age_band, known_gender
from cartwake.functions.utc import DAY, shift_time, time_bucket
from cartwake.operators.joins import lookup_join
from cartwake.plans.ads.counts import click_counts
from cartwake.sources.clicks import read_clicks
from cartwake.sources.tables import ACTIONS, USERS, read_table
from cartwake.workspace import materialize

_ACTIVITY_COLUMNS = ("actions", "orders", "click_count")
_STRATUM_KEYS = ("week", "stratum")


def _week(time_col: str) -> Column:
    """Return the week index, offset to start on Monday because the Unix epoch was a Thursday."""
    return time_bucket(shift_time(time_col, 3 * DAY), 7 * DAY).alias("week")


def _stratum(*activity_counts: Column) -> Column:
    """Build the stratum key from age band, gender and log4 activity buckets (0 for no activity)."""
    buckets = F.array(*(F.ceil(F.log2(1 + count) / 2) for count in activity_counts))
    return F.struct(
        age_band().alias("age"), known_gender().alias("gender"), buckets.alias("use")
    )


def _activity_sums(prefix: str = "") -> list[Column]:
    return [
        F.zeroifnull(F.sum(name)).alias(prefix + name) for name in _ACTIVITY_COLUMNS
    ]


def _build_panel(
    exposures: DataFrame, actions: DataFrame, users: DataFrame, follow_up_weeks: int
) -> tuple[DataFrame, DataFrame]:
    """Return the active users and per-stratum totals for each weekly cohort.

    An inactive user stays in their baseline stratum and has no orders. Stratum sizes are therefore
    computed once over all users and adjusted for active ones, avoiding a user-by-week cross join.
    """
    action_counts = (
        actions.dropna(subset=["user_id", "action_time"])
        .select(
            "action_id", "user_id", _week("action_time"), is_order().alias("is_order")
        )
        .distinct()
        .groupBy(F.col("user_id").cast("string").alias("user_id"), "week")
        .agg(F.count("*").alias("actions"), F.count_if("is_order").alias("orders"))
    )
    weekly_activity = materialize(action_counts).unionByName(
        exposures, allowMissingColumns=True
    )
    totals = [F.zeroifnull(f"all_{name}") for name in _ACTIVITY_COLUMNS]
    user_baselines = materialize(
        users.withColumn("user_id", F.col("user_id").cast("string"))
        .join(
            weekly_activity.groupBy("user_id").agg(*_activity_sums("all_")),
            "user_id",
            "left",
        )
        .withColumn("usual", _stratum(*totals))
    )
    out_of_window = (
        total - F.col(name)
        for total, name in zip(totals, _ACTIVITY_COLUMNS, strict=True)
    )
    active_users = materialize(
        weekly_activity.withColumn(
            "week", F.explode(F.sequence(F.col("week") - follow_up_weeks, "week"))
        )
        .groupBy("user_id", "week")
        .agg(*_activity_sums())
        .join(user_baselines, "user_id")
        .select(
            "user_id",
            "week",
            "usual",
            "orders",
            _stratum(*out_of_window).alias("stratum"),
        )
    )
    additions = active_users.select(
        *_STRATUM_KEYS, F.lit(1).alias("users"), F.col("orders").cast("double")
    )
    strata = (
        additions.union(active_users.select("week", "usual", F.lit(-1), F.lit(0.0)))
        .groupBy(*_STRATUM_KEYS)
        .agg(
            F.sum("users").alias("users"),
            F.sum("orders").alias("all_orders"),
            F.sum(F.col("orders") ** 2).alias("squares"),
        )
        .join(
            user_baselines.groupBy(F.col("usual").alias("stratum")).count(),
            "stratum",
            "left",
        )
        .withColumn("all_users", F.col("users") + F.zeroifnull("count"))
    )
    return active_users, strata


def order_uplift(
    clicks: DataFrame, actions: DataFrame, users: DataFrame, follow_up_weeks: int = 1
) -> DataFrame:
    """Estimate each clicked ad's incremental orders over the click week and follow-up weeks.

    ``clicker_count`` counts a user once for each week in which they clicked the ad, and
    ``matched_count`` counts those with at least one control user. ``expected_orders`` is their
    counterfactual order count at their strata's control rates. ``standard_error`` applies to
    ``extra_orders`` under the null hypothesis of no effect, assuming independent weeks.
    """
    exposures = materialize(click_counts(clicks, ["user_id", _week("ts"), "ad_id"]))
    active_users, strata = _build_panel(exposures, actions, users, follow_up_weeks)
    treated_totals = (
        lookup_join(exposures, active_users, ["user_id", "week"], "left")
        .groupBy("ad_id", *_STRATUM_KEYS)
        .agg(F.count("stratum").alias("clickers"), F.sum("orders").alias("orders"))
    )
    n_treated = F.col("clickers")
    orders = F.col("orders")
    n_total = F.col("all_users")
    n_control = n_total - n_treated
    control_rate = (F.col("all_orders") - orders) / n_control
    variance = (F.col("squares") - F.col("all_orders") ** 2 / n_total) / (n_total - 1)

    def sum_matched(value: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(n_control > 0, value)))

    return (
        lookup_join(treated_totals, strata, _STRATUM_KEYS, "left")
        .groupBy("ad_id")
        .agg(
            F.sum(n_treated).alias("clicker_count"),
            sum_matched(n_treated).alias("matched_count"),
            sum_matched(orders).cast("long").alias("order_count"),
            sum_matched(n_treated * control_rate).alias("expected_orders"),
            F.sqrt(sum_matched(variance * n_treated * n_total / n_control)).alias(
                "standard_error"
            ),
        )
        .withColumn("extra_orders", F.col("order_count") - F.col("expected_orders"))
        .withColumn("uplift_per_clicker", F.try_divide("extra_orders", "matched_count"))
    )


def ad_order_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the incremental orders caused by each ad."""
    tables = (read_table(spark, data_dir, name) for name in (ACTIONS, USERS))
    return order_uplift(read_clicks(spark, data_dir), *tables)
