"""User analytics: cohort retention, active users and RFM-style scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwake.functions.actions import is_payment
from cartwake.functions.text import split_list
from cartwake.functions.utc import floor_div, utc_day, week_start
from cartwake.sources.tables import ACTIONS, read_table
from cartwake.workspace import materialize

SCORE_LEVELS = 5


def _active_periods(actions: DataFrame, period: Column) -> DataFrame:
    """Collect each user's sorted, distinct active ``periods``. The date range bounds array size."""
    valid_actions = actions.dropna(subset=["user_id", "action_time"])
    return valid_actions.groupBy("user_id").agg(
        F.sort_array(F.collect_set(period)).alias("periods")
    )


def retention_cohorts(actions: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    active_weeks = _active_periods(actions, week_start(utc_day("action_time"))).select(
        F.get("periods", 0).alias("cohort_week"), F.explode("periods").alias("week")
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        active_weeks.withColumn(
            "week_offset", floor_div(F.datediff("week", "cohort_week"), 7)
        )
        .groupBy("cohort_week", "week_offset")
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_size)
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def active_users(actions: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute exact daily, new and rolling-window active user counts for each day with activity.

    Each active day starts an interval that ends after ``window_days`` or on the user's next active
    day, whichever comes first. A user's intervals never overlap, so rolling counts are simple sums
    and need no second distinct count.
    """
    day, periods = F.col("day"), F.col("periods")
    intervals = F.transform(
        periods,
        lambda start, index: F.struct(
            start.alias("start"),
            F.least(start + window_days, F.get(periods, index + 1)).alias("end"),
            (index == 0).alias("is_first"),
        ),
    )
    is_active = day == F.col("start")
    return (
        _active_periods(actions, F.unix_date(utc_day("action_time")))
        .select(F.inline(intervals))
        .withColumn("day", F.explode(F.sequence("start", F.col("end") - 1)))
        .groupBy(F.date_from_unix_date(day).alias("action_day"))
        .agg(
            F.count_if(is_active).alias("daily_users"),
            F.count_if(is_active & F.col("is_first")).alias("new_users"),
            F.count("*").alias("weekly_users"),
        )
        .where(F.col("daily_users") > 0)
        .withColumn("stickiness", F.col("daily_users") / F.col("weekly_users"))
    )


def _with_score(users: DataFrame, metric_col: str, score_col: str) -> DataFrame:
    """Score each value of ``metric_col`` by the fraction of users with a lower value.

    Only the distinct values are sorted.
    """
    metric_window = Window.orderBy(metric_col)
    users_below = F.sum("count").over(metric_window) - F.col("count")
    total_users = F.sum("count").over(
        metric_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    score = (1 + floor_div(SCORE_LEVELS * users_below, total_users)).alias(score_col)
    return users.groupBy(metric_col).count().select(metric_col, score)


def payer_scores(actions: DataFrame) -> DataFrame:
    """Score each paying user's recency, frequency and volume from 1 to 5 relative to all payers."""
    payers = materialize(
        actions.where(is_payment())
        .dropna(subset=["user_id", "action_time"])
        .select(
            "action_id",
            "user_id",
            utc_day("action_time").alias("day"),
            F.size(split_list("pay_category_ids")).alias("items"),
        )
        .distinct()
        .groupBy("user_id")
        .agg(
            F.max("day").alias("last_pay_day"),
            F.count("*").alias("pay_count"),
            F.sum("items").alias("item_count"),
        )
    )
    score_cols = {
        "last_pay_day": "recency_score",
        "pay_count": "frequency_score",
        "item_count": "volume_score",
    }
    scored_payers = payers
    for metric_col, score_col in score_cols.items():
        scored_payers = scored_payers.join(
            _with_score(payers, metric_col, score_col), metric_col
        )
    return scored_payers.select(*payers.columns, *score_cols.values())


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track retention for each weekly cohort of new users."""
    return retention_cohorts(read_table(spark, data_dir, ACTIONS))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, new and rolling seven-day active user counts."""
    return active_users(read_table(spark, data_dir, ACTIONS))


def user_recency_frequency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score paying users by purchase recency, frequency and volume."""
    return payer_scores(read_table(spark, data_dir, ACTIONS))
