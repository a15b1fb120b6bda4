"""Batch click-fraud analysis: abuse detection, click-limit evaluation and billable clicks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwake.functions.utc import DAY, shift_time, time_bucket
from cartwake.operators.joins import lookup_join, with_membership_flag
from cartwake.operators.ranking import RANK, top_n_per_group
from cartwake.operators.timeline import Timeline
from cartwake.plans.ads.counts import USER_DAY_AD, click_counts
from cartwake.sources.clicks import CLICK_FIELDS, read_clicks
from cartwake.sources.tables import BLACKLIST, read_table
from cartwake.workspace import materialize

# A user is blacklisted on reaching this many clicks on one ad in one day.
DAILY_CLICK_LIMIT = 100
# Blacklisting takes effect at the start of the next arrival-time slot.
SLOT_SECONDS = 3
CANDIDATE_LIMITS = (5, 10, 20, 50, 100, 200)


def arrival_slot() -> Column:
    return time_bucket("arrived_at", SLOT_SECONDS)


def first_offences(clicks: DataFrame, limit: int = DAILY_CLICK_LIMIT) -> DataFrame:
    """Return users who reach ``limit`` for any ad and day, with their earliest ``offence_slot``."""
    violations = materialize(
        click_counts(clicks, USER_DAY_AD).where(F.col("click_count") >= limit)
    )
    offending_clicks = lookup_join(clicks, violations, USER_DAY_AD, "left_semi")
    return (
        top_n_per_group(offending_clicks, USER_DAY_AD, ["arrived_at"], limit)
        .where(F.col(RANK) == limit)
        .groupBy("user_id")
        .agg(F.min(arrival_slot()).alias("offence_slot"))
    )


def billable_clicks(
    clicks: DataFrame, blacklist: DataFrame, limit: int = DAILY_CLICK_LIMIT
) -> DataFrame:
    """Break down each ad's daily clicks into duplicate, blacklisted, abusive and billable counts.

    An abuser has at least ``limit`` distinct clicks on one ad in one day. All of their clicks count
    as abusive, including those before the offence.
    """
    daily_counts = materialize(
        click_counts(clicks, [*CLICK_FIELDS, "click_day"])
        .groupBy(*USER_DAY_AD)
        .agg(F.sum("click_count").alias("records"), F.count("*").alias("clicks"))
    )
    abusers = daily_counts.where(F.col("clicks") >= limit).select("user_id").distinct()
    flagged_counts = with_membership_flag(
        daily_counts, blacklist, ["user_id"], "is_listed"
    )
    flagged_counts = with_membership_flag(
        flagged_counts, abusers, ["user_id"], "is_abuser"
    )
    is_blacklisted = F.col("is_listed")
    is_abuser = F.col("is_abuser")
    category_conditions = {
        "blacklisted_count": is_blacklisted,
        "abusive_count": ~is_blacklisted & is_abuser,
        "billable_count": ~is_blacklisted & ~is_abuser,
    }
    return flagged_counts.groupBy("click_day", "ad_id").agg(
        F.sum("records").alias("click_count"),
        F.sum(F.col("records") - F.col("clicks")).alias("repeat_count"),
        *(
            F.sum(F.when(condition, F.col("clicks")).otherwise(0)).alias(name)
            for name, condition in category_conditions.items()
        ),
    )


def evaluate_click_limits(
    clicks: DataFrame, blacklist: DataFrame, limits: Sequence[int] = CANDIDATE_LIMITS
) -> DataFrame:
    """For each limit, count the users who reach it for any ad and day, and their total clicks."""
    user_stats = (
        click_counts(clicks, USER_DAY_AD)
        .groupBy("user_id")
        .agg(F.max("click_count").alias("peak"), F.sum("click_count").alias("clicks"))
        .join(blacklist.withColumn("is_listed", F.lit(True)), "user_id", "left")
    )
    limit_metrics = []
    for limit in limits:
        is_flagged = F.col("peak") >= limit
        flagged_clicks = F.zeroifnull(F.sum(F.when(is_flagged, F.col("clicks"))))
        limit_metrics.append(
            F.struct(
                F.lit(limit).cast("long").alias("threshold"),
                F.count_if(is_flagged).alias("user_count"),
                F.count_if(is_flagged & F.col("is_listed")).alias("listed_count"),
                flagged_clicks.alias("click_count"),
                (flagged_clicks / F.sum("clicks")).alias("click_share"),
            )
        )
    return user_stats.agg(F.array(*limit_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def rolling_24h_abusers(clicks: DataFrame, limit: int = DAILY_CLICK_LIMIT) -> DataFrame:
    """Find user-ad pairs that reach ``limit`` clicks in under 24 hours, even across midnight.

    A 24-hour window spans at most two calendar days, so daily counts prune nearly all pairs. For
    the rest, the rolling count is a running sum of +1 at each click and -1 a day later.
    """
    keys = ["user_id", "ad_id"]
    two_day_window = (
        Window.partitionBy(*keys).orderBy(F.unix_date("click_day")).rangeBetween(-1, 0)
    )
    candidates = materialize(
        click_counts(clicks, USER_DAY_AD)
        .withColumn("in_two_days", F.sum("click_count").over(two_day_window))
        .where(F.col("in_two_days") >= limit)
        .groupBy(*keys)
        .agg((F.max("click_count") >= limit).alias("caught_by_day_rule"))
    )
    increment = F.struct(F.col("ts").alias("at"), F.lit(1).alias("change"))
    decrement = F.struct(shift_time("ts", DAY).alias("at"), F.lit(-1).alias("change"))
    deltas = materialize(
        lookup_join(clicks, candidates, keys)
        .select(*keys, "caught_by_day_rule", F.inline(F.array(increment, decrement)))
        .groupBy(*keys, "caught_by_day_rule", "at")
        .agg(F.sum("change").alias("change"))
    )
    return (
        Timeline.of(deltas, keys, ["at"])
        .with_sum_before("load", F.col("change"))
        .frame()
        .withColumn("load", F.col("load") + F.col("change"))
        .where(F.col("load") >= limit)
        .groupBy(*keys)
        .agg(
            F.min("at").alias("first_reached_at"),
            F.max("load").alias("peak_count"),
            F.bool_or("caught_by_day_rule").alias("caught_by_day_rule"),
        )
    )


def ad_billable_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each ad's daily clicks into billable and non-billable counts."""
    return billable_clicks(
        read_clicks(spark, data_dir), read_table(spark, data_dir, BLACKLIST)
    )


def blacklist_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many users and clicks each candidate blacklist threshold would flag."""
    return evaluate_click_limits(
        read_clicks(spark, data_dir), read_table(spark, data_dir, BLACKLIST)
    )


def ad_rolling_day_abusers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect users who reach the daily click limit in any rolling 24-hour window."""
    return rolling_24h_abusers(read_clicks(spark, data_dir))
