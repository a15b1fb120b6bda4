"""Session summaries, length distributions, sampling and inactivity-based sessionization."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwake.functions.actions import action_type, is_product_click
from cartwake.functions.utc import (
    HOUR,
    MINUTE,
    floor_time,
    seconds_between,
    time_bucket,
)
from cartwake.operators.intervals import sessionize_intervals
from cartwake.operators.joins import lookup_join
from cartwake.operators.timeline import Timeline
from cartwake.plans.facts import SESSION_ORDER, kind_counts, session_rows
from cartwake.sources.tables import ACTIONS, read_table
from cartwake.workspace import materialize

# Inclusive lower bounds of the session length buckets.
DURATION_BUCKETS = (0, 10, 30, 60, 180, 600, 1800)
ACTION_COUNT_BUCKETS = (1, 2, 4, 7, 10, 30, 60)


def summarize_sessions(actions: DataFrame) -> DataFrame:
    """Compute each session's first user, time range, entry and exit pages, and activity counts.

    All aggregates combine map-side, so sessions never need to be sorted or collected.
    """
    product_id = F.when(is_product_click(), F.col("click_product_id")).alias(
        "product_id"
    )
    events = session_rows(
        actions, "user_id", "page_id", action_type().alias("kind"), product_id
    )
    user_struct = F.when(
        F.col("user_id").isNotNull(), F.struct(*SESSION_ORDER, "user_id")
    )
    page_struct = F.struct(*SESSION_ORDER, "page_id")
    started_at = F.min("action_time")
    ended_at = F.max("action_time")
    return (
        events.distinct()
        .groupBy("session_id")
        .agg(
            F.min(user_struct)["user_id"].alias("user_id"),
            started_at.alias("started_at"),
            ended_at.alias("ended_at"),
            seconds_between(started_at, ended_at).alias("duration_seconds"),
            F.min(page_struct)["page_id"].alias("entry_page"),
            F.max(page_struct)["page_id"].alias("exit_page"),
            F.count("*").alias("action_count"),
            *kind_counts(),
            F.count_distinct("product_id").alias("product_count"),
        )
    )


def session_spans(actions: DataFrame) -> DataFrame:
    """Compute each session's start time, end time and action count, reading only three columns."""
    return (
        session_rows(actions)
        .distinct()
        .groupBy("session_id")
        .agg(
            F.min("action_time").alias("started_at"),
            F.max("action_time").alias("ended_at"),
            F.count("*").alias("action_count"),
        )
    )


def _bucket_lower_bound(value: Column, lower_bounds: Sequence[int]) -> Column:
    return F.greatest(*(F.when(value >= bound, bound) for bound in lower_bounds)).cast(
        "long"
    )


def length_distribution(actions: DataFrame) -> DataFrame:
    """Compute the count and share of sessions in each duration and action count bucket."""
    bucketed_sessions = session_spans(actions).select(
        _bucket_lower_bound(
            seconds_between("started_at", "ended_at"), DURATION_BUCKETS
        ).alias("seconds"),
        _bucket_lower_bound(F.col("action_count"), ACTION_COUNT_BUCKETS).alias(
            "actions"
        ),
    )
    total_sessions = F.sum("session_count").over(Window.partitionBy("measure"))
    return (
        bucketed_sessions.unpivot([], ["seconds", "actions"], "measure", "band_start")
        .groupBy("measure", "band_start")
        .agg(F.count("*").alias("session_count"))
        .withColumn("session_share", F.col("session_count") / total_sessions)
    )


def sample_sessions(actions: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample exactly ``fraction`` of the sessions that start in each hour, rounding up.

    Sessions are ordered by a seeded hash of their ID, so the sample is deterministic for a given
    seed regardless of input row order.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be from 0 to 1, not {fraction}")
    ratio = Fraction(fraction).limit_denominator(1_000_000)
    sessions = materialize(
        session_spans(actions).select(
            "session_id",
            floor_time("started_at", HOUR).alias("start_hour"),
            "action_count",
            F.xxhash64(F.lit(seed), "session_id").alias("lot"),
        )
    )
    hourly_counts = sessions.groupBy("start_hour").agg(
        F.count("*").alias("hour_sessions")
    )
    ordered_sessions = Timeline.of(sessions, ["start_hour"], ["lot", "session_id"])
    return (
        lookup_join(
            ordered_sessions.with_sum_before("drawn", F.lit(1)).frame(),
            hourly_counts,
            ["start_hour"],
        )
        .where(
            F.col("drawn") * ratio.denominator
            < F.col("hour_sessions") * ratio.numerator
        )
        .select("session_id", "start_hour", "hour_sessions", "action_count")
    )


def sessionize_visits(actions: DataFrame, gap_seconds: int = 30 * MINUTE) -> DataFrame:
    """Sessionize each user's actions into visits, splitting on gaps longer than ``gap_seconds``."""
    bucket_keys = ["user_id", "span"]
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    intervals = materialize(
        actions.dropna(subset=["user_id", "action_time"])
        .groupBy(
            "user_id",
            time_bucket("action_time", gap_seconds).alias("span"),
            "session_id",
        )
        .agg(
            F.min("action_time").alias("started_at"),
            F.max("action_time").alias("ended_at"),
            F.count_distinct("action_id").alias("action_count"),
        )
    )
    visits = sessionize_intervals(
        intervals.groupBy(*bucket_keys).agg(*time_bounds),
        ["user_id"],
        gap_seconds,
        "visit_no",
    )
    return (
        lookup_join(intervals, visits.select(*bucket_keys, "visit_no"), bucket_keys)
        .groupBy("user_id", "visit_no")
        .agg(
            *time_bounds,
            F.sum("action_count").alias("action_count"),
            F.count_distinct("session_id").alias("session_count"),
        )
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session table."""
    return summarize_sessions(read_table(spark, data_dir, ACTIONS))


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of sessions by duration and by action count."""
    return length_distribution(read_table(spark, data_dir, ACTIONS))


def session_sample_by_hour(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of sessions for inspection, stratified by start hour."""
    return sample_sessions(read_table(spark, data_dir, ACTIONS), fraction, seed)


def user_visits_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize actions with a 30-minute inactivity timeout to validate the source session IDs."""
    return sessionize_visits(read_table(spark, data_dir, ACTIONS))
