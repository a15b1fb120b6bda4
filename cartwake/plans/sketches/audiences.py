"""Approximate ad reach and audience overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.utc import week_start
from cartwake.operators.spreading import tiled_join
from cartwake.sinks.destinations import open_folder
from cartwake.sources.clicks import read_clicks
from cartwake.workspace import materialize_with_metrics

REACH_TABLE = "ad_daily_reach_sketches"
# 2^14 HyperLogLog registers: 0.8% standard error, using at most 16 KB.
REACH_PRECISION = 14
# 2^13 hashes per theta sketch: 1.1% standard error relative to the union size, using 64 KB.
OVERLAP_PRECISION = 13
ADS_PER_TILE = 16


def _user_hash() -> Column:
    """Hash ``user_id`` so that empty strings, which sketches ignore, are still counted."""
    return F.xxhash64("user_id")


def daily_reach_sketches(clicks: DataFrame) -> DataFrame:
    """Return the click count and a mergeable HLL sketch of ``users`` per ad and day."""
    return clicks.groupBy("ad_id", "click_day").agg(
        F.count("*").alias("click_count"),
        F.hll_sketch_agg(_user_hash(), REACH_PRECISION).alias("users"),
    )


def reach_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into daily, weekly and total clicks and estimated users per ad."""
    periods = {
        "day": F.col("click_day"),
        "week": week_start("click_day"),
        "all": F.lit(None).cast("date"),
    }
    return (
        sketches.withColumns(periods)
        .unpivot(
            ["ad_id", "click_count", "users"], list(periods), "grain", "period_start"
        )
        .groupBy("ad_id", "grain", "period_start")
        .agg(
            F.sum("click_count").alias("click_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("user_estimate"),
        )
    )


def audience_overlaps(clicks: DataFrame) -> DataFrame:
    """Estimate the shared user count and Jaccard similarity for each pair of ads.

    The output is inherently quadratic in the number of ads. Pairs are built from one sketch per ad,
    so the join cost doesn't depend on the number of clicks or users.
    """
    ad_sketches, metrics = materialize_with_metrics(
        # Pre-aggregate by day so that no reducer receives a sketch from every scan task.
        clicks.groupBy("ad_id", "click_day")
        .agg(F.theta_sketch_agg(_user_hash(), OVERLAP_PRECISION).alias("users"))
        .groupBy("ad_id")
        .agg(F.theta_union_agg("users", OVERLAP_PRECISION).alias("users"))
        .withColumn("size", F.theta_sketch_estimate("users")),
        ads=F.count("*"),
    )
    left, right = (
        ad_sketches.toDF(f"ad_{side}", f"users_{side}", f"size_{side}").withColumn(
            "ads", F.lit(metrics["ads"])
        )
        for side in "ab"
    )
    overlap = F.col("shared_estimate")
    intersection = F.theta_sketch_estimate(F.theta_intersection("users_a", "users_b"))
    return (
        tiled_join(left, right, [], "ads", "ad_b", ADS_PER_TILE)
        .where(F.col("ad_a") < F.col("ad_b"))
        .withColumn("shared_estimate", F.least(intersection, "size_a", "size_b"))
        .select(
            "ad_a",
            "ad_b",
            "shared_estimate",
            (overlap / (F.col("size_a") + F.col("size_b") - overlap)).alias(
                "jaccard_estimate"
            ),
        )
    )


def approx_ad_reach(
    spark: SparkSession, data_dir: str, *, destination: str | None = None
) -> DataFrame:
    """Store one sketch per ad and day, and estimate daily, weekly and total reach from them."""
    sketches = daily_reach_sketches(read_clicks(spark, data_dir))
    return reach_by_period(
        open_folder(spark, destination).replace(REACH_TABLE, sketches)
    )


def approx_ad_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise audience overlap to identify ads that compete for the same users."""
    return audience_overlaps(read_clicks(spark, data_dir))
