"""Ad reach, click frequency and hourly spike detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwake.functions.utc import HOUR, time_bucket
from cartwake.plans.ads.counts import click_counts, exclude_blacklisted
from cartwake.sources.clicks import read_clicks
from cartwake.sources.tables import BLACKLIST, read_table


def frequency_distribution(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Count non-blacklisted users per ad with exactly, and with at least, each click frequency."""
    user_ad_counts = exclude_blacklisted(
        click_counts(clicks, ["user_id", "ad_id"]), blacklist
    )
    ad_window = Window.partitionBy("ad_id")
    return (
        user_ad_counts.groupBy("ad_id", F.col("click_count").alias("frequency"))
        .agg(F.count("*").alias("user_count"))
        .withColumn(
            "users_at_least",
            F.sum("user_count").over(ad_window.orderBy(F.desc("frequency"))),
        )
        .withColumn(
            "reach_share", F.col("users_at_least") / F.sum("user_count").over(ad_window)
        )
    )


def hourly_spikes(
    clicks: DataFrame, min_clicks: int = 20, factor: int = 5, baseline_hours: int = 24
) -> DataFrame:
    """Find hours in which an ad's clicks reach both ``min_clicks`` and ``factor`` times baseline.

    The baseline is the ad's hourly mean over the preceding ``baseline_hours``. ``top_user_share``
    distinguishes a single user's burst from a broad increase in traffic.
    """
    baseline_window = (
        Window.partitionBy("ad_id").orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    click_count = F.col("click_count")
    return (
        click_counts(
            clicks, ["ad_id", time_bucket("ts", HOUR).alias("hour"), "user_id"]
        )
        .groupBy("ad_id", "hour")
        .agg(
            F.sum(click_count).alias("click_count"),
            F.count("*").alias("user_count"),
            (F.max(click_count) / F.sum(click_count)).alias("top_user_share"),
        )
        .withColumn("earlier", F.zeroifnull(F.sum(click_count).over(baseline_window)))
        .where(
            (click_count >= min_clicks)
            & (click_count * baseline_hours >= F.col("earlier") * factor)
        )
        .select(
            "ad_id",
            F.timestamp_seconds(F.col("hour") * HOUR).alias("click_hour"),
            "click_count",
            (F.col("earlier") / baseline_hours).alias("baseline"),
            "user_count",
            "top_user_share",
        )
    )


def ad_frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ad's exact reach and frequency."""
    blacklist = read_table(spark, data_dir, BLACKLIST)
    return frequency_distribution(read_clicks(spark, data_dir), blacklist)


def ad_hourly_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which an ad's click count spikes above its rolling baseline."""
    return hourly_spikes(read_clicks(spark, data_dir))
