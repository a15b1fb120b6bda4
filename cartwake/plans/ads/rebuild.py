"""Recompute the streaming app's output from the archived log in a single batch pass.

This restores or audits the key-value store much faster than replaying the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.operators.frames import union_all
from cartwake.plans.ads import entries
from cartwake.plans.ads.abuse import DAILY_CLICK_LIMIT, arrival_slot, first_offences
from cartwake.plans.ads.counts import (
    DAY_AREA_CITY_AD,
    USER_DAY_AD,
    first_trend_minute,
    hour_trends,
    roll_up_counts,
    top_ads,
    exclude_blacklisted,
)
from cartwake.sinks.batch_tables import TOMBSTONE_COLUMN
from cartwake.sources.clicks import latest_arrival, parse_clicks
from cartwake.sources.tables import AD_LOG, BLACKLIST, read_table
from cartwake.workspace import materialize


def rebuild_store_entries(
    records: DataFrame, blacklist: DataFrame, click_limit: int = DAILY_CLICK_LIMIT
) -> DataFrame:
    """Return the store entries the streaming app would publish after processing ``records``."""
    clicks = materialize(
        exclude_blacklisted(parse_clicks(records), blacklist).drop("ts")
    )
    offenders = materialize(first_offences(clicks, click_limit))
    valid_clicks = (
        clicks.join(offenders, "user_id", "left")
        .where(
            F.col("offence_slot").isNull() | (arrival_slot() <= F.col("offence_slot"))
        )
        .withColumn("click_count", F.lit(1))
    )
    now = F.lit(latest_arrival(records)).cast("timestamp")
    recent_clicks = valid_clicks.where(F.col("click_minute") >= first_trend_minute(now))
    city_totals = materialize(roll_up_counts(valid_clicks, DAY_AREA_CITY_AD))
    entry_dfs = (
        entries.blacklist_entries(
            blacklist.select("user_id").union(offenders.select("user_id"))
        ),
        entries.summed_entries(entries.USER_COUNTS_KEY, valid_clicks, USER_DAY_AD),
        entries.summed_entries(entries.CITY_COUNTS_KEY, city_totals, DAY_AREA_CITY_AD),
        entries.ranking_entries(top_ads(city_totals)),
        entries.trend_entries(
            hour_trends(roll_up_counts(recent_clicks, ["ad_id", "click_minute"]), now)
        ),
    )
    return union_all(entry_dfs)


def ad_store_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the streaming app's entire store in batch for recovery or validation."""
    records = read_table(spark, data_dir, AD_LOG)
    return rebuild_store_entries(records, read_table(spark, data_dir, BLACKLIST)).drop(
        TOMBSTONE_COLUMN
    )
