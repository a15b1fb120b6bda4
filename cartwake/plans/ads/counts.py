"""Ad click aggregations: click counts, daily ad rankings and trailing-hour trends."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.text import counts_to_json
from cartwake.functions.utc import (
    HOUR,
    MINUTE,
    format_time_of_day,
    floor_time,
    shift_time,
)
from cartwake.operators.frames import create_literal_df
from cartwake.operators.ranking import RANK, top_n_per_group
from cartwake.sinks.destinations import FolderDestination, open_folder
from cartwake.sources.clicks import read_clicks
from cartwake.sources.tables import BLACKLIST, read_table

USER_DAY_AD = ("user_id", "click_day", "ad_id")
DAY_AREA_CITY_AD = ("click_day", "area", "city", "ad_id")
DAY_AREA = ("click_day", "area")
TOP_ADS = 3
RANKING_TABLE = "ad_ranking"


def click_counts(clicks: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Count clicks per key. For streaming input, the counts are running totals."""
    return clicks.groupBy(*keys).agg(F.count("*").alias("click_count"))


def roll_up_counts(counts: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Sum finer-grained click counts by ``keys``."""
    return counts.groupBy(*keys).agg(F.sum("click_count").alias("click_count"))


def exclude_blacklisted(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Filter out rows whose ``user_id`` is blacklisted."""
    return clicks.join(blacklist, "user_id", "left_anti").select(*clicks.columns)


def ad_ranking_order() -> list[Column]:
    return [F.desc("click_count"), F.asc("ad_id")]


def top_ads(counts: DataFrame, n: int = TOP_ADS) -> DataFrame:
    """Return the top ``n`` ads by clicks per day and area, from counts at that grain or finer."""
    totals = roll_up_counts(counts, [*DAY_AREA, "ad_id"])
    return top_n_per_group(totals, DAY_AREA, ad_ranking_order(), n)


def first_trend_minute(now: Column) -> Column:
    """Return the start of the 60-minute window whose last clock minute contains ``now``."""
    return shift_time(floor_time(now, MINUTE), MINUTE - HOUR)


def hour_trends(minute_counts: DataFrame, now: Column) -> DataFrame:
    """Sum each ad's clicks over the hour ending at ``now``.

    ``trend`` holds the per-minute counts as JSON, omitting minutes with no clicks.
    """
    minute = F.struct(
        "click_minute", format_time_of_day("click_minute").alias("label"), "click_count"
    )
    sorted_minutes = F.sort_array(F.collect_list(minute))
    return (
        minute_counts.where(F.col("click_minute").between(first_trend_minute(now), now))
        .groupBy("ad_id")
        .agg(
            F.sum("click_count").alias("click_count"),
            counts_to_json(sorted_minutes, "label", "click_count").alias("trend"),
        )
    )


def publish_ranking(
    destination: FolderDestination,
    clicks: DataFrame,
    edition: str,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Write the daily ad ranking, tagged with ``edition``, and return the full table.

    If ``days`` is given, overwrite exactly those partitions, even those with no remaining clicks.
    """
    partitions = None
    if days is not None:
        clicks = clicks.where(F.col("click_day").isin(list(days)))
        partitions = create_literal_df(
            destination.spark, [(day,) for day in set(days)], "click_day DATE"
        )
    ranking = top_ads(click_counts(clicks, [*DAY_AREA, "ad_id"])).select(
        *DAY_AREA, RANK, "ad_id", "click_count", F.lit(edition).alias("edition")
    )
    return destination.replace_partitions(
        RANKING_TABLE, ranking, "click_day", partitions=partitions
    )


def ad_ranking_day_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2019, 3, 20),
    last_day: date = date(2019, 3, 24),
    destination: str | None = None,
) -> DataFrame:
    """Backfill the ad ranking for a date range, excluding blacklisted users.

    Partitions outside the range are unchanged. If the ranking table does not exist yet, it is
    first initialized from all clicks.
    """
    sink = open_folder(spark, destination)
    clicks = read_clicks(spark, data_dir)
    if not sink.exists(RANKING_TABLE):
        publish_ranking(sink, clicks, "first")
    days = [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    valid_clicks = exclude_blacklisted(clicks, read_table(spark, data_dir, BLACKLIST))
    return publish_ranking(sink, valid_clicks, "backfill", days)
