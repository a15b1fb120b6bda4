"""Serialization of ad results into key-value store entries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.functions.text import counts_to_json, concat_as_strings
from cartwake.operators.ranking import RANK
from cartwake.plans.ads.counts import DAY_AREA, roll_up_counts
from cartwake.sinks.batch_tables import TOMBSTONE_COLUMN

# Store keys read by downstream consumers. Rankings use one key per day: <prefix><day>.
BLACKLIST_KEY = "blacklist"
USER_COUNTS_KEY = "user:day:adsclick"
CITY_COUNTS_KEY = "day:area:city:adsCount"
RANKING_KEY_PREFIX = "area:ads:top3:"
TREND_KEY = "last_hour_ads_click"


def _to_store_entries(
    df: DataFrame,
    store_key: Column,
    field_col: str,
    value: Column,
    removed: Column | None = None,
) -> DataFrame:
    return df.select(
        store_key.alias("store_key"),
        F.col(field_col).alias("field"),
        value.cast("string").alias("value"),
        (F.lit(False) if removed is None else removed).alias(TOMBSTONE_COLUMN),
    )


def store_field(keys: Sequence[str]) -> Column:
    """Build a counter's field name by concatenating its key columns with colons."""
    return concat_as_strings(":", *keys).alias("store_field")


def ranking_key() -> Column:
    """Build the ranking store key from ``click_day``."""
    return F.concat(F.lit(RANKING_KEY_PREFIX), F.col("click_day").cast("string"))


def blacklist_entries(users: DataFrame, removed: bool = False) -> DataFrame:
    return _to_store_entries(
        users, F.lit(BLACKLIST_KEY), "user_id", F.lit(None), F.lit(removed)
    )


def counter_entries(
    store_key: str, totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Convert running totals to fields of ``store_key``, assuming key values contain no colons."""
    field_counts = totals.select(store_field(keys), "click_count")
    return _to_store_entries(
        field_counts, F.lit(store_key), "store_field", F.col("click_count")
    )


def summed_entries(store_key: str, totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert running totals to fields of ``store_key``, summing counts on field name collisions.

    Distinct keys can map to the same field when their values contain colons, so ``totals`` must
    include every key that contributes to the fields being written.
    """
    return counter_entries(
        store_key, roll_up_counts(totals, [store_field(keys)]), ["store_field"]
    )


def filter_to_changed_fields(
    totals: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``totals`` that map to the same store field as a row in ``updates``."""
    changed_fields = updates.select(store_field(keys))
    matched = totals.select("*", store_field(keys)).join(
        changed_fields, "store_field", "left_semi"
    )
    return matched.drop("store_field")


def ranking_entries(ranked_ads: DataFrame) -> DataFrame:
    """Serialize ranked ads as one JSON list per area under each day's store key."""
    ads = F.sort_array(F.collect_list(F.struct(RANK, "ad_id", "click_count")))
    rankings = ranked_ads.groupBy(*DAY_AREA).agg(
        counts_to_json(ads, "ad_id", "click_count").alias("ads")
    )
    return _to_store_entries(rankings, ranking_key(), "area", F.col("ads"))


def trend_entries(trends: DataFrame) -> DataFrame:
    """Convert each ad's ``trend`` to a store entry, emitting a tombstone when it is null."""
    value = F.coalesce("trend", F.lit(""))
    return _to_store_entries(
        trends, F.lit(TREND_KEY), "ad_id", value, F.col("trend").isNull()
    )
