"""Approximate click arrival delay quantiles and heavy-hitter products."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.utc import utc_day
from cartwake.operators.joins import lookup_join
from cartwake.operators.spreading import shuffle_partitions
from cartwake.plans.facts import product_clicks
from cartwake.plans.reports.areas import city_areas
from cartwake.sources.clicks import read_clicks
from cartwake.sources.tables import ACTIONS, CITIES, read_table

DELAY_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# A frequent-items sketch with ENTRIES_PER_SHARE / share entries has an error below share / 3.
ENTRIES_PER_SHARE = 9
# Maximum number of entries supported by Spark's sketch.
MAX_SKETCH_SIZE = 1_000_000


def delay_quantiles(clicks: DataFrame) -> DataFrame:
    """Estimate click-to-arrival delay quantiles per arrival day and area."""
    delay_ms = F.unix_millis("arrived_at") - F.unix_millis("ts")
    quantiles = F.percentile_approx(
        delay_ms, list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return clicks.groupBy(utc_day("arrived_at").alias("arrival_day"), "area").agg(
        F.count("*").alias("click_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(DELAY_QUANTILES)),
    )


def heavy_hitter_products(
    actions: DataFrame, cities: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return products estimated to have at least ``min_share`` of their area's clicks.

    The default includes every product above 0.2% and none below 0.1%. Each task keeps one sketch
    per area, and a two-level tree aggregation merges them so that no task has to read them all.
    """
    if min_share * MAX_SKETCH_SIZE < ENTRIES_PER_SHARE:
        raise ValueError(
            f"no sketch can tell shares as small as {min_share}; count exactly"
        )
    merge_group = F.spark_partition_id() % math.isqrt(
        shuffle_partitions(actions.sparkSession)
    )
    sketch_size = math.ceil(ENTRIES_PER_SHARE / min_share)
    top_k = math.ceil(2 / min_share)
    sketch = F.expr(f"approx_top_k_accumulate(product_id, {sketch_size})")
    top_products = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch), {top_k})"
    )
    return (
        lookup_join(product_clicks(actions), city_areas(cities), ["city_id"])
        .withColumn("branch", merge_group)
        .groupBy("area", "branch")
        .agg(F.count("*").alias("clicks"), sketch.alias("sketch"))
        .groupBy("area")
        .agg(F.sum("clicks").alias("area_clicks"), top_products.alias("leaders"))
        .select(
            "area",
            "area_clicks",
            F.inline("leaders").alias("product_id", "click_estimate"),
        )
        .where(F.col("click_estimate") >= F.col("area_clicks") * min_share)
        .select("area", "product_id", "area_clicks", "click_estimate")
    )


def approx_click_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how late ad clicks arrive, to choose grace periods for the streaming jobs."""
    return delay_quantiles(read_clicks(spark, data_dir))


def approx_area_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each area's heavy-hitter products without keeping a count for every product."""
    return heavy_hitter_products(
        read_table(spark, data_dir, ACTIONS), read_table(spark, data_dir, CITIES)
    )
