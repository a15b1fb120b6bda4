"""Referential integrity checks of the logs against the dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.actions import is_product_click
from cartwake.operators.frames import union_all
from cartwake.sources.clicks import read_clicks
from cartwake.sources.tables import ACTIONS, CITIES, PRODUCTS, USERS, read_table


def unmatched_ids(
    actions: DataFrame, cities: DataFrame, products: DataFrame, users: DataFrame
) -> DataFrame:
    """Return logged ids missing or duplicated in their dimension table, scanning the log once."""
    dimension_ids = {
        "city": cities.select("city_id"),
        "product": products.select("product_id"),
        "user": users.select("user_id"),
    }
    keys = ["dimension", "ref_id"]
    match_counts = (
        union_all(
            ids.select(F.lit(name), "*").toDF(*keys)
            for name, ids in dimension_ids.items()
        )
        .groupBy(*keys)
        .agg(F.count("*").alias("match_count"))
    )
    referenced_ids = (
        actions.select(
            "log_date",
            F.col("city_id").alias("city"),
            F.when(is_product_click(), F.col("click_product_id")).alias("product"),
            F.col("user_id").alias("user"),
        )
        .unpivot("log_date", list(dimension_ids), *keys)
        .where(F.col("ref_id").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("action_rows"),
            F.min("log_date").alias("first_log_date"),
            F.max("log_date").alias("last_log_date"),
        )
    )
    audited = match_counts.join(referenced_ids, keys, "right").fillna(
        {"match_count": 0}
    )
    return audited.where(F.col("match_count") != 1)


def reported_locations(clicks: DataFrame, cities: DataFrame) -> DataFrame:
    """Validate each (area, city) pair in ``clicks`` against the city dimension table."""
    location_counts = clicks.groupBy("area", "city").agg(
        F.count("*").alias("click_count"),
        F.count_distinct("user_id").alias("user_count"),
    )
    areas_by_city = (
        cities.groupBy("city_name").agg(F.collect_set("area")).toDF("city", "areas")
    )
    status = (
        F.when(F.col("areas").isNull(), "unknown_city")
        .when(F.array_contains("areas", F.col("area")), "ok")
        .otherwise("wrong_area")
    )
    return location_counts.join(areas_by_city, "city", "left").select(
        "area", "city", status.alias("status"), "click_count", "user_count"
    )


def dimension_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city, product and user ids for which report joins silently drop or duplicate actions."""
    tables = (
        read_table(spark, data_dir, name) for name in (ACTIONS, CITIES, PRODUCTS, USERS)
    )
    return unmatched_ids(*tables)


def ad_location_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ad click locations against the city table, since they become published keys."""
    return reported_locations(
        read_clicks(spark, data_dir), read_table(spark, data_dir, CITIES)
    )
