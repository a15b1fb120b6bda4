"""Product rankings and conversion rates by area, with click shares by city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.actions import NO_CLICK_ID
from cartwake.operators.ranking import RANK, top_n_per_group_with_ties
from cartwake.operators.shares import (
    NULL_CITY_LABEL,
    city_breakdown,
    register_city_remark,
)
from cartwake.plans.facts import KIND_COUNTS, category_counts, product_clicks
from cartwake.sinks.destinations import Destination, open_destination
from cartwake.sources.tables import ACTIONS, CITIES, PRODUCTS, read_table

AREA_TABLE = "area_top_products"
UNKNOWN_AREA = "unknown"

_AREA_PRODUCT = ("area", "product_name")

CATEGORY_CITY_SHARES = f"""
    SELECT category_id,
           sum(clicks) AS click_count,
           city_remark(collect_list(struct(city_name, clicks))) AS city_remark
    FROM (SELECT click_category_id AS category_id,
                 coalesce(city_name, '{NULL_CITY_LABEL}') AS city_name,
                 count(*) AS clicks
          FROM {ACTIONS} JOIN {CITIES} USING (city_id)
          WHERE click_category_id <> {NO_CLICK_ID}
          GROUP BY ALL)
    GROUP BY category_id
"""


def city_areas(cities: DataFrame) -> DataFrame:
    """Return the minimum ``area`` per ``city_id``, excluding ids with no area."""
    return (
        cities.dropna(subset=["area"])
        .groupBy("city_id")
        .agg(F.min("area").alias("area"))
    )


def enrich_product_clicks(
    actions: DataFrame, cities: DataFrame, products: DataFrame
) -> DataFrame:
    """Return click counts enriched with ``area``, ``city_name`` and ``product_name``.

    Clicks with an unknown city or product are dropped; a duplicate city row double-counts its
    clicks. Clicks are aggregated before the joins to avoid skew, leaving one row per product and
    city.
    """
    return (
        product_clicks(actions)
        .groupBy("city_id", "product_id")
        .agg(F.count("*").alias("click_count"))
        .join(products, "product_id")
        .join(cities, "city_id")
    )


def rank_area_products(
    clicks: DataFrame, n: int = 3, ascending: bool = False
) -> DataFrame:
    """Return the top ``n`` products per area, aggregated by product name and including ties."""
    totals = clicks.groupBy(*_AREA_PRODUCT).agg(
        F.sum("click_count").alias("click_count")
    )
    return top_n_per_group_with_ties(totals, ["area"], "click_count", n, ascending)


def area_product_report(
    actions: DataFrame,
    cities: DataFrame,
    products: DataFrame,
    n: int = 3,
    ascending: bool = False,
) -> DataFrame:
    """Apply :func:`rank_area_products` and compute city shares for the selected products only."""
    clicks = enrich_product_clicks(actions, cities, products)
    # A struct key makes the join null-safe on area and product name.
    join_key = F.struct(*_AREA_PRODUCT).alias("entry")
    ranked = rank_area_products(clicks, n, ascending).select(join_key, RANK)
    city_shares = city_breakdown(
        clicks.select("*", join_key).join(ranked, "entry"), ["entry", RANK]
    )
    return city_shares.select("entry.*", "click_count", "city_remark", RANK)


def conversion_cube(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute clicks, orders, payments and conversion rates by area and category, with subtotals."""
    grain = F.array(*map(F.lit, ("area_category", "area", "category", "total")))[
        F.grouping_id()
    ]
    return (
        category_counts(actions, ["city_id"])
        .join(city_areas(cities), "city_id", "left")
        .fillna({"area": UNKNOWN_AREA})
        .cube("area", "category_id")
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in KIND_COUNTS))
        .select(
            "grain",
            "area",
            "category_id",
            *KIND_COUNTS,
            F.try_divide("order_count", "click_count").alias("order_rate"),
            F.try_divide("pay_count", "order_count").alias("pay_rate"),
        )
    )


def register_sql(spark: SparkSession, data_dir: str, *tables: str) -> None:
    """Register ``tables`` as temporary views and ``city_remark`` as a SQL function."""
    for name in tables:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    register_city_remark(spark)


def _read_area_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in (ACTIONS, CITIES, PRODUCTS)]


def area_top_products(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = AREA_TABLE,
    destination: Destination | str | None = None,
) -> DataFrame:
    """Compute the top three products by clicks per area and recreate the report table."""
    report = area_product_report(*_read_area_inputs(spark, data_dir))
    return open_destination(spark, destination).recreate(table, report)


def area_least_clicked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least clicked products per area, including ties."""
    clicks = enrich_product_clicks(*_read_area_inputs(spark, data_dir))
    return rank_area_products(clicks, ascending=True)


def category_city_shares_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click shares of each clicked category's top two cities using Spark SQL."""
    register_sql(spark, data_dir, ACTIONS, CITIES)
    return spark.sql(CATEGORY_CITY_SHARES)


def area_category_conversion_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare click-to-order and order-to-payment rates by area and category."""
    actions = read_table(spark, data_dir, ACTIONS)
    return conversion_cube(actions, read_table(spark, data_dir, CITIES))
