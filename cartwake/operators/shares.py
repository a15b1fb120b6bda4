"""Format the click shares of a group's top two cities: ``A50.0%,B25.0%,其他25.0%``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Remark formatting: the label for all other cities, the placeholder for a null city name,
# and the percentage format.
OTHER_LABEL = "其他"
NULL_CITY_LABEL = "null"
SHARE_PATTERN = "0.0%"

TOP_CITIES = 2
REMARK_FUNCTION = "city_remark"


def _remark_sql(cities: str) -> str:
    """Build the remark SQL for an ``ARRAY<STRUCT<city_name, click_count>>`` with distinct names."""
    top_cities = f"""
        slice(sort_array(transform({cities}, city -> named_struct(
            'place', -city.click_count,
            'name', coalesce(city.city_name, '{NULL_CITY_LABEL}'),
            'click_count', city.click_count))), 1, {TOP_CITIES})"""

    def sum_clicks(array_expr: str) -> str:
        return (
            f"aggregate({array_expr}, 0L, (total, entry) -> total + entry.click_count)"
        )

    def format_share(count_expr: str) -> str:
        return (
            f"format_number(({count_expr}) / {sum_clicks(cities)}, '{SHARE_PATTERN}')"
        )

    return f"""concat_ws(',',
        transform({top_cities}, leader -> leader.name || {format_share("leader.click_count")}),
        '{OTHER_LABEL}' || {format_share(f"{sum_clicks(cities)} - {sum_clicks(top_cities)}")})"""


def city_breakdown(clicks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``click_count`` by ``keys`` and add its breakdown by ``city_name`` as ``city_remark``.

    Clicks are pre-aggregated by city, so each group collects at most one entry per city name.
    """
    city_name = F.coalesce("city_name", F.lit(NULL_CITY_LABEL)).alias("city_name")
    return (
        clicks.groupBy(*keys, city_name)
        .agg(F.sum("click_count").alias("click_count"))
        .groupBy(*keys)
        .agg(
            F.collect_list(F.struct("city_name", "click_count")).alias("cities"),
            F.sum("click_count").alias("click_count"),
        )
        .select(
            *keys, "click_count", F.expr(_remark_sql("cities")).alias("city_remark")
        )
    )


def register_city_remark(spark: SparkSession) -> None:
    """Register the SQL function ``city_remark`` for this session.

    It takes a group's click counts per city name and works with any ``GROUP BY``::

        SELECT page_id, city_remark(collect_list(struct(city_name, click_count)))
        FROM (SELECT page_id, city_name, count(*) AS click_count
              FROM user_visit_action JOIN city_info USING (city_id)
              GROUP BY page_id, city_name)
        GROUP BY page_id

    Using an SQL function rather than a UDAF preserves Spark's map-side aggregation for the counts
    and avoids serializing rows to Python.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {REMARK_FUNCTION}(
            cities ARRAY<STRUCT<city_name: STRING, click_count: BIGINT>>)
        RETURNS STRING
        RETURN {_remark_sql("cities")}""")
