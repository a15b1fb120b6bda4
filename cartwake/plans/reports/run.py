"""Batch entry point that runs all four standard reports with the same filters and run id."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.concurrency import run_in_parallel
from cartwake.functions.text import concat_as_strings
from cartwake.operators.frames import union_all
from cartwake.plans.reports import DEFAULT_RUN_ID, PURCHASE_PATH
from cartwake.plans.reports.areas import AREA_TABLE, area_product_report
from cartwake.plans.reports.categories import (
    CATEGORY_TABLE,
    SESSION_TABLE,
    with_task_id,
    top_categories,
    top_sessions,
)
from cartwake.plans.reports.conditions import (
    SAMPLE_CONDITIONS,
    Conditions,
    select_actions,
)
from cartwake.plans.reports.pages import CONVERSION_TABLE, PagePath, page_conversion
from cartwake.sinks.destinations import Destination, open_destination
from cartwake.sources.tables import (
    ACTIONS,
    CITIES,
    PRODUCTS,
    USERS,
    TableReader,
    make_parquet_reader,
)
from cartwake.workspace import materialize

# The standalone area report has no run id column, so batch runs write to a separate table.
RUN_AREA_TABLE = f"{AREA_TABLE}_by_run"
_UNUSED_BY_REPORTS = ("log_date", "user_id", "search_keyword")


class Reports(NamedTuple):
    categories: DataFrame
    sessions: DataFrame
    conversion: DataFrame
    areas: DataFrame


def compute_reports(
    reader: TableReader, conditions: Conditions, path: PagePath = PURCHASE_PATH
) -> Reports:
    """Compute the four reports in parallel from the same filtered actions."""
    cities = reader(CITIES)
    products = reader(PRODUCTS)
    actions = select_actions(reader(ACTIONS), reader(USERS), conditions).drop(
        *_UNUSED_BY_REPORTS
    )
    if conditions.concern_users:
        # Materialize to avoid repeating the join; a filtered scan alone is cheaper to recompute.
        actions = materialize(actions)

    def compute_categories_and_sessions() -> tuple[DataFrame, DataFrame]:
        categories = materialize(top_categories(actions))
        return categories, materialize(top_sessions(actions, categories))

    (categories, sessions), conversion, areas = run_in_parallel(
        actions.sparkSession,
        compute_categories_and_sessions,
        lambda: materialize(page_conversion(actions, path)),
        lambda: materialize(area_product_report(actions, cities, products)),
    )
    return Reports(categories, sessions, conversion, areas)


def run_reports(
    reader: TableReader,
    conditions: Conditions,
    path: PagePath,
    task_id: str,
    destination: Destination,
) -> Reports:
    """Compute the four reports, overwrite their tables and return them as stored.

    No table is written until all four reports are computed. Each table is fully overwritten, so
    retrying after a failure is idempotent.
    """
    reports = compute_reports(reader, conditions, path)
    categories, sessions, conversion, areas = (
        with_task_id(report, task_id) for report in reports
    )
    return Reports(
        destination.replace(CATEGORY_TABLE, categories),
        destination.replace(SESSION_TABLE, sessions),
        destination.replace(CONVERSION_TABLE, conversion),
        destination.recreate(RUN_AREA_TABLE, areas),
    )


def report_overview(reports: Reports) -> DataFrame:
    """Union the four stored reports using a common schema."""
    null_string = F.lit(None).cast("string")
    orders_and_payments = concat_as_strings(",", "order_count", "pay_count")
    projections = {
        "category_top10": (
            "category_id",
            null_string,
            "click_count",
            orders_and_payments,
        ),
        "category_top_sessions": (
            "category_id",
            "session_id",
            "click_count",
            null_string,
        ),
        "page_conversion_rate": ("flow", null_string, "jump_count", "rate_text"),
        "area_top_products": ("area", "product_name", "click_count", "city_remark"),
    }
    columns = ("task_id", "report", "item", "sub_item", "total", "detail")
    return union_all(
        report.select("task_id", F.lit(name), *projection).toDF(*columns)
        for report, (name, projection) in zip(reports, projections.items(), strict=True)
    )


def offline_report_run(
    spark: SparkSession,
    data_dir: str,
    *,
    conditions: Conditions = SAMPLE_CONDITIONS,
    path: PagePath = PURCHASE_PATH,
    task_id: str = DEFAULT_RUN_ID,
    destination: Destination | str | None = None,
) -> DataFrame:
    """Filter the action log by ``conditions`` and write all four reports with the same run id."""
    sink = open_destination(spark, destination)
    return report_overview(
        run_reports(
            make_parquet_reader(spark, data_dir), conditions, path, task_id, sink
        )
    )
