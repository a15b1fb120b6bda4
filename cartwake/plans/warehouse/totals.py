"""Incrementally maintained category totals."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.actions import is_click
from cartwake.functions.utc import utc_day, week_start
from cartwake.operators.frames import create_literal_df
from cartwake.plans.facts import KIND_COUNTS, category_occurrences, kind_counts
from cartwake.plans.reports.categories import with_task_id
from cartwake.sinks.batch_tables import BatchTable
from cartwake.sinks.destinations import Destination, open_destination, open_folder
from cartwake.sources.tables import ACTIONS, read_table

DAILY_TOTALS_TABLE = "category_daily_totals"
CLICK_TABLE = "category_click_counts"
CLICK_TABLE_SCHEMA = "task_id STRING, category_id BIGINT, click_count BIGINT"


class DailyCategoryTotals:
    """Click, order and payment counts per day and category, loaded one log week at a time.

    Each load atomically commits a new version of the totals with the list of loaded weeks, so a
    failed load leaves the previous version in place and no week is double-counted.
    """

    _KEY = ("action_day", "category_id")
    # Rows with a non-null `loaded_week` hold the load history.
    _SCHEMA = """action_day DATE, category_id STRING, click_count BIGINT, order_count BIGINT,
                 pay_count BIGINT, last_log_date DATE, loaded_week DATE"""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = BatchTable(spark, path, self._SCHEMA)

    def totals(self) -> DataFrame:
        return (
            self._versions.read()
            .where(F.col("loaded_week").isNull())
            .drop("loaded_week")
        )

    def loaded_weeks(self) -> set[date]:
        return set(self._versions.read().agg(F.collect_set("loaded_week")).first()[0])

    def load(self, actions: DataFrame, start_date: date) -> None:
        """Merge actions logged in the week from ``start_date`` (a Monday), unless already loaded."""
        if start_date.weekday() != 0:
            raise ValueError(f"{start_date} is not a Monday")
        loaded_weeks = self.loaded_weeks()
        if start_date in loaded_weeks:
            return
        week_actions = actions.where(
            F.col("log_date").between(start_date, start_date + timedelta(days=6))
        )
        merged = (
            category_occurrences(week_actions)
            .groupBy(utc_day("action_time").alias("action_day"), "category_id")
            .agg(*kind_counts(), F.max("log_date").alias("last_log_date"))
            .unionByName(self.totals())
            .groupBy(*self._KEY)
            .agg(
                *(F.sum(count_col).alias(count_col) for count_col in KIND_COUNTS),
                F.max("last_log_date").alias("last_log_date"),
            )
        )
        weeks = create_literal_df(
            self._spark, zip(loaded_weeks | {start_date}), "loaded_week DATE"
        ).coalesce(1)
        self._versions.replace(
            merged.unionByName(weeks, allowMissingColumns=True), len(loaded_weeks)
        )


def category_clicks(actions: DataFrame) -> DataFrame:
    category = F.col("click_category_id").alias("category_id")
    return (
        actions.where(is_click())
        .groupBy(category)
        .agg(F.count("*").alias("click_count"))
    )


def publish_category_clicks(
    destination: Destination, actions: DataFrame, task_id: str, *, replace: bool
) -> DataFrame:
    """Append a run's category click counts to the report table, or overwrite it if ``replace``."""
    destination.create(CLICK_TABLE, CLICK_TABLE_SCHEMA)
    write = destination.replace if replace else destination.append
    return write(CLICK_TABLE, with_task_id(category_clicks(actions), task_id))


def category_daily_incremental_merge(
    spark: SparkSession, data_dir: str, *, destination: str | None = None
) -> DataFrame:
    """Merge every week of the log that isn't loaded yet, oldest first, into the daily totals."""
    actions = read_table(spark, data_dir, ACTIONS)
    table = DailyCategoryTotals(
        spark, open_folder(spark, destination).path(DAILY_TOTALS_TABLE)
    )
    for start_date in sorted(
        actions.agg(F.collect_set(week_start("log_date"))).first()[0]
    ):
        table.load(actions, start_date)
    return table.totals()


def report_table_replace_and_append(
    spark: SparkSession,
    data_dir: str,
    *,
    split_day: date = date(2019, 3, 18),
    destination: Destination | str | None = None,
) -> DataFrame:
    """Publish draft category clicks, overwrite with days before ``split_day``, append the rest."""
    actions = read_table(spark, data_dir, ACTIONS)
    sink = open_destination(spark, destination)
    is_before_split = F.col("log_date") < split_day
    publish_category_clicks(sink, actions, "draft", replace=False)
    publish_category_clicks(sink, actions.where(is_before_split), "early", replace=True)
    return publish_category_clicks(
        sink, actions.where(~is_before_split), "late", replace=False
    )
