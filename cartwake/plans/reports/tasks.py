"""Compute reports for all stored tasks in one batch, applying each task's filters.

The action log is joined with the task table, so the number of log scans does not depend on the
number of tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.text import split_list
from cartwake.functions.utc import utc_day
from cartwake.operators.joins import lookup_join
from cartwake.operators.ranking import top_n_per_group
from cartwake.operators.spreading import shuffle_partitions
from cartwake.plans.facts import category_counts, category_ranking_order
from cartwake.plans.reports.conditions import (
    LIST_FILTERS,
    NUMERIC_FILTERS,
    Conditions,
    actions_between,
    matches_action_filters,
    matches_user_filters,
)
from cartwake.plans.reports.pages import flow_label, page_transitions
from cartwake.sinks.destinations import open_folder
from cartwake.sources.tables import ACTIONS, TASKS, USERS, read_table
from cartwake.workspace import materialize

TASK_CATEGORY_TABLE = "tasks_category_top10"
MAX_BROADCAST_BYTES = 32 << 20


def is_valid_task() -> Column:
    """Return whether both dates are set and ``start_date`` is on or before ``end_date``."""
    return F.coalesce(F.col("start_date") <= F.col("end_date"), F.lit(False))


def stored_task(tasks: DataFrame, task_id: str) -> tuple[Conditions, list[str]]:
    """Load a task's conditions and page path. Raises ``ValueError`` if a date is missing."""
    list_filters = {name: split_list(name) for name in LIST_FILTERS}
    task = (
        tasks.where(F.col("task_id") == task_id)
        .fillna("")
        .withColumns(list_filters)
        .first()
    )
    if task is None:
        raise ValueError(f"there is no task {task_id!r}")
    conditions = Conditions(*(task[field.name] for field in fields(Conditions)))
    return conditions, task["target_page_flow"].split(",")


def task_actions(tasks: DataFrame, actions: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per action and matching valid task, tagged with ``task_id``."""
    tasks = tasks.where(is_valid_task())
    min_date, max_date = tasks.agg(F.min("start_date"), F.max("end_date")).first()
    actions = actions_between(actions, min_date, max_date)
    # The join key is the day. Task ranges can be open-ended, so clamp them to the log's date range.
    action_day = utc_day("action_time")
    min_date, max_date = actions.agg(F.min(action_day), F.max(action_day)).first()
    start = F.greatest("start_date", F.lit(min_date))
    end = F.least("end_date", F.lit(max_date))
    task_days = tasks.where(F.lit(min_date is not None) & (start <= end)).select(
        "task_id",
        F.explode(F.sequence(F.unix_date(start), F.unix_date(end))).alias("task_day"),
        *(F.col(name).alias(f"task_{name}") for name in NUMERIC_FILTERS),
        *(split_list(name).alias(f"task_{name}") for name in LIST_FILTERS),
    )
    filters = {
        name: F.col(f"task_{name}") for name in (*NUMERIC_FILTERS, *LIST_FILTERS)
    }
    enriched_actions = lookup_join(actions, users, ["user_id"], "left")
    return (
        _join_by_day(
            enriched_actions.withColumn("task_day", F.unix_date(action_day)), task_days
        )
        .where(matches_user_filters(filters) & matches_action_filters(filters))
        .select("task_id", *actions.columns)
    )


def _join_by_day(actions: DataFrame, task_days: DataFrame) -> DataFrame:
    """Use a broadcast or salted join to avoid shuffle skew on the low-cardinality day key."""
    ((estimated_bytes,),) = task_days.agg(
        F.zeroifnull(F.sum(F.length(F.to_json(F.struct("*")))))
    ).collect()
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        return actions.join(F.broadcast(task_days), "task_day")
    num_salts = shuffle_partitions(actions.sparkSession)
    salted_actions = actions.withColumn(
        "salt", F.pmod(F.hash("action_id"), F.lit(num_salts))
    )
    replicated_tasks = task_days.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted_actions.join(replicated_tasks.hint("merge"), ["task_day", "salt"])


def task_selection_sizes(
    tasks: DataFrame, actions: DataFrame, users: DataFrame
) -> DataFrame:
    """Return each task's validity flag and its matching row, session and user counts."""
    counts = (
        task_actions(tasks, actions, users)
        .groupBy("task_id", "session_id", "user_id")
        .count()
        .groupBy("task_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count_distinct("session_id").alias("session_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )
    validity = tasks.select("task_id", is_valid_task().alias("is_valid"))
    return validity.join(counts, "task_id", "left").fillna(0)


def task_top_categories(
    tasks: DataFrame, actions: DataFrame, users: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` categories among each task's matching actions."""
    counts = category_counts(task_actions(tasks, actions, users), ["task_id"])
    return top_n_per_group(counts, ["task_id"], category_ranking_order(), n)


def task_page_conversion(
    tasks: DataFrame, actions: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute conversion rates along each task's page path from its matching actions."""
    tasks = tasks.where(F.col("target_page_flow").contains(","))
    pages = F.split("target_page_flow", ",")
    flows = F.zip_with(
        pages,
        F.slice(pages, 2, F.size(pages)),
        lambda source, target: F.concat(source, F.lit("->"), target),
    )
    steps = tasks.select("task_id", F.explode(flows).alias("flow"))
    filtered_actions = task_actions(tasks, actions, users).select(
        "task_id", "session_id", "action_time", "action_id", "page_id"
    )
    return (
        page_transitions(materialize(filtered_actions), ["task_id"])
        .select("task_id", flow_label(), "jump_count", "visit_count", "rate")
        .join(steps, ["task_id", "flow"], "left_semi")
    )


def _task_partition() -> Column:
    """Return the partition value: the task id, or its hash if it is not a safe directory name."""
    task_id = F.col("task_id")
    return F.when(task_id.rlike(r"\A[a-z0-9-]{1,63}\z"), task_id).otherwise(
        F.sha2(task_id, 256)
    )


def _read_task_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in (TASKS, ACTIONS, USERS)]


def task_action_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored task and count its matching actions, sessions and users."""
    return task_selection_sizes(*_read_task_inputs(spark, data_dir))


def tasks_category_top10(
    spark: SparkSession,
    data_dir: str,
    *,
    task_ids: Sequence[str] | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Write each task's top ten categories to a table partitioned by task.

    If ``task_ids`` is given, only those tasks are rerun and only their partitions are overwritten.
    """
    tasks, actions, users = _read_task_inputs(spark, data_dir)
    if task_ids is not None:
        tasks = tasks.where(F.col("task_id").isin(list(task_ids)))
    stored_report = open_folder(spark, destination).replace_partitions(
        TASK_CATEGORY_TABLE,
        task_top_categories(tasks, actions, users).withColumn(
            "task", _task_partition()
        ),
        "task",
        partitions=tasks.withColumn("task", _task_partition()),
    )
    return stored_report.drop("task")


def tasks_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates along each stored task's page path."""
    return task_page_conversion(*_read_task_inputs(spark, data_dir))
