"""Validate the raw logs and quarantine invalid rows. Loads are append-only and idempotent."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.concurrency import run_in_parallel
from cartwake.functions.actions import action_categories, action_type
from cartwake.functions.utc import utc_day
from cartwake.operators.spreading import replicate_rows
from cartwake.sinks.destinations import FolderDestination, open_folder
from cartwake.sources.clicks import rejected_records
from cartwake.sources.tables import ACTIONS, AD_LOG, make_parquet_reader, read_table
from cartwake.workspace import LoopState

LOADED_TABLE = "actions_by_day"
ACTION_QUARANTINE = "action_quarantine"
RECORD_QUARANTINE = "ad_record_quarantine"
LOADED, REPEAT = "loaded", "repeat"
MAX_DAYS_LATE = 7


def _validation_status() -> Column:
    days_late = F.datediff("log_date", "action_day")
    return (
        F.when(F.col("session_id").isNull() | (F.col("session_id") == ""), "no_session")
        .when(F.col("action_time").isNull(), "no_time")
        .when(F.col("page_id").isNull(), "no_page")
        .when(~days_late.between(0, MAX_DAYS_LATE), "bad_clock")
        .otherwise(LOADED)
    )


def load_actions(actions: DataFrame, destination: FolderDestination) -> DataFrame:
    """Append valid actions to the day-partitioned table and quarantine the rest with their status.

    Returns row counts per day and status across both tables after the load. Duplicates are
    collapsed to a count for the shuffle, then expanded into ``repeat`` rows numbered by ``copy_no``.
    """
    # Sort by status so the few invalid rows can be read back without a full scan.
    checkpoint = LoopState()
    deduplicated = checkpoint.save(
        actions.groupBy(*actions.columns)
        .agg((F.count("*") - 1).alias("repeats"))
        .withColumn("action_day", utc_day("action_time"))
        .withColumn("status", _validation_status())
        .sortWithinPartitions("status", "repeats")
    )
    is_valid = F.col("status") == LOADED
    valid = deduplicated.where(is_valid).drop("repeats", "status")
    invalid = (
        replicate_rows(deduplicated, F.col("repeats"), "copy_no")
        .withColumn("status", F.lit(REPEAT))
        .unionByName(deduplicated.where(~is_valid).withColumn("copy_no", F.lit(0)))
        .drop("repeats")
    )
    append_new = partial(destination.append_new, filed_by="log_date")
    loaded, quarantined = run_in_parallel(
        actions.sparkSession,
        lambda: append_new(
            LOADED_TABLE, valid, ["action_id"], partitioned_by=["action_day"]
        ),
        lambda: append_new(ACTION_QUARANTINE, invalid, ["action_id", "copy_no"]),
    )
    checkpoint.discard()
    return (
        loaded.select("action_day", F.lit(LOADED).alias("status"))
        .unionByName(quarantined.select("action_day", "status"))
        .groupBy("action_day", "status")
        .agg(F.count("*").alias("row_count"))
    )


def category_facts(actions: DataFrame) -> DataFrame:
    """Return one row per clicked, ordered or paid category; ``item_no`` is its 1-based position."""
    action_columns = ("action_id", "user_id", "session_id", "action_time")
    return actions.select(
        *action_columns,
        action_type().alias("kind"),
        F.posexplode(action_categories()).alias("index", "category_id"),
    ).select(
        *action_columns,
        "kind",
        (F.col("index") + 1).cast("long").alias("item_no"),
        "category_id",
    )


def action_log_load(
    spark: SparkSession, data_dir: str, *, destination: str | None = None
) -> DataFrame:
    """Validate the raw action log and load it into the day-partitioned table for reporting."""
    return load_actions(
        make_parquet_reader(spark, data_dir)(ACTIONS), open_folder(spark, destination)
    )


def action_category_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the action log into a fact table of categories."""
    return category_facts(read_table(spark, data_dir, ACTIONS))


def ad_log_rejects(
    spark: SparkSession, data_dir: str, *, destination: str | None = None
) -> DataFrame:
    """Quarantine ad log records that cannot be parsed as clicks, so they can be fixed upstream."""
    rejects = rejected_records(read_table(spark, data_dir, AD_LOG))
    sink = open_folder(spark, destination)
    return sink.append_new(RECORD_QUARANTINE, rejects, ["record_id"], "arrived_at")
