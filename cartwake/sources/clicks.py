"""Parse raw ad-log records into clicks. The transformations support batch and streaming input.

A record's value is ``epoch_ms,area,city,user,ad``. Fields are taken verbatim, without trimming or
unquoting, and extra fields are ignored.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.utc import MINUTE, floor_time, from_micros, utc_day
from cartwake.sources.tables import AD_LOG, read_table

TEXT_FIELDS = ("area", "city", "user_id", "ad_id")
CLICK_FIELDS = ("ts", *TEXT_FIELDS)
EPOCH_MILLIS = r"\A[0-9]{1,13}\z"


def _field(name: str) -> Column:
    return F.get("fields", CLICK_FIELDS.index(name))


def _reject_reason() -> Column:
    """Return a record's first validation failure, or null if it is a valid click."""
    return (
        F.when(F.col("value").isNull() | (F.col("value") == ""), "empty")
        .when(F.size("fields") < len(CLICK_FIELDS), "too_few_fields")
        .when(~_field("ts").rlike(EPOCH_MILLIS), "bad_time")
        .when(_field("ad_id") == "", "no_ad")
    )


def parse_records(records_df: DataFrame) -> DataFrame:
    """Parse records into click columns. Invalid records get a ``reason`` and keep ``value``."""
    # Without explode, Spark would inline the split into every downstream filter and re-evaluate it.
    fields = F.explode(F.array(F.split("value", ",", len(CLICK_FIELDS) + 1)))
    is_valid = F.col("reason").isNull()
    return (
        records_df.withColumn("fields", fields)
        .withColumn("reason", F.explode(F.array(_reject_reason())))
        .withColumn(
            "ts", F.timestamp_millis(F.when(is_valid, _field("ts").cast("long")))
        )
        .select(
            "record_id",
            "arrived_at",
            "ts",
            utc_day("ts").alias("click_day"),
            floor_time("ts", MINUTE).alias("click_minute"),
            *(_field(name).alias(name) for name in TEXT_FIELDS),
            F.when(~is_valid, F.col("value")).alias("value"),
            "reason",
        )
    )


def filter_clicks(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(F.col("reason").isNull()).drop("value", "reason")


def filter_rejects(parsed_df: DataFrame) -> DataFrame:
    rejected_df = parsed_df.where(F.col("reason").isNotNull())
    return rejected_df.select("record_id", "arrived_at", "value", "reason")


def parse_clicks(records_df: DataFrame) -> DataFrame:
    """Return one typed row per valid click, with its UTC day and minute."""
    return filter_clicks(parse_records(records_df))


def rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the invalid records unchanged, each with its rejection ``reason``."""
    return filter_rejects(parse_records(records_df))


def last_arrival() -> Column:
    """Return an aggregate expression for the latest broker timestamp, in epoch microseconds."""
    return F.max(F.unix_micros("arrived_at"))


def latest_arrival(records_df: DataFrame) -> datetime | None:
    """Return the latest broker timestamp, used as the current time, or None for empty input."""
    return from_micros(records_df.agg(last_arrival()).first()[0])


def read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid clicks from the archived ad log."""
    return parse_clicks(read_table(spark, data_dir, AD_LOG))
