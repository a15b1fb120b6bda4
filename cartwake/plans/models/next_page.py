"""Next-page prediction from page transition counts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.plans.facts import page_timeline
from cartwake.plans.models.evaluation import DEFAULT_CUTOFF, report_quality
from cartwake.sinks.destinations import open_folder
from cartwake.sources.tables import ACTIONS, read_table
from cartwake.workspace import materialize

MODEL = "next_page_model"


def visits_with_next_page(actions: DataFrame) -> DataFrame:
    """Return page visits with ``next_page_id`` and ``next_time``, null at the end of a session."""
    visits = page_timeline(actions, look_ahead=["page_id", "action_time"]).frame()
    return visits.select(
        "action_id",
        "action_time",
        "page_id",
        F.col("next.page_id").alias("next_page_id"),
        F.col("next.action_time").alias("next_time"),
    )


def fit_next_page(visits: DataFrame, cutoff: datetime) -> DataFrame:
    """Find each page's most frequent next page before ``cutoff``.

    ``confidence`` is the smoothed transition probability. The row with a null ``page_id`` is the
    fallback for pages with no observed transitions and predicts the most visited page.
    """
    transitions = visits.where(F.col("next_time") < cutoff).select(
        "page_id", "next_page_id"
    )
    fallback_rows = visits.where(F.col("action_time") < cutoff).select(
        F.lit(None), "page_id"
    )
    most_frequent_page = F.min_by(
        "next_page_id", F.struct(-F.col("count"), "next_page_id")
    )
    return (
        transitions.union(fallback_rows)
        .groupBy("page_id", "next_page_id")
        .count()
        .groupBy("page_id")
        .agg(
            most_frequent_page.alias("predicted_page_id"),
            (F.max("count") / (F.sum("count") + 1)).alias("confidence"),
        )
    )


def predict_next_page(visits: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_page_id`` and ``confidence`` to rows that have a ``page_id``."""
    fallback = model.where(F.col("page_id").isNull()).drop("page_id").first()
    fallback_page, fallback_confidence = fallback or (None, 0.0)
    return visits.join(model, "page_id", "left").select(
        *visits.columns,
        F.coalesce("predicted_page_id", F.lit(fallback_page)).alias(
            "predicted_page_id"
        ),
        F.coalesce("confidence", F.lit(fallback_confidence)).alias("confidence"),
    )


def next_page_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
    destination: str | None = None,
) -> DataFrame:
    """Predict the next page for visits at or after ``cutoff``, for preloading and hints."""
    sink = open_folder(spark, destination)
    visits = materialize(visits_with_next_page(read_table(spark, data_dir, ACTIONS)))
    model = sink.recreate(MODEL, fit_next_page(visits, cutoff))
    held_out = visits.where(
        (F.col("action_time") >= cutoff) & F.col("next_page_id").isNotNull()
    )
    predictions = predict_next_page(
        held_out.select("action_id", "page_id", "next_page_id"), model
    )
    is_correct = F.col("predicted_page_id") == F.col("next_page_id")
    report_quality(
        sink, MODEL, predictions.agg(F.avg(is_correct.cast("int")).alias("accuracy"))
    )
    return predictions
